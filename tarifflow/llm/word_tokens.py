"""Token ids of whole texts for tokenizers that lower-case and never join characters across white space.

Each distinct stretch between spaces and line feeds is encoded once and looked
up from then on.  Most of what is new in a text are plain words: they go to the
tokenizer's own merges in one call for many texts, past its patterns for
punctuation and composed characters, which leave such words as they are.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarifflow.llm.text_hashes import blocks

CACHED_WORDS = 1_000_000
# Lower-casing and composing leave no choice up to here; beyond it the tokenizer's own rules decide.
_WIDE = re.compile("[^\x00-\xff]")


@functools.cache
def word_tokens(path: str) -> "WordTokens":
    """The encoder of a tokenizer file; tasks that run in one process share it and the words it knows."""
    return WordTokens(path)


class WordTokens:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = Tokenizer.from_file(path)
        self.merges.normalizer = normalizers.Sequence([])
        self.merges.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.merges.model.end_of_word_suffix
        vocabulary = self.merges.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known = {"": b""}

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text of an Arrow column, null as empty, a few megabytes of texts at a time."""
        for first, last in blocks(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            yield from self.encode_all([text or "" for text in texts[first:last].to_pylist()])

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
            known[""] = b""
        # Special tokens are written in lower case and must not arise from others.
        split = [(text if "<|" in text or _WIDE.search(text) else text.lower()).replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(known)
        if new:
            self._learn(new)
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        known = self.known
        # A comma or full stop after a plain word is a token of its own.
        marked = {w: w[:-1] for w in words if w[-1] in ",." and self._plain(w[:-1])}
        words = (words | {",", "."} | set(marked.values())).difference(known, marked)
        plain = [w for w in words if self._plain(w)]
        ids = np.array(self.merges.encode(" ".join(plain), add_special_tokens=False).ids, dtype="<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(plain):
            raise ValueError("the tokenizer doesn't mark where its words end")
        raw = ids.tobytes()
        known.update(zip(plain, map(raw.__getitem__, map(slice, [0, *ends], ends))))
        others = list(words.difference(plain))
        for w, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            known[w] = np.array(e.ids, dtype="<u4").tobytes()
        for w, stem in marked.items():
            known[w] = known[stem] + known[w[-1]]

    @staticmethod
    def _plain(word: str) -> bool:
        return word.isalpha() and word.islower() and (word.isascii() or not _WIDE.search(word))
