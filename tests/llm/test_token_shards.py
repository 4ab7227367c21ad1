"""Wavelet matrices and shard files against the plain sequences they hold.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarifflow.llm import token_shards, word_tokens
from tarifflow.llm.wavelet_matrix import WaveletMatrix


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("size, top", [(0, 1), (1, 1), (511, 2), (512, 70_000), (513, 9), (5000, 49_408)])
def test_matrix_answers_like_the_sequence(size, top):
    rng = np.random.default_rng(size)
    numbers = (top * rng.random(size) ** 3).astype("<u4")
    made = WaveletMatrix.of(numbers)
    matrix = WaveletMatrix.read(size, made.packed())
    assert matrix.numbers().tolist() == numbers.tolist()
    some = rng.integers(0, size, 50) if size else np.zeros(0, dtype=int)
    assert matrix.at(some).tolist() == numbers[some].tolist()
    for number in {0, 1, top - 1, top + 70_000, *numbers[:20].tolist()}:
        assert matrix.places(number).tolist() == np.flatnonzero(numbers == number).tolist()
        a, b = sorted(rng.integers(0, size + 1, 2).tolist())
        assert matrix.count(number, a, b) == int((numbers[a:b] == number).sum())


def test_words_are_encoded_as_in_whole_texts(tokenizer_file):
    rng = random.Random(2)
    plain = Tokenizer.from_file(tokenizer_file)
    parts = ["a", "B", "z", "é", "É", "İ", "ß", "ſ", "̇", "é", "µ", "ª", "Σ", "東", "1", "٣", ".", ",", "'s", "'", "-", " ", " ", " ",
             "\n", "\t", "\r", "\x85", "\xa0", " ", "word", "Word,", "GEZDİ.", "<|endoftext|>", "<|ENDOFTEXT|>", "\U0001f600"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(3000)]
    tokens = word_tokens.WordTokens(tokenizer_file)
    for some in (texts[:10], texts):
        found = [np.frombuffer(x, dtype="<u4").tolist() for x in tokens.encode_all(some)]
        assert found == [plain.encode(t, add_special_tokens=False).ids for t in some]


def test_shards_hold_every_document_in_order(spark, tmp_path, tokenizer_file):
    texts = [None, "", " ", "one two", "one two", "word " * 3000] + [f"text {i} of many, it is" for i in range(300)]
    rows = [(len(texts) - i, t, i) for i, t in enumerate(texts)] + [(None, "no id", 0), (7, "another seven", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(5)
    token_shards.write_shards(docs, str(tmp_path / "t"), tokenizer_file, shard_tokens=500)
    shards = token_shards.read_shards(spark, str(tmp_path / "t"))
    assert shards.count() > 5
    plain = Tokenizer.from_file(tokenizer_file)
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] or -1, r[1] or "")):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), ids))
        start += len(ids)
    found = token_shards.documents_of(shards).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"], np.frombuffer(r["ids"], dtype="<u4").tolist()) for r in found] == want
    word = plain.encode("word", add_special_tokens=False).ids[0]
    assert {r["token"]: r["n"] for r in token_shards.count_tokens(shards, [word, 2, 49_000]).collect()} == {
        word: 3000, 2: len(rows), 49_000: sum(w[3].count(49_000) for w in want)}
    of = plain.encode("of", add_special_tokens=False).ids[0]
    places = sorted((w[0], i) for w in want for i, token in enumerate(w[3]) if token == of)
    assert sorted(map(tuple, token_shards.find_token(shards, of).collect())) == places


def test_no_documents_give_no_shards(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_shards.write_shards(docs, str(tmp_path / "t"), tokenizer_file)
    assert token_shards.documents_of(token_shards.read_shards(spark, str(tmp_path / "t"))).count() == 0
