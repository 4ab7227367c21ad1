"""Corpus operators against plain versions of their rules, round trips and held-out rows.

All texts, chat turns and credentials here are made up for the tests.
"""

import hashlib
import os
import random
import zlib

from pyspark.sql import functions as F

from tarifflow.llm import (benchmark_leaks, chat_format, histogram_sharding, licence_digests, passage_attention,
                           pattern_packing, queries, repeated_spans, robust_outliers, secret_ownership)
from tarifflow.llm.word_tokens import WordTokens

DOCS = "doc_id long, text string, lang string, source string, count long"
ODD_TEXTS = [None, "", " ", "\n", "é", "a" * 5000, "one two", "one two", "word " * 30000]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 3 else "en", f"s{i % 2}", i) for i, t in enumerate(texts)], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8))) for _ in range(n))


def plain_removal(texts: dict[int, bytes], length: int = 100) -> dict[int, tuple[int, str]]:
    """The same rule in one pass over a few small texts: bytes removed and digest of the rest."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        raw, gone = texts[doc_id], set()
        for at in range(len(raw) - length + 1):
            string = raw[at:at + length]
            if string in seen:
                gone.update(range(at, at + length))
            seen.add(string)
        out[doc_id] = len(gone), hashlib.sha256(bytes(b for i, b in enumerate(raw) if i not in gone)).hexdigest()
    return out


def test_repeated_spans_match_plain_rule(spark):
    rng = random.Random(3)
    parts = [prose(rng, 40) for _ in range(6)]
    texts = ["".join(rng.choice(parts)[rng.randrange(30):][:rng.randrange(60, 260)] for _ in range(rng.randrange(1, 6)))
             for _ in range(60)] + ODD_TEXTS[:-1] + ["ab" * 300, "x" * 100, "x" * 99]
    found = repeated_spans.remove_repeats(documents(spark, texts)).collect()
    want = plain_removal({i: (t or "").encode() for i, t in enumerate(texts)})
    assert {r["doc_id"]: (r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in found} == want


def test_passage_of_a_repeated_row_stays_once(spark):
    rng = random.Random(10)
    passage = prose(rng, 60)
    texts = [prose(rng, 30) + passage + prose(rng, 30) for _ in range(4)]
    docs = documents(spark, texts)
    found = repeated_spans.remove_repeats(docs.union(docs.filter("doc_id in (0, 2)"))).collect()
    want = plain_removal({i: t.encode() for i, t in enumerate(texts)})
    assert sorted((r["doc_id"], r["n_removed"], hashlib.sha256(r["kept"]).hexdigest()) for r in found) == [(i, *want[i]) for i in range(4)]


def test_repeated_words_match_plain_rule():
    rng = random.Random(4)
    for n in (0, 7, 8, 9, 60, 200):
        words = [rng.choice([b"a", b"b"]) if n < 61 else b"%d" % (i % 90) for i in range(n)]
        windows = [tuple(words[i:i + 8]) for i in range(n - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert robust_outliers.repeated_words(words) == len(covered)


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(30, 300)) for _ in range(300)] + [prose(rng, 60).replace(" ", "### ") for _ in range(20)]
    kept = {r["doc_id"]: r["kept"] for r in robust_outliers.judge(documents(spark, texts)).collect()}
    assert all(kept[i] for i in range(300)) and not any(kept[i] for i in range(300, 320))
    assert len(robust_outliers.judge(documents(spark, ODD_TEXTS)).collect()) == len(ODD_TEXTS)
    assert robust_outliers.judge(documents(spark, [])).count() == 0


def test_small_bad_source_is_judged_by_its_language(spark):
    rng = random.Random(11)
    rows = [(i, prose(rng, rng.randrange(30, 300)), "en", "large", 0) for i in range(450)]
    rows += [(450 + i, prose(rng, 60).replace(" ", "### "), "en", "small", 0) for i in range(30)]
    rows += [(480 + i, prose(rng, 60).replace(" ", "### "), "xx", "small", 0) for i in range(10)]
    kept = {r["doc_id"]: r["kept"] for r in robust_outliers.judge(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(kept[i] for i in range(450)) and not any(kept[i] for i in range(450, 490))


def test_packing_places_every_token_once(spark):
    rng = random.Random(6)
    docs = documents(spark, [prose(rng, rng.randrange(1, 900)) for _ in range(150)] + ODD_TEXTS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pattern_packing.pack_documents(docs, path).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 2048
    assert len({r["doc_id"] for r in rows}) == 150 + len(ODD_TEXTS)
    rooms = []
    for length in sorted((r["length"] for r in rows), reverse=True):
        fitting = [room for room in rooms if room >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 2048) - length)
    assert len(sequences) <= len(rooms) + 1  # what best fit alone needs
    assert pattern_packing.pack_documents(documents(spark, []), path).count() == 0


def test_packed_pieces_hold_the_ids_of_their_texts(spark):
    texts = ["one two three", "", "word " * 5000, "one two three"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pattern_packing.pack_documents(documents(spark, texts), path).orderBy("doc_id", "start").collect()
    found = {i: b"".join(r["ids"] for r in rows if r["doc_id"] == i) for i in range(len(texts))}
    assert found == {i: ids + bytes(4) for i, ids in enumerate(WordTokens(path).encode_all(texts))}
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)


def test_quality_scores_on_held_out_texts(spark):
    rng = random.Random(7)
    texts = [prose(rng, 150) if i % 2 else prose(rng, 120) + " " + prose(rng, 60).upper() for i in range(300)]
    docs = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    model = passage_attention.fit_quality(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in passage_attention.score_quality(docs, model).collect()}
    assert sum((scores[i] > 0.5) == i % 2 for i in range(200, 300)) >= 95
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == 300 + len(ODD_TEXTS)
    assert passage_attention.fit_quality(docs, labels.limit(0)).prior == 0.5


def test_edit_distance_matches_table():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randrange(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (x != y)))
            row = new
        found = benchmark_leaks.best_match(a, b, len(a))
        assert found[0] == min(row)


def test_leaks_with_edits_are_found(spark):
    rng = random.Random(9)
    items = [prose(rng, 40) for _ in range(5)]
    changed = items[1][:50] + "Z" + items[1][51:120] + items[1][122:]
    docs = documents(spark, ["x y " + items[0].upper() + " z", "q " + changed, prose(rng, 500), *ODD_TEXTS])
    bench = spark.createDataFrame([*enumerate(items), (9, None), (10, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert found == {(0, 0, 0), (1, 1, 3)}
    assert benchmark_leaks.find_leaks(docs, bench.limit(0)).count() == 0


def test_copied_examples_and_live_secrets(spark):
    example, own = 'token = "abcdef123456"', "password: hunter2hunter2"
    docs = spark.createDataFrame([(i, f"see {example}", f"o{i}") for i in range(5)] + [(9, f"é {own} end", "o1"), (10, None, None)],
                                 "doc_id long, text string, source string")
    found = secret_ownership.find_secrets(docs)
    live = {r["doc_id"]: [s["live"] for s in r["secrets"]] for r in found.collect()}
    assert live == {**{i: [False] for i in range(5)}, 9: [True], 10: []}
    texts = {r["doc_id"]: r["text"] for r in secret_ownership.redact(docs, found).collect()}
    assert texts[9] == "é [assign removed] end" and texts[0] == f"see {example}" and len(texts) == 7


def test_chat_format_can_be_undone(spark):
    turns = [(1, 2, "assistant", "<|end|> <&| <&&|x &"), (1, 0, "user", "<|turn user|>hi<"), (1, 3, "assistant", ""),
             (1, 3, "assistant", "|> b"), (2, 0, None, None), (3, None, "a|&p", "more\n")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(rows).select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("segments")).alias("trained"), "formatted").collect()}
    assert [tuple(t) for t in found[1]["turns"]] == [("user", "<|turn user|>hi<"), ("assistant", "<|end|> <&| <&&|x &"),
                                                      ("assistant", ""), ("assistant", "|> b")]
    assert found[1]["trained"] == "<|end|> <&| <&&|x &|> b" and found[1]["formatted"].count("<|end|>") == 2
    assert [tuple(t) for t in found[2]["turns"]] == [("", "")] and [tuple(t) for t in found[3]["turns"]] == [("a|&p", "more\n")]


def test_shards_are_even_and_slots_gapless(spark):
    docs = documents(spark, ["same text " * 20] * 2000 + [f"text {i} " * (i % 40) for i in range(4000)])
    rows = histogram_sharding.shard(histogram_sharding.sized(docs)).collect()
    sizes, slots = [0] * 8, [[] for _ in range(8)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert histogram_sharding.shard(histogram_sharding.sized(documents(spark, []))).count() == 0


def test_whole_texts_move_to_their_shards(spark, tmp_path):
    texts = ODD_TEXTS + ["some text"] * 20
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    sharded = queries.document_shards(spark, str(tmp_path))
    assert {r["doc_id"]: r["text_crc32"] for r in sharded.collect()} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(texts)}
    plan = sharded._jdf.queryExecution().optimizedPlan().toString()
    assert "crc32" in plan[:plan.index("Window")] and "crc32" not in plan[plan.index("Window"):]


def test_licences_by_canonical_form(spark):
    notice = "RELEASED under the MIT Licence"
    docs = documents(spark, [f"prose\n{notice}!\nmore", notice, "Copyright (c) 2020 Someone", *ODD_TEXTS])
    found = {(r["doc_id"], r["licence"], r["scope"]) for r in
             licence_digests.find_licences(docs, licence_digests.known_licences(spark)).collect()}
    assert found == {(0, "MIT", "line"), (1, "MIT", "document")}


def test_usual_licence_files_are_found(spark):
    wording = {name: text for name, text in licence_digests.NOTICES if len(text) > 200}
    head = {"MIT": "The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n", "ISC": "ISC License\n\nCopyright 2020, Someone\n\n",
            "BSD-2-Clause": "BSD 2-Clause License\n\n", "BSD-3-Clause": "Copyright (c) 2020, Someone\nAll rights reserved.\n\n"}
    texts = [head[name] + text.replace("1. ", "* ") for name, text in wording.items()]
    names = list(wording)
    # Systems that keep the long licences have them in this folder.
    for name, file in [("Apache-2.0", "Apache-2.0"), ("GPL-2.0", "GPL-2"), ("GPL-3.0", "GPL-3"), ("MPL-2.0", "MPL-2.0")]:
        path = f"/usr/share/common-licenses/{file}"
        if os.path.exists(path):
            names.append(name)
            texts.append(open(path, encoding="utf-8").read())
    found = licence_digests.find_licences(documents(spark, texts), licence_digests.known_licences(spark)).filter("scope = 'document'")
    assert {r["doc_id"]: r["licence"] for r in found.collect()} == dict(enumerate(names))


def test_short_benchmark_items_count_between_word_boundaries(spark):
    docs = documents(spark, ["Is 7 Prime?", "this 7 primed", "so: is 7  prime", "is 8 prime", "é" * 50])
    bench = spark.createDataFrame([(1, "is 7 prime"), (2, ""), (3, "é")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["distance"]) for r in benchmark_leaks.find_leaks(docs, bench).collect()}
    assert found == {(0, 1, 0), (2, 1, 0)}


def test_tokens_with_a_late_digit_are_secrets(spark):
    token = "abcdefghij" * 6 + "7"  # made up
    docs = documents(spark, [f"see {token} there", "z" * 80, "1-2-3-4-5-6-7-8-9-10-11-12"]).withColumn("live", F.lit(True))
    found = secret_ownership.find_secrets(docs)
    assert {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in found.collect()} == {0: ["opaque"], 1: [], 2: []}
    redacted = secret_ownership.redact(docs, found)
    assert redacted.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in redacted.collect()}[0] == "see [opaque removed] there"
