"""The similarity join against a comparison of all pairs."""

import random

from tarifflow.llm import jaccard_join as join


def all_pairs(rows, how):
    sets = {i: join.shingles(t, how.words) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and how.linked(sets[a], sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(40)}"
    return " ".join(words)


def components(spark, rows, how):
    found = join.similarity_components(spark.createDataFrame(rows, "doc_id long, text string"), how).collect()
    assert len(found) == len({r[0] for r in rows})
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}


def test_families_of_edited_copies(spark):
    rng = random.Random(5)
    rows, passage = [], [f"shared{i}" for i in range(30)]
    for size, copies in ((60, 70), (150, 60), (25, 30), (9, 12), (400, 12)):
        base = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(copies):
            rows.append((len(rows), edited(rng, base, rng.choice([0, 0, 1, 1, 2, 3, 5, size // 12]))))
    for _ in range(40):
        rows.append((len(rows), " ".join(passage + [f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 12))])))
    rng.shuffle(rows)
    for how in (join.Similarity(3, 90), join.Similarity(5, 80)):
        assert components(spark, rows, how) == all_pairs(rows, how)


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "Two words"), (5, "two\nWORDS"), (6, "two"), (7, "a b c"), (7, "a b c"),
            (8, "x y " * 3000), (9, "x y " * 2999), (10, "\x85 two")]
    how = join.Similarity(3, 90)
    assert components(spark, rows, how) == all_pairs(rows, how)
    assert components(spark, [], how) == {}


def test_signatures_are_made_where_the_texts_lie(spark, monkeypatch):
    plans = []
    made = join.text_signatures

    def noted(texts, how):
        plans.append(texts._jdf.queryExecution().executedPlan().toString())
        return made(texts, how)

    monkeypatch.setattr(join, "text_signatures", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "12k")
    try:
        rows = [(i, f"text number {i} of many") for i in range(8000)] + [(8000, "text number 5 of many")]
        found = components(spark, rows, join.Similarity(3, 90))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found[8000] == (3, 5) and found[6] == (3, 6)
    assert "SortMergeJoin" not in plans[0]


def test_a_common_passage_makes_no_family(spark, monkeypatch):
    compared = []
    links = join._links

    def noted(near, how):
        compared.extend(r["id"] for r in near.select("id").collect())
        return links(near, how)

    monkeypatch.setattr(join, "_links", noted)
    rng = random.Random(9)
    passage = [f"shared{i}" for i in range(40)]
    rows = [(i, " ".join(passage + [f"w{rng.randrange(10**6)}" for _ in range(200)])) for i in range(30)]
    rows.append((30, rows[7][1] + " more"))
    found = components(spark, rows, join.Similarity())
    assert sorted(compared) == [7, 30]
    assert found[30][1] == 7 and found[8][1] == 8
