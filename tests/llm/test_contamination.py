"""Benchmark passages planted in made-up documents."""

import random

from tillhouse.llm.contamination import find_benchmark_passages

DOCS = "doc_id long, text string, item_id string, similarity int"
ITEMS = "item_id long, text string, doc_id string"


def test_finds_planted_items_only(spark):
    rng = random.Random(6)

    def words(n):
        return [rng.choice("the of and to".split()) if rng.random() < 0.4 else f"w{rng.randrange(5000)}" for _ in range(n)]

    items = [words(rng.choice([5, 14, 40, 90])) for _ in range(20)]
    rows, expected = [], {}
    for i in range(120):
        text = words(rng.choice([0, 30, 400]))
        if i % 3 == 0:
            item = i % 20
            leak = [w.upper() + rng.choice(["", ",", "!!", "&&&"]) for w in items[item]]
            if len(leak) == 90 and i % 2:
                leak[45] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = leak
            expected[i, item] = at
        rows.append((i, " \n".join(text), None, 0))
    odd = [(500, None, None, 0), (501, "", None, 0), (502, "the of and to " * 20_000, None, 0)]
    bench = [(i, " ".join(item), None) for i, item in enumerate(items)] + [(90, None, None), (91, "too short", None), (92, "", None)]
    found = find_benchmark_passages(spark.createDataFrame(rows + odd, DOCS), spark.createDataFrame(bench, ITEMS)).collect()
    assert {(r.doc_id, r.item_id): r.start for r in found} == expected
    assert all(0.8 <= r.similarity <= 1 for r in found)


def test_finds_every_edited_item(spark):
    rng = random.Random(11)

    def words(n):
        return [f"{'w' * rng.randrange(1, 9)}{rng.randrange(5000)}" for _ in range(n)]

    def shingles(text):
        return {tuple(text[i : i + 5]) for i in range(len(text) - 4)}

    def weight(found):
        return sum(min(255, sum(map(len, s))) for s in found)

    items = [words(rng.randrange(46, 60)) for _ in range(50)]
    rows, expected = [], {}
    for i in range(1500):
        item = items[i % 50]
        edited = list(item)
        edited[rng.randrange(len(item))] = "changed"
        a, b = shingles(item), shingles(edited)
        if weight(a & b) * 100 >= 80 * weight(a | b):
            expected[i, i % 50] = round(weight(a & b) / weight(a | b), 9)
        rows.append((i, " ".join(words(20) + edited + words(20)), None, 0))
    bench = [(i, " ".join(item), None) for i, item in enumerate(items)]
    found = find_benchmark_passages(spark.createDataFrame(rows, DOCS), spark.createDataFrame(bench, ITEMS)).collect()
    assert 700 < len(expected) < 1500
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found} == expected


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", None, 0)], DOCS), spark.createDataFrame([(1, "a b c d e f", None)], ITEMS)
    assert find_benchmark_passages(docs.limit(0), items).collect() == []
    assert find_benchmark_passages(docs, items.limit(0)).collect() == []
    assert find_benchmark_passages(docs, items).count() == 1
