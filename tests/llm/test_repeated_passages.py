"""Repeated passages against a plain restatement over made-up sentences."""

import random

from tillhouse.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, removed string, run int"


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(10_000)}" for _ in range(n)) + rng.choice([".", "!", "?", "\n"])


def test_shared_passages_stay_once(spark):
    rng = random.Random(4)
    passages = [" ".join(sentence(rng, rng.choice([4, 9, 14, 30])) for _ in range(6)) for _ in range(4)]
    rows, expected = [], {}
    for i in range(60):
        own = [" ".join(sentence(rng, rng.choice([3, 12, 20])) for _ in range(4)) for _ in range(2)]
        shared = passages[i % 4] if i % 3 else ""
        rows.append((i, f"É {own[0]} {shared.upper().replace('W', 'w') if i % 2 else shared} {own[1]}", None, 0))
        first = min(j for j in range(60) if j % 4 == i % 4 and j % 3)
        expected[i] = " ".join((f"É {own[0]} {rows[-1][1][len(own[0]) + 3 : -len(own[1])] if i == first else ''} {own[1]}").split())
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: " ".join(r.text.split()) for r in found} == expected


def test_odd_texts(spark):
    long = "a b c d e. " * 20_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "short. short. short."), (5, "one two " * 30), (6, "one  two\n" + "one two " * 29), (7, long), (8, long)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA)).collect()}
    assert [found[i].text for i in (1, 2, 3, 4, 5)] == [r[1] for r in rows[:5]]
    assert found[8].text.strip() == "" and found[8].n_removed == 20_000
    assert found[7].text.startswith("a b c d e. ")
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_passage_inserted_in_mid_sentence(spark):
    # Made-up words: 18, 6, 16 and 14 of them. Only the two middle sentences stay whole in both texts.
    head, *middle, tail = (" ".join(f"{k}{i}" for i in range(n)) + "." for k, n in (("a", 18), ("b", 6), ("c", 16), ("d", 14)))
    passage = " ".join([head, *middle, tail[:-1]])
    rows = [(1, f"own words {passage} go on here.", None, 0), (2, f"Another beginning with {passage} and another end.", None, 0)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].text == rows[0][1]
    assert found[2].text == f"Another beginning with {head} {tail[:-1]} and another end."
    assert found[2].n_removed == 2


def test_long_passage_with_other_line_breaks(spark):
    lines = [" ".join(f"{k}{i}" for i in range(10)) for k in "abc"]
    rows = [(1, " ".join(lines), None, 0), (2, "\n".join(lines), None, 0)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].text, found[2].text) == (rows[0][1], "")
