"""The n-gram join against a comparison of all pairs."""

import random
import re

import pyarrow as pa
import pytest

from tillhouse.llm import ngram_join
from tillhouse.llm.ngram_join import link_near_copies

SCHEMA = "doc_id long, text string, source string, component_id int"


def all_pairs(rows, size, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {(i, len(sets[i]), root[i]) for i in ids}


def made_up_texts(seed):
    """Families of copies with a growing number of changed words; the words are made up."""
    rng = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([1, 2, 4, 9, 30, 31, 80, 300]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(5)}"
            texts.append(" ".join(copy[: len(copy) - rng.randrange(3)]))
            base = copy if rng.random() < 0.5 else base
    return texts


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_same_groups_as_all_pairs(spark, size, percent):
    odd = [None, "", " \n\t ", "One", "one", "ONE two", "one\x0btwo", "É é", "é é", "a b c", "a b c", "a b c d e f g h i j k l"]
    rows = [(i, text, None, i) for i, text in enumerate(odd + made_up_texts(size))]
    found = link_near_copies(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert {tuple(r) for r in found} == all_pairs(rows, size, percent)


def test_word_order_counts(spark):
    """With five words, most runs also occur with their words in another order."""
    rng = random.Random(3)
    texts = ["a b c", "b a c", "c b a", "a b c d", "b a c d"]
    texts += [" ".join(rng.choices("abcde", k=rng.randrange(1, 40))) for _ in range(150)]
    rows = [(i, text, None, 0) for i, text in enumerate(texts)]
    for size, percent in [(3, 90), (3, 50), (2, 60)]:
        found = link_near_copies(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
        assert {tuple(r) for r in found} == all_pairs(rows, size, percent)


def test_large_blocks_are_cut_into_tiles(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.ngram_join.TILE_SHINGLES", 700)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(80):
        base = list(base)
        base[rng.randrange(len(base))] = f"x{i}"
        rows.append((i, " ".join(base[: 60 - i % 4]), None, 0))
    found = link_near_copies(spark.createDataFrame(rows, SCHEMA), 3, 90).collect()
    assert {tuple(r) for r in found} == all_pairs(rows, 3, 90)


def test_a_common_passage_makes_no_block(spark, monkeypatch):
    """Only near copies are compared, so that texts that quote the same passage needn't meet."""
    compared = []
    connect = ngram_join._tile_links
    monkeypatch.setattr(ngram_join, "_tile_links", lambda docs, members, *how: compared.append(members) or connect(docs, members, *how))
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(i, f"{passage} " + " ".join(f"w{i}x{k}" for k in range(160)), None, 0) for i in range(60)]
    rows += [(60, rows[7][1] + " more", None, 0)]
    found = link_near_copies(spark.createDataFrame(rows, SCHEMA), 5, 80).collect()
    assert {tuple(r) for r in found} == all_pairs(rows, 5, 80)
    assert {r.doc_id for r in compared[0].collect()} == {7, 60}


def test_frequent_ngrams_over_several_batches(monkeypatch):
    monkeypatch.setattr(ngram_join, "_FREQUENT", 3)
    pairs = [(1, 1), (2, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 2), (3, 3), (3, 4), (3, 5), (4, 9), (5, 1), (5, 1)]
    for step in range(1, len(pairs) + 1):
        batches = [pa.table(dict(zip(("gram", "sum_a"), zip(*pairs[i : i + step])))).to_batches()[0] for i in range(0, len(pairs), step)]
        found = [tuple(r.values()) for batch in ngram_join._held_by_several(batches) for r in batch.to_pylist()]
        assert found == [(2, 1, 2), (2, 2, 2), *[(3, i, 3) for i in range(1, 6)]]


def test_empty_table(spark):
    assert link_near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c", None, 0), (1, "a b c", None, 0), (2, "a b c", None, 0), (None, "a b c", None, 0)]
    found = link_near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id or 0, r.component_id) for r in found), key=str) == [(0, None), (1, 1), (1, 1), (2, 1)]
