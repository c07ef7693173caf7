"""Lexical search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from tillhouse.llm.lexical_search import search_documents

DOCS = "doc_id long, text string, score double, item_id string"
ITEMS = "item_id long, text string, doc_id int"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def full_ranking(docs, items, count):
    counted = [(i, Counter(terms(text))) for i, text, *_ in docs]
    counted = [(i, c) for i, c in counted if c]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for item, text, _ in items:
        scored = []
        for doc, c in counted:
            m = 100 - 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = 0
            for t in set(terms(text)) & set(c):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += w * (1000000000 * c[t] // (1000 * c[t] + 20 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scored)[:count])]
    return sorted(out)


def made_up_tables(seed, n_docs, n_items):
    """Texts of made-up words, common ones first; a tenth of the documents repeats another."""
    rng = random.Random(seed)
    words = [f"{a}{b}" for a in ("Ka", "to", "É", "9", "zz") for b in range(60)]
    text = lambda longest: " ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randrange(1, longest)))
    docs = [(i, text(rng.choice([5, 40, 400])), None, "x") for i in range(n_docs)]
    docs += [(n_docs + i, docs[i * 7][1], None, "") for i in range(n_docs // 10)]
    return docs, [(i, text(30), 0) for i in range(n_items)]


@pytest.mark.parametrize("limits", [{}, {"VOCABULARY_ITEMS": 40, "SEARCH_ITEMS": 16}])
def test_same_as_a_full_ranking(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"tillhouse.llm.lexical_search.{name}", value)
    docs, items = made_up_tables(1, 1500, 90)
    docs += [(5000, None, None, ""), (5001, "", None, ""), (5002, " .,!", None, ""), (5003, "KA1-ka1_Ka1\x7fka1", None, ""), (5004, "to2 " * 30_000, None, "")]
    items += [(500, None, 0), (501, "?", 0), (502, "nowhere", 0), (503, "ka1", 0)]
    found = search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 20)
    assert sorted(tuple(r) for r in found.collect()) == full_ranking(docs, items, 20)


def test_empty_tables_missing_ids_and_repeated_rows(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs = spark.createDataFrame([(1, "a b", None, ""), (1, "a b", None, ""), (None, "a", None, ""), (2, "c d e", None, "")], DOCS)
    items = spark.createDataFrame([(7, "a", 0), (7, "d", 0), (None, "a", 0)], ITEMS)
    assert search_documents(no_docs, items).collect() == []
    assert search_documents(docs, no_items).collect() == []
    assert [(r.item_id, r.rank, r.doc_id) for r in search_documents(docs, items).orderBy("rank").collect()] == [(7, 1, 2), (7, 2, 1), (7, 3, 1)]
