"""Backoff scores against plain counting over made-up texts."""

import math
import random
from collections import Counter

import pytest

from tillhouse.llm import backoff_scores

SCHEMA = "doc_id long, text string, chunk string, part int"


def restated(texts):
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    single, pairs = Counter(), Counter()
    for w in words.values():
        single.update(w)
        pairs.update(zip(w, w[1:]))
    out = {}
    for i, w in words.items():
        own, own_pairs, total = Counter(w), Counter(zip(w, w[1:])), sum(single.values()) - len(w)
        score = 0.0
        for k, word in enumerate(w):
            alone = max(single[word] - own[word], 0.5) / max(total, 1)
            seen = pairs[w[k - 1], word] - own_pairs[w[k - 1], word] if k else 0
            score += math.log(alone if not k else seen / (single[w[k - 1]] - own[w[k - 1]]) if seen else 0.4 * alone)
        out[i] = (len(w), score)
    return out


@pytest.mark.parametrize("size", [200, 1 << 20])
def test_same_as_plain_counting(spark, monkeypatch, size):
    monkeypatch.setattr(backoff_scores, "CHUNK_BYTES", size)
    monkeypatch.setattr(backoff_scores, "PART_BYTES", 2 * size)
    rng = random.Random(8)
    texts = {i: " ".join(rng.choice("A a b c d e f g".split()) + rng.choice("xyz") for _ in range(rng.choice([0, 1, 2, 40]))) for i in range(60)}
    texts |= {100: None, 101: "", 102: "only once here", 103: "ax bx " * 20_000}
    found = backoff_scores.score_documents(spark.createDataFrame([(i, t, None, 0) for i, t in texts.items()], SCHEMA)).collect()
    expected = restated(texts)
    assert len(found) == len(texts)
    for r in found:
        assert r.n_words == expected[r.doc_id][0] and r.log_score == pytest.approx(expected[r.doc_id][1])


def test_empty_table(spark):
    assert backoff_scores.score_documents(spark.createDataFrame([], SCHEMA)).collect() == []
