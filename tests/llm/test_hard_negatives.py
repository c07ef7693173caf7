"""Hard negatives against a ranking of all rows."""

import numpy as np
import pytest

from tillhouse.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank string"


def ranking(candidates, queries, positives=5, negatives=10, low=30, high=90):
    whole = [r for r in candidates if None not in r[:3] and None not in r[2]]
    out = set()
    for q, label, vector, _ in queries:
        if label is None or vector is None or None in vector:
            continue
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(vector, v)), i, other == label) for i, other, v, _ in whole if i != q)
        for p, i, same in [s for s in scored if s[2]][:positives]:
            fits = [(n, j) for n, j, same in scored if not same and low * -p <= 100 * -n <= high * -p]
            out |= {(q, i, k + 1, j, -p, -n) for k, (n, j) in enumerate(fits[:negatives])}
    return out


def made_up_rows(seed, count, width=12, span=6):
    """Vectors of small whole numbers with many equal scores, half of them near copies of few centres."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-span, span + 1, (8, width))
    rows = []
    for i in range(count):
        v = centres[rng.integers(8)] + rng.integers(0, 2, width) if i % 2 else rng.integers(-span, span + 1, width)
        rows.append((i, int(rng.integers(4)), [float(x) for x in v], "x"))
    return rows


@pytest.mark.parametrize("limits", [{}, {"BLOCK_ROWS": 150, "QUERY_ROWS": 17}])
def test_same_as_a_ranking_of_all_rows(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(f"tillhouse.llm.hard_negatives.{name}", value)
    rows = made_up_rows(1, 900)
    # Made-up odd rows: missing values, and zero vectors, whose scores all tie.
    rows += [(900, None, [1.0] * 12, ""), (901, 1, None, ""), (902, 1, [None] * 12, ""), (903, 9, [0.0] * 12, ""), (904, 9, [0.0] * 12, "")]
    queries = [r for r in rows if r[0] % 20 == 0 or r[0] > 899]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, SCHEMA))
    found = [tuple(r) for r in found.collect()]
    assert len(found) == len(set(found))
    assert set(found) == ranking(rows, queries)


def test_empty_tables_and_repeated_queries(spark):
    empty, rows = spark.createDataFrame([], SCHEMA), made_up_rows(2, 60)
    some = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(some, empty).collect() == []
    assert mine_hard_negatives(empty, some).collect() == []
    found = mine_hard_negatives(some, spark.createDataFrame(rows[:3] * 2, SCHEMA), negatives=2)
    assert {tuple(r) for r in found.collect()} == ranking(rows, rows[:3], negatives=2)
    assert found.count() == len(ranking(rows, rows[:3], negatives=2))


def test_centres_cover_and_are_apart():
    from tillhouse.llm.hard_negatives import _cover, _distances

    points = np.random.default_rng(3).standard_normal((700, 3))
    places = _cover(points, 4.0)
    for level in range(places.shape[1]):
        centres = np.unique(places[:, level])
        assert (places[centres, level] == centres).all()
        divided = [c for c in centres if (places[:, level] == c).sum() > 16]
        for c in divided:
            assert _distances(points[places[:, level] == c], points[[c]]).max() <= 2.0 / 2**level + 1e-6
