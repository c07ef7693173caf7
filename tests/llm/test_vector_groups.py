"""Vector groups against a comparison of all pairs."""

import numpy as np
import pytest

from tillhouse.llm.vector_groups import link_similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def all_pairs(rows, least=0.95):
    """Number of links and smallest reachable id of every row."""
    usable = [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    ids = [r[0] for r in usable]
    units = np.array([np.float32(r[1]).astype(float) for r in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    root = np.array(ids)
    while True:
        lower = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    found = {i: (int(n), int(r)) for i, n, r in zip(ids, linked.sum(axis=1), root)}
    return {(r[0], *found.get(r[0], (0, r[0]))) for r in rows}


def made_up_vectors(seed, groups, width=32, noise=0.02):
    """Groups of near copies of random directions."""
    rng = np.random.default_rng(seed)
    out = []
    for size in groups:
        centre = rng.standard_normal(width)
        out += (centre + noise * rng.standard_normal((size, width))).tolist()
    order = rng.permutation(len(out))
    return [(int(i) * 3, out[i], None, "x") for i in order]


def result(df):
    rows = df.collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    return {(r.vec_id, r.n_links, r.component_id) for r in rows}


def test_same_links_as_all_pairs(spark):
    rows = made_up_vectors(1, [1] * 300 + [2] * 20 + [40, 90])
    # Made-up odd rows: missing, empty, zero and broken vectors, and exact copies of very different length.
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 32, [nan] * 32, [1.0] * 31 + [None], [inf] + [1.0] * 31, [1e-30] * 32, [1e30] * 32]
    rows += [(10_000 + i, v, 1, None) for i, v in enumerate(odd)]
    assert result(link_similar_vectors(spark.createDataFrame(rows, SCHEMA))) == all_pairs(rows)


@pytest.mark.parametrize("noise", [0.02, 0.14])
def test_crowded_filters(spark, monkeypatch, noise):
    """Large groups are counted as balls if tight, and in tiles if not."""
    monkeypatch.setattr("tillhouse.llm.vector_groups.CELL_ROWS", 30)
    rows = made_up_vectors(2, [1] * 200 + [150, 60], noise=noise)
    found, expected = result(link_similar_vectors(spark.createDataFrame(rows, SCHEMA))), all_pairs(rows)
    links, all_links = (sum(r[1] for r in rows) for rows in (found, expected))
    assert 0.97 * all_links <= links <= all_links
    assert noise > 0.1 or found == expected


def test_finds_links_at_the_bound(spark):
    """Pairs of vectors with a cosine just above the bound, and as many just below it."""
    rng = np.random.default_rng(4)
    a = rng.standard_normal((2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = rng.standard_normal((2000, 64))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    cosine = np.where(np.arange(2000) % 2, 0.951, 0.949)[:, None]
    near = cosine * a + np.sqrt(1 - cosine**2) * b
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(np.concatenate((a, near)))]
    linked = {i for i, n, _ in result(link_similar_vectors(spark.createDataFrame(rows, SCHEMA))) if n}
    assert all(i % 2 for i in linked)
    assert len(linked) >= 0.9 * 2000


def test_empty_table_and_missing_ids(spark):
    assert link_similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, [1.0, 2.0], 0, ""), (2, [1.0, 2.0], 0, ""), (1, [2.0, 4.0], 0, ""), (3, [1.0], 0, "")]
    found = link_similar_vectors(spark.createDataFrame(rows, SCHEMA))
    assert result(found) == {(None, 0, None), (2, 1, 1), (1, 1, 1), (3, 0, 3)}
