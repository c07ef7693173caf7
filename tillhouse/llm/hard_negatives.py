"""Hard negatives for contrastive training, found with cover trees.

For a query row, the positives are the rows of its own label with the highest inner products, and
the hard negatives of a positive are the best rows of other labels whose score lies in a window
below that of the positive: close enough to teach something, not so close as to be mislabelled.

1. Every vector gets one more component that gives all the same length, so that a large inner
   product means a small distance. The candidates are dealt to blocks, and each block becomes a cover
   tree: every level halves the radius, its centres are further apart than that, cover all points
   below them and stay centres on the levels below. The index is stored once, in depth-first order.
2. The query rows visit the index in blocks of bounded size. A node's covering radius bounds every
   inner product below it from both sides. Nodes are opened best first: those that lie outside the
   window, or below the weakest of the rows found so far, are skipped, and leaves are scored exactly.
3. Each task keeps only the best rows of every window; these few rows are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import new_work_path

#: Candidates in one cover tree.
BLOCK_ROWS = 8192
#: Query rows that visit the index together; their vectors are sent to every task.
QUERY_ROWS = 8192
#: Levels of a tree below its root. The first has half the length of the longest vector as its
#: radius: wider nodes hold unrelated vectors, whose scores they hardly bound.
_LEVELS = 4
#: Nodes with no more points are not divided any further.
_LEAF = 16


def mine_hard_negatives(candidates: DataFrame, queries: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Positives of every query row, each with its hard negatives.

    Both tables need ``vec_id``, ``label`` and ``vector``, an array of doubles that hold whole numbers
    and have one length; all inner products must stay below 2 ** 53, so that they are exact. Rows with a null in any
    of these, or a null component, take no part; other columns are ignored. A query's positives are its first ``positives``
    candidates of the same label, other than itself, by descending inner product and ascending
    ``vec_id``. A repeated query counts once, a repeated candidate as often as it occurs. The negatives of a positive with score p are, in the same order, the first
    ``negatives`` candidates of other labels with a score from ``low`` to ``high`` percent of p.
    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``
    and ``negative_score``; a positive without such candidates has no row.
    """
    candidates, queries = _usable(candidates), _usable(queries)
    spark = candidates.sparkSession
    path = new_work_path(spark, "hard-negatives")
    index, length = _build_index(candidates, f"{path}/index")
    blocks = math.ceil(queries.count() / QUERY_ROWS)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        rows = [row for _, row in sorted({row.vec_id: row for row in rows}.items())]
        seeks = [_Seek(r.vec_id, r.vec_id, r.label, True, -math.inf, math.inf, positives) for r in rows]
        best = _first(_visit(index, rows, seeks, length), positives).collect()
        labels = {r.vec_id: r.label for r in rows}
        # The window's ends as whole numbers, free of rounding.
        windows = [(r, -(-low * r.score // 100), high * r.score // 100) for r in best]
        seeks = [_Seek(r.anchor_id, r.found_id, labels[r.anchor_id], False, a, b, negatives) for r, a, b in windows if a <= b]
        scores = spark.createDataFrame([(r.anchor_id, r.found_id, r.score) for r in best], "anchor_id long, positive_id long, positive_score long")
        found = _first(_visit(index, rows, seeks, length), negatives).withColumnRenamed("seek_id", "positive_id")
        found.join(F.broadcast(scores), ["anchor_id", "positive_id"]).write.mode("append").parquet(f"{path}/found")
    if not blocks:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.parquet(f"{path}/found").select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _usable(rows: DataFrame) -> DataFrame:
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    return rows.where(whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))


def _first(found: DataFrame, count: int) -> DataFrame:
    """The best rows of every search over all tasks; each task brings ``count`` rows at most."""
    order = Window.partitionBy("anchor_id", "seek_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _build_index(candidates: DataFrame, path: str) -> tuple[DataFrame, float]:
    """Cover trees of all candidates as a stored table in depth-first order, and the longest vector's length."""
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, longest = candidates.agg(F.count("*"), F.max(square)).first()
    length = math.sqrt(longest or 0)
    blocks = math.ceil((count or 1) / BLOCK_ROWS)

    def build(table: pa.Table) -> pa.Table:
        places = _cover(_lengthened(_matrix(table.column("vector")), length), length)
        # Depth first, each node's centre before its other points.
        keys = [places[:, 0]]
        for above, below in zip(places.T[:-1], places.T[1:]):
            keys += [below != above, below]
        order = np.lexsort([np.arange(len(places)) != places[:, -1], *keys[::-1]])
        paths = pa.FixedSizeListArray.from_arrays(pa.array(places[order].ravel()), _LEVELS).cast(pa.list_(pa.int32()))
        return table.take(pa.array(order)).append_column("path", paths)

    trees = candidates.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).groupBy("block")
    trees.applyInArrow(build, "vec_id long, label long, vector array<double>, block long, path array<int>").write.parquet(path)
    return candidates.sparkSession.read.parquet(path), length


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lengthened(points: np.ndarray, length: float) -> np.ndarray:
    """Points with one more component, so that all have the same length."""
    rest = np.sqrt(np.maximum(length**2 - (points**2).sum(axis=1), 0))
    return np.column_stack((points, rest))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0))


def _cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Each point's node on every level of a cover tree; the first point of a node is its centre."""
    places = np.zeros((len(points), _LEVELS), dtype=np.int32)
    nodes = [np.arange(len(points))]
    for level in range(_LEVELS):
        below = []
        for node in nodes:
            centre = _net(points[node], radius / 2 ** (level + 1)) if len(node) > _LEAF else np.zeros(len(node), np.int64)
            places[node, level:] = node[centre][:, None]
            order = np.lexsort((np.arange(len(node)) != centre, centre))
            below += [node[part] for part in np.split(order, np.flatnonzero(np.diff(centre[order])) + 1) if len(part) > _LEAF]
        nodes = below
    return places


def _net(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point a centre within ``radius``; centres are further than that from each other."""
    centre = np.zeros(len(points), dtype=np.int64)
    left = np.arange(len(points))
    while len(left):
        some = left[:256]
        near = _distances(points[some], points[some]) <= radius
        np.fill_diagonal(near, True)
        covered, chosen = np.zeros(len(some), dtype=bool), []
        for i in range(len(some)):
            if not covered[i]:
                chosen.append(some[i])
                covered |= near[i]
        distance = _distances(points[left], points[chosen])
        distance[np.searchsorted(left, chosen), np.arange(len(chosen))] = -1
        nearest = distance.argmin(axis=1)
        hit = distance[np.arange(len(left)), nearest] <= radius
        hit[: len(some)] = True
        centre[left[hit]] = np.array(chosen)[nearest[hit]]
        left = left[~hit]
    return centre


@dataclass
class _Seek:
    """A search for the ``count`` best rows of the same or another label with a score from ``low`` to ``high``."""

    anchor_id: int
    seek_id: int
    label: int
    same: bool
    low: float
    high: float
    count: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def least(self) -> float:
        """No row with a lower score can be among the best."""
        return self.low if len(self.ids) < self.count else max(self.low, self.scores[-1])

    def take(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= self.least()) & (scores <= self.high))
        if len(fit):
            fit = fit[((labels[fit] == self.label) == self.same) & (ids[fit] != self.anchor_id)]
        if len(fit):
            scores, ids = np.append(self.scores, scores[fit]), np.append(self.ids, ids[fit])
            best = np.lexsort((ids, -scores))[: self.count]
            self.scores, self.ids = scores[best], ids[best]


class _Trees:
    """Nodes of the cover trees in a run of index rows.

    A run may hold only some of a node's points; its radius is measured on these, from the first.
    """

    def __init__(self, batch: pa.RecordBatch, length: float):
        self.ids, self.labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
        self.points = _matrix(batch.column("vector"))
        longer = _lengthened(self.points, length)
        path = np.column_stack((batch.column("block").to_numpy(), _matrix(batch.column("path"))))
        self.starts, self.ends, self.radii = [], [], []
        new = np.append(True, path[1:, 0] != path[:-1, 0])
        for level in range(1, _LEVELS + 1):
            new[1:] |= path[1:, level] != path[:-1, level]
            starts = np.flatnonzero(new)
            centre = starts[np.cumsum(new) - 1]
            away = np.sqrt(((longer - longer[centre]) ** 2).sum(axis=1))
            self.starts.append(starts)
            self.ends.append(np.append(starts[1:], len(path)))
            # Rounding must not make a radius too small.
            self.radii.append(np.maximum.reduceat(away, starts) * (1 + 1e-9) + 1e-6 * (np.diff(np.append(starts, len(path))) > 1))

        # Most nodes of the first level hold a single point; these are scored for many queries at once.
        single = self.ends[0] - self.starts[0] == 1
        alone, self.wide = self.starts[0][single], np.flatnonzero(~single)
        self.alone = (self.points[alone], self.ids[alone], self.labels[alone])
        self.centres = self.points[self.starts[0][self.wide]]

    def search(self, seek: _Seek, query: np.ndarray, size: float, alone: np.ndarray, centres: np.ndarray) -> None:
        """Open nodes best first, given the scores of the first level: single points and other centres."""
        seek.take(alone, *self.alone[1:])
        waiting: list[tuple[float, int, int, int]] = []
        self._open(seek, size, waiting, 0, self.wide, centres)
        while waiting and -waiting[0][0] >= seek.least():
            _, level, start, end = heapq.heappop(waiting)
            if level == _LEVELS or end - start <= _LEAF:
                seek.take(self.points[start:end] @ query, self.ids[start:end], self.labels[start:end])
            else:
                nodes = np.arange(*np.searchsorted(self.starts[level], (start, end)))
                self._open(seek, size, waiting, level, nodes, self.points[self.starts[level][nodes]] @ query)

    def _open(self, seek: _Seek, size: float, waiting: list, level: int, nodes: np.ndarray, scores: np.ndarray) -> None:
        """Queue the nodes that may hold a row within the window."""
        spread = size * self.radii[level][nodes]
        for i in np.flatnonzero((scores + spread >= seek.least()) & (scores - spread <= seek.high)).tolist():
            start, end = self.starts[level][nodes[i]], self.ends[level][nodes[i]]
            heapq.heappush(waiting, (-float(scores[i] + spread[i]), level + 1, int(start), int(end)))


def _visit(index: DataFrame, rows: list, seeks: list[_Seek], length: float) -> DataFrame:
    """The best rows that each task finds for every search."""
    seeks = sorted(seeks, key=lambda s: s.anchor_id)
    place = {r.vec_id: i for i, r in enumerate(rows)}
    shared = index.sparkSession.sparkContext.broadcast((np.array([r.vector for r in rows]), [place[s.anchor_id] for s in seeks], seeks))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, owners, seeks = shared.value
        seeks = [_Seek(*(getattr(s, name) for name in ("anchor_id", "seek_id", "label", "same", "low", "high", "count"))) for s in seeks]
        sizes = np.sqrt((vectors**2).sum(axis=1)) if len(vectors) else vectors
        for batch in batches:
            if not len(batch):
                continue
            trees = _Trees(batch, length)
            start = -1
            for seek, owner in zip(seeks, owners):
                if start != owner - owner % 128:
                    start = owner - owner % 128
                    alone, centres = (vectors[start : start + 128] @ points.T for points in (trees.alone[0], trees.centres))
                trees.search(seek, vectors[owner], sizes[owner], alone[owner - start], centres[owner - start])
        found = [(s.anchor_id, s.seek_id, int(i), int(x)) for s in seeks for i, x in zip(s.ids, s.scores)]
        for start in range(0, len(found), 100_000):
            columns = map(pa.array, zip(*found[start : start + 100_000]))
            yield pa.RecordBatch.from_arrays(list(columns), ["anchor_id", "seek_id", "found_id", "score"])

    return index.mapInArrow(search, "anchor_id long, seek_id long, found_id long, score long")
