"""Groups of vectors that point almost the same way, found with spherical-cap filters.

A filter is a direction; it takes every vector whose cosine with it exceeds a bound, a cap of the
sphere. Two similar vectors are likely to lie in a common cap, two others are not.

1. The directions are product codes: a randomly turned space is cut into two halves, each with its
   own random code words, and every pair of code words is a direction. A vector is decoded to the
   list of all directions above its bound without trying each. The bound is set for each vector so
   that its list has the same length as all others. There are as many directions as rows ask for,
   so that a filter takes a near constant number of unrelated vectors at every size of the table.
2. Crowded filters show dense groups. A bounded number of their vectors become centres, and every
   vector within half the linking angle of its nearest centre joins that centre's ball. Any two
   vectors of a ball are linked by the triangle inequality, so a group that holds a third of all
   rows is counted without comparing its pairs.
3. All other pairs that share a filter are compared exactly. Filters too large for one task are cut
   into cells, and each pair of cells that may hold links is one tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.groups import components, runs

#: Vectors of one filter that are compared in one piece.
CELL_ROWS = 2048
#: Independent product codes, and filters of each that a vector lies in. More find more of the links
#: that are just similar enough: these find 97 % of those at the bound of 0.95, and more above it.
_CODES, FILTERS_PER_CODE = 2, 3
#: Unrelated vectors that a filter takes on average.
_FILTER_ROWS = 128
#: Crowded filters that offer centres, and vectors that each offers; what they miss is compared in tiles.
_CROWDED, _OFFERS = 512, 8


def link_similar_vectors(vectors: DataFrame, least_cosine: float = 0.95, seed: int = 17) -> DataFrame:
    """Links between vectors with a cosine of ``least_cosine`` or more, and their components.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``, an array of numbers; other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable over links) and ``kept``, true for the smallest.
    Cosines are computed in double precision and no link lies below the bound; a few links close to
    it may be missed. Vectors that are null, empty, zero or hold null or non-finite components link
    with nothing, nor do rows without ``vec_id``; vectors only link with others of the same length.
    """
    rows = vectors.select("vec_id", "embedding")
    usable = rows.where("vec_id is not null and size(embedding) > 0").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    )
    sizes = usable.groupBy(F.size("embedding").alias("width")).agg(F.count("*").alias("n")).collect()
    links = None
    for width, n in sizes:
        found = _links(usable.where(F.size("embedding") == width), _Caps(width, n, seed), least_cosine)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = links.checkpoint()
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    roots = components(links, "vec_id", "other_id").select(F.col("id").alias("vec_id"), F.col("root").alias("component_id"))
    out = rows.select("vec_id").join(counts, "vec_id", "left").join(roots, "vec_id", "left")
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _links(vectors: DataFrame, caps: _Caps, least: float) -> DataFrame:
    """Per vector and place of a comparison: links found there, and one vector that stands for them."""
    spark = vectors.sparkSession
    centres = _centres(vectors, caps, least)
    near = math.cos(math.acos(least) / 2 - 1e-7) if least < 1 else 2.0

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch.column("embedding"), caps.width)
            ball = np.full(len(units), -1)
            if len(centres):
                cosines = units @ centres.T
                ball = np.where(cosines.max(axis=1) >= near, cosines.argmax(axis=1), -1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("embedding"), _lists(caps.decode(units)), pa.array(ball.astype(np.int32))],
                ["vec_id", "embedding", "filters", "ball"],
            )

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(decode, f"vec_id long, embedding {kind}, filters array<long>, ball int").checkpoint()
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    exploded = placed.withColumn("filter", F.explode("filters"))
    crowds = exploded.groupBy("filter", "ball").agg(F.count("*").alias("n")).checkpoint()
    large = crowds.groupBy("filter").agg(F.sum("n").alias("total")).where(F.col("total") > CELL_ROWS)
    cells = crowds.join(large, "filter").select("filter", "ball", F.ceil(F.col("n") / CELL_ROWS).alias("parts"))

    # Cells of a large filter meet in pairs, but for those of one ball, or of balls too far apart for a link.
    cell = cells.select("filter", "ball", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    left, right = (cell.select("filter", F.struct("ball", "part").alias(name)) for name in "ab")
    reach = math.cos(min(math.pi, 2 * math.acos(least)))
    close = [(int(i), int(j)) for i, j in np.argwhere(np.triu(centres @ centres.T >= reach - 1e-7, 1))] if len(centres) else []
    close = spark.createDataFrame(close, "low int, high int")
    pairs = left.join(right, "filter").where("a <= b")
    free = pairs.where("a.ball = -1 or b.ball = -1")
    balls = pairs.where("a.ball != -1 and b.ball != -1").join(close, (F.col("a.ball") == F.col("low")) & (F.col("b.ball") == F.col("high")), "leftsemi")
    pairs = free.unionByName(balls).withColumn("tile", F.xxhash64("filter", "a", "b"))
    tiles = pairs.select("filter", F.explode(F.array_distinct(F.array("a", "b"))).alias("cell"), "tile", (F.col("a") != F.col("b")).alias("cross"))
    tiles = tiles.select("filter", "cell.ball", "cell.part", "tile", "cross")

    small = exploded.join(large, "filter", "left_anti").select("vec_id", "embedding", "filters", "ball", "filter", F.xxhash64("filter").alias("tile"), F.lit(-1).cast("long").alias("side"))
    cut = exploded.join(cells, ["filter", "ball"]).withColumn("part", part).join(tiles, ["filter", "ball", "part"])
    cut = cut.select("vec_id", "embedding", "filters", "ball", "filter", "tile", F.when(F.col("cross"), F.abs(F.xxhash64("ball", "part"))).otherwise(-1).alias("side"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            if len(tile) > 1:
                yield _compare(tile, caps.width, least)

    links = (
        small.unionByName(cut)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare, "vec_id long, other_id long, n_links long")
    )
    if not len(centres):
        return links
    members = placed.where("ball >= 0").select("vec_id", "ball")
    balls = members.groupBy("ball").agg(F.min("vec_id").alias("other_id"), (F.count("*") - 1).alias("n_links"))
    return links.unionByName(members.join(F.broadcast(balls), "ball").select("vec_id", "other_id", "n_links"))


def _centres(vectors: DataFrame, caps: _Caps, least: float) -> np.ndarray:
    """Unit vectors from crowded filters, none within half the linking angle of another; a bounded number."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filters = caps.decode(_units(batch.column("embedding"), caps.width))
            ids = np.repeat(batch.column("vec_id").to_numpy(), filters.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(filters.ravel()), pa.array(ids)], ["filter", "vec_id"])

    listed = vectors.mapInArrow(decode, "filter long, vec_id long")
    offers = [F.min(F.struct(F.xxhash64("vec_id", F.lit(i)), "vec_id"))["vec_id"] for i in range(_OFFERS)]
    crowded = listed.groupBy("filter").agg(F.count("*").alias("n"), F.array(*offers).alias("offers")).where(F.col("n") > CELL_ROWS)
    crowded = crowded.orderBy(F.desc("n"), "filter").limit(_CROWDED)
    ids = sorted({i for row in crowded.collect() for i in row.offers})
    if not ids:
        return np.zeros((0, caps.width))
    rows = vectors.join(F.broadcast(vectors.sparkSession.createDataFrame([(i,) for i in ids], "vec_id long")), "vec_id").orderBy("vec_id").collect()
    units = np.array([r.embedding for r in rows], dtype=float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    apart = math.cos(math.acos(least) / 2)
    kept: list[np.ndarray] = []
    for unit in units:
        if not kept or (np.array(kept) @ unit).max() < apart:
            kept.append(unit)
    return np.array(kept)


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Rows scaled to length one, in double precision; scaled twice so that no square over- or underflows."""
    units = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    units = units / np.abs(units).max(axis=1, keepdims=True, initial=0)
    return units / np.linalg.norm(units, axis=1, keepdims=True)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


class _Caps:
    """Filter directions of product codes, for about ``rows`` vectors of ``width`` components."""

    def __init__(self, width: int, rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.width, self.cut = width, width // 2
        wanted = math.ceil(math.sqrt(rows * FILTERS_PER_CODE / _FILTER_ROWS))
        # A half with few components has room for few directions.
        self.words = min(max(FILTERS_PER_CODE, wanted), 4 ** min(self.cut, 15))
        self.turns = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(_CODES)]
        self.codes = [[self._code(rng, part) for part in (self.cut, width - self.cut)] for _ in range(_CODES)]

    def _code(self, rng: np.random.Generator, width: int) -> np.ndarray:
        code = rng.standard_normal((self.words, width))
        return code / np.maximum(np.linalg.norm(code, axis=1, keepdims=True), 1e-30)

    def decode(self, units: np.ndarray) -> np.ndarray:
        """The filters of every vector, one row for each.

        Among the sums of one value from each half, the largest few use only the largest few of
        either half, so a list takes as many steps as there are words, not directions.
        """
        count = min(FILTERS_PER_CODE, self.words)
        found = []
        for k, (turn, code) in enumerate(zip(self.turns, self.codes)):
            turned = units @ turn
            halves = [turned[:, : self.cut] @ code[0].T, turned[:, self.cut :] @ code[1].T]
            (i, a), (j, b) = (_largest(half, count) for half in halves)
            pairs = (i[:, :, None] * self.words + j[:, None, :]).reshape(len(units), -1)
            at, _ = _largest((a[:, :, None] + b[:, None, :]).reshape(len(units), -1), count)
            found.append(np.take_along_axis(pairs, at, axis=1) + k * self.words**2)
        return np.concatenate(found, axis=1)


def _largest(values: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of each row's ``count`` largest values."""
    at = np.argpartition(-values, count - 1, axis=1)[:, :count]
    return at, np.take_along_axis(values, at, axis=1)


def _compare(tile: pa.Table, width: int, least: float) -> pa.RecordBatch:
    """Links within a tile; a pair counts only in the first of its common filters."""
    tile = tile.combine_chunks()
    ids, ball, side = (tile.column(c).to_numpy() for c in ("vec_id", "ball", "side"))
    units = _units(tile.column("embedding").combine_chunks(), width)
    here = tile.column("filter")[0].as_py()
    filters = tile.column("filters").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    earlier = np.where(filters < here, filters, -1)
    n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    owners, others = [], []
    for start in range(0, len(ids), 512):
        i, j = np.nonzero(units[start : start + 512] @ units.T >= least)
        i += start
        fit = (i < j) & ((ball[i] < 0) | (ball[i] != ball[j])) & ((side[i] < 0) | (side[i] != side[j]))
        i, j = i[fit], j[fit]
        counted = np.ones(len(i), dtype=bool)
        for k in range(earlier.shape[1]):
            mine = earlier[i, k]
            counted &= (mine < 0) | ~(earlier[j] == mine[:, None]).any(axis=1)
        n += np.bincount(i[counted], minlength=len(n)) + np.bincount(j[counted], minlength=len(n))
        owners.append(i)
        others.append(j)
    i, j = np.concatenate(owners), np.concatenate(others)
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.unique(np.concatenate((i, j)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]]), pa.array(n[linked])], ["vec_id", "other_id", "n_links"])
