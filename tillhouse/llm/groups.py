"""Groups of linked ids, and groups of rows inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest id reachable from each linked id: columns ``id`` and ``root``.

    ``links`` holds pairs of ids in columns ``a`` and ``b``; null ids and links
    of an id with itself count for nothing. Every pass points each id, and all
    its neighbours, at the smallest id among them, which halves the depth of
    the forest; passes end when nothing changes. Each pass is checkpointed in
    the shared folder, so a lost executor costs at most one pass.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root"))
    edges = edges.distinct().checkpoint()
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        smallest = both.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("low"))
        larger = both.join(smallest, "id").where(F.col("root") > F.col("id")).select(F.col("root").alias("id"), F.col("low").alias("root"))
        larger = larger.unionByName(smallest.where("low < id").select("id", F.col("low").alias("root"))).distinct()
        lowest = larger.groupBy("id").agg(F.min("root").alias("low"))
        moved = larger.join(lowest, "id").where("root > low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        edges = moved.unionByName(lowest.select("id", F.col("low").alias("root"))).distinct().checkpoint()
        before, state = state, _state(edges)
        if before == state:
            return edges


def _state(edges: DataFrame) -> tuple:
    """Figures that change whenever a pass changes a link."""
    hashed = F.xxhash64("id", "root").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, which must arrive together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        ends = pc.run_end_encode(batch.column(key)).run_ends.to_pylist() if len(batch) else []
        start = 0
        for end in ends:
            part = batch.slice(start, end - start)
            if held and held[-1].column(key)[0] != part.column(key)[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
            start = end
    if held:
        yield pa.Table.from_batches(held)
