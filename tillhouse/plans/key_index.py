"""An index of the lake's line keys, so that a merge reads only the partitions it changes.

The index names, for every key (store, bill, line number), the partition that holds its line and the
file the line came from. That is all a merge needs to decide which new lines win, so it opens lake
partitions only to rewrite them. Under the index's root lie

* ``entries``: the places of keys, in folders by run and by a hash of the bill. A merge adds entries for
  the lines that it brings and rewrites none. A merged line always comes from an earlier file in name
  order than the line it replaces, so a key's valid entry is the one with the smallest file name;
* ``changes``: the partitions that a run was about to rewrite;
* ``runs``: the runs that were completed, and whether they indexed the whole lake.

A merge saves its list of partitions, then writes the lake and last the index. One that was stopped is
run again with at least the same files: it finds its list and completes the lake and the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedup import keep_first
from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans.ingest import MergeResult, emptied_folders, null_safe, renamed, without_withdrawn
from tillhouse.plans.lake import empty_partitions, read_lake, scan_partitions, with_partition_columns, write_lake
from tillhouse.schema import LAKE_COLUMNS, LINE_KEY, PARTITION_COLUMNS
from tillhouse.session import stored
from tillhouse.sources.landing import Landing

#: Folders of a run's entries. New lines of few bills are looked up in few of them.
BUCKETS = 64

INDEX_COLUMNS = [*LINE_KEY, *PARTITION_COLUMNS, "source_file"]
_ENTRIES = "store_id string, bill_no string, line_no int, year int, month int, store string, source_file string, run int, bucket int"
_CHANGES = "year int, month int, store string, run int"
_RUNS = "run int, whole boolean"


class UnfinishedMergeError(RuntimeError):
    """A merge was stopped and must be run again before the lake is indexed anew."""


def _bucket() -> Column:
    return F.pmod(F.hash("store_id", "bill_no"), F.lit(BUCKETS))


def _table(spark: SparkSession, index_root: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{index_root.rstrip('/')}/{name}")


def _next_run(spark: SparkSession, index_root: str) -> int:
    return _table(spark, index_root, "runs", _RUNS).agg(F.coalesce(F.max("run") + 1, F.lit(0)).alias("run")).first().run


def _entries(spark: SparkSession, index_root: str) -> DataFrame:
    """Entries since the lake was last indexed as a whole."""
    whole = _table(spark, index_root, "runs", _RUNS).where("whole").agg(F.max("run").alias("run")).first().run
    if whole is None:
        raise ValueError(f"{index_root} holds no index; build it with build_key_index")
    return _table(spark, index_root, "entries", _ENTRIES).where(F.col("run") >= whole)


def _add(lines: DataFrame, index_root: str, run: int, whole: bool) -> None:
    """Add the places of ``lines`` to the index and complete the run."""
    root = index_root.rstrip("/")
    entries = with_partition_columns(lines).select(*INDEX_COLUMNS, F.lit(run).alias("run"), _bucket().alias("bucket"))
    entries.hint("rebalance", "bucket").write.mode("append").partitionBy("run", "bucket").parquet(f"{root}/entries")
    lines.sparkSession.createDataFrame([(run, whole)], _RUNS).write.mode("append").parquet(f"{root}/runs")


def build_key_index(spark: SparkSession, lake_root: str, index_root: str) -> None:
    """Index the whole lake at ``lake_root``; an index already at ``index_root`` is superseded.

    Do this after a full load and after withdrawals, and now and then to replace the many small files of
    merges by few.
    """
    for name, schema in (("runs", _RUNS), ("changes", _CHANGES)):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{index_root.rstrip('/')}/{name}")
    run = _next_run(spark, index_root)
    if not _table(spark, index_root, "changes", _CHANGES).where(F.col("run") == run).isEmpty():
        raise UnfinishedMergeError(f"a merge with the index at {index_root} was stopped; run it again first")
    _add(read_lake(spark, lake_root).select(*LAKE_COLUMNS), index_root, run, whole=True)


def read_key_index(spark: SparkSession, index_root: str) -> DataFrame:
    """One row per lake line: its key, the partition that holds it and the file it came from."""
    return keep_first(_entries(spark, index_root).select(*INDEX_COLUMNS), order=["source_file"])


def _places(spark: SparkSession, index_root: str, lines: DataFrame) -> DataFrame:
    """Index rows of the keys of ``lines``."""
    buckets = [r.bucket for r in lines.select(_bucket().alias("bucket")).distinct().collect()]
    entries = _entries(spark, index_root).where(F.col("bucket").isin(buckets)).select(*INDEX_COLUMNS)
    keys = renamed(lines, LINE_KEY, "_k_")
    return keep_first(entries.join(keys, null_safe(entries, keys, LINE_KEY, "_k_"), "left_semi"), order=["source_file"])


def merge_with_index(spark: SparkSession, new_files: Landing, lake_root: str, index_root: str, zone: str = "UTC") -> MergeResult:
    """Upsert newly landed files into the lake and its index.

    The lake ends as after :func:`tillhouse.plans.ingest.merge_new_drops`. Only partitions that lose or
    receive a line are read.
    """
    plan = LoadPlan(without_withdrawn(spark, new_files, lake_root), zone)
    incoming = stored(keep_first(plan.union(distinct=False)).select(*LAKE_COLUMNS), "incoming-lines")
    held = renamed(_places(spark, index_root, incoming), INDEX_COLUMNS, "_h_")
    matched = incoming.join(held, null_safe(incoming, held, LINE_KEY, "_h_"), "left")
    gained = stored(matched.where("_h_source_file is null or source_file < _h_source_file"), "gained-lines")

    run = _next_run(spark, index_root)
    left = gained.where("_h_source_file is not null").select(*[F.col(f"_h_{c}").alias(c) for c in PARTITION_COLUMNS])
    gained = gained.select(*LAKE_COLUMNS)
    changes = left.unionByName(with_partition_columns(gained).select(*PARTITION_COLUMNS)).distinct()
    changes.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{index_root.rstrip('/')}/changes")
    # A stopped merge may have put lines into partitions that this one would leave alone.
    touched = _table(spark, index_root, "changes", _CHANGES).where(F.col("run") == run).select(*PARTITION_COLUMNS).distinct()

    lake = scan_partitions(spark, lake_root, touched)
    replaced = renamed(gained, LINE_KEY, "_g_")
    kept = lake.join(replaced, null_safe(lake, replaced, LINE_KEY, "_g_"), "left_anti").select(*LAKE_COLUMNS)
    rewritten = stored(kept.unionByName(gained), "rewritten-lines")
    emptied = emptied_folders(lake, touched, rewritten)
    write_lake(rewritten, lake_root, mode="partitions")
    empty_partitions(spark, emptied)
    _add(gained, index_root, run, whole=False)
    return MergeResult(changed_partitions=touched, rejected=plan.rejected())
