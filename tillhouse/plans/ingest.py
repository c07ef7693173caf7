"""Loading the landing folder into the lake: full reloads and incremental merges.

A full load (:func:`ingest_sales_lake`)

1. lists the sales files and checks each against the validation rules;
2. in strict mode stops when any file is rejected, before touching the lake;
3. normalises the lines of the accepted files and keeps the first line of
   every key (store, bill, line number);
4. writes the lake (one sorted file per partition, replacing the old lake)
   and the quarantine list of rejected files;
5. describes the lake by one row of counts and the dataset fingerprint.

The output is a pure function of the landed files, so a rerun, also after a
stop in the middle of a write, produces the same lake and the same row.

An incremental merge (:func:`merge_new_drops`) applies newly landed files by
keyed upsert and rewrites only the partitions whose content changes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.fingerprint import checksum_aggregates, checksum_text
from tillhouse.operators.dedup import keep_first
from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans.lake import (
    check_replaceable,
    empty_partitions,
    mark_written,
    partition_checksums,
    read_lake,
    scan_lake,
    scan_partitions,
    with_partition_columns,
    write_lake,
)
from tillhouse.schema import BUSINESS_COLUMNS, LAKE_COLUMNS, LINE_KEY, PARTITION_COLUMNS
from tillhouse.session import stored
from tillhouse.sources.landing import Landing, require_files

LOAD_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("files_found", T.LongType()),
        T.StructField("files_loaded", T.LongType()),
        T.StructField("files_rejected", T.LongType()),
        T.StructField("rows_before", T.LongType()),
        T.StructField("duplicates", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("partitions", T.LongType()),
        T.StructField("checksum", T.StringType()),
    ]
)


class RejectedFilesError(RuntimeError):
    """A strict load found files that break the validation rules."""


def lake_lines(plan: LoadPlan) -> DataFrame:
    """The deduplicated lines a load publishes (ten lake columns).

    Copies of a landed line collapse in the same first-wins aggregation that
    drops resent lines, so no separate pass removes them.
    """
    return keep_first(plan.union(distinct=False)).select(*LAKE_COLUMNS)


def union_row_count(plan: LoadPlan) -> DataFrame:
    """Number of normalised lines of the accepted files, copies counted once."""
    return plan.accepted().agg(F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("rows_before"))


def withdrawn_path(lake_root: str) -> str:
    """Folder beside the lake that remembers its withdrawn files (see :mod:`tillhouse.plans.withdrawals`)."""
    return f"{lake_root.rstrip('/')}_withdrawn"


def without_withdrawn(spark: SparkSession, landing: Landing, lake_root: str) -> Landing:
    """``landing`` without the files that were withdrawn from the lake at ``lake_root``."""
    try:
        withdrawn = spark.read.schema("file_name string").parquet(f"{withdrawn_path(lake_root)}/files")
    except AnalysisException:  # nothing was ever withdrawn
        return landing
    return landing.only_files(landing.files.join(withdrawn, "file_name", "left_anti"))


@dataclass
class LoadResult:
    """What a load published. The summary's fingerprint reads the whole lake, so it is worked out only when asked for."""

    summary: DataFrame
    rejected: DataFrame
    lines: DataFrame


def ingest_sales_lake(
    spark: SparkSession,
    landing: Landing,
    lake_root: str,
    strict: bool = False,
    zone: str = "UTC",
    quarantine_root: str | None = None,
) -> LoadResult:
    """Load every landed sales file into a deduplicated, fingerprinted lake at ``lake_root``.

    In strict mode any rejected file raises :class:`RejectedFilesError` and
    the old lake stays untouched; in tolerant mode rejected files are written
    to ``quarantine_root`` (default ``<lake_root>_rejected``) and skipped.
    """
    plan = LoadPlan(without_withdrawn(spark, landing, lake_root), zone)
    require_files(plan.manifest())
    checks = plan.file_checks()
    counts = checks.agg(
        F.count(F.lit(1)).alias("found"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
    ).first()
    files_found, files_rejected = int(counts["found"]), int(counts["rejected"])
    rejected = checks.where(F.col("reason").isNotNull()).select("file_name", "reason")
    if strict and files_rejected:
        sample = ", ".join(f"{r.file_name} ({r.reason})" for r in rejected.orderBy("file_name").limit(10).collect())
        raise RejectedFilesError(f"{files_rejected} landed files break the rules, e.g. {sample}")

    # Validation is materialised above and parsing cannot fail, so the lake is
    # written straight from the plan; the summary is read back from the
    # written lake, which also cuts the lineage for later readers.
    quarantine = quarantine_root or f"{lake_root.rstrip('/')}_rejected"
    check_replaceable(spark, quarantine)
    mark_written(spark, quarantine)
    write_lake(lake_lines(plan), lake_root)
    lines = read_lake(spark, lake_root)
    rejected.write.mode("overwrite").parquet(quarantine)
    rows_before = int(union_row_count(plan).first()["rows_before"] or 0)
    stats = lines.agg(*checksum_aggregates(BUSINESS_COLUMNS), F.count_distinct(F.struct(*PARTITION_COLUMNS)).alias("partitions"))
    figures = {
        "files_found": F.lit(files_found),
        "files_loaded": F.lit(files_found - files_rejected),
        "files_rejected": F.lit(files_rejected),
        "rows_before": F.lit(rows_before),
        "duplicates": F.lit(rows_before) - F.col("rows"),
        "rows_after": F.col("rows"),
        "partitions": F.col("partitions"),
        "checksum": checksum_text(),
    }
    summary = stats.select(*[figures[f.name].cast(f.dataType).alias(f.name) for f in LOAD_SUMMARY_SCHEMA])
    return LoadResult(summary=summary, rejected=spark.read.parquet(quarantine), lines=lines.select(*LAKE_COLUMNS))


def _before(modified_at: str | dt.datetime) -> F.Column:
    ts = modified_at if isinstance(modified_at, dt.datetime) else dt.datetime.fromisoformat(modified_at)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.col("modified_at") < F.lit(ts)


def split_landing(landing: Landing, cutoff: str | dt.datetime) -> tuple[Landing, Landing]:
    """The files that landed before ``cutoff`` and those that landed at or after it."""
    early = landing.files.where(_before(cutoff)).select("file_name")
    late = landing.files.where(~_before(cutoff)).select("file_name")
    return landing.only_files(early), landing.only_files(late)


@dataclass
class MergeResult:
    changed_partitions: DataFrame
    rejected: DataFrame


def merge_new_drops(
    spark: SparkSession,
    new_files: Landing,
    lake_root: str,
    zone: str = "UTC",
    changes_path: str | None = None,
) -> MergeResult:
    """Upsert the lines of newly landed files into the lake at ``lake_root``.

    Per key the line with the smallest (source_file, source_row) wins,
    whether it is already in the lake or new, so the merged lake equals a
    full load of all files.  A key's old line may sit in another partition
    than its new winner (the key has no date), so both partitions change.
    Only partitions holding a changed line are rewritten; the others are not
    touched.  Rejected new files are skipped and returned.

    ``changes_path`` names a folder that belongs to this merge alone.  The
    changed partitions are added to it before the lake is written, so a merge
    that is run again after a stop also returns those it changed before.
    """
    plan = LoadPlan(without_withdrawn(spark, new_files, lake_root), zone)
    rejected = plan.rejected()
    incoming = stored(keep_first(plan.union(distinct=False)).select(*LAKE_COLUMNS), "incoming-lines")
    # The key includes the store and the lake is partitioned by store, so
    # only the partitions of stores the new files bring can hold a contested
    # line.  Joining on the path column lets Spark skip the other stores' files.
    # A path has no empty value: an empty store id reads back as NULL.
    # Small results are stored, here and below: the planner then knows that they
    # are small and sends them to the lake's lines instead of shuffling these.
    stores = stored(incoming.select(F.nullif("store_id", F.lit("")).alias("_store")).distinct(), "incoming-stores")
    lake = scan_lake(spark, lake_root)
    existing = lake.join(stores, lake["store"].eqNullSafe(stores["_store"]), "left_semi").select(*LAKE_COLUMNS)

    # Keys that both sides hold are found by a hash, the only thing shuffled of every old line.
    # Different keys with equal hashes do no harm: each is then compared with its own lines alone.
    key_hash = F.xxhash64(*LINE_KEY)
    shared = existing.select(key_hash.alias("_hash")).join(incoming.select(key_hash.alias("_hash")), "_hash", "left_semi").distinct()
    shared = stored(shared, "shared-keys")
    contested = stored(existing.join(shared, key_hash == F.col("_hash"), "left_semi"), "contested-lines")
    rivals = incoming.join(shared, key_hash == F.col("_hash"), "left_semi")
    # Old and new lines always come from different files, so the file name
    # alone decides between them; within the new files keep_first above
    # already applied (source_file, source_row).
    winners = stored(keep_first(contested.unionByName(rivals), order=["source_file"]), "winning-lines")
    # Old lines that lost their key, and new lines that won it or found it free.
    ident = ["source_file", *LINE_KEY]
    won = renamed(winners, ident, "_w_")
    losers = stored(contested.join(won, null_safe(contested, won, ident, "_w_"), "left_anti"), "losing-lines")
    old = renamed(contested, ident, "_o_")
    gained = winners.join(old, null_safe(winners, old, ident, "_o_"), "left_anti")
    gained = gained.unionByName(incoming.join(shared, key_hash == F.col("_hash"), "left_anti"))
    touched = stored(with_partition_columns(losers.unionByName(gained)).select(*PARTITION_COLUMNS).distinct(), "touched-partitions")
    lost = renamed(losers, ident, "_l_")
    in_touched = scan_partitions(spark, lake_root, touched).select(*LAKE_COLUMNS)
    kept = in_touched.join(lost, null_safe(in_touched, lost, ident, "_l_"), "left_anti")
    rewritten = stored(kept.unionByName(gained.select(*LAKE_COLUMNS)), "rewritten-lines")
    emptied = emptied_folders(scan_partitions(spark, lake_root, touched), touched, rewritten)
    if changes_path:
        touched.write.mode("append").parquet(changes_path)
        touched = spark.read.parquet(changes_path).distinct()
    write_lake(rewritten, lake_root, mode="partitions")
    empty_partitions(spark, emptied)
    return MergeResult(changed_partitions=touched, rejected=rejected)


def emptied_folders(lake: DataFrame, touched: DataFrame, rewritten: DataFrame) -> list[str]:
    """Folders of the touched partitions that keep no line; few, as all lines of a store-month must move."""
    left = renamed(with_partition_columns(rewritten), PARTITION_COLUMNS, "_r_").distinct()
    emptied = touched.join(left, null_safe(touched, left, PARTITION_COLUMNS, "_r_"), "left_anti")
    emptied = renamed(emptied.withColumn("store", F.nullif("store", F.lit(""))), PARTITION_COLUMNS, "_e_")
    files = lake.select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"))
    found = files.join(emptied, null_safe(files, emptied, PARTITION_COLUMNS, "_e_"), "left_semi")
    return [unquote(r.folder) for r in found.select(F.regexp_extract("file", "^(.*)/", 1).alias("folder")).distinct().collect()]


def renamed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """Some columns of ``df`` with ``prefix`` before their names, for a join with :func:`null_safe`."""
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def null_safe(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> list:
    """Join condition: equal in ``cols``, NULL equal to NULL."""
    return [left[c].eqNullSafe(right[prefix + c]) for c in cols]


def changed_partitions(plan_lines_before: DataFrame, plan_lines_after: DataFrame) -> DataFrame:
    """Partitions whose multiset of business columns differs between two lakes.

    Each side is reduced to one fingerprint per partition; only those small
    rows are joined.
    """
    a = partition_checksums(plan_lines_before).select(
        *PARTITION_COLUMNS, F.col("rows").alias("rows_before"), F.col("checksum").alias("_a")
    )
    b = partition_checksums(plan_lines_after).select(
        *PARTITION_COLUMNS, F.col("rows").alias("rows_after"), F.col("checksum").alias("_b")
    )
    both = a.join(b, PARTITION_COLUMNS, "full")
    change = (
        F.when(F.col("_a").isNull(), F.lit("added"))
        .when(F.col("_b").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return both.where(~F.col("_a").eqNullSafe(F.col("_b"))).select(
        *PARTITION_COLUMNS,
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("bigint").alias("rows_after"),
        change.alias("change"),
    )
