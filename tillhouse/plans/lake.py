"""The sales lake: Parquet partitioned by year, month and store.

Layout: ``<root>/year=YYYY/month=MM/store=ID/part-*.parquet``, the month with
two digits.  Each partition is one file whose rows are in canonical order
(store_id, business_date, bill_no, line_no, NULLs last), so a rewrite of the
same lines gives the same files.  A write replaces everything under the root,
so partitions absent from the new data disappear.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.fingerprint import checksum_aggregates, checksum_text, piece_columns
from tillhouse.schema import BUSINESS_COLUMNS, LAKE_COLUMNS, PARTITION_COLUMNS, UNION_SCHEMA

# Schema of a lake scan: the ten stored columns, then the path columns.
LAKE_READ_SCHEMA = T.StructType(
    [f for f in UNION_SCHEMA.fields if f.name in LAKE_COLUMNS]
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("store", T.StringType()),
    ]
)

CANONICAL_ORDER = ["store_id", "business_date", "bill_no", "line_no"]


def partition_values(date: str = "business_date", store: str = "store_id") -> dict[str, Column]:
    """Partition columns of a line: year and month of its business date, its store."""
    return {
        "year": F.year(F.col(date)).cast("int"),
        "month": F.month(F.col(date)).cast("int"),
        "store": F.col(store),
    }


def with_partition_columns(lines: DataFrame) -> DataFrame:
    return lines.withColumns(partition_values())


def canonical_sort_columns() -> list[Column]:
    return [F.asc_nulls_last(c) for c in CANONICAL_ORDER]


def canonical_order(lines: DataFrame) -> DataFrame:
    """Position of each line inside its partition file, 1-based, in canonical order.

    Ranked without sending a whole partition to one task: the lines are
    range-partitioned on the full sort key (a store-month holding a third of
    all rows is split over many tasks) and sorted within each task; a line's
    position is its index inside its task plus the number of lines of the
    same store-month in earlier tasks.  Those offsets come from a small table
    of per-task counts, one row per task and store-month it holds.  Keys are unique
    after deduplication, so the order, and with it every position, is total.
    """
    keyed = with_partition_columns(lines).select(*PARTITION_COLUMNS, "store_id", "business_date", "bill_no", "line_no")
    order = [*PARTITION_COLUMNS, *canonical_sort_columns()]
    # Task ids and sequence numbers are stored (reliable checkpoint of the
    # narrow key columns) so that the counts and the lines see the same values.
    ranged = (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = ranged.groupBy("_task", *PARTITION_COLUMNS).agg(
        F.min("_seq").alias("_first_seq"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(*PARTITION_COLUMNS).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    position = F.col("_before") + (F.col("_seq") - F.col("_first_seq")) + 1
    return ranged.join(offsets, ["_task", *PARTITION_COLUMNS]).select(
        *PARTITION_COLUMNS, "store_id", "bill_no", "line_no", position.cast("int").alias("position")
    )


MARKER = "_tillhouse_lake"


class NotALakeError(RuntimeError):
    """The target folder holds data that no tillhouse write made; it is not replaced."""


def _holds_files(spark: SparkSession, path: str) -> bool:
    from pyspark.errors import AnalysisException

    try:
        return not spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).limit(1).isEmpty()
    except AnalysisException:
        return False


def _marker(path: str) -> str:
    """The marker's folder beside ``path``, so that replacing ``path`` leaves it in place."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{MARKER}-{name}"


def _is_lake(spark: SparkSession, root: str) -> bool:
    from pyspark.errors import AnalysisException

    try:
        spark.read.text(_marker(root)).limit(1).collect()
        return True
    except AnalysisException:
        return False


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is new, empty or an output an earlier tillhouse write marked."""
    if _holds_files(spark, path) and not _is_lake(spark, path):
        raise NotALakeError(f"{path} holds files that tillhouse did not write; refusing to replace them")


def mark_written(spark: SparkSession, path: str) -> None:
    """Leave the marker that lets this and later writes replace ``path``.

    It is written before the data: a load that stops in between can be run again.
    """
    marker = spark.createDataFrame([("written by tillhouse",)], "value string")
    marker.coalesce(1).write.mode("overwrite").text(_marker(path))


def write_lake(lines: DataFrame, root: str, mode: str = "overwrite") -> None:
    """Write lake lines under ``root``, one sorted file per partition.

    ``mode='overwrite'`` replaces the whole lake (static overwrite, so stale
    partitions are removed).  ``mode='partitions'`` replaces only the
    partitions present in ``lines`` and leaves the others as they are.
    Either way ``root`` must be new, empty or a lake an earlier write made
    (a ``_tillhouse_lake`` marker lies beside it); other content is never
    removed.
    """
    spark = lines.sparkSession
    check_replaceable(spark, root)
    mark_written(spark, root)
    staged = (
        with_partition_columns(lines.select(*LAKE_COLUMNS))
        .withColumn("month", F.lpad(F.col("month").cast("string"), 2, "0"))
        .repartition(*PARTITION_COLUMNS)
        .sortWithinPartitions(*PARTITION_COLUMNS, *canonical_sort_columns())
    )
    writer = staged.write.partitionBy(*PARTITION_COLUMNS)
    if mode == "partitions":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(root)


def empty_partitions(spark: SparkSession, folders: Iterable[str], stored: T.StructType | None = None) -> None:
    """Replace the files of partitions that have lost every row by an empty one.

    A partition-wise overwrite leaves partitions without new rows as they were. ``stored`` is the
    schema of the files, by default that of the lake.
    """
    stored = stored or T.StructType([f for f in LAKE_READ_SCHEMA if f.name in LAKE_COLUMNS])
    for folder in folders:
        spark.createDataFrame([], stored).coalesce(1).write.mode("overwrite").parquet(folder)


def scan_lake(spark: SparkSession, root: str) -> DataFrame:
    """The stored lake as its paths have it: an empty store id has no value in a path, so ``store`` is NULL."""
    return spark.read.schema(LAKE_READ_SCHEMA).option("basePath", root).parquet(root)


def scan_partitions(spark: SparkSession, root: str, partitions: DataFrame) -> DataFrame:
    """:func:`scan_lake` of the listed partitions (``year``, ``month``, ``store``); no other file is read.

    Their names are collected, one short text for each folder that Spark would list anyway.
    """
    name = F.concat_ws("/", "year", "month", F.coalesce("store", F.lit("")))
    names = [r.name for r in partitions.select(name.alias("name")).distinct().collect()]
    return scan_lake(spark, root).where(name.isin(names))


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The lake's ten columns plus ``year``, ``month`` (INT) and ``store`` from the path.

    ``root`` may be any Hadoop URI; for an S3-compatible store configure the
    ``spark.hadoop.fs.s3a.*`` settings (endpoint, path-style access, TLS) on
    the session.
    """
    # A filter on store still skips whole partitions: the expression only needs the path.
    return scan_lake(spark, root).withColumn("store", F.coalesce("store", F.lit("")))


def written_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rows and files of every partition of a written lake."""
    counts = scan_lake(spark, root).groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )
    return counts.withColumn("store", F.coalesce("store", F.lit("")))


def read_partition(spark: SparkSession, root: str, store: str = "S01", year: int = 2024, month: int = 10) -> DataFrame:
    """Line count of one store-month, reading only that partition.

    The filter is on the path columns, so Spark lists and reads only the
    files under ``year=/month=/store=``; a missing partition counts 0.
    """
    lake = read_lake(spark, root)
    part = lake.where((F.col("year") == year) & (F.col("month") == month) & (F.col("store") == store))
    return part.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(year).cast("int").alias("year"),
        F.lit(month).cast("int").alias("month"),
        F.lit(store).alias("store"),
        "rows",
    )


def partition_footprint(spark: SparkSession, root: str, store: str = "S01", year: int = 2024, month: int = 10) -> DataFrame:
    """Files and bytes of the whole lake and of one store-month, and the bytes avoided.

    Sizes come from a ``binaryFile`` listing of the lake that never loads file
    contents, aggregated in Spark.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "false")
        .load(root)
        .select(
            "length",
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.coalesce(F.col("store").cast("string"), F.lit("")).alias("store"),
        )
    )
    hit = (F.col("year") == year) & (F.col("month") == month) & (F.col("store") == store)
    return listing.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_if(hit).alias("partition_files"),
        F.coalesce(F.sum(F.when(hit, F.col("length"))), F.lit(0)).cast("bigint").alias("partition_bytes"),
    ).withColumn("bytes_avoided", F.col("total_bytes") - F.col("partition_bytes"))


def partition_row_counts(lines: DataFrame) -> DataFrame:
    """Lines per (year, month, store) partition."""
    return with_partition_columns(lines).groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))


def dataset_checksum(lines: DataFrame) -> DataFrame:
    """Row count and order-independent fingerprint of the business columns."""
    return lines.agg(*checksum_aggregates(BUSINESS_COLUMNS)).select(
        "rows", checksum_text().alias("checksum")
    )


def partition_checksums(lines: DataFrame) -> DataFrame:
    """Row count and fingerprint of every lake partition."""
    return (
        with_partition_columns(lines)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*checksum_aggregates(BUSINESS_COLUMNS))
        .select(*PARTITION_COLUMNS, "rows", checksum_text().alias("checksum"))
    )


__all__ = [
    "CANONICAL_ORDER",
    "canonical_order",
    "dataset_checksum",
    "partition_checksums",
    "partition_footprint",
    "partition_row_counts",
    "read_lake",
    "read_partition",
    "scan_partitions",
    "write_lake",
    "written_partitions",
    "piece_columns",
]
