"""Nightly upkeep of the tables that depend on the lake.

The lake, the fact table, the calendar, monthly revenue and its reconciliation live under one root.
A refresh merges new files into the lake and rewrites only the months of the other tables that hold
a changed line. The merge saves which partitions it will change before it changes any; they stay
listed until every table is up to date, so a refresh run again after a stop completes the tables
from that list even though the lake no longer shows what changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.fingerprint import checksum_aggregates, checksum_text
from tillhouse.functions.money import month_of
from tillhouse.plans import warehouse
from tillhouse.plans.ingest import ingest_sales_lake, merge_new_drops
from tillhouse.plans.lake import check_replaceable, empty_partitions, mark_written, read_lake
from tillhouse.plans.reconcile import reconcile_monthly
from tillhouse.plans.reports import monthly_net_revenue
from tillhouse.schema import LAKE_COLUMNS
from tillhouse.sources.landing import Landing

FACT_COLUMNS = [*LAKE_COLUMNS, "date_key"]
_MONTHLY = "month string, calculated_revenue decimal(38,2), year int, month_no int"
_RUNS = "run int"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Stored net revenue per month."""
    return spark.read.schema(_MONTHLY).parquet(_path(root, "monthly_net_revenue")).select("month", "calculated_revenue")


def build_all(spark: SparkSession, landing: Landing, ledger: DataFrame, root: str, zone: str = "UTC") -> None:
    """Load all files and build the five tables under ``root`` anew."""
    ingest_sales_lake(spark, landing, _path(root, "lake"), zone=zone)
    lines = read_lake(spark, _path(root, "lake")).select(*LAKE_COLUMNS)
    warehouse.build_fact_sales(lines, root)
    warehouse.build_dim_date(lines, root)
    path = _path(root, "monthly_net_revenue")
    check_replaceable(spark, path)
    mark_written(spark, path)
    _by_month(monthly_net_revenue(lines)).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("year", "month_no").parquet(path)
    _reconcile(spark, ledger, root)


def refresh(spark: SparkSession, new_files: Landing, ledger: DataFrame, root: str, zone: str = "UTC") -> DataFrame:
    """Bring the tables under ``root`` up to date with newly landed files.

    Returns one row per month present before or after: ``rows_before`` and ``rows_after`` in the fact
    table, ``net_before`` and ``net_after``, and ``changed``. Rejected files are added to the table
    ``skipped_files`` with their reason. Afterwards the tables equal a full build from all files.
    """
    before = _figures(spark, root).checkpoint()
    # The list of changes bears the number of refreshes that were completed: a rerun finds its own again.
    spark.createDataFrame([], _RUNS).write.mode("append").parquet(_path(root, "completed_refreshes"))
    run = spark.read.schema(_RUNS).parquet(_path(root, "completed_refreshes")).distinct().count()
    merged = merge_new_drops(spark, new_files, _path(root, "lake"), zone, _path(root, f"changes/{run}"))
    merged.rejected.select("file_name", "reason").write.mode("overwrite").parquet(_path(root, f"skipped_files/run={run}"))
    months = [(r.year, r.month) for r in merged.changed_partitions.select("year", "month").distinct().collect()]
    if months:
        _refresh_months(spark, root, months)
        warehouse.build_dim_date(read_lake(spark, _path(root, "lake")), root)
        _reconcile(spark, ledger, root)
    spark.createDataFrame([(run,)], _RUNS).write.mode("append").parquet(_path(root, "completed_refreshes"))
    names = {"rows": "rows", "net": "net", "checksum": "checksum"}
    old, new = (figures.select("month", *[F.col(c).alias(f"{c}_{side}") for c in names]) for figures, side in ((before, "before"), (_figures(spark, root), "after")))
    return old.join(new, "month", "full").select(
        "month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_before", "rows_after")],
        "net_before",
        "net_after",
        (~F.col("checksum_before").eqNullSafe(F.col("checksum_after"))).alias("changed"),
    )


def _figures(spark: SparkSession, root: str) -> DataFrame:
    """Rows, fingerprint and stored revenue of every month of the fact table."""
    facts = spark.read.parquet(_path(root, "fact_sales"))
    sums = facts.groupBy(month_of().alias("month")).agg(*checksum_aggregates(FACT_COLUMNS)).select("month", "rows", checksum_text().alias("checksum"))
    return sums.join(read_monthly_revenue(spark, root), "month", "left").withColumnRenamed("calculated_revenue", "net")


def _by_month(revenue: DataFrame) -> DataFrame:
    """Revenue rows with the columns that name their folder."""
    return revenue.select("month", "calculated_revenue", F.substring("month", 1, 4).cast("int").alias("year"), F.substring("month", 6, 2).cast("int").alias("month_no"))


def _refresh_months(spark: SparkSession, root: str, months: list[tuple[int, int]]) -> None:
    """Rewrite some months of the fact table and of monthly revenue from the lake."""
    wanted = F.lit(False)
    for year, month in months:
        wanted = wanted | ((F.col("year") == year) & (F.col("month") == month))
    # The filter is on path columns, so only these months are read.
    lines = read_lake(spark, _path(root, "lake")).where(wanted)
    facts = warehouse.fact_sales(lines.select(*LAKE_COLUMNS)).withColumns({"year": F.year("business_date"), "month": F.month("business_date")})
    revenue = _by_month(monthly_net_revenue(lines))
    tables = {"fact_sales": (facts.hint("rebalance", "year", "month"), ["year", "month"]), "monthly_net_revenue": (revenue, ["year", "month_no"])}
    left = {(r.year, r.month) for r in lines.select("year", "month").distinct().collect()}
    for name, (rows, folders) in tables.items():
        check_replaceable(spark, _path(root, name))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(_path(root, name))
        # An overwrite leaves the months without lines as they were.
        gone = [f"{_path(root, name)}/{folders[0]}={year}/{folders[1]}={month}" for year, month in sorted(set(months) - left)]
        empty_partitions(spark, gone, rows.drop(*folders).schema)


def _reconcile(spark: SparkSession, ledger: DataFrame, root: str) -> None:
    rows = reconcile_monthly(read_monthly_revenue(spark, root), ledger)
    path = _path(root, "reconcile_monthly")
    check_replaceable(spark, path)
    mark_written(spark, path)
    rows.write.mode("overwrite").parquet(path)
