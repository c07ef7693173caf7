"""The star schema: store, product, category and date dimensions and the sales fact.

Dimensions copy master data unchanged (product versions are neither merged nor
repaired; reports pick the version in force at query time).  The fact table
holds every lake line with a ``date_key`` and is partitioned by year and
month.  Tables are Parquet folders under a warehouse root and every build
replaces the previous content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import month_of
from tillhouse.operators.price_history import price_history
from tillhouse.plans.lake import check_replaceable, mark_written
from tillhouse.schema import LAKE_COLUMNS

STAR_TABLES = ["dim_store", "dim_product", "dim_category", "dim_date", "fact_sales"]


def table_path(warehouse_root: str, name: str) -> str:
    return f"{warehouse_root.rstrip('/')}/{name}"


def _replace(df: DataFrame, warehouse_root: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    path = table_path(warehouse_root, name)
    check_replaceable(df.sparkSession, path)
    mark_written(df.sparkSession, path)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def dim_store(stores: DataFrame) -> DataFrame:
    return stores.select("store_id", "store_name", "city", "opened_on")


def dim_category(categories: DataFrame) -> DataFrame:
    return categories.select("category_id", "category_name")


def dim_product(products: DataFrame) -> DataFrame:
    return products.select("product_sk", "product_code", "product_name", "category_id", "valid_from", "valid_to")


def date_key(date: str = "business_date") -> F.Column:
    return F.date_format(F.col(date), "yyyyMMdd").cast("int")


def dim_date(lines: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last business date of the lines.

    Only the two bounds are aggregated; the days are generated from them.
    """
    bounds = lines.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("date")
    )
    dow = F.dayofweek("date")  # Sunday 1 .. Saturday 7
    iso_dow = ((dow + 5) % 7 + 1).cast("int")
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").cast("int").alias("year"),
        F.quarter("date").cast("int").alias("quarter"),
        F.month("date").cast("int").alias("month"),
        F.dayofmonth("date").cast("int").alias("day"),
        iso_dow.alias("day_of_week"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def fact_sales(lines: DataFrame) -> DataFrame:
    return lines.select(*LAKE_COLUMNS, date_key().alias("date_key"))


def build_dim_store(stores: DataFrame, warehouse_root: str) -> DataFrame:
    return _replace(dim_store(stores), warehouse_root, "dim_store")


def build_dim_category(categories: DataFrame, warehouse_root: str) -> DataFrame:
    return _replace(dim_category(categories), warehouse_root, "dim_category")


def build_dim_product(products: DataFrame, warehouse_root: str) -> DataFrame:
    return _replace(dim_product(products), warehouse_root, "dim_product")


def build_dim_price(products: DataFrame, price_revisions: DataFrame, warehouse_root: str) -> DataFrame:
    return _replace(price_history(products, price_revisions), warehouse_root, "dim_price")


def build_dim_date(lines: DataFrame, warehouse_root: str) -> DataFrame:
    return _replace(dim_date(lines), warehouse_root, "dim_date")


def build_fact_sales(lines: DataFrame, warehouse_root: str) -> DataFrame:
    """Write the fact table partitioned by year and month of business date.

    Rebalancing gathers small months in one file and splits large ones over several tasks.
    """
    facts = fact_sales(lines).withColumns(
        {"year": F.year("business_date").cast("int"), "month": F.month("business_date").cast("int")}
    )
    path = table_path(warehouse_root, "fact_sales")
    check_replaceable(lines.sparkSession, path)
    mark_written(lines.sparkSession, path)
    (
        facts.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(path)
    )
    return lines.sparkSession.read.parquet(path).select(*LAKE_COLUMNS, "date_key")


def read_star_table(spark: SparkSession, warehouse_root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(warehouse_root, name))


def star_table_counts(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Row count of each of the five star tables, read back from storage."""
    counts = [
        read_star_table(spark, warehouse_root, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        for name in STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def fact_lake_consistency(lake: DataFrame, facts: DataFrame) -> DataFrame:
    """Lines per month in the lake and in the fact table, and whether they agree."""
    a = lake.groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("lake_rows"))
    b = facts.groupBy(month_of().alias("month")).agg(F.count(F.lit(1)).alias("fact_rows"))
    both = a.join(b, "month", "full")
    lake_rows = F.coalesce("lake_rows", F.lit(0)).cast("bigint")
    fact_rows = F.coalesce("fact_rows", F.lit(0)).cast("bigint")
    return both.select("month", lake_rows.alias("lake_rows"), fact_rows.alias("fact_rows"), (lake_rows == fact_rows).alias("equal"))
