"""Master data (stores, categories, product versions, price revisions) and the ledger.

In production the master tables live in the operational database and are
read over JDBC, read-only: a plain ``SELECT`` per table, with filters pushed
down by Spark and large tables split on a numeric column.  They can equally
be read from a folder of Parquet exports.  Either way the rows are returned
exactly as stored, so joins see what the database holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MASTER_TABLES = ["stores", "product_categories", "products", "price_revisions"]

# Columns that spread a large table over several JDBC reads.
SPLIT_COLUMNS = {"products": "product_sk", "price_revisions": "product_sk"}


@dataclass(frozen=True)
class JdbcSource:
    """Connection to the operational database; ``properties`` carries user, password and driver."""

    url: str
    properties: dict
    schema: str = "public"
    num_partitions: int = 8


def read_master_table(spark: SparkSession, source: str | JdbcSource, table: str) -> DataFrame:
    """One master table from a JDBC database or from ``<folder>/<table>.parquet``."""
    if isinstance(source, JdbcSource):
        reader = spark.read.format("jdbc").option("url", source.url).option("dbtable", f"{source.schema}.{table}")
        for k, v in source.properties.items():
            reader = reader.option(k, v)
        split = SPLIT_COLUMNS.get(table)
        if split and source.num_partitions > 1:
            bounds = (
                spark.read.format("jdbc")
                .option("url", source.url)
                .option("query", f"SELECT MIN({split}) AS lo, MAX({split}) AS hi FROM {source.schema}.{table}")
                .options(**source.properties)
                .load()
                .first()
            )
            if bounds and bounds["lo"] is not None:
                reader = (
                    reader.option("partitionColumn", split)
                    .option("lowerBound", str(bounds["lo"]))
                    .option("upperBound", str(int(bounds["hi"]) + 1))
                    .option("numPartitions", str(source.num_partitions))
                )
        return reader.load()
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def master_table_counts(spark: SparkSession, source: str | JdbcSource) -> DataFrame:
    """Rows read from each master table, repeated rows and rows with NULLs included."""
    parts = [
        read_master_table(spark, source, t).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows"
        )
        for t in MASTER_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
