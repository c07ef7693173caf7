"""Checks of dated master data: gaps, overlaps, open NULL ends and repeats.

Product versions and price revisions are meant to tile time without gaps or
overlaps.  These jobs compare each row with the next one of the same product
(a ``lead`` window per product, which master data keeps small) and report
where the tiling breaks, so data stewards can repair the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pair_kind(end, next_start):
    return F.when(end < next_start, F.lit("gap")).when(end > next_start, F.lit("overlap"))


def product_version_anomalies(products: DataFrame) -> DataFrame:
    """Gaps, overlaps and NULL ends between consecutive versions of each product."""
    w = Window.partitionBy("product_code").orderBy(F.asc_nulls_last("valid_from"), "product_sk")
    seq = products.select(
        "product_code",
        "product_sk",
        "valid_to",
        F.lead("product_sk").over(w).alias("next_sk"),
        F.lead("valid_from").over(w).alias("next_from"),
    )
    null_end = seq.where(F.col("valid_to").isNull()).select(
        "product_code",
        "product_sk",
        F.lit(None).cast("bigint").alias("next_product_sk"),
        F.lit("null_end").alias("kind"),
        F.lit(None).cast("int").alias("days"),
    )
    pairs = seq.where(F.col("next_sk").isNotNull() & F.col("valid_to").isNotNull() & F.col("next_from").isNotNull())
    broken = pairs.where(F.col("valid_to") != F.col("next_from")).select(
        "product_code",
        "product_sk",
        F.col("next_sk").alias("next_product_sk"),
        _pair_kind(F.col("valid_to"), F.col("next_from")).alias("kind"),
        F.abs(F.datediff(F.col("next_from"), F.col("valid_to"))).cast("int").alias("days"),
    )
    return null_end.unionByName(broken)


def price_revision_anomalies(price_revisions: DataFrame) -> DataFrame:
    """Repeated rows, gaps, overlaps and NULL ends in each version's price revisions.

    Rows equal in all four columns form one revision; a group of two or more
    is reported once as 'duplicate'.
    """
    cols = ["product_sk", "selling_price", "effective_from", "effective_to"]
    revisions = price_revisions.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    dupes = revisions.where(F.col("copies") >= 2).select(
        "product_sk", "effective_from", F.lit("duplicate").alias("kind"), F.lit(None).cast("int").alias("days")
    )
    w = Window.partitionBy("product_sk").orderBy(
        F.asc_nulls_last("effective_from"), F.asc_nulls_last("effective_to"), F.asc_nulls_last("selling_price")
    )
    seq = revisions.select(
        "product_sk",
        "effective_from",
        "effective_to",
        F.lead("effective_from").over(w).alias("next_from"),
        F.lead(F.lit(1)).over(w).alias("has_next"),
    )
    null_end = seq.where(F.col("effective_to").isNull()).select(
        "product_sk", "effective_from", F.lit("null_end").alias("kind"), F.lit(None).cast("int").alias("days")
    )
    pairs = seq.where(F.col("has_next").isNotNull() & F.col("effective_to").isNotNull() & F.col("next_from").isNotNull())
    broken = pairs.where(F.col("effective_to") != F.col("next_from")).select(
        "product_sk",
        "effective_from",
        _pair_kind(F.col("effective_to"), F.col("next_from")).alias("kind"),
        F.abs(F.datediff(F.col("next_from"), F.col("effective_to"))).cast("int").alias("days"),
    )
    return dupes.unionByName(null_end).unionByName(broken)
