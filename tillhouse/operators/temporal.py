"""Point-in-time joins against dated master data.

Products have versions valid over ``[valid_from, valid_to)`` and list prices
revisions valid over ``[effective_from, effective_to)``.  A sales line joins
the version (then the price) whose interval holds its business date: an
equi-join on the business key with the interval as a residual condition, so
Spark plans a hash join, never a nested loop.  The joins are inner: a line in
a gap finds nothing, a line in an overlap finds every overlapping row, and a
NULL end never matches unless ``null_end_open`` treats it as open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _in_force(day: Column, start: Column, end: Column, null_end_open: bool) -> Column:
    upper = (day < end) | end.isNull() if null_end_open else day < end
    return (day >= start) & upper


def product_version_join(
    lines: DataFrame,
    products: DataFrame,
    null_end_open: bool = False,
    keep: list[str] | None = None,
) -> DataFrame:
    """Lines paired with every product version in force on their business date.

    Keeps the line columns in ``keep`` (all by default) and adds
    ``product_sk`` and ``category_id``.
    """
    versions = products.select(
        F.col("product_code").alias("_code"),
        "product_sk",
        "category_id",
        "valid_from",
        "valid_to",
    )
    cond = (lines["product_code"] == versions["_code"]) & _in_force(
        lines["business_date"], versions["valid_from"], versions["valid_to"], null_end_open
    )
    cols = keep if keep is not None else lines.columns
    return lines.join(versions, cond, "inner").select(*cols, "product_sk", "category_id")


def effective_price_join(
    versioned: DataFrame,
    price_revisions: DataFrame,
    null_end_open: bool = False,
) -> DataFrame:
    """Versioned lines paired with every list price in force on their business date.

    Adds ``effective_from`` and ``selling_price``; repeated revision rows
    give one row each.
    """
    prices = price_revisions.select(
        F.col("product_sk").alias("_sk"),
        "selling_price",
        "effective_from",
        "effective_to",
    )
    cond = (versioned["product_sk"] == prices["_sk"]) & _in_force(
        versioned["business_date"], prices["effective_from"], prices["effective_to"], null_end_open
    )
    return versioned.join(prices, cond, "inner").drop("_sk", "effective_to")
