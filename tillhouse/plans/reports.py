"""Revenue reports over lake lines.

Every report takes the lake lines as a DataFrame with the ten lake columns:
either the lake read back from storage (:func:`tillhouse.plans.lake.read_lake`,
whose ``year`` and ``month`` path columns let a period filter skip whole
partitions) or the deduplicated lines of a load.  Amounts are exact
decimals, summed and then rounded half up to paise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.functions.money import billed_amount, month_of, rounded_sum, signed_amount
from tillhouse.operators.temporal import effective_price_join, product_version_join
from tillhouse.schema import MONEY_TYPE

DateLike = str | dt.date


def _date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def in_period(lines: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Lines with ``start <= business_date < end``.

    When the lines carry the lake's ``year`` and ``month`` path columns, an
    equivalent predicate on them is added so that Spark reads only the
    partitions of the period.
    """
    s, e = _date(start), _date(end)
    cond = (F.col("business_date") >= F.lit(s)) & (F.col("business_date") < F.lit(e))
    if {"year", "month"} <= set(lines.columns):
        first_month = dt.date(s.year, s.month, 1)
        month_start = F.make_date(F.col("year"), F.col("month"), F.lit(1))
        cond = (month_start >= F.lit(first_month)) & (month_start < F.lit(e)) & cond
    return lines.where(cond)


def signed_amounts(lines: DataFrame) -> DataFrame:
    """Net amount of each line by its line type (see :func:`signed_amount`)."""
    return lines.select("store_id", "bill_no", "line_no", "line_type", signed_amount().alias("amount"))


def revenue_by_store_category(
    lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    start: DateLike = "2024-10-01",
    end: DateLike = "2024-11-01",
) -> DataFrame:
    """Billed revenue per store and per category in force on each sale day, for a period.

    Lines without a store, product version or category are left out; a line
    in two overlapping versions counts once per version.  Sorted by store,
    then category.
    """
    period = in_period(lines, start, end).select(
        "store_id", "business_date", "product_code", billed_amount().alias("amount")
    )
    versioned = product_version_join(period, products, keep=["store_id", "amount"])
    shops = stores.select("store_id", "store_name")
    cats = categories.select("category_id", "category_name")
    joined = versioned.join(shops, "store_id").join(cats, "category_id")
    return (
        joined.groupBy("store_id", "store_name", "category_name")
        .agg(rounded_sum(F.col("amount")).alias("revenue"))
        .orderBy(F.asc_nulls_last("store_id"), F.asc_nulls_last("category_name"))
    )


DEFAULT_PERIODS = (("2024-03-01", "2024-04-01"), ("2024-11-01", "2024-12-01"))


def _periods_column(periods: Sequence[tuple[DateLike, DateLike]]) -> Column:
    return F.array(
        *[F.struct(F.lit(_date(s)).alias("period_start"), F.lit(_date(e)).alias("period_end")) for s, e in periods]
    )


def periods_frame(spark: SparkSession, periods: Sequence[tuple[DateLike, DateLike]]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("period_start", T.DateType()), T.StructField("period_end", T.DateType())]
    )
    return spark.createDataFrame([(_date(s), _date(e)) for s, e in periods], schema)


def revenue_at_historical_price(
    lines: DataFrame,
    products: DataFrame,
    price_revisions: DataFrame,
    periods: Sequence[tuple[DateLike, DateLike]] = DEFAULT_PERIODS,
) -> DataFrame:
    """Revenue of each period valued at the list price in force on each sale day.

    All periods are computed in one pass: each line is tagged with the
    periods that hold its date (a filter over a literal array, no join), then
    joined to its product version and list price.  A period without any
    match gives NULL.
    """
    lo = min(_date(s) for s, _ in periods)
    hi = max(_date(e) for _, e in periods)
    spans = _periods_column(periods)
    tagged = in_period(lines, lo, hi).select(
        "business_date",
        "product_code",
        "qty",
        F.explode(
            F.filter(spans, lambda p: (F.col("business_date") >= p["period_start"]) & (F.col("business_date") < p["period_end"]))
        ).alias("period"),
    )
    priced = effective_price_join(
        product_version_join(tagged, products, keep=["business_date", "qty", "period"]), price_revisions
    )
    sums = priced.groupBy(
        F.col("period.period_start").alias("period_start"), F.col("period.period_end").alias("period_end")
    ).agg(rounded_sum(billed_amount("qty", "selling_price")).alias("revenue_at_historical_price"))
    all_periods = periods_frame(lines.sparkSession, periods).distinct()
    return all_periods.join(sums, ["period_start", "period_end"], "left").orderBy("period_start", "period_end")


def monthly_net_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per calendar month of business date, by the finance line-type rule."""
    return lines.groupBy(month_of().alias("month")).agg(rounded_sum(signed_amount()).alias("calculated_revenue"))


def revenue_three_ways_monthly(lines: DataFrame, products: DataFrame, price_revisions: DataFrame) -> DataFrame:
    """Billed, list-price and net revenue per month side by side."""
    base = lines.groupBy(month_of().alias("month")).agg(
        rounded_sum(billed_amount()).alias("billed_revenue"),
        rounded_sum(signed_amount()).alias("net_revenue"),
    )
    priced = effective_price_join(
        product_version_join(
            lines.select("business_date", "product_code", "qty"), products, keep=["business_date", "qty"]
        ),
        price_revisions,
    )
    listed = priced.groupBy(month_of().alias("month")).agg(
        rounded_sum(billed_amount("qty", "selling_price")).alias("list_revenue")
    )
    return base.join(listed, "month", "left").select("month", "billed_revenue", "list_revenue", "net_revenue")


def store_daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines, bills, billed and net revenue per store and business day.

    Aggregated per bill first and then per day: both steps combine map-side
    and the distinct bill count needs no row duplication.  Partial sums are
    exact, so rounding the sum of them equals rounding the plain sum.
    """
    per_bill = lines.groupBy("store_id", "business_date", "bill_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(billed_amount()).alias("billed"),
        F.sum(signed_amount()).alias("net"),
    )
    return per_bill.groupBy("store_id", "business_date").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.count("bill_no").alias("bills"),
        F.round(F.sum("billed"), 2).cast(MONEY_TYPE).alias("billed_revenue"),
        F.round(F.sum("net"), 2).cast(MONEY_TYPE).alias("net_revenue"),
    )


def category_monthly_revenue(lines: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Billed revenue per month and category in force on each sale day."""
    slim = lines.select("business_date", "product_code", billed_amount().alias("amount"))
    versioned = product_version_join(slim, products, keep=["business_date", "amount"])
    cats = categories.select("category_id", "category_name")
    return (
        versioned.join(cats, "category_id")
        .groupBy(month_of().alias("month"), "category_name")
        .agg(rounded_sum(F.col("amount")).alias("revenue"))
    )


def bill_totals(lines: DataFrame) -> DataFrame:
    """Lines, billed and net amount per bill (store and bill number)."""
    return lines.groupBy("store_id", "bill_no").agg(
        F.min("business_date").alias("first_date"),
        F.count(F.lit(1)).alias("lines"),
        rounded_sum(billed_amount()).alias("billed_amount"),
        rounded_sum(signed_amount()).alias("net_amount"),
    )


def line_type_revenue_breakdown(lines: DataFrame) -> DataFrame:
    """Billed and net amounts per month and upper-cased line type."""
    return lines.groupBy(month_of().alias("month"), F.upper("line_type").alias("line_type_group")).agg(
        F.count(F.lit(1)).alias("lines"),
        rounded_sum(billed_amount()).alias("billed"),
        rounded_sum(signed_amount()).alias("net"),
    )


def approx_bills_per_store_month(lines: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct bills per store and month, from mergeable HyperLogLog sketches.

    The default relative standard error of 1% keeps estimates well within 5%
    of the exact count; small counts are near exact.
    """
    return lines.groupBy("store_id", month_of().alias("month")).agg(
        F.approx_count_distinct("bill_no", relative_error).cast("double").alias("bills_estimate")
    )
