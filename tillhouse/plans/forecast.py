"""Seasonal forecast of daily store revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import billed_amount, rounded_sum
from tillhouse.schema import MONEY_TYPE

_RESULT = "store_id string, business_date date, actual decimal(38,2), forecast double"


def forecast_store_revenue(lines: DataFrame, days: int = 28) -> DataFrame:
    """Billed revenue of every store for the last ``days`` days, forecast from the days before, beside the actual one.

    A day's forecast is the store's share of all revenue, times the usual revenue of a day, times how
    its calendar month and its weekday compare with others. Seasons are learned from all stores
    together, whose sums are less noisy. A month never seen before counts as average.

    Lines are summed per store and day first; what follows works on one row per day or store.
    """
    spark = lines.sparkSession
    last = lines.agg(F.max("business_date")).first()[0]
    if last is None:
        return spark.createDataFrame([], _RESULT)
    start = F.date_sub(F.lit(last), days - 1)
    daily = lines.groupBy("store_id", "business_date").agg(F.sum(billed_amount()).alias("amount"), rounded_sum(billed_amount()).alias("actual")).checkpoint()
    past = daily.where(F.col("business_date") < start)
    calendar = past.agg(F.min("business_date").alias("first")).where("first is not null")
    calendar = calendar.select(F.explode(F.sequence("first", F.date_sub(start, 1))).alias("business_date"))
    totals = past.groupBy("business_date").agg(F.sum("amount").cast("double").alias("total"))
    # Days without any sale count as zero.
    seasons = calendar.join(totals, "business_date", "left").select(
        F.coalesce("total", F.lit(0.0)).alias("total"), F.month("business_date").alias("month"), F.weekday("business_date").alias("weekday")
    ).checkpoint()
    months = _factors(seasons, "month", "total")
    levelled = seasons.join(months, "month").withColumn("levelled", F.when(F.col("month_factor") != 0, F.col("total") / F.col("month_factor")).otherwise(0.0))
    weekdays = _factors(levelled, "weekday", "levelled")
    usual = levelled.agg(F.avg("levelled").alias("usual"))
    stores = past.groupBy("store_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("sold"))
    overall = stores.agg(F.sum("sold").alias("all_sold"))

    ahead = stores.select("store_id", "sold", F.explode(F.sequence(start, F.lit(last))).alias("business_date"))
    ahead = ahead.withColumns({"month": F.month("business_date"), "weekday": F.weekday("business_date"), "one": F.lit(1)})
    ahead = ahead.join(months, "month", "left").join(weekdays, "weekday", "left")
    for figure in (usual, overall):
        ahead = ahead.join(figure.withColumn("one", F.lit(1)), "one")
    share = F.when(F.col("all_sold") != 0, F.col("sold") / F.col("all_sold")).otherwise(0.0)
    forecast = share * F.col("usual") * F.coalesce("month_factor", F.lit(1.0)) * F.coalesce("weekday_factor", F.lit(1.0))
    return ahead.join(daily, ["store_id", "business_date"], "left").select(
        "store_id", "business_date", F.coalesce("actual", F.lit(0)).cast(MONEY_TYPE).alias("actual"), forecast.alias("forecast")
    )


def _factors(days: DataFrame, season: str, value: str) -> DataFrame:
    """Mean of each season over the mean of all seasons."""
    means = days.groupBy(season).agg(F.avg(value).alias("mean")).withColumn("one", F.lit(1))
    overall = means.groupBy("one").agg(F.avg("mean").alias("overall"))
    factor = F.when(F.col("overall") != 0, F.col("mean") / F.col("overall")).otherwise(1.0)
    return means.join(overall, "one").select(season, factor.alias(f"{season}_factor"))
