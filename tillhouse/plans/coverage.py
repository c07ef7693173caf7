"""Days and bills that are missing from the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.normalize import LoadPlan
from tillhouse.sources.landing import Landing

_RESULT = "store_id string, first_day date, last_day date, days int, rejected_files bigint"


def missing_store_days(landing: Landing, stores: DataFrame, zone: str = "UTC") -> DataFrame:
    """Runs of days without a usable file from a store, each as long as possible.

    Every store is expected to deliver on each day from its opening (or the first day any store
    delivered) to the last day any store delivered. ``rejected_files`` counts the files that a load
    rejects although their name gives that store and one of these days: they may explain the gap.

    Gaps lie between neighbouring delivery days, so no calendar of stores and days is built.
    """
    checks = LoadPlan(landing, zone).file_checks().select("store_id", "business_date", "reason")
    delivered = checks.where("reason is null").select("store_id", F.col("business_date").alias("day")).distinct()
    first, last = delivered.agg(F.min("day"), F.max("day")).first()
    if first is None:
        return stores.sparkSession.createDataFrame([], _RESULT)
    opened = F.greatest(F.coalesce("opened_on", F.lit(first)), F.lit(first))
    expected = stores.select("store_id", opened.alias("opened")).where(F.col("opened") <= F.lit(last))
    edges = expected.select("store_id", F.explode(F.array(F.date_sub("opened", 1), F.date_add(F.lit(last), 1))).alias("day"))
    days = edges.unionByName(delivered.join(expected, "store_id").where("day >= opened").select("store_id", "day"))
    following = F.lead("day").over(Window.partitionBy("store_id").orderBy("day"))
    gaps = days.withColumn("next", following).where(F.date_diff("next", "day") > 1)
    gaps = gaps.select("store_id", F.date_add("day", 1).alias("first_day"), F.date_sub("next", 1).alias("last_day"))
    rejected = checks.where("reason is not null and business_date is not null").groupBy("store_id", "business_date").agg(F.count("*").alias("files"))
    rejected = rejected.withColumnRenamed("store_id", "store")
    inside = (F.col("store") == F.col("store_id")) & F.col("business_date").between(F.col("first_day"), F.col("last_day"))
    return (
        gaps.join(rejected, inside, "left")
        .groupBy("store_id", "first_day", "last_day")
        .agg(F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("rejected_files"))
        .select("store_id", "first_day", "last_day", (F.date_diff("last_day", "first_day") + 1).alias("days"), "rejected_files")
    )


#: Bill numbers are searched for gaps in blocks of this many, so that no task gets a whole series.
_BLOCK = 1 << 16


def missing_bills(landing: Landing, zone: str = "UTC") -> DataFrame:
    """Gaps in the running bill numbers of every store and series, each as long as possible.

    A bill number is a series, which may be empty, followed by 1 to 18 digits; others are ignored.
    ``date_before`` is the latest day of the bill before the gap, ``date_after`` the earliest day of the
    bill after it. ``rejected_files`` counts the rejected files of the store from the one to the other
    day, which may hold the missing bills.
    """
    plan = LoadPlan(landing, zone)
    split = r"(?s)\A(|.*[^0-9])([0-9]{1,18})\z"
    numbers = plan.union(distinct=False).where(F.col("bill_no").rlike(split)).groupBy(
        "store_id", F.regexp_extract("bill_no", split, 1).alias("series"), F.regexp_extract("bill_no", split, 2).cast("bigint").alias("number")
    )
    numbers = numbers.agg(F.min("business_date").alias("first_day"), F.max("business_date").alias("last_day"))
    numbers = numbers.withColumn("block", F.floor(F.col("number") / _BLOCK))

    series = ["store_id", "series"]
    bill = F.struct("number", "first_day", "last_day")
    inside = numbers.select(*series, bill.alias("low"), F.lead(bill).over(Window.partitionBy(*series, "block").orderBy("number")).alias("high"))
    blocks = numbers.groupBy(*series, "block").agg(F.min(bill).alias("first"), F.max(bill).alias("last"))
    between = blocks.select(*series, F.col("last").alias("low"), F.lead("first").over(Window.partitionBy(*series).orderBy("block")).alias("high"))
    gaps = inside.unionByName(between).where("high.number - low.number > 1").select(
        *series,
        F.expr("low.number + 1").alias("first_missing"),
        F.expr("high.number - 1").alias("last_missing"),
        F.expr("high.number - low.number - 1").alias("bills"),
        F.col("low.last_day").alias("date_before"),
        F.col("high.first_day").alias("date_after"),
    )

    # Rejected files up to each day that matters: two look-ups give the files of a span of days.
    rejected = plan.file_checks().where("reason is not null and business_date is not null").select("store_id", F.col("business_date").alias("day"), F.lit(1).alias("n"))
    asked = gaps.select("store_id", F.explode(F.array(F.date_sub("date_before", 1), "date_after")).alias("day")).distinct().withColumn("n", F.lit(0))
    days = rejected.unionByName(asked).groupBy("store_id", "day").agg(F.sum("n").alias("n"))
    so_far = days.select("store_id", "day", F.sum("n").over(Window.partitionBy("store_id").orderBy("day")).alias("files"))
    before = so_far.select("store_id", F.date_add("day", 1).alias("date_before"), F.col("files").alias("_before"))
    until = so_far.select("store_id", F.col("day").alias("date_after"), F.col("files").alias("_until"))
    files = F.when(F.col("date_before") <= F.col("date_after"), F.col("_until") - F.col("_before")).otherwise(0).cast("bigint")
    found = gaps.join(before, ["store_id", "date_before"]).join(until, ["store_id", "date_after"])
    return found.select(*gaps.columns, files.alias("rejected_files"))
