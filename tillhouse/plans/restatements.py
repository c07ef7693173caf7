"""Why monthly revenue changed after the fact, and why it differs from the finance ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import month_of, rounded_sum, signed_amount
from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans.reconcile import read_ledger
from tillhouse.schema import LINE_KEY, MONEY_TYPE
from tillhouse.sources.landing import Landing, file_manifest


def _first_known(landed: str) -> Column:
    """First day of the month after a landing time, in UTC whatever the session's zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(landed) / 86400).cast("int"))
    return F.add_months(F.trunc(day, "month"), 1)


def revenue_as_known(landing: Landing, zone: str = "UTC") -> DataFrame:
    """Net revenue of every month as it stood at each month end while files kept landing.

    One row per ``as_of`` (a first of the month) and ``month`` with lines by then: the revenue a full
    load of the files landed before ``as_of`` would report, and its ``change`` since a month earlier.

    The files are read once. A line wins its key from its landing until a line from an earlier file
    name lands, so each key reduces to its best line per month end; wherever the winner changes, its
    amount is added and that of the line before taken away. Sums over time give every state.
    """
    plan = LoadPlan(landing, zone)
    files = file_manifest(landing.files).select(F.col("file_name").alias("source_file"), _first_known("modified_at").alias("as_of"))
    last = files.agg(F.max("as_of")).first()[0]
    lines = plan.union(distinct=False).join(files, "source_file")
    order = F.struct("source_file", "source_row", month_of().alias("month"), signed_amount().alias("amount"))
    best = lines.groupBy(*LINE_KEY, "as_of").agg(F.min(order).alias("best"))
    in_time = Window.partitionBy(*LINE_KEY).orderBy("as_of")
    winners = best.withColumn("now", F.min("best").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    winners = winners.withColumn("before", F.lag("now").over(in_time)).where("before is null or now != before")
    moves = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("line")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("line")))
    moves = winners.select("as_of", F.inline(moves)).where("line is not null")
    sums = moves.groupBy("as_of", "line.month").agg(
        F.sum("sign").alias("lines"),
        F.sum(F.when(F.col("line.amount").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("sign") * F.col("line.amount")).alias("net"),
    )
    # From here on there is one row per month and month end.
    spans = sums.groupBy("month").agg(F.min("as_of").alias("first"))
    spans = spans.select("month", F.explode(F.sequence("first", F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    over_time = Window.partitionBy("month").orderBy("as_of")
    so_far = over_time.rowsBetween(Window.unboundedPreceding, 0)
    states = spans.join(sums, ["month", "as_of"], "left").select(
        "as_of", "month", *[F.sum(c).over(so_far).alias(c) for c in ("lines", "priced", "net")]
    )
    revenue = F.when(F.col("priced") > 0, F.round("net", 2)).cast(MONEY_TYPE)
    known = states.withColumn("calculated_revenue", F.when(F.col("lines") > 0, revenue))
    change = (F.col("calculated_revenue") - F.lag("calculated_revenue").over(over_time)).cast(MONEY_TYPE)
    return known.withColumn("change", change).where("lines > 0").select("as_of", "month", "calculated_revenue", "change")


def explain_ledger_gap(landing: Landing, ledger: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each ledger month's gap to the calculated revenue, split by what would have changed it.

    ``reused_bills`` is what lines add whose bill number the store had used on another day,
    ``corrections`` what changes when the last resend wins instead of the first file, and
    ``padded_types`` what lines add whose type has blanks around it. ``unexplained`` remains.

    All these rules only need each key's first and last line per day, so one aggregation serves them.
    """
    lines = LoadPlan(landing, zone).union(distinct=False)
    line = F.struct("source_file", "source_row", signed_amount().alias("net"), signed_amount(F.trim("line_type")).alias("trimmed"))
    per_day = lines.groupBy(*LINE_KEY, "business_date").agg(F.min(line).alias("first"), F.max(line).alias("last")).checkpoint()
    first = per_day.groupBy(*LINE_KEY).agg(F.min(F.struct("first", "business_date")).alias("line"))
    booked = first.groupBy(month_of(F.col("line.business_date")).alias("month")).agg(rounded_sum(F.col("line.first.net")).alias("calculated_revenue"))
    effects = per_day.groupBy(month_of().alias("month")).agg(
        rounded_sum(F.col("first.net")).alias("with_reused"),
        rounded_sum(F.col("last.net")).alias("with_corrections"),
        rounded_sum(F.col("last.trimmed")).alias("with_padded"),
    )
    joined = read_ledger(ledger).join(booked, "month", "left").join(effects, "month", "left")
    steps = {
        "reused_bills": ("with_reused", "calculated_revenue"),
        "corrections": ("with_corrections", "with_reused"),
        "padded_types": ("with_padded", "with_corrections"),
        "unexplained": ("with_padded", "finance_revenue"),
    }
    return joined.select(
        "month", "finance_revenue", "calculated_revenue", *[(F.col(a) - F.col(b)).cast(MONEY_TYPE).alias(name) for name, (a, b) in steps.items()]
    )
