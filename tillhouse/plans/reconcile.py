"""Reconciliation of calculated monthly revenue with the finance ledger.

Finance books revenue per month in a ledger.  The warehouse recomputes net
revenue per month from the lake lines (:func:`monthly_net_revenue`) and flags
each ledger month as MATCH when the two differ by less than one paisa.  Both
sides are exact decimals rounded to paise, so a gap of exactly 0.01 is always
a MISMATCH.  Months with sales but no ledger row are not reported; a ledger
month without sales has NULL revenue and is a MISMATCH.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.schema import MONEY_TYPE, PRICE_TYPE

TOLERANCE = "0.01"


def read_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger rows with the month kept as text and the amount rounded half up to paise."""
    return ledger.select(
        F.col("month").cast(T.StringType()).alias("month"),
        F.col("revenue_inr").cast(PRICE_TYPE).alias("finance_revenue"),
    )


def reconcile_monthly(monthly_revenue: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per ledger row, compared with the calculated revenue of its month."""
    finance = read_ledger(ledger)
    difference = (F.col("calculated_revenue") - F.col("finance_revenue")).cast(MONEY_TYPE)
    status = F.when(F.abs(F.col("difference")) < F.lit(TOLERANCE).cast(MONEY_TYPE), F.lit("MATCH")).otherwise(
        F.lit("MISMATCH")
    )
    return (
        finance.join(monthly_revenue, "month", "left")
        .withColumn("difference", difference)
        .withColumn("status", status)
        .select("month", "finance_revenue", "calculated_revenue", "difference", "status")
        .orderBy(F.asc_nulls_last("month"))
    )


def reconcile_summary(reconciled: DataFrame) -> DataFrame:
    """Months checked, matches and mismatches of a reconciliation."""
    return reconciled.agg(
        F.count(F.lit(1)).alias("months_checked"),
        F.count_if(F.col("status") == "MATCH").alias("matches"),
        F.count_if(F.col("status") == "MISMATCH").alias("mismatches"),
    )
