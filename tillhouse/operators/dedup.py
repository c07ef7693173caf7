"""First-wins deduplication of resent sales lines, and the audits around it.

A sales line is identified by store, bill number and line number, with NULLs
comparing equal; the key has no date.  When several rows share a key, the
row from the first file in name order wins (text compared bytewise), then the
first row in that file.  So a corrected resend ('_V2' sorts after its
original) loses, lines found only in a resend survive and a CSV file beats its
Parquet twin ('.csv' sorts before '.parquet').

Every job here is an aggregation, never a window over whole groups: Spark
combines rows map-side before the shuffle, so a key or file holding a third of
all rows still reaches the reducer as one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schema import BUSINESS_COLUMNS, LINE_KEY

FIRST_WINS_ORDER = ["source_file", "source_row"]


def keep_first(
    rows: DataFrame,
    key: Sequence[str] = LINE_KEY,
    order: Sequence[str] = FIRST_WINS_ORDER,
) -> DataFrame:
    """One row per distinct ``key``: the one with the smallest ``order`` values.

    Implemented as ``min`` over a struct that leads with the order columns, a
    partial-then-final aggregation.  The ordering is total as long as the
    order columns identify a row.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in rows.columns if c not in key and c not in order]
    winner = rows.groupBy(*key).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return winner.select(*key, "_first.*").select(*rows.columns)


def duplicate_count(rows: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Rows, distinct keys and surplus rows beyond the first of each key."""
    per_key = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).select("rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("duplicates"))


def conflicting_duplicates(
    rows: DataFrame,
    key: Sequence[str] = LINE_KEY,
    compared: Sequence[str] = BUSINESS_COLUMNS,
) -> DataFrame:
    """Keys held by several rows that disagree in a business column.

    ``copies`` counts the rows of the key, ``versions`` the distinct value
    combinations (NULL equal to NULL) and ``kept_file`` names the file whose
    row first-wins deduplication keeps, so lost corrections can be reviewed.
    """
    key = list(key)
    values = [c for c in compared if c not in key]
    per_version = rows.groupBy(*key, *values).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(*FIRST_WINS_ORDER)).alias("first"),
    )
    per_key = per_version.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first"),
    )
    return per_key.where(F.col("versions") > 1).select(
        *key, "copies", "versions", F.col("first.source_file").alias("kept_file")
    )


def reused_bill_numbers(rows: DataFrame) -> DataFrame:
    """Bill numbers a store used on more than one business day."""
    per_day = rows.groupBy("store_id", "bill_no", "business_date").agg(F.count(F.lit(1)).alias("n"))
    per_bill = per_day.groupBy("store_id", "bill_no").agg(
        F.count("business_date").alias("dates"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
        F.sum("n").cast("bigint").alias("lines"),
    )
    return per_bill.where(F.col("dates") > 1)


def resend_file_diff(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Compare every resent file ('_V2' stem) with its original, line by line.

    ``files`` lists the valid files (``file_name``) and ``rows`` holds their
    lines; a pair without any line has zero counts.  Within each file a key's
    first row by ``source_row`` represents it.  ``same`` counts keys in both
    files with equal business_date, ts, product_code, qty, unit_price and
    line_type (NULL equal to NULL), ``changed`` keys in both that differ,
    ``added`` keys only in the resend and ``missing`` keys only in the
    original.
    """
    values = ["business_date", "ts", "product_code", "qty", "unit_price", "line_type"]
    files = files.select(F.col("file_name").alias("source_file")).distinct()
    stem = F.regexp_replace(F.col("source_file"), r"[.][^.]*$", "")
    ext = F.regexp_extract(F.col("source_file"), r"([.][^.]*)$", 1)
    resends = files.where(stem.endswith("_V2")).select(
        F.col("source_file").alias("resend_file"),
        F.concat(F.regexp_replace(stem, "_V2$", ""), ext).alias("original_file"),
    )
    pairs = resends.join(files.withColumnRenamed("source_file", "original_file"), "original_file", "left_semi")
    resend_rows = rows.join(pairs, rows.source_file == pairs.resend_file).withColumn("side", F.lit("R"))
    original_rows = rows.join(pairs, rows.source_file == pairs.original_file).withColumn("side", F.lit("O"))
    both = resend_rows.unionByName(original_rows)
    first = F.struct("source_row", *values)
    per_key = both.groupBy("resend_file", "original_file", *LINE_KEY).agg(
        F.min(F.when(F.col("side") == "R", first)).alias("r"),
        F.min(F.when(F.col("side") == "O", first)).alias("o"),
    )
    equal = F.lit(True)
    for v in values:
        equal = equal & F.col(f"r.{v}").eqNullSafe(F.col(f"o.{v}"))
    in_both = F.col("r").isNotNull() & F.col("o").isNotNull()
    counts = per_key.groupBy("resend_file", "original_file").agg(
        F.count_if(in_both & equal).alias("same"),
        F.count_if(in_both & ~equal).alias("changed"),
        F.count_if(F.col("o").isNull()).alias("added"),
        F.count_if(F.col("r").isNull()).alias("missing"),
    )
    return pairs.select("resend_file", "original_file").join(counts, ["resend_file", "original_file"], "left").na.fill(0)
