"""Audits of landed files and of lake lines.

The raw profile (:func:`file_audit`) is tolerant: it never fails on a bad
file, it records what is wrong with it.  Line audits list the lake lines that
reports drop or count twice, so that gaps between reports can be explained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.fields import field_at, split_fields, split_raw_by
from tillhouse.operators.normalize import spread
from tillhouse.operators.temporal import effective_price_join, product_version_join
from tillhouse.session import stored
from tillhouse.sources.landing import Landing, file_manifest, with_name_metadata
from tillhouse.sources.store_files import csv_layouts

LINE_ID = ["store_id", "bill_no", "line_no", "business_date"]


def _profile(landing: Landing, rename_aliases: bool) -> tuple[DataFrame, DataFrame]:
    """Per-file status of the manifest CSV files, and the layouts used."""
    files = file_manifest(landing.files).where(F.col("format") == "csv").select("file_name")
    layouts = stored(csv_layouts(landing.lines, rename_aliases=rename_aliases), "layouts")
    data = (
        spread(landing.lines.where(F.col("line_index") >= 1).select("file_name", "line_index", "text"))
        .join(layouts.select("file_name", "separator"), "file_name")
        .select("file_name", "line_index", F.size(split_raw_by(F.col("text"), F.col("separator"))).alias("width"))
    )
    # A line table holds every line position of a file and copies repeat a
    # position, so the largest index counts the data lines; one partial
    # aggregation per file.
    per_file = data.groupBy("file_name").agg(
        F.max("line_index").cast("bigint").alias("rows"), F.max("width").alias("widest")
    )
    prof = files.join(layouts, "file_name", "left").join(per_file, "file_name", "left")
    unreadable = F.col("header_width").isNull() | (F.coalesce(F.col("widest"), F.lit(0)) > F.col("header_width"))
    status = (
        F.when(unreadable, F.lit("unreadable"))
        .when(F.col("pos_line_type") == 0, F.lit("missing_line_type"))
        .otherwise(F.lit("ok"))
    )
    rows = F.when(~unreadable, F.coalesce(F.col("rows"), F.lit(0))).cast("bigint")
    return prof.select("file_name", rows.alias("rows"), status.alias("status")), layouts


def file_audit(landing: Landing, rename_aliases: bool = False) -> DataFrame:
    """Row count and status of every landed CSV file: ok, unreadable or missing_line_type.

    A file is unreadable when it has no header line or a data line has more
    fields than its header; then its row count is NULL.  Without
    ``rename_aliases`` (a plain profile of the headers as written) a semicolon file's
    ``type`` column does not count as a line type column.
    """
    return _profile(landing, rename_aliases)[0]


def raw_profile_totals(audit: DataFrame) -> DataFrame:
    """CSV files, total rows and files with errors of a :func:`file_audit`."""
    return audit.agg(
        F.count(F.lit(1)).alias("csv_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count_if(F.col("status") != "ok").alias("files_with_errors"),
    )


def line_type_counts(landing: Landing, rename_aliases: bool = False) -> DataFrame:
    """Lines per raw line type value across the CSV files whose profile is ok.

    Values are counted exactly as written (case and blanks count), quotes
    removed; empty values are not counted.
    """
    audit, layouts = _profile(landing, rename_aliases)
    ok = audit.where(F.col("status") == "ok").select("file_name")
    usable = stored(layouts.join(ok, "file_name", "left_semi").select("file_name", "separator", "pos_line_type"), "layouts")
    lines = (
        landing.lines.where(F.col("line_index") >= 1)
        .select("file_name", "line_index", "text")
        .distinct()
        .join(usable, "file_name")
    )
    value = field_at(split_fields(F.col("text"), F.col("separator")), F.col("pos_line_type"))
    # Null values are dropped after grouping so the split runs once per line.
    counts = lines.select(value.alias("line_type")).groupBy("line_type").agg(F.count(F.lit(1)).alias("lines"))
    return counts.where(F.col("line_type").isNotNull())


def late_drops(files: DataFrame, max_days: int = 2) -> DataFrame:
    """Sales files that landed more than ``max_days`` after their business date.

    Lateness counts days from the business date to the UTC calendar date of
    the landing time.
    """
    landed_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("modified_at")) / 86400).cast("int"))
    return (
        with_name_metadata(file_manifest(files))
        .where(F.col("business_date").isNotNull())
        .select("file_name", "business_date", "modified_at", F.datediff(landed_day, F.col("business_date")).alias("days_late"))
        .where(F.col("days_late") > max_days)
    )


def after_midnight_lines(lines: DataFrame) -> DataFrame:
    """Lines whose timestamp falls on another day than their file's business date."""
    offset = F.datediff(F.to_date(F.col("ts")), F.col("business_date"))
    return lines.where(F.col("ts").isNotNull() & (F.to_date(F.col("ts")) != F.col("business_date"))).select(
        "store_id", "bill_no", "line_no", "business_date", "ts", offset.alias("day_offset")
    )


def orphan_store_lines(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Lines of stores missing from the store master, per store."""
    known = stores.select("store_id").distinct()
    return (
        lines.join(known, "store_id", "left_anti")
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
    )


def unmatched_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines no product version covers on their business date, with the reason.

    'unknown_code' when no product has the line's code (NULL codes included),
    else 'no_version_on_date'.
    """
    base = lines.select(*LINE_ID, "product_code")
    matched = (
        product_version_join(base, products, keep=LINE_ID + ["product_code"])
        .select(*[F.col(c).alias(f"_m_{c}") for c in LINE_ID])
        .distinct()
    )
    codes = products.select(F.col("product_code").alias("_code")).distinct()
    unmatched = base.join(matched, [base[c].eqNullSafe(matched[f"_m_{c}"]) for c in LINE_ID], "left_anti")
    known = unmatched.join(codes, unmatched["product_code"] == codes["_code"], "left_semi").withColumn(
        "reason", F.lit("no_version_on_date")
    )
    unknown = unmatched.join(codes, unmatched["product_code"] == codes["_code"], "left_anti").withColumn(
        "reason", F.lit("unknown_code")
    )
    return known.unionByName(unknown).select(*LINE_ID[:3], "business_date", "product_code", "reason")


def overlapping_version_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines matching two or more product versions on their business date."""
    base = lines.select(*LINE_ID, "product_code")
    matches = product_version_join(base, products, keep=LINE_ID + ["product_code"])
    return (
        matches.groupBy(*LINE_ID, "product_code")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
        .select("store_id", "bill_no", "line_no", "business_date", "product_code", "versions")
    )


def unpriced_lines(lines: DataFrame, products: DataFrame, price_revisions: DataFrame) -> DataFrame:
    """Lines with a product version but no list price in force for any of its versions."""
    base = lines.select(*LINE_ID, "product_code")
    versioned = product_version_join(base, products, keep=LINE_ID + ["product_code"])
    priced = effective_price_join(versioned, price_revisions)
    per_line = versioned.select(*LINE_ID, "product_code").distinct()
    has_price = priced.select(*[F.col(c).alias(f"_p_{c}") for c in LINE_ID]).distinct()
    return per_line.join(
        has_price, [per_line[c].eqNullSafe(has_price[f"_p_{c}"]) for c in LINE_ID], "left_anti"
    )
