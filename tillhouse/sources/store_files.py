"""Reading store files from the landing tables into typed sales lines.

CSV files come in three dialects, told apart by the header line:

* semicolon: fields split on ';', aliased names (item_code, quantity, rate,
  type, txn_time) and a day-first 'dd-MM-yyyy HH:mm:ss' timestamp;
* epoch: the header starts with 'ts,bill_no' and ts is in epoch seconds;
* standard: any other comma header, canonical names in any order, ts as
  'yyyy-MM-dd HH:mm:ss' or with a 'T'.

Columns bind by header name, never by position, so two files with different
column orders in one job read correctly.  All files of all dialects are parsed
by one plan: each file's header becomes a small layout row (separator and the
position of every canonical column), the layout is joined to the data lines on
``file_name`` and the fields are picked by position.  The layout table has one
row per file; when it is small Spark's adaptive execution broadcasts it,
otherwise the join is a shuffle join whose skewed files are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.fields import BOM, field_at, split_fields, split_raw_by, strip_bom
from tillhouse.functions.parsing import (
    epoch_to_wall_clock,
    parse_day_first,
    parse_epoch,
    parse_int,
    parse_price,
    parse_qty,
    parse_wall_clock,
)
from tillhouse.schema import (
    COLUMN_ALIASES,
    EPOCH,
    PRICE_TYPE,
    QTY_TYPE,
    REQUIRED_CSV_COLUMNS,
    SEMICOLON,
    STANDARD,
)

# Fields of a line that must parse when present.
VALUE_FIELDS = ["bill_no", "line_no", "product_code", "qty", "unit_price", "line_type", "ts"]


def csv_headers(lines: DataFrame) -> DataFrame:
    """Line 0 of every '.csv' file: ``file_name``, ``raw_header`` (BOM removed), ``has_bom``.

    Copies of a line collapse to one row, so this is one row per file.
    """
    first = (
        lines.where((F.col("line_index") == 0) & F.col("file_name").endswith(".csv"))
        .select("file_name", "text")
        .distinct()
    )
    return first.select(
        "file_name",
        strip_bom(F.col("text")).alias("raw_header"),
        F.col("text").startswith(BOM).alias("has_bom"),
    )


def _dialect(header: Column) -> Column:
    return (
        F.when(header.contains(";"), F.lit(SEMICOLON))
        .when(header.startswith("ts,bill_no"), F.lit(EPOCH))
        .otherwise(F.lit(STANDARD))
    )


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def csv_dialects(lines: DataFrame) -> DataFrame:
    """Dialect of every CSV file that has a header line."""
    headers = csv_headers(lines)
    header = _trimmed(F.col("raw_header"))
    return headers.select(
        "file_name",
        header.alias("header"),
        "has_bom",
        _dialect(header).alias("dialect"),
    )


def _canonical_name(name: Column, rename_aliases: bool = True) -> Column:
    """Canonical column for a header field, NULL when the column is dropped."""
    expr = F.when(name.isin(*REQUIRED_CSV_COLUMNS), name)
    if rename_aliases:
        for alias, canonical in COLUMN_ALIASES.items():
            expr = expr.when(name == alias, F.lit(canonical))
    return expr


def _with_separator(headers: DataFrame) -> DataFrame:
    dialect = _dialect(_trimmed(F.col("raw_header")))
    return headers.withColumn("dialect", dialect).withColumn(
        "separator", F.when(dialect == SEMICOLON, F.lit(";")).otherwise(F.lit(","))
    )


def header_columns(lines: DataFrame, rename_aliases: bool = True) -> DataFrame:
    """One row per header column of every CSV file, with the canonical column it feeds."""
    headers = _with_separator(csv_headers(lines))
    exploded = headers.select(
        "file_name",
        F.posexplode(split_raw_by(F.col("raw_header"), F.col("separator"))).alias("pos", "source_name"),
    )
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "source_name",
        _canonical_name(F.col("source_name"), rename_aliases).alias("canonical_name"),
    )


def csv_layouts(lines: DataFrame, rename_aliases: bool = True) -> DataFrame:
    """One row per CSV file: dialect, separator, header width and column positions.

    ``pos_<column>`` is the 1-based position of the first header field naming
    that canonical column, 0 when the header lacks it.
    """
    headers = _with_separator(csv_headers(lines))
    names = F.transform(
        split_raw_by(F.col("raw_header"), F.col("separator")),
        lambda f: F.coalesce(_canonical_name(f, rename_aliases), F.lit("")),
    )
    return headers.select(
        "file_name",
        "has_bom",
        "dialect",
        "separator",
        F.size(names).alias("header_width"),
        *[F.array_position(names, c).cast("int").alias(f"pos_{c}") for c in VALUE_FIELDS],
    )


def missing_required(layout_prefix: str = "pos_") -> Column:
    """True when a layout row lacks any required column."""
    return F.greatest(*[F.col(f"{layout_prefix}{c}") == 0 for c in REQUIRED_CSV_COLUMNS])


def parse_csv_lines(data_lines: DataFrame, layouts: DataFrame, zone: str = "UTC") -> DataFrame:
    """Typed fields of CSV data lines, with a ``bad_value`` flag per line.

    ``data_lines`` holds ``file_name``, ``line_index`` and ``text`` of lines
    after the header; ``layouts`` is :func:`csv_layouts` (or a subset of its
    files).  Empty fields become NULL.  A line is bad when it has more fields
    than its header or a non-empty ts, line_no, qty or unit_price does not
    parse in its dialect.
    """
    joined = data_lines.join(layouts, "file_name")
    # Unquoting once per line, not once per use, keeps Spark's generated code small enough to be compiled.
    fields = split_fields(F.col("text"), F.col("separator"))
    raw = {c: field_at(F.col("_fields"), F.col(f"pos_{c}")) for c in VALUE_FIELDS}
    parsed = joined.select(
        "file_name",
        "line_index",
        "dialect",
        fields.alias("_fields"),
        "header_width",
        *[F.col(f"pos_{c}") for c in VALUE_FIELDS],
    ).select(
        "file_name",
        "line_index",
        "dialect",
        F.size("_fields").alias("width"),
        "header_width",
        *[raw[c].alias(f"raw_{c}") for c in VALUE_FIELDS],
    )
    raw_ts = F.col("raw_ts")
    ts = (
        F.when(F.col("dialect") == SEMICOLON, parse_day_first(raw_ts))
        .when(F.col("dialect") == EPOCH, parse_epoch(raw_ts, zone))
        .otherwise(parse_wall_clock(raw_ts))
    )
    typed = parsed.select(
        "file_name",
        "line_index",
        "dialect",
        "width",
        "header_width",
        "raw_ts",
        "raw_line_no",
        "raw_qty",
        "raw_unit_price",
        F.col("raw_bill_no").alias("bill_no"),
        F.col("raw_product_code").alias("product_code"),
        F.col("raw_line_type").alias("line_type"),
        ts.alias("ts"),
        parse_int(F.col("raw_line_no")).alias("line_no"),
        parse_qty(F.col("raw_qty")).alias("qty"),
        parse_price(F.col("raw_unit_price")).alias("unit_price"),
    )
    unparsed = [
        F.col(f"raw_{c}").isNotNull() & F.col(c).isNull() for c in ("ts", "line_no", "qty", "unit_price")
    ]
    bad = (F.col("width") > F.col("header_width")) | F.greatest(*unparsed)
    return typed.withColumn("bad_value", F.coalesce(bad, F.lit(False)))


def parse_parquet_records(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Typed Parquet sales rows, with a ``bad_value`` flag per row.

    ts comes from ``ts_epoch`` (epoch seconds shown in ``zone``) when set,
    else from ``ts_text``.  qty and unit_price are rounded half up to the
    column scale.  A row is bad when ts_text, line_no, qty or unit_price is
    present but cannot be represented.
    """
    ts_text = parse_wall_clock(F.col("ts_text"))
    ts = F.when(F.col("ts_epoch").isNotNull(), epoch_to_wall_clock(F.col("ts_epoch"), zone)).otherwise(ts_text)
    line_no = F.col("line_no").try_cast("int")
    qty = F.col("qty").try_cast(QTY_TYPE)
    price = F.col("unit_price").try_cast(PRICE_TYPE)
    bad = (
        (F.col("ts_epoch").isNull() & F.col("ts_text").isNotNull() & ts_text.isNull())
        | (F.col("line_no").isNotNull() & line_no.isNull())
        | (F.col("qty").isNotNull() & qty.isNull())
        | (F.col("unit_price").isNotNull() & price.isNull())
    )
    return records.select(
        "file_name",
        "row_index",
        "bill_no",
        line_no.alias("line_no"),
        "product_code",
        qty.alias("qty"),
        price.alias("unit_price"),
        "line_type",
        ts.alias("ts"),
        F.coalesce(F.col("ts_epoch").cast("string"), F.col("ts_text")).alias("raw_ts"),
        F.coalesce(bad, F.lit(False)).alias("bad_value"),
    )
