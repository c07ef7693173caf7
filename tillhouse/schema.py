"""Canonical column names, types and vocabularies of the sales warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

QTY_TYPE = T.DecimalType(12, 3)
PRICE_TYPE = T.DecimalType(18, 2)
MONEY_TYPE = T.DecimalType(38, 2)
# qty * price: the exact product of the two column types.
AMOUNT_TYPE = T.DecimalType(31, 5)

# The ten columns of a lake line, in their stored order.
LAKE_COLUMNS = [
    "store_id",
    "business_date",
    "ts",
    "bill_no",
    "line_no",
    "product_code",
    "qty",
    "unit_price",
    "line_type",
    "source_file",
]

# The columns a fingerprint covers: the lake line without its provenance.
BUSINESS_COLUMNS = [c for c in LAKE_COLUMNS if c != "source_file"]

# A normalised source line also carries its 1-based position in its file.
UNION_COLUMNS = LAKE_COLUMNS + ["source_row"]

# A sales line is identified by store, bill number and line number.
LINE_KEY = ["store_id", "bill_no", "line_no"]

# Directory levels of the lake, from the top.
PARTITION_COLUMNS = ["year", "month", "store"]

# Header names that some store systems use, mapped to the canonical names.
COLUMN_ALIASES = {
    "item_code": "product_code",
    "quantity": "qty",
    "rate": "unit_price",
    "type": "line_type",
    "txn_time": "ts",
}

# Columns every CSV header must provide once aliases are applied.
REQUIRED_CSV_COLUMNS = [
    "bill_no",
    "line_no",
    "product_code",
    "qty",
    "unit_price",
    "line_type",
    "ts",
]

UNION_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.StringType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("bill_no", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("qty", QTY_TYPE),
        T.StructField("unit_price", PRICE_TYPE),
        T.StructField("line_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.IntegerType()),
    ]
)

# Dialect names of the store CSV files.
STANDARD = "standard"
SEMICOLON = "semicolon"
EPOCH = "epoch"

# Reasons a landed file is rejected, in the order the rules are checked.
REJECT_REASONS = ["bad_name", "empty", "missing_column", "bad_value"]
