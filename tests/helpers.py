"""Small landing folders built row by row for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from tillhouse.sources.landing import Landing

FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_index", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)
RECORDS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("bill_no", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("product_code", T.StringType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("line_type", T.StringType()),
        T.StructField("ts_epoch", T.LongType()),
        T.StructField("ts_text", T.StringType()),
    ]
)

LANDED = dt.datetime(2024, 1, 2, 2, 0, tzinfo=dt.timezone.utc)


def make_landing(spark, csv=None, parquet=None, empty=(), landed=None) -> Landing:
    """A landing folder from ``{file: [lines]}`` CSV texts and ``{file: [record dicts]}`` Parquet rows."""
    csv = csv or {}
    parquet = parquet or {}
    landed = landed or {}
    files, lines, records = [], [], []
    for name, texts in csv.items():
        files.append((name, sum(len(t.encode()) + 1 for t in texts), landed.get(name, LANDED)))
        lines += [(name, i, t) for i, t in enumerate(texts)]
    for name in empty:
        files.append((name, 0, landed.get(name, LANDED)))
    for name, rows in parquet.items():
        files.append((name, 100 + len(rows), landed.get(name, LANDED)))
        for i, r in enumerate(rows):
            records.append(
                (
                    name,
                    i,
                    r.get("bill_no"),
                    r.get("line_no"),
                    r.get("product_code"),
                    r.get("qty"),
                    r.get("unit_price"),
                    r.get("line_type"),
                    r.get("ts_epoch"),
                    r.get("ts_text"),
                )
            )
    return Landing(
        files=spark.createDataFrame(files, FILES),
        lines=spark.createDataFrame(lines, LINES),
        records=spark.createDataFrame(records, RECORDS),
    )


STANDARD_HEADER = "bill_no,line_no,product_code,qty,unit_price,line_type,ts"
SEMICOLON_HEADER = "bill_no;line_no;item_code;quantity;rate;type;txn_time"
EPOCH_HEADER = "ts,bill_no,line_no,product_code,qty,unit_price,line_type"
