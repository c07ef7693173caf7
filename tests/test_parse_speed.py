"""Line parsing stays small enough for the Java compiler. Store files here are made up for the tests."""

import re

from pyspark.sql import functions as F

from helpers import EPOCH_HEADER, SEMICOLON_HEADER, make_landing
from tillhouse.functions.fields import split_fields, split_raw_by, unquote
from tillhouse.plans.audit import line_type_counts
from tillhouse.sources.store_files import csv_layouts, parse_csv_lines

#: Java never compiles a method with more bytes of bytecode; it then runs several times slower.
LARGEST_COMPILED_METHOD = 8000


def largest_method(df, capsys) -> int:
    capsys.readouterr()
    df.explain("codegen")
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))


def test_generated_parsers_can_be_compiled(spark, capsys):
    csv = {
        "SALES_S01_20240101_T0001.csv": [SEMICOLON_HEADER, "B1;1;P1;1;2.00;SALE;01-01-2024 10:00:00"],
        "SALES_S01_20240102_T0001.csv": [EPOCH_HEADER, "1704103200,B2,1,P1,1,2.00,SALE"],
    }
    landing = make_landing(spark, csv=csv)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    # An adaptive plan has no generated code to show before it runs.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = parse_csv_lines(landing.lines.where("line_index >= 1"), csv_layouts(landing.lines))
        assert 0 < largest_method(lines, capsys) <= LARGEST_COMPILED_METHOD
        assert 0 < largest_method(line_type_counts(landing, rename_aliases=True), capsys) <= LARGEST_COMPILED_METHOD
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_only_quoted_lines_need_the_regular_expression(spark):
    """A line without quotes is cut at its separators, with the same fields."""
    texts = ["a,b,,c;d,", ",", "", "a;b,;;", 'a,"b,;c",d', None]
    rows = spark.createDataFrame([(text, separator) for text in texts for separator in (",", ";")], "text string, separator string")
    fields = split_fields(F.col("text"), F.col("separator"))
    slow = F.transform(split_raw_by(F.col("text"), F.col("separator")), unquote)
    assert rows.where(~fields.eqNullSafe(slow)).isEmpty()
    assert "split(text" in rows.select(fields)._jdf.queryExecution().optimizedPlan().toString()
