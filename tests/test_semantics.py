"""Edge cases of the load semantics, on landing folders built row by row.

All store files, bills and amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import EPOCH_HEADER, SEMICOLON_HEADER, STANDARD_HEADER, make_landing
from tillhouse.functions.money import signed_amount
from tillhouse.operators.dedup import conflicting_duplicates, duplicate_count, keep_first, resend_file_diff
from tillhouse.operators.normalize import LoadPlan
from tillhouse.plans import audit
from tillhouse.plans.ingest import lake_lines

BOM = "﻿"


def rows_by(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_three_dialects_give_one_wall_clock(spark):
    landing = make_landing(
        spark,
        csv={
            "SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, "B1,1,P7,2,49.50,SALE,2024-01-01T10:00:00"],
            "SALES_S06_20240101_T0001.csv": [SEMICOLON_HEADER, "B1;1;P7;2;49.50;SALE;01-01-2024 10:00:00"],
            "SALES_S10_20240101_T0001.csv": [EPOCH_HEADER, "1704103200,B1,1,P7,2,49.50,SALE"],
        },
    )
    rows = LoadPlan(landing).union().collect()
    assert len(rows) == 3
    assert {r.ts for r in rows} == {dt.datetime(2024, 1, 1, 10, 0)}
    assert {(r.qty, r.unit_price, r.product_code) for r in rows} == {(Decimal("2.000"), Decimal("49.50"), "P7")}


def test_epoch_shown_in_a_zone(spark):
    landing = make_landing(spark, csv={"SALES_S10_20240101_T0001.csv": [EPOCH_HEADER, "1704103200,B1,1,P7,2,49.50,SALE"]})
    (row,) = LoadPlan(landing, zone="Asia/Kolkata").union().collect()
    assert row.ts == dt.datetime(2024, 1, 1, 15, 30)


def test_bom_header_and_column_order_bind_by_name(spark):
    landing = make_landing(
        spark,
        csv={
            "SALES_S10_20240101_T0001.csv": [BOM + EPOCH_HEADER, "1704103200,B1,1,P7,2,49.50,SALE"],
            "SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, "B1,1,P7,3,10.00,SALE,2024-01-01 09:00:00"],
            "SALES_S02_20240101_T0001.csv": [
                "ts,product_code,bill_no,line_no,qty,unit_price,line_type",
                "2024-01-01 09:00:00,P7,B1,1,3,10.00,SALE",
            ],
        },
    )
    plan = LoadPlan(landing)
    dialects = {r.file_name: r.dialect for r in plan.layouts().collect()}
    assert dialects["SALES_S10_20240101_T0001.csv"] == "epoch"
    got = rows_by(plan.union(), "store_id", "bill_no", "line_no", "product_code", "qty", "unit_price")
    assert ("S02", "B1", 1, "P7", Decimal("3.000"), Decimal("10.00")) in got
    assert ("S01", "B1", 1, "P7", Decimal("3.000"), Decimal("10.00")) in got


def test_quoted_note_column_with_commas_is_dropped(spark):
    landing = make_landing(
        spark,
        csv={
            "SALES_S01_20240101_T0001.csv": [
                STANDARD_HEADER + ",note",
                'B1,1,P7,2,5.00,SALE,2024-01-01 10:00:00,"paid part cash, part card, said ""thanks"""',
                "B1,2,P8,1,5.00,SALE,2024-01-01 10:00:01,",
            ]
        },
    )
    rows = LoadPlan(landing).union().collect()
    assert sorted(r.line_no for r in rows) == [1, 2]
    assert LoadPlan(landing).rejected().count() == 0


def test_after_midnight_line_keeps_file_date(spark):
    landing = make_landing(
        spark, csv={"SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, "B9,1,P7,1,5.00,SALE,2024-01-02 00:30:00"]}
    )
    lines = lake_lines(LoadPlan(landing))
    (row,) = lines.collect()
    assert row.business_date == dt.date(2024, 1, 1)
    (late,) = audit.after_midnight_lines(lines).collect()
    assert late.day_offset == 1


def test_resend_loses_but_adds_new_lines(spark):
    original = [STANDARD_HEADER, "B1,1,P7,2,5.00,SALE,2024-01-01 10:00:00", "B1,2,P8,1,5.00,SALE,2024-01-01 10:00:01"]
    resend = [
        STANDARD_HEADER,
        "B1,1,P7,3,5.00,SALE,2024-01-01 10:00:00",
        "B1,2,P8,1,5.00,SALE,2024-01-01 10:00:01",
        "B1,3,P9,1,5.00,SALE,2024-01-01 10:00:02",
    ]
    landing = make_landing(
        spark, csv={"SALES_S01_20240101_T0001.csv": original, "SALES_S01_20240101_T0001_V2.csv": resend}
    )
    plan = LoadPlan(landing)
    lake = {r.line_no: (r.qty, r.source_file) for r in keep_first(plan.union()).collect()}
    assert lake[1] == (Decimal("2.000"), "SALES_S01_20240101_T0001.csv")
    assert lake[3][1] == "SALES_S01_20240101_T0001_V2.csv"
    (d,) = resend_file_diff(plan.union(), plan.accepted()).collect()
    assert (d.same, d.changed, d.added, d.missing) == (1, 1, 1, 0)
    (c,) = conflicting_duplicates(plan.union()).collect()
    assert (c.line_no, c.copies, c.versions, c.kept_file) == (1, 2, 2, "SALES_S01_20240101_T0001.csv")


def test_key_has_no_date_but_has_store(spark):
    landing = make_landing(
        spark,
        csv={
            "SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00"],
            "SALES_S01_20240102_T0001.csv": [STANDARD_HEADER, "B1,1,P8,1,6.00,SALE,2024-01-02 10:00:00"],
            "SALES_S02_20240101_T0001.csv": [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00"],
        },
    )
    lake = rows_by(lake_lines(LoadPlan(landing)), "store_id", "business_date")
    assert lake == [("S01", dt.date(2024, 1, 1)), ("S02", dt.date(2024, 1, 1))]


def test_first_row_in_file_and_csv_over_parquet_twin(spark):
    landing = make_landing(
        spark,
        csv={
            "SALES_S01_20240101_T0001.csv": [
                STANDARD_HEADER,
                "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00",
                "B1,1,P7,9,5.00,SALE,2024-01-01 10:00:00",
            ]
        },
        parquet={
            "SALES_S01_20240101_T0001.parquet": [
                dict(bill_no="B1", line_no=1, product_code="P7", qty=4.0, unit_price=5.0, line_type="SALE", ts_text="2024-01-01 10:00:00")
            ]
        },
    )
    plan = LoadPlan(landing)
    (row,) = keep_first(plan.union()).collect()
    assert (row.source_file, row.source_row, row.qty) == ("SALES_S01_20240101_T0001.csv", 1, Decimal("1.000"))
    (dc,) = duplicate_count(plan.union()).collect()
    assert (dc.rows, dc.distinct_keys, dc.duplicates) == (3, 1, 2)


def test_null_keys_compare_equal(spark):
    landing = make_landing(
        spark,
        parquet={
            "SALES_S13_20240101_T0001.parquet": [
                dict(bill_no="B1", line_no=None, product_code="P7", qty=1.0, unit_price=5.0, line_type="SALE", ts_epoch=1704103200),
                dict(bill_no="B1", line_no=None, product_code="P8", qty=1.0, unit_price=5.0, line_type="SALE", ts_epoch=1704103200),
            ]
        },
    )
    (row,) = lake_lines(LoadPlan(landing)).collect()
    assert row.product_code == "P7"


def test_copies_of_a_landed_line_count_once(spark):
    base = make_landing(spark, csv={"SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00"]})
    doubled = type(base)(files=base.files, lines=base.lines.unionByName(base.lines), records=base.records)
    plan = LoadPlan(doubled)
    assert plan.union().count() == 1
    assert lake_lines(plan).count() == 1
    (a,) = audit.file_audit(doubled).collect()
    assert (a.rows, a.status) == (1, "ok")


@pytest.mark.parametrize(
    "name,lines,reason",
    [
        ("SALES-S01-20240101_T0001.csv", [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00"], "bad_name"),
        ("SALES_S01_01012024_T0001.csv", [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00"], "bad_name"),
        ("SALES_S01_20240231_T0001.csv", [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00"], "bad_name"),
        ("SALES_S06_20240101_T0001.csv", ["bill_no;line_no;item_code;quantity;rate;txn_time", "B1;1;P7;1;5;01-01-2024 10:00:00"], "missing_column"),
        ("SALES_S01_20240101_T0001.csv", [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,31/31/2023 25:61"], "bad_value"),
        ("SALES_S01_20240101_T0001.csv", [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00,extra"], "bad_value"),
        ("SALES_S01_20240101_T0001.csv", [STANDARD_HEADER, "B1,1.5,P7,1,5.00,SALE,2024-01-01 10:00:00"], "bad_value"),
        ("SALES_S01_20240101_T0001.csv", [STANDARD_HEADER, "B1,1,P7,abc,5.00,SALE,2024-01-01 10:00:00"], "bad_value"),
    ],
)
def test_rejection_rules(spark, name, lines, reason):
    landing = make_landing(spark, csv={name: lines})
    got = {r.file_name: r.reason for r in LoadPlan(landing).rejected().collect()}
    assert got == {name: reason}


def test_empty_files_and_non_sales_files(spark):
    landing = make_landing(
        spark,
        csv={"notes_T01.txt": ["till drawer short by 40"], "SALES_S01_20240101_T0001.csv": [STANDARD_HEADER]},
        empty=["SALES_S01_20240102_T0001.csv"],
    )
    plan = LoadPlan(landing)
    assert {r.file_name: r.reason for r in plan.rejected().collect()} == {"SALES_S01_20240102_T0001.csv": "empty"}
    assert plan.manifest().count() == 2
    assert plan.union().count() == 0


def test_empty_fields_are_null_and_missing_trailing_fields_too(spark):
    landing = make_landing(
        spark,
        csv={"SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, "B1,1,P7,1,5.00,,2024-01-01 10:00:00", "B1,2,P7,1,5.00"]},
    )
    rows = {r.line_no: r for r in LoadPlan(landing).union().collect()}
    assert rows[1].line_type is None
    assert rows[2].line_type is None and rows[2].ts is None


def test_signed_amount_rules(spark):
    data = [("SALE", "2"), ("RETURN", "-1"), ("discount", "1"), ("DISCOUNT", "-1"), ("OTHER", "5"), (None, "1"), (" SALE", "1")]
    df = spark.createDataFrame(data, "line_type string, qty string").select(
        "line_type", F.col("qty").cast("decimal(12,3)").alias("qty"), F.lit("10").cast("decimal(18,2)").alias("unit_price")
    )
    out = df.agg(
        F.sum(signed_amount()).alias("net"),
        F.sum(F.col("qty") * F.col("unit_price")).alias("billed"),
    ).first()
    assert out.net == Decimal("-10.00000")
    assert out.billed == Decimal("80.00000")


def test_file_audit_with_and_without_alias_renaming(spark):
    landing = make_landing(
        spark,
        csv={
            "SALES_S06_20240101_T0001.csv": [SEMICOLON_HEADER, "B1;1;P7;1;5;SALE;01-01-2024 10:00:00"],
            "SALES_S01_20240101_T0001.csv": [STANDARD_HEADER, "B1,1,P7,1,5.00,SALE,2024-01-01 10:00:00,x"],
        },
    )
    raw = {r.file_name: (r.rows, r.status) for r in audit.file_audit(landing).collect()}
    assert raw == {"SALES_S06_20240101_T0001.csv": (1, "missing_line_type"), "SALES_S01_20240101_T0001.csv": (None, "unreadable")}
    renamed = {r.file_name: r.status for r in audit.file_audit(landing, rename_aliases=True).collect()}
    assert renamed["SALES_S06_20240101_T0001.csv"] == "ok"
    assert audit.line_type_counts(landing, rename_aliases=True).collect()[0].asDict() == {"line_type": "SALE", "lines": 1}
