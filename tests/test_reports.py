"""Point-in-time joins, revenue reports and reconciliation on hand-built rows.

Products, prices, sales and ledger amounts here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from tillhouse.operators.temporal import effective_price_join, product_version_join
from tillhouse.plans import reconcile, reports

D = dt.date

LINE_SCHEMA = "store_id string, business_date date, ts timestamp_ntz, bill_no string, line_no int, product_code string, qty decimal(12,3), unit_price decimal(18,2), line_type string, source_file string"
PRODUCTS = "product_sk bigint, product_code string, product_name string, category_id bigint, valid_from date, valid_to date"
PRICES = "product_sk bigint, selling_price decimal(18,2), effective_from date, effective_to date"


def line(n, day, code="P1", qty="1", price="10.00", kind="SALE", store="S01"):
    return (store, day, None, f"B{n}", 1, code, Decimal(qty), Decimal(price), kind, "f.csv")


def test_version_join_boundary_gap_overlap_and_null_end(spark):
    products = spark.createDataFrame(
        [
            (1, "P1", "a", 1, D(2024, 1, 1), D(2024, 2, 1)),
            (2, "P1", "a", 2, D(2024, 2, 1), D(2024, 3, 1)),
            (3, "P1", "a", 3, D(2024, 3, 5), D(2024, 4, 1)),
            (4, "P1", "a", 4, D(2024, 3, 20), None),
        ],
        PRODUCTS,
    )
    lines = spark.createDataFrame(
        [line(1, D(2024, 2, 1)), line(2, D(2024, 3, 2)), line(3, D(2024, 3, 25)), line(4, D(2024, 5, 1))], LINE_SCHEMA
    )
    got = sorted((r.bill_no, r.product_sk) for r in product_version_join(lines, products).collect())
    assert got == [("B1", 2), ("B3", 3)]
    opened = sorted((r.bill_no, r.product_sk) for r in product_version_join(lines, products, null_end_open=True).collect())
    assert opened == [("B1", 2), ("B3", 3), ("B3", 4), ("B4", 4)]


def test_overlap_counts_twice_and_plan_has_no_nested_loop(spark):
    products = spark.createDataFrame(
        [(1, "P1", "a", 1, D(2024, 1, 1), D(2024, 3, 1)), (2, "P1", "a", 2, D(2024, 2, 1), D(9999, 12, 31))], PRODUCTS
    )
    prices = spark.createDataFrame(
        [(1, Decimal("3.00"), D(2024, 1, 1), D(9999, 12, 31)), (2, Decimal("4.00"), D(2024, 1, 1), None)], PRICES
    )
    lines = spark.createDataFrame([line(1, D(2024, 2, 10), qty="2")], LINE_SCHEMA)
    joined = effective_price_join(product_version_join(lines, products), prices)
    assert [r.selling_price for r in joined.collect()] == [Decimal("3.00")]
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan


def test_historical_price_periods_in_one_pass(spark):
    products = spark.createDataFrame([(1, "P1", "a", 1, D(2024, 1, 1), D(9999, 12, 31))], PRODUCTS)
    prices = spark.createDataFrame(
        [(1, Decimal("3.00"), D(2024, 1, 1), D(2024, 3, 15)), (1, Decimal("5.00"), D(2024, 3, 15), D(9999, 12, 31))],
        PRICES,
    )
    lines = spark.createDataFrame(
        [line(1, D(2024, 3, 1), qty="2"), line(2, D(2024, 3, 20), qty="1"), line(3, D(2024, 6, 1))], LINE_SCHEMA
    )
    out = reports.revenue_at_historical_price(
        lines, products, prices, [("2024-03-01", "2024-04-01"), ("2024-11-01", "2024-12-01")]
    ).collect()
    assert [(r.period_start, r.revenue_at_historical_price) for r in out] == [
        (D(2024, 3, 1), Decimal("11.00")),
        (D(2024, 11, 1), None),
    ]


def test_store_category_report_sorted_and_rounded_after_summing(spark):
    stores = spark.createDataFrame([("S01", "One "), ("S02", "Two")], "store_id string, store_name string")
    cats = spark.createDataFrame([(1, "B"), (2, "A")], "category_id bigint, category_name string")
    products = spark.createDataFrame(
        [(1, "P1", "a", 1, D(2024, 1, 1), D(9999, 12, 31)), (2, "P2", "b", 2, D(2024, 1, 1), D(9999, 12, 31))], PRODUCTS
    )
    lines = spark.createDataFrame(
        [
            line(1, D(2024, 10, 1), qty="0.333", price="0.01"),
            line(2, D(2024, 10, 2), qty="0.333", price="0.01"),
            line(3, D(2024, 10, 3), code="P2", kind="VOID"),
            line(4, D(2024, 11, 1)),
            line(5, D(2024, 10, 3), store="S99"),
        ],
        LINE_SCHEMA,
    )
    out = reports.revenue_by_store_category(lines, stores, products, cats).collect()
    assert [(r.store_id, r.store_name, r.category_name, r.revenue) for r in out] == [
        ("S01", "One ", "A", Decimal("10.00")),
        ("S01", "One ", "B", Decimal("0.01")),
    ]


def test_reconcile_gaps_null_months_and_repeats(spark):
    lines = spark.createDataFrame(
        [
            line(1, D(2024, 1, 5), price="100.00"),
            line(2, D(2024, 2, 5), price="100.00"),
            line(3, D(2024, 4, 5), price="100.00"),
        ],
        LINE_SCHEMA,
    )
    ledger = spark.createDataFrame(
        [("2024-01", 100.0), ("2024-02", 100.01), ("2024-03", 50.0), ("2024-01", 100.004), ("2024-02", 99.995)],
        T.StructType([T.StructField("month", T.StringType()), T.StructField("revenue_inr", T.DoubleType())]),
    )
    out = reconcile.reconcile_monthly(reports.monthly_net_revenue(lines), ledger).collect()
    got = sorted((r.month, r.finance_revenue, r.calculated_revenue, r.difference, r.status) for r in out)
    assert got == [
        ("2024-01", Decimal("100.00"), Decimal("100.00"), Decimal("0.00"), "MATCH"),
        ("2024-01", Decimal("100.00"), Decimal("100.00"), Decimal("0.00"), "MATCH"),
        ("2024-02", Decimal("100.00"), Decimal("100.00"), Decimal("0.00"), "MATCH"),
        ("2024-02", Decimal("100.01"), Decimal("100.00"), Decimal("-0.01"), "MISMATCH"),
        ("2024-03", Decimal("50.00"), None, None, "MISMATCH"),
    ]
    (s,) = reconcile.reconcile_summary(reconcile.reconcile_monthly(reports.monthly_net_revenue(lines), ledger)).collect()
    assert (s.months_checked, s.matches, s.mismatches) == (5, 3, 2)


def test_approx_bills_within_five_percent(spark, data_dir):
    from pyspark.sql import functions as F

    from tillhouse import jobs

    root = f"{data_dir}/sf0.01"
    est = reports.approx_bills_per_store_month(jobs._lines(spark, root))
    exact = jobs._lines(spark, root).groupBy("store_id", F.date_format("business_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("bill_no").alias("exact")
    )
    rows = est.join(exact, ["store_id", "month"]).collect()
    assert rows
    for r in rows:
        assert abs(r.bills_estimate - r.exact) <= 0.05 * r.exact
