"""Restatements, gaps, baskets, forecasts and the nightly refresh against plain Python restatements."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from helpers import STANDARD_HEADER, make_landing

from tillhouse.operators.normalize import LoadPlan
from tillhouse.operators.price_history import price_history
from tillhouse.plans import refresh
from tillhouse.plans.baskets import bought_together
from tillhouse.plans.coverage import missing_store_days
from tillhouse.plans.forecast import forecast_store_revenue
from tillhouse.plans.lake import read_lake
from tillhouse.plans.restatements import explain_ledger_gap, revenue_as_known
from tillhouse.schema import LAKE_COLUMNS
from tillhouse.sources.landing import Landing, read_table

DAY = dt.timedelta(days=1)


def net(row, trim=False):
    kind = (row.line_type or "").upper()
    kind = kind.strip(" ") if trim else kind
    if kind not in ("SALE", "RETURN", "DISCOUNT"):
        return Decimal(0)
    if row.qty is None or row.unit_price is None:
        return None
    amount = row.qty * row.unit_price
    return -abs(amount) if kind == "DISCOUNT" else amount


def monthly(rows, trim=False):
    amounts = defaultdict(list)
    for row in rows:
        amounts[f"{row.business_date:%Y-%m}"].append(net(row, trim))
    sums = {m: [a for a in found if a is not None] for m, found in amounts.items()}
    return {m: sum(a).quantize(Decimal("0.01"), ROUND_HALF_UP) if a else None for m, a in sums.items()}


def winners(rows, key, last=False):
    best = {}
    for row in sorted(rows, key=lambda r: (r.source_file.encode(), r.source_row), reverse=last):
        best.setdefault(key(row), row)
    return best.values()


def line_key(row):
    return row.store_id, row.bill_no, row.line_no


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    landing = Landing.read(spark, f"{data_dir}/sf0.001")
    rows = LoadPlan(landing).union().collect()
    return landing, rows, {r.file_name: r.modified_at for r in landing.files.collect()}


def test_revenue_as_known(landed):
    landing, rows, landed_at = landed
    found = {(r.as_of, r.month): (r.calculated_revenue, r.change) for r in revenue_as_known(landing).collect()}
    sales = [t for name, t in landed_at.items() if name.endswith((".csv", ".parquet"))]
    expected, before, as_of = {}, {}, dt.datetime(min(sales).year, min(sales).month, 1)
    while as_of <= max(sales):
        as_of = (as_of + 32 * DAY).replace(day=1)
        now = monthly(winners([r for r in rows if landed_at[r.source_file] < as_of], line_key))
        for month, value in now.items():
            old = before.get(month)
            expected[as_of.date(), month] = (value, None if value is None or old is None else value - old)
        before = now
    assert found == expected


def test_explain_ledger_gap(spark, data_dir, landed):
    landing, rows, _ = landed
    ledger = read_table(spark, f"{data_dir}/sf0.001", "finance_ledger")
    by_day = lambda r: (*line_key(r), r.business_date)
    booked, reused = monthly(winners(rows, line_key)), monthly(winners(rows, by_day))
    corrected = winners(rows, by_day, last=True)
    states = [booked, reused, monthly(corrected), monthly(corrected, trim=True)]
    found = explain_ledger_gap(landing, ledger).collect()
    assert len(found) == ledger.count()
    for row in found:
        values = [state.get(row.month) for state in states]
        minus = lambda a, b: None if a is None or b is None else a - b
        assert row.calculated_revenue == values[0]
        effects = [minus(b, a) for a, b in zip(values, values[1:])]
        assert [row.reused_bills, row.corrections, row.padded_types] == effects
        assert row.unexplained == minus(values[3], row.finance_revenue)


def test_price_history_day_by_day(spark):
    rng = random.Random(7)
    start = dt.date(2024, 1, 1)
    day = lambda: start + rng.randrange(60) * DAY
    products = [(i, f"P{i % 12}" if i % 20 else None, i % 5, day() if i % 17 else None, rng.choice([None, day(), day()])) for i in range(1, 60)]
    revisions = [(rng.randrange(1, 60), rng.choice([None, Decimal("1.50"), Decimal("2.00"), Decimal("3.25")]), rng.choice([None] + [day()] * 9), day()) for _ in range(200)]
    history = price_history(
        spark.createDataFrame(products, "product_sk long, product_code string, category_id long, valid_from date, valid_to date"),
        spark.createDataFrame(revisions, "product_sk long, selling_price decimal(18,2), effective_from date, effective_to date"),
    ).collect()
    found = {}
    for r in history:
        for i in range(min((r.valid_to - r.valid_from).days, 100)):
            assert found.setdefault((r.product_code, r.valid_from + i * DAY), r) is r
    for code in {p[1] for p in products if p[1]}:
        versions = sorted((p[3], p[0], p[2], p[4]) for p in products if p[1] == code and p[3])
        for i in range(70) if versions else ():
            today = start + i * DAY
            current = [v for v in versions if v[0] <= today]
            if not current or today >= (versions[-1][3] or dt.date.max):
                assert (code, today) not in found
                continue
            prices = [(r[2], r[1]) for r in revisions if r[0] == current[-1][1] and r[1] and r[2] and r[2] <= today]
            row = found[code, today]
            assert (row.product_sk, row.category_id, row.selling_price) == (*current[-1][1:3], max(prices)[1] if prices else None)
    spans = sorted((r.product_code, r.valid_from, r.valid_to, r.product_sk, str(r.selling_price)) for r in history)
    assert not [1 for a, b in zip(spans, spans[1:]) if a[0] == b[0] and a[2] == b[1] and a[3:] == b[3:]]


def test_missing_store_days(spark):
    sale = "B1,1,P7,2,49.50,SALE,2024-01-01 10:00:00"
    good = {f"SALES_{s}_202401{d:02}_T1.csv": [STANDARD_HEADER, sale] for s, d in [("S1", 1), ("S1", 2), ("S1", 6), ("S2", 4), ("S9", 8)]}
    bad = {"SALES_S1_20240103_T1.csv": [STANDARD_HEADER, sale + "?"], "SALES_S1_20240105_T1.csv": ["bill_no"], "SALES_S1_2024015_T1.csv": [STANDARD_HEADER]}
    landing = make_landing(spark, {**good, **bad, "SALES_S2_20240105_T1.csv": [STANDARD_HEADER]}, empty=["SALES_S1_20240107_T1.csv"])
    stores = spark.createDataFrame([("S1", None), ("S2", dt.date(2024, 1, 3)), ("S3", dt.date(2025, 1, 1)), ("S4", dt.date(2020, 1, 1))], "store_id string, opened_on date")
    january = lambda d: dt.date(2024, 1, d)
    assert sorted(tuple(r) for r in missing_store_days(landing, stores).collect()) == [
        ("S1", january(3), january(5), 3, 2),
        ("S1", january(7), january(8), 2, 1),
        ("S2", january(3), january(3), 1, 0),
        ("S2", january(6), january(8), 3, 0),
        ("S4", january(1), january(8), 8, 0),
    ]


def test_bought_together(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.plans.baskets.BILL_PART", 3)
    rng = random.Random(5)
    rows = [("S1", f"B{rng.randrange(40)}", f"P{int(25 * rng.random() ** 2)}", rng.choice(["SALE", "sale", "RETURN", " SALE"])) for _ in range(900)]
    rows += [("S2", None, "P1", "SALE"), ("S2", "B1", None, "SALE"), ("S2", "B1", "P1", None)]
    bills = defaultdict(set)
    for store, bill, product, kind in rows:
        if bill and product and kind in ("SALE", "sale"):
            bills[store, bill].add(product)
    single = Counter(p for found in bills.values() for p in found)
    both = Counter((a, b) for found in bills.values() for a in found for b in found if a < b)
    expected = {(a, b, n, single[a], single[b]): n * len(bills) / single[a] / single[b] for (a, b), n in both.items() if n >= 10}
    found = bought_together(spark.createDataFrame(rows, "store_id string, bill_no string, product_code string, line_type string")).collect()
    assert {tuple(r)[:5] for r in found} == set(expected)
    assert all(math.isclose(r.lift, expected[tuple(r)[:5]]) for r in found)


def test_forecast_learns_seasons_from_earlier_days_only(spark):
    """Made-up sales with strong weekends and Decembers."""
    rng = random.Random(2)
    first, last = dt.date(2023, 1, 1), dt.date(2024, 12, 31)
    days = [first + i * DAY for i in range((last - first).days + 1)]
    amount = lambda day, store: 100 * store * (1.8 if day.weekday() > 4 else 1) * (1.5 if day.month == 12 else 1) * rng.uniform(0.8, 1.2)
    rows = [(f"S{s}", day, Decimal("1"), Decimal(f"{amount(day, s):.2f}")) for day in days for s in (1, 2, 3) if (day.day, s) != (9, 3)]
    schema = "store_id string, business_date date, qty decimal(12,3), unit_price decimal(18,2)"
    found = forecast_store_revenue(spark.createDataFrame(rows, schema)).collect()
    sold = {(r[0], r[1]): r[3] for r in rows}
    assert len(found) == 3 * 28 and all(r.actual == sold.get((r.store_id, r.business_date), 0) for r in found)
    totals = defaultdict(lambda: [0.0, 0.0])
    for r in found:
        totals[r.business_date][0] += r.forecast
        totals[r.business_date][1] += float(r.actual)
    mean = sum(float(r[3]) for r in rows if r[1] <= last - 28 * DAY) / (len(days) - 28)
    error = lambda pairs: math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))
    assert error(list(totals.values())) < 0.4 * error([(mean, b) for _, b in totals.values()])
    changed = [r if r[1] <= last - 28 * DAY else (*r[:3], Decimal("9")) for r in rows]
    again = forecast_store_revenue(spark.createDataFrame(changed, schema)).collect()
    assert all(math.isclose(a.forecast, b.forecast) for a, b in zip(sorted(found), sorted(again)))
    assert forecast_store_revenue(spark.createDataFrame([], schema)).collect() == []


TABLES = ["lake", "fact_sales", "dim_date", "monthly_net_revenue", "reconcile_monthly"]


def stored(spark, root):
    columns = {"lake": LAKE_COLUMNS, "fact_sales": refresh.FACT_COLUMNS, "monthly_net_revenue": ["month", "calculated_revenue"]}
    tables = {name: read_lake(spark, f"{root}/lake") if name == "lake" else spark.read.parquet(f"{root}/{name}") for name in TABLES}
    return {name: sorted(map(str, df.select(columns.get(name, df.columns)).collect())) for name, df in tables.items()}


@pytest.mark.parametrize("stop", [None, "_refresh_months", "_reconcile"])
def test_refresh_equals_a_full_build(spark, tmp_path, monkeypatch, stop):
    """The new files add a month, take over another's only line, and leave one month alone."""
    line = "{},1,P7,{},10.00,SALE,2024-01-01 10:00:00".format
    old = {
        "SALES_S1_20240105_T1.csv": [STANDARD_HEADER, line("B1", 1)],
        "SALES_S1_20240205_T1.csv": [STANDARD_HEADER, line("B2", 2)],
        "SALES_S1_20240305_T1.csv": [STANDARD_HEADER, line("B3", 3)],
    }
    new = {"SALES_S1_20240106_T1.csv": [STANDARD_HEADER, line("B2", 5)], "SALES_S2_20240405_T1.csv": [STANDARD_HEADER, line("B1", 7)], "SALES_S2_x_T1.csv": [STANDARD_HEADER]}
    ledger = spark.createDataFrame([("2024-01", 60.0), ("2024-02", 20.0), ("2024-04", 1.0)], "month string, revenue_inr double")
    root, whole = str(tmp_path / "kept"), str(tmp_path / "whole")
    refresh.build_all(spark, make_landing(spark, {**old, **new}), ledger, whole)
    refresh.build_all(spark, make_landing(spark, old), ledger, root)
    march = sorted(p.name for p in (tmp_path / "kept/fact_sales/year=2024/month=3").iterdir())
    if stop:
        with monkeypatch.context() as patch:
            patch.setattr(refresh, stop, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refresh.refresh(spark, make_landing(spark, new), ledger, root)
    report = {r.month: tuple(r)[1:] for r in refresh.refresh(spark, make_landing(spark, new), ledger, root).collect()}
    assert stored(spark, root) == stored(spark, whole)
    assert sorted(p.name for p in (tmp_path / "kept/fact_sales/year=2024/month=3").iterdir()) == march
    assert {r.reason for r in spark.read.parquet(f"{root}/skipped_files").collect()} == {"bad_name"}
    if not stop:
        ten = lambda n: Decimal(10 * n)
        assert report == {
            "2024-01": (1, 2, ten(1), ten(6), True),
            "2024-02": (1, 0, ten(2), None, True),
            "2024-03": (1, 1, ten(3), ten(3), False),
            "2024-04": (0, 1, None, ten(7), True),
        }
        again = refresh.refresh(spark, make_landing(spark, new), ledger, root).collect()
        assert not any(r.changed for r in again) and stored(spark, root) == stored(spark, whole)
