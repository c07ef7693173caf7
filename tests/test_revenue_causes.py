"""Revenue changes and till prices against plain Python restatements."""

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tillhouse.operators.price_history import price_history
from tillhouse.plans.revenue_causes import audit_till_prices, explain_revenue_change

SCHEMA = "store_id string, business_date date, product_code string, qty decimal(12,3), unit_price decimal(18,2), line_type string"
KINDS = ["SALE", "sale", "Return", " SALE", "DISCOUNT", None]


def rounded(value, places="0.01"):
    return value.quantize(Decimal(places), ROUND_HALF_UP)


def made_lines(rng, days, prices, n=1500):
    def line():
        qty = rng.choice([None] + [Decimal(rng.randrange(-2000, 9000)) / 1000] * 20)
        price = rng.choice([None] + [rng.choice(prices)] * 20)
        return rng.choice(["S1", "S2"]), rng.choice(days), rng.choice(["P1", "P2", "P3", None]), qty, price, rng.choice(KINDS)

    return [line() for _ in range(n)]


def test_explain_revenue_change(spark):
    rng = random.Random(11)
    days = [dt.date(year, month, day) for year in (2022, 2023, 2024) for month in (1, 2) for day in (1, 28)] + [dt.date(2024, 2, 29), dt.date(2024, 5, 1)]
    lines = made_lines(rng, days, [Decimal("1.99"), Decimal("2.50"), Decimal("10.01")], 300)
    sums = defaultdict(lambda: defaultdict(lambda: [Decimal(0), Decimal(0)]))
    for store, day, product, qty, price, kind in lines:
        if qty is not None and price is not None and (kind or "").upper() in ("SALE", "RETURN"):
            found = sums[store, day.year, day.month][product]
            found[0] += qty
            found[1] += qty * price
    expected = set()
    for (store, year, month), now in list(sums.items()):
        if before := sums.get((store, year - 1, month)):
            volume = added = dropped = Decimal(0)
            for product in {*now, *before}:
                (q1, r1), (q0, r0) = now.get(product, (0, 0)), before.get(product, (0, 0))
                if q0 > 0 and q1 > 0:
                    volume += (q1 - q0) * rounded(r0 / q0, "0.0001")
                else:
                    added, dropped = added + r1, dropped - r0
            parts = [rounded(sum((r for _, r in side.values()), Decimal(0))) for side in (now, before)]
            causes = [rounded(volume), rounded(added), rounded(dropped)]
            expected.add((store, f"{year}-{month:02}", *parts, causes[0], parts[0] - parts[1] - sum(causes), *causes[1:]))
    found = explain_revenue_change(spark.createDataFrame(lines, SCHEMA)).collect()
    assert len(found) == len(expected) == 8 and {tuple(r) for r in found} == expected


def test_audit_till_prices(spark):
    rng = random.Random(12)
    start = dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    prices = [Decimal(p) for p in ("1.00", "2.00", "3.00", "4.00")]
    products = spark.createDataFrame([(1, "P1", 1, day(5), day(30)), (2, "P1", 1, day(30), day(55)), (3, "P2", 1, day(0), None)], "product_sk long, product_code string, category_id long, valid_from date, valid_to date")
    revisions = [(sk, rng.choice(prices[:3]), day(rng.randrange(60)), None) for sk in (1, 1, 2, 2, 3, 3, 3)]
    revisions = spark.createDataFrame(revisions, "product_sk long, selling_price decimal(18,2), effective_from date, effective_to date")
    history = price_history(products, revisions).collect()
    lines = made_lines(rng, [day(n) for n in range(60)], prices)

    def status(today, product, price):
        spans = [h for h in history if h.product_code == product]
        listed = [h.selling_price for h in spans if h.valid_from <= today < h.valid_to]
        if not listed or listed[0] is None:
            return "unlisted", None
        if price == listed[0]:
            return "current", listed[0]
        same = [h for h in spans if h.selling_price == price]
        return "outdated" if any(h.valid_to <= today for h in same) else "early" if any(h.valid_from > today for h in same) else "other", listed[0]

    sums = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for store, today, product, qty, price, kind in lines:
        if None not in (product, qty, price) and (kind or "").upper() == "SALE":
            name, listed = status(today, product, price)
            found = sums[store, f"{today:%Y-%m}", name]
            found[0] += 1
            found[1] += qty * price
            found[2] += qty * (listed or 0)
    expected = {(*key, n, rounded(billed), None if key[2] == "unlisted" else rounded(listed)) for key, (n, billed, listed) in sums.items()}
    found = audit_till_prices(spark.createDataFrame(lines, SCHEMA), products, revisions).collect()
    assert len({r.status for r in found}) == 5
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
