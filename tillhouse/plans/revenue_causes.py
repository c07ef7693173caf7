"""Why revenue differs from the year before, and from what list prices would have given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import month_of
from tillhouse.operators.price_history import price_history
from tillhouse.schema import MONEY_TYPE


def _typed(lines: DataFrame, *kinds: str) -> DataFrame:
    """Lines of some line types, whatever their case, that have a quantity and a price."""
    return lines.where(F.upper("line_type").isin(*kinds) & F.col("qty").isNotNull() & F.col("unit_price").isNotNull())


def _money(value: Column) -> Column:
    return F.round(value, 2).cast(MONEY_TYPE)


def explain_revenue_change(lines: DataFrame) -> DataFrame:
    """Each store's change in monthly revenue against the year before, split by cause.

    Sales and returns count. ``volume`` values the change in quantity of products sold in both years at
    their average price of the year before, ``added`` and ``dropped`` are the revenue of the others, and
    ``price`` is what remains. Months without lines in either year are left out.
    """
    sums = _typed(lines, "SALE", "RETURN").groupBy("store_id", F.trunc("business_date", "month").alias("month"), "product_code")
    sums = sums.agg(F.sum("qty").alias("q"), F.sum(F.col("qty") * F.col("unit_price")).alias("r"))

    # Each month counts once for itself and once for the same month a year later.
    years = F.explode(F.array(F.lit(0), F.lit(1))).alias("later")
    both = sums.select("*", years).withColumn("month", F.add_months("month", 12 * F.col("later")))
    q0, q1, r0, r1 = (F.coalesce(F.sum(F.when(F.col("later") == year, F.col(c))), F.lit(0)).alias(f"{c}{1 - year}") for c in "qr" for year in (1, 0))
    seen = [F.max(F.col("later") == year).alias(name) for year, name in ((0, "now"), (1, "before"))]
    products = both.groupBy("store_id", "month", "product_code").agg(q0, q1, r0, r1, *seen)

    # Whole numbers, as a decimal quotient would be rounded twice: revenue has 5 places, quantity 3, the price 4.
    price = F.expr("(cast(abs(r0) * 100000 as decimal(34,0)) * 200 + cast(q0 * 1000 as decimal(34,0))) div (cast(q0 * 1000 as decimal(34,0)) * 2)")
    price = (F.signum("r0").cast("bigint") * price).cast("decimal(18,0)") * F.lit(0.0001).cast("decimal(4,4)")
    moved = (F.col("q1") - F.col("q0")).cast("decimal(19,3)") * price.cast("decimal(18,4)")
    comparable = (F.col("q0") > 0) & (F.col("q1") > 0)

    def total(value: Column, when: Column = F.lit(True)) -> Column:
        return _money(F.coalesce(F.sum(F.when(when, value)), F.lit(0)))

    found = products.groupBy("store_id", "month").agg(
        total(F.col("r1")).alias("revenue"),
        total(F.col("r0")).alias("year_before"),
        total(moved, comparable).alias("volume"),
        total(F.col("r1"), ~comparable).alias("added"),
        (-total(F.col("r0"), ~comparable)).alias("dropped"),
        F.max("now").alias("now"),
        F.max("before").alias("before"),
    )
    rest = F.expr("revenue - year_before - volume - added - dropped").cast(MONEY_TYPE)
    return found.where("now and before").select(
        "store_id", F.date_format("month", "yyyy-MM").alias("month"), "revenue", "year_before", "volume", rest.alias("price"), "added", "dropped"
    )


def audit_till_prices(lines: DataFrame, products: DataFrame, price_revisions: DataFrame) -> DataFrame:
    """Sales per store, month and kind of price that the till charged.

    A line is ``current`` at the list price in force, ``outdated`` at one that had ended, ``early`` at one
    yet to begin, ``other`` at none of the product's list prices, and ``unlisted`` when none was in force.
    ``billed`` is what was charged and ``listed`` what the list price would have given.
    """
    history = price_history(products, price_revisions).where("selling_price is not null").checkpoint()
    sold = _typed(lines, "SALE").where("product_code is not null").groupBy("store_id", "business_date", "product_code", "unit_price")
    sold = sold.agg(F.count(F.lit(1)).alias("n"), F.sum("qty").alias("qty"))

    spans = history.select(F.col("product_code").alias("code"), "valid_from", "valid_to", F.col("selling_price").alias("list_price"))
    in_force = (F.col("product_code") == F.col("code")) & (F.col("valid_from") <= F.col("business_date")) & (F.col("business_date") < F.col("valid_to"))
    # Of all spans with a price, the first end and the last start tell whether one had ended or is to come.
    known = history.groupBy("product_code", F.col("selling_price").alias("unit_price"))
    known = known.agg(F.min("valid_to").alias("first_end"), F.max("valid_from").alias("last_start"))
    status = (
        F.when(F.col("list_price").isNull(), "unlisted")
        .when(F.col("unit_price") == F.col("list_price"), "current")
        .when(F.col("first_end") <= F.col("business_date"), "outdated")
        .when(F.col("last_start") > F.col("business_date"), "early")
        .otherwise("other")
    )
    priced = sold.join(spans, in_force, "left").join(known, ["product_code", "unit_price"], "left")
    return priced.groupBy("store_id", month_of().alias("month"), status.alias("status")).agg(
        F.sum("n").alias("lines"),
        _money(F.sum(F.col("qty") * F.col("unit_price"))).alias("billed"),
        _money(F.sum(F.col("qty") * F.col("list_price"))).alias("listed"),
    )
