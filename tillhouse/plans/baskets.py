"""Products that are often bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Products of a bill that one task pairs with the whole bill.
BILL_PART = 500


def bought_together(lines: DataFrame, min_bills: int = 10) -> DataFrame:
    """Pairs of products that share at least ``min_bills`` bills, and how much more often than by chance.

    Counts lines of type SALE (ignoring case) with a bill number and a product; a bill is a store and a bill number.
    ``lift`` is the number of shared bills over that expected if products were bought independently.

    A pair is no more frequent than its rarer product, so rare products are dropped before pairing.
    Long bills are cut into parts that are paired with the whole bill in separate tasks.
    """
    bill = ["store_id", "bill_no"]
    sold = lines.where((F.upper("line_type") == "SALE") & F.col("bill_no").isNotNull() & F.col("product_code").isNotNull())
    items = sold.select(*bill, "product_code").distinct().checkpoint()
    n_bills = items.select(*bill).distinct().count()
    products = items.groupBy("product_code").agg(F.count("*").alias("bills")).where(F.col("bills") >= min_bills).checkpoint()
    items = items.join(products, "product_code", "left_semi")
    sizes = items.groupBy(*bill).agg(F.count("*").alias("size")).where("size > 1").select(*bill, F.ceil(F.col("size") / BILL_PART).alias("parts"))
    items = items.join(sizes, bill)
    a = items.select(*bill, F.pmod(F.xxhash64("product_code"), "parts").alias("part"), F.col("product_code").alias("product_a"))
    b = items.select(*bill, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_code").alias("product_b"))
    pairs = a.join(b, [*bill, "part"]).where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count("*").alias("bills_both")).where(F.col("bills_both") >= min_bills)
    for side in "ab":
        pairs = pairs.join(products.select(F.col("product_code").alias(f"product_{side}"), F.col("bills").alias(f"bills_{side}")), f"product_{side}")
    lift = F.col("bills_both") * F.lit(float(n_bills)) / (F.col("bills_a").cast("double") * F.col("bills_b"))
    return pairs.select("product_a", "product_b", "bills_both", "bills_a", "bills_b", lift.alias("lift"))
