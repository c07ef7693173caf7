"""One price history per product, without the gaps and overlaps of the master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_history(products: DataFrame, price_revisions: DataFrame) -> DataFrame:
    """Version and list price of every product for each day from its first version to the end of its last.

    A version applies until the next one begins, and a price until the version's next revision, whatever
    end dates they bear; among those that begin on one day, the greatest ``product_sk`` and the greatest
    price win. The price is NULL before a version's first revision. Rows cover the longest spans
    ``[valid_from, valid_to)`` without a change. Versions without code or start and revisions without
    start or price are left out.
    """
    starts = products.where("product_code is not null and valid_from is not null").groupBy("product_code", F.col("valid_from").alias("start"))
    versions = starts.agg(F.max(F.struct("product_sk", "category_id", "valid_to")).alias("version"))
    of_product = Window.partitionBy("product_code")
    last = F.max(F.struct("start", "version")).over(of_product)["version"]["valid_to"]
    end = F.coalesce(last, F.to_date(F.lit("9999-12-31")))
    spans = versions.select(
        "product_code", "version.product_sk", "version.category_id", "start", F.least(F.lead("start").over(of_product.orderBy("start")), end).alias("end")
    ).where(F.col("start") < F.col("end"))

    revisions = price_revisions.where("effective_from is not null and selling_price is not null").select("product_sk", "effective_from", "selling_price")
    # Revisions from before a span all fall on its first day, where the latest of them counts.
    changes = spans.join(revisions, "product_sk").where(F.col("effective_from") < F.col("end")).select(*spans.columns, "effective_from", "selling_price")
    unpriced = spans.withColumns({c: F.lit(None).cast(revisions.schema[c].dataType) for c in ("effective_from", "selling_price")})
    days = changes.unionByName(unpriced).groupBy(*spans.columns, F.greatest("start", "effective_from").alias("valid_from"))
    prices = days.agg(F.max(F.struct("effective_from", "selling_price"))["selling_price"].alias("selling_price"))

    of_version = Window.partitionBy("product_sk").orderBy("valid_from")
    changed = (F.row_number().over(of_version) == 1) | ~F.lag("selling_price").over(of_version).eqNullSafe(F.col("selling_price"))
    runs = prices.withColumn("changed", changed).where("changed")
    valid_to = F.coalesce(F.lead("valid_from").over(of_version), "end")
    return runs.select("product_code", "valid_from", valid_to.alias("valid_to"), "product_sk", "category_id", "selling_price")
