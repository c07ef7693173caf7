"""Benchmark passages inside training documents, with built-in column functions only.

1. A passage that is similar enough shares most of an item's weight in five-word shingles. So only
   documents whose shingles, wherever they stand, hold that share of an item are looked at further.
2. Five-word shingles that such a document shares with a benchmark item place windows of
   the item's size over the document, aligned to the item.
3. The exact weighted similarity of the shingles decides.

A shingle weighs as much as its words have characters, so that runs of short function words
count for little. The weight is kept in the low bits of the shingle's hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
_WEIGHT = 255


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _shingles(text: str) -> Column:
    """Hash of every five-word run, in order; words are lower-cased runs of letters and digits."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # A word's hash, with its length where the shingle's weight is added up.
    coded = F.transform(words, lambda w: F.struct(F.xxhash64(w).alias("h"), F.length(w).alias("n")))

    def join(w: Column) -> Column:
        def one(i: Column) -> Column:
            parts = [w[i + k] for k in range(SHINGLE)]
            weight = F.least(sum((p["n"] for p in parts[1:]), parts[0]["n"]), F.lit(_WEIGHT))
            return F.shiftleft(F.xxhash64(*(p["h"] for p in parts)), 8).bitwiseOR(weight.cast("long"))

        return F.when(F.size(w) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), one)).otherwise(F.array().cast("array<long>"))

    return _let(coded, join)


def _weight(shingles: Column | str) -> Column:
    return F.aggregate(shingles, F.lit(0).cast("long"), lambda total, s: total + s.bitwiseAND(_WEIGHT))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item, or one whose shingles are similar to ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are
    ignored. Case, signs and white space make no difference. Returns one row for each document and item found:
    ``doc_id``, ``item_id``, ``start`` and ``n_words`` of the most similar window, and its ``similarity``. Null
    and empty texts, and items of fewer than five words, are never found. Repeated rows of one id count once.
    """
    items = benchmark.where("item_id is not null").select("item_id", _shingles("text").alias("item")).where(F.size("item") > 0).checkpoint()
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    parts = items.withColumn("item", F.array_distinct("item")).select("item_id", _weight("item").alias("total"), F.explode("item").alias("shingle"))
    shared = docs.select("doc_id", F.explode(F.array_distinct(_shingles("text"))).alias("shingle")).join(parts, "shingle")
    near = shared.groupBy("doc_id", "item_id", "total").agg(F.sum(F.col("shingle").bitwiseAND(_WEIGHT)).alias("held"))
    near = near.where(F.col("held") * 100 >= F.col("total") * percent).select("doc_id", "item_id").distinct().checkpoint()

    docs = docs.join(near.select("doc_id"), "doc_id", "leftsemi").select("doc_id", _shingles("text").alias("shingles")).checkpoint()
    places = items.select(F.size("item").alias("size"), F.posexplode("item").alias("offset", "shingle")).distinct()
    windows = docs.select("doc_id", F.posexplode("shingles").alias("at", "shingle")).join(places, "shingle")
    windows = windows.select("doc_id", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start"), "size")
    windows = windows.groupBy("doc_id").agg(F.collect_set(F.struct("start", "size")).alias("windows"))
    windows = docs.join(windows, "doc_id").select(
        "doc_id", F.explode(F.transform("windows", lambda w: F.struct(w["start"], F.slice("shingles", w["start"] + 1, w["size"]).alias("window")))).alias("w")
    )

    common = _weight(F.array_intersect("window", "item"))
    similarity = common / _weight(F.array_union("window", "item"))
    best = windows.select("doc_id", "w.*").join(near, "doc_id").join(items.select("item_id", "item"), "item_id").withColumn("similarity", similarity)
    best = best.where(F.col("similarity") * 100 >= percent).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("s"), (F.size("window") + SHINGLE - 1).alias("n_words"))).alias("m")
    )
    return best.select("doc_id", "item_id", (-F.col("m.s")).alias("start"), "m.n_words", "m.similarity")
