"""Personal data in whole texts, with built-in column functions only.

Fixed patterns find e-mail and IP addresses, payment cards and phone numbers. Contextual
extraction adds identifiers of other forms: words that look like identifiers are instances,
and the word pairs before them are patterns. A pattern gains trust from the trusted instances
it introduces, an instance from its patterns, and words behind trusted patterns are
reported as well. Only instances move between tasks, never texts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """A fixed pattern, a character that every match has, and what a match must fulfil besides."""

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Possessive repeats, and starts only where the last match ended or a run begins, keep matching linear.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", ".", lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    # Whole runs of digits with single blanks or hyphens between them, of 12 to 19 digits.
    Kind(
        "card",
        r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
        "",
        lambda value: F.call_function("luhn_check", _digits(value)),
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda value: F.length(_digits(value)).between(9, 15)),
)
#: Kind of the spans that contextual extraction adds.
FOUND = "identifier"
#: Words that look like identifiers: eight or more letters, digits, hyphens and underscores, with a digit.
_INSTANCE = r"(?<![A-Za-z0-9_.@+-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+(?![.@][A-Za-z0-9])"
#: Seeds besides the fixed kinds: long mixtures of digits and letters, as machines make them.
_MADE = r"^(?=(?:[^0-9]*[0-9]){4})(?=(?:[^A-Za-z]*[A-Za-z]){4}).{24,}$"
#: The two words before an instance, without opening signs.
_CONTEXT = r"(\S+\s+\S+)\s+[^\sA-Za-z0-9]*$"
_CONTEXT_LENGTH = 80
_SPANS = "array<struct<start:int,end:int,value:string,context:string>>"
#: A pattern is trusted when so many different trusted instances follow it, and such a share of all that do.
LEAST_SUPPORT, LEAST_TRUST, PASSES = 5, 0.6, 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _matches(text: Column, pattern: str) -> Column:
    """Every match with its context and its place in code points: the texts between matches give the places."""

    def placed(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

        def step(state: Column, pair: Column) -> Column:
            begin = state["at"] + F.length(pair["between"])
            end = begin + F.length(pair["found"])
            before = F.lower(F.regexp_extract(F.right(pair["between"], F.lit(_CONTEXT_LENGTH)), _CONTEXT, 1))
            span = F.struct(begin.alias("start"), end.alias("end"), pair["found"].alias("value"), before.alias("context"))
            return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

        pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("between"), found.alias("found"))
        return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["out"]).otherwise(F.array().cast(_SPANS))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Valid matches of a fixed kind."""
    found = F.when(F.contains(text, F.lit(kind.needs)), _matches(text, kind.pattern)).otherwise(F.array().cast(_SPANS))
    return F.transform(
        F.filter(found, lambda s: kind.valid(s["value"])),
        lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind.name).alias("kind"), s["value"], s["context"]),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text: one row per input row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``base`` with the
    spans of the fixed kinds and ``spans`` with those and the ones found by context, each an array of
    ``start``, ``rank``, ``end`` and ``kind`` in ascending order (code points, end exclusive; ``rank`` orders
    the kinds). A null or empty text has none.
    """
    text = F.coalesce("text", F.lit(""))
    base = [_spans_of(text, rank, kind) for rank, kind in enumerate(KINDS)]
    found = docs.select("doc_id", F.concat(*base).alias("base"), _matches(text, _INSTANCE).alias("words"))
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    apart = F.filter("words", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    words = found.where(F.size("words") > 0).select("row", F.explode(apart).alias("w")).select("row", "w.*")
    seeds = found.select(F.explode("base").alias("b")).select("b.context", "b.value", F.lit(1.0).alias("seed"))
    made = F.col("value").rlike(_MADE).cast("double")
    instances = seeds.unionByName(words.select("context", "value", made.alias("seed"))).where("context != ''").distinct().checkpoint()
    trusted = words.join(_trusted_patterns(instances), "context")
    added = trusted.groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("rank"), "end", F.lit(FOUND).alias("kind"))).alias("added")
    )
    plain = F.transform("base", lambda b: F.struct(b["start"], b["rank"], b["end"], b["kind"]))
    every = F.when(F.col("added").isNull(), plain).otherwise(F.concat(plain, "added"))
    return found.join(added, "row", "left").select("doc_id", F.array_sort(plain).alias("base"), F.array_sort(every).alias("spans"))


def _trusted_patterns(instances: DataFrame) -> DataFrame:
    """Contexts that introduce mostly trusted instances, after several passes over the pattern-instance graph."""
    trust = instances.withColumnRenamed("seed", "trust")
    for _ in range(PASSES):
        patterns = trust.groupBy("context").agg(F.sum("trust").alias("support"), F.avg("trust").alias("share"))
        patterns = patterns.where((F.col("support") >= LEAST_SUPPORT) & (F.col("share") >= LEAST_TRUST))
        values = instances.join(patterns, "context").groupBy("value").agg(F.max("share").alias("share"))
        trust = instances.join(values, "value", "left").select("context", "value", F.greatest("seed", F.coalesce("share", F.lit(0.0))).alias("trust"))
    return patterns.select("context")


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets; all else stays.

    Overlapping spans are replaced from the first start to the last end. Rows without ``doc_id`` and rows
    that share one are masked like others, each by its own text.
    """
    # The spans follow from the text, so rows with equal id and text can share them.
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = find_personal_data(docs.select(row.alias("doc_id"), "text")).where(F.size("spans") > 0)
    spans = found.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans")).dropDuplicates(["_row"])

    def step(state: Column, span: Column) -> Column:
        kept = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        joined = F.when(span["start"] >= state["at"], F.concat(state["out"], kept, F.lit("["), span["kind"], F.lit("]"))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), joined.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("_spans", start, step, lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.lit(2**31 - 1))))
    columns = [F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return docs.withColumn("_row", row).join(spans, "_row", "left").select(columns)
