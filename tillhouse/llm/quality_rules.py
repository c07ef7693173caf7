"""Quality rules over whole texts, compiled into one Spark projection.

All measures are built-in column expressions. A text is kept when every rule of the
threshold table holds.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"
_SIGNS = r"[^#*$%&|<>]+"
#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on with as was be by are this from or "
    "de la le et les des en un du une que dans qui par pour est sur au avec "
    "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als "
    "de la que el en y a los se del las un por con una su para es al lo"
).split()


class Rule(NamedTuple):
    """``low <= numerator / denominator <= high``; a bound of None always holds."""

    name: str
    numerator: str
    denominator: str | None
    low: float | None
    high: float | None


#: Texts outside these two are rejected whatever the other rules say.
BASE_RULES = (
    Rule("words", "n_words", None, 50, None),
    Rule("repeated_words", "n_repeat_words", "n_words", None, 0.5),
)
RULES = (
    Rule("word_length", "word_chars", "n_words", 2, 15),
    Rule("symbols", "n_symbols", "n_words", None, 0.3),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None),
    Rule("repeated_lines", "n_dup_lines", "n_lines", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))

    def covered(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda window, i: F.struct(window.alias("w"), i.alias("i"))))

        def positions(order: Column) -> Column:
            last = F.size(order) - 1
            twice = F.filter(
                F.transform(order, lambda x, k: F.when((order[F.greatest(k - 1, F.lit(0))]["w"] == x["w"]) & (k > 0) | (order[F.least(k + 1, last)]["w"] == x["w"]) & (k < last), x["i"])),
                lambda i: i.isNotNull(),
            )
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.array(i, i + 1, i + 2)))))

        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(ranked, positions))

    return F.when(F.size(words) < 4, 0).otherwise(_let(windows, covered))


def _measures(text: Column) -> Column:
    """All measures of a text as one struct."""

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return _let(
            lines,
            lambda found: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.length(F.regexp_replace(text, _SIGNS, "")).cast("long").alias("n_symbols"),
                (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                F.size(found).cast("long").alias("n_lines"),
                F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            ),
        )

    return _let(F.filter(F.split(text, _SPACE), lambda w: w != ""), of_words)


def _holds(rule: Rule, of: Column) -> Column:
    scale = of[rule.denominator] if rule.denominator else F.lit(1)
    low = of[rule.numerator] >= rule.low * scale if rule.low is not None else F.lit(True)
    return low & (of[rule.numerator] <= rule.high * scale) if rule.high is not None else low


def measure_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures and verdict of every text: one row per input row, in place.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are cut at ASCII white space.
    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that repeat an earlier line), ``n_repeat_words``, ``n_lines``,
    ``n_stop_words``, ``base_failed`` (under 50 words, or over half of them repeated), ``kept`` and
    ``failed_rules``. A null or blank text has no words and fails.
    """
    measured = docs.select("doc_id", _measures(F.coalesce("text", F.lit(""))).alias("m"))
    of = F.col("m")
    base = ~(_holds(BASE_RULES[0], of) & _holds(BASE_RULES[1], of))
    failed = F.filter(F.array(*(F.when(~_holds(r, of), F.lit(r.name)) for r in (*BASE_RULES, *rules))), lambda name: name.isNotNull())
    return measured.select("doc_id", "m.*", base.alias("base_failed"), (F.size(failed) == 0).alias("kept"), failed.alias("failed_rules"))
