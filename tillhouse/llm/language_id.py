"""Language identification from TF-IDF weighted character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.linear import softmax, temperature, train_ftrl
from tillhouse.llm.words import mix, text_slices

#: Hash buckets of character n-grams, and the longest n-gram.
BUCKETS, LONGEST = 1 << 14, 3


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _gram_counts(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text's n-grams and how often they occur; none for a text without letters.

    Texts are lower-cased, and everything but letters is read as a space.
    """
    texts = [t.lower() for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    known = _letters()[codes]
    codes = np.where(known, codes, 32).astype(np.uint64)
    grams, hashed = [], np.zeros(len(codes), dtype=np.uint64)
    for n in range(LONGEST):
        hashed = mix(hashed[: len(codes) - n] * np.uint64(31) + codes[n:] + np.uint64(n)) if len(codes) > n else hashed[:0]
        grams.append((hashed % np.uint64(BUCKETS)).astype(np.int32))
    start = 0
    for text in texts:
        end = start + len(text)
        if known[start:end].any():
            counts = np.bincount(np.concatenate([g[start : max(start, end - n)] for n, g in enumerate(grams)]), minlength=BUCKETS)
            found = np.flatnonzero(counts)
            yield found, counts[found]
        else:
            yield np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        start = end


def _weigh(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts)) * idf[found]
    return values / max(1e-9, float(np.sqrt(values @ values)))


class LanguageModel:
    """Weights, inverse document frequencies, languages and the temperature of the scores."""

    def __init__(self, idf: np.ndarray, weights: np.ndarray, languages: list[str], heat: float):
        self.idf, self.weights, self.languages, self.heat = idf, weights, languages, heat

    def predict(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``lang_pred`` and ``score``, the calibrated probability of that language.

        One row per input row; only ``text`` decides. A text that is null or has no letters gets ``und`` and 0,
        as do all texts when there was nothing to learn from.
        """
        guess = self._guesser(docs)

        def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                names, scores = guess(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

        return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")

    def keep_known(self, docs: DataFrame, least_score: float) -> DataFrame:
        """The rows of ``docs``, all columns as they are, whose language has ``least_score`` or more.

        Rows are judged where they lie: no text is moved between tasks.
        """
        guess = self._guesser(docs)

        def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches):
                names, scores = guess(part)
                yield part.filter(pa.array([n != "und" and s >= least_score for n, s in zip(names, scores)], pa.bool_()))

        return docs.mapInArrow(keep, docs.schema)

    def _guesser(self, docs: DataFrame) -> Callable[[pa.RecordBatch], tuple[list[str], list[float]]]:
        """A function for tasks that gives each text's language and its probability."""
        model = docs.sparkSession.sparkContext.broadcast((self.idf, self.weights.astype(np.float32), self.languages, self.heat))

        def guess(part: pa.RecordBatch) -> tuple[list[str], list[float]]:
            idf, weights, languages, heat = model.value
            names, scores = [], []
            for found, counts in _gram_counts(part.column("text").fill_null("").to_pylist()):
                name, score = "und", 0.0
                if len(found) and languages:
                    chances = softmax((_weigh(found, counts, idf) @ weights[found] + weights[-1]) / heat)
                    name, score = languages[int(chances.argmax())], float(chances.max())
                names.append(name)
                scores.append(score)
            return names, scores

        return guess


def train_language_model(docs: DataFrame, rows_per_language: int = 600) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows with a null in either teach nothing.

    Document frequencies cover all rows. The classifier is fitted on ``rows_per_language`` rows of each
    language at most, those with the smallest hash of ``doc_id``; a fifth of them sets the temperature.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "text", "lang")

    def frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS, dtype=np.int64), 0
        for part in text_slices(batches):
            for found, _ in _gram_counts(part.column("text").to_pylist()):
                total[found] += 1
                rows += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(rows, total))], ["bucket", "docs"])

    counted = known.select("text").mapInArrow(frequencies, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs")).collect()
    docs_with = np.zeros(BUCKETS + 1)
    for bucket, n in counted:
        docs_with[bucket] = n
    idf = np.log((1 + docs_with[-1]) / (1 + docs_with[:-1])) + 1

    sample = _sample(known, F.col("lang"), rows_per_language)

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams = [np.stack(g).astype(np.int32).tobytes() for g in _gram_counts(part.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), pa.array(grams, pa.binary())], ["doc_id", "lang", "grams"])

    taken = sorted(sample.mapInArrow(features, "doc_id long, lang string, grams binary").collect(), key=lambda r: (r.doc_id or 0, r.lang))
    languages = sorted({r.lang for r in taken})
    if not languages:
        return LanguageModel(idf, np.zeros((BUCKETS + 1, 1)), [], 1.0)
    grams = [np.frombuffer(r.grams, dtype=np.int32).reshape(2, -1) for r in taken]
    rows = [(g[0], _weigh(g[0], g[1], idf)) for g in grams]
    labels = np.array([languages.index(r.lang) for r in taken])
    held = np.arange(len(rows)) % 5 == 4
    weights = train_ftrl([r for r, h in zip(rows, held) if not h], np.eye(len(languages))[labels[~held]], BUCKETS)
    scores = np.array([x @ weights[at] + weights[-1] for (at, x), h in zip(rows, held) if h])
    return LanguageModel(idf, weights, languages, temperature(scores, labels[held]))


def _sample(rows: DataFrame, group: Column, most: int) -> DataFrame:
    """The ``most`` rows of each group with the smallest hash of ``doc_id``, chosen without moving their texts.

    The limits are one row per group, few enough for every task.
    """
    hashed = rows.select(group.alias("group"), F.xxhash64("doc_id").alias("h"))
    ranked = hashed.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy("h"))).where(F.col("rank") <= most)
    limits = ranked.groupBy("group").agg(F.max("h").alias("limit"))
    return rows.withColumn("group", group).join(F.broadcast(limits), "group").where(F.xxhash64("doc_id") <= F.col("limit")).drop("group", "limit")
