"""Stupid-backoff scores of documents under the word pairs of a whole corpus.

The corpus is cut into chunks of documents. Each chunk counts its different n-grams once and
sends them, packed, to the part of the count table that their hash names; the table adds up
the counts of all chunks and answers each of them. Every chunk then scores its documents. A
frequent n-gram thus costs one entry per chunk, not one per use.

A document doesn't vouch for itself: its own n-grams are taken off the counts it is scored by.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import Words, mix, text_slices

BACKOFF = 0.4
#: Bytes of text in a chunk, and in the chunks that fill one part of the count table.
CHUNK_BYTES, PART_BYTES = 6 << 20, 16 << 20
#: The n-gram of no words: its count is the corpus's number of words.
_EMPTY = np.zeros(1, dtype=np.uint64)


class _Grams:
    """Hashes of a chunk's single words and word pairs; ``pairs[i]`` ends with word i, and is only right within a text."""

    def __init__(self, texts: pa.Table):
        parts = [Words(part.column("text")) for part in text_slices(texts.to_batches())]
        self.words = np.concatenate([p.hashes for p in parts] or [_EMPTY[:0]]) | np.uint64(1)
        ends = np.cumsum([0, *(len(p.hashes) for p in parts)])
        self.first = np.concatenate([p.first[:-1] + e for p, e in zip(parts, ends)] + [ends[-1:]])
        before = np.append(_EMPTY, self.words)[: len(self.words)]
        self.pairs = mix(before * np.uint64(3) + self.words) & ~np.uint64(1) | np.uint64(2)
        inner = np.ones(len(self.words), dtype=bool)
        inner[self.first[:-1][np.diff(self.first) > 0]] = False
        self.inner = inner
        self.different, counts = np.unique(np.concatenate((self.words, self.pairs[inner])), return_counts=True)
        self.different, self.counts = np.append(_EMPTY, self.different), np.append(len(self.words), counts)


def score_documents(docs: DataFrame) -> DataFrame:
    """How likely every document's words are after each other, judged by the other documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A word scores the share of its pairs
    among the uses of the word before it, or else ``BACKOFF`` times its share of all words; a word found
    nowhere else counts as half a use. Returns one row per input row: ``doc_id``, ``n_words``, ``log_score``
    (the sum of natural logarithms) and ``mean_log_score``, which is null without words. Words are cut at
    ASCII white space and A-Z is read as a-z. Repeated rows vouch for each other.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, parts = total // CHUNK_BYTES + 1, total // PART_BYTES + 1
    chunked = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), "doc_id", "text")

    def ask(chunk: pa.Table) -> pa.Table:
        grams = _Grams(chunk.sort_by("doc_id"))
        cuts = _part_cuts(grams.different, parts)
        rows = [(a, b, p) for p, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
        return pa.table(
            {
                "part": pa.array([p for *_, p in rows], pa.int64()),
                "chunk": pa.array([chunk.column("chunk")[0].as_py()] * len(rows), pa.int64()),
                "grams": pa.array([_packed(grams.different[a:b]) for a, b, _ in rows], pa.binary()),
                "counts": pa.array([grams.counts[a:b].astype(np.int32).tobytes() for a, b, _ in rows], pa.binary()),
            }
        )

    def answer(part: pa.Table) -> pa.Table:
        grams = [_unpacked(g.as_buffer()) for g in part.column("grams")]
        counts = np.concatenate([np.frombuffer(c.as_buffer(), np.int32) for c in part.column("counts")])
        _, at = np.unique(np.concatenate(grams), return_inverse=True)
        sums = np.bincount(at, weights=counts)[at].astype(np.int64)
        cuts = np.cumsum([0, *map(len, grams)])
        answers = [sums[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
        return pa.table({"part": part.column("part"), "chunk": part.column("chunk"), "sums": pa.array(answers, pa.binary())})

    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        chunk, answers = chunk.sort_by("doc_id"), answers.sort_by("part")
        grams = _Grams(chunk)
        sums = np.concatenate([np.frombuffer(a.as_buffer(), np.int64) for a in answers.column("sums")]).astype(float)
        word_sums = sums[np.searchsorted(grams.different[1:], grams.words) + 1]
        pair_sums = np.where(grams.inner, sums[np.minimum(np.searchsorted(grams.different[1:], grams.pairs), len(sums) - 2) + 1], 0)
        scores = [
            _log_score(grams.words[a:b], grams.pairs[a:b], word_sums[a:b], pair_sums[a:b], sums[0])
            for a, b in zip(grams.first[:-1], grams.first[1:])
        ]
        return pa.table({"doc_id": chunk.column("doc_id"), "n_words": pa.array(np.diff(grams.first)), "log_score": pa.array(scores, pa.float64())})

    asked = chunked.groupBy("chunk").applyInArrow(ask, "part long, chunk long, grams binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(answer, "part long, chunk long, sums binary")
    scored = chunked.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(score, "doc_id long, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def _part_cuts(ascending: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of the hash range begins among ascending hashes."""
    starts = np.array([(p << 64) // parts for p in range(parts)], dtype=np.uint64)
    return np.append(np.searchsorted(ascending, starts), len(ascending))


def _packed(ascending: np.ndarray) -> bytes:
    """The numbers byte by byte: all lowest bytes first. The highest, nearly constant, then compress to nothing."""
    return ascending.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def _own(grams: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in its document."""
    _, at, counts = np.unique(grams, return_inverse=True, return_counts=True)
    return counts[at]


def _log_score(words: np.ndarray, pairs: np.ndarray, word_sums: np.ndarray, pair_sums: np.ndarray, total: float) -> float:
    """Sum over a document's words; the sums are the corpus's counts of each word and of the pair it ends."""
    if not len(words):
        return 0.0
    others = word_sums - _own(words)
    alone = np.maximum(others, 0.5) / max(total - len(words), 1.0)
    pair = pair_sums[1:] - _own(pairs[1:])
    # The last word begins no pair, and elsewhere a word may also end a text: all its uses count.
    after = np.where(pair > 0, pair / np.maximum(others[:-1], 1.0), BACKOFF * alone[1:])
    return float(np.log(alone[0]) + np.log(after).sum())
