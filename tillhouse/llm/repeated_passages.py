"""Removal of passages that repeat within and across documents.

Runs of consecutive sentences are hashed and compared over the whole corpus. Two or more
sentences count as a passage from a few words on, a single one only when it is long. The first
place of each run is kept, and sentences covered by any later one are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.words import Words, mix, text_slices

#: Words of a passage: of any number of sentences, and of two or more. The second is low because a passage
#: that begins or ends in mid-sentence shares only the whole sentences between with its other copies.
LEAST_WORDS, LEAST_WORDS_OF_SEVERAL = 25, 8
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class _Sentences:
    """Sentences of a slice of texts: they end with a word that ends in ``.``, ``!`` or ``?``, or at a line end.

    Sentence ``s`` of all texts has the words from ``start[s]`` to ``start[s + 1]``; those of text ``i`` are
    numbered from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, part: pa.RecordBatch):
        self.words = words = Words(part.column("text"))
        n = len(words.hashes)
        begins = np.zeros(n + 1, dtype=bool)
        begins[words.first] = True
        if n:
            signs = np.flatnonzero(np.isin(words.data, np.frombuffer(b".!?", np.uint8)))
            next_space = np.append(np.isin(words.data[1:], np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)), True)
            begins[np.searchsorted(words.starts, signs[next_space[signs]], side="right")] = True
            begins[np.searchsorted(words.starts, np.flatnonzero(words.data == 10))] = True
        self.start = np.flatnonzero(begins)
        self.first = np.searchsorted(self.start, words.first)

    def runs(self, least: int, least_of_several: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first and last sentence (within the text) and hash of every run.

        From each sentence a run goes on to the next sentences, and one back to those before, until it has
        ``least`` words, and others until they have two sentences and ``least_of_several`` words: so every
        sentence of a repeated passage lies in a run that ends inside the passage.
        """
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.arange(len(text))
        begins, ends = [], []
        for words, sentences in ((least, 1), (least_of_several, 2)):
            after = np.maximum(np.searchsorted(self.start, self.start[at] + words), at + sentences)
            before = np.minimum(np.searchsorted(self.start, self.start[at + 1] - words, side="right") - 1, at + 1 - sentences)
            ahead, behind = after <= self.first[text + 1], before >= self.first[text]
            begins += [at[ahead], before[behind]]
            ends += [after[ahead], at[behind] + 1]
        begin, end = np.concatenate(begins), np.concatenate(ends)
        pairs = np.unique(np.stack((begin, end), 1), axis=0)
        begin, end = pairs[:, 0], pairs[:, 1]
        powers = _powers(_BASE, len(self.words.hashes))
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(self.words.hashes * powers, dtype=np.uint64))
        a, b = self.start[begin], self.start[end]
        hashes = mix((sums[b] - sums[a]) * _powers(_INVERSE, len(powers) + 1)[a] + (b - a).astype(np.uint64))
        return text[begin], begin - self.first[text[begin]], end - self.first[text[begin]], hashes

    def without(self, text: int, spans: list[dict[str, int]]) -> tuple[str, int]:
        """A text without the sentences in ``spans``, and how many those are."""
        first, last = self.first[text], self.first[text + 1]
        gone = np.zeros(last - first, dtype=bool)
        for span in spans:
            gone[span["begin"] : span["end"]] = True
        begin, end = self.words.bounds[text], self.words.bounds[text + 1]
        cuts = np.append(self.words.starts[self.start[first:last]], end)
        kept = [self.words.data[begin : cuts[0]]] + [self.words.data[a:b] for a, b, g in zip(cuts[:-1], cuts[1:], gone) if not g]
        return np.concatenate(kept).tobytes().decode(), int(gone.sum())


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, least_of_several: int = LEAST_WORDS_OF_SEVERAL) -> DataFrame:
    """Texts without the passages that occur earlier in the corpus: one row per input row.

    A passage is a run of whole sentences: of ``least_words`` words, or of two or more sentences and
    ``least_of_several`` words. Parts of sentences at the edges of a copy stay.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The earliest place is the one with the
    smallest ``doc_id`` and position; A-Z and a-z count as equal, and so does any white space. Returns
    ``doc_id``, ``text`` (a null text stays null), ``n_removed`` (sentences) and ``removed``, their first and
    last numbers, end exclusive. Repeated rows of one ``doc_id`` are one document.
    """
    docs = docs.select("doc_id", "text")

    def hash_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, begin, end, hashes = _Sentences(part).runs(least_words, least_of_several)
            ids = part.column("doc_id").take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(hashes.view(np.int64)), pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["doc_id", "run", "begin", "end"]
            )

    runs = docs.where("doc_id is not null").mapInArrow(hash_runs, "doc_id long, run long, begin int, end int")
    places = runs.groupBy("run").agg(F.min(F.struct("doc_id", "begin")).alias("kept"), F.count("*").alias("n"))
    repeated = runs.join(places.where("n > 1").select("run", "kept"), "run")
    later = repeated.where(F.struct("doc_id", "begin") != F.col("kept"))
    removed = later.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("removed"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts, counts = [], []
            sentences = None
            for i, (text, spans) in enumerate(zip(part.column("text"), part.column("removed").to_pylist())):
                if not spans:
                    texts.append(text.as_py())
                    counts.append(0)
                    continue
                sentences = sentences or _Sentences(part)
                left, n = sentences.without(i, spans)
                texts.append(left)
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), part.column("removed")],
                ["doc_id", "text", "n_removed", "removed"],
            )

    return docs.join(removed, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_removed long, removed array<struct<begin:int,end:int>>"
    )
