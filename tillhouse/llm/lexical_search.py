"""Ranked lexical search of many items over all documents with two hierarchies.

The score of a document for an item sums, over the item's terms, the term's weight (rare terms
weigh more) times the document's impact (which grows with the term's count and falls with the
document's length). All of it is whole numbers, so results do not depend on the cluster.

1. One pass over the texts keeps each document's length and the counts of terms that occur in an
   item. Document frequencies come from this much smaller table, which is stored.
2. Items are arranged so that similar ones are neighbours, and so are the documents of a batch.
   Runs of neighbours are the nodes of two hierarchies; a node holds the largest value that any of its members
   has on each term. The product of two nodes bounds every score between their members, and where it is
   below the weakest last place of the node's items, the whole pair of nodes is skipped. The other
   scores are computed exactly.
3. Each task keeps only its best documents for every item; these few rows are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.words import Words, text_slices
from tillhouse.session import new_work_path

#: Items whose terms are looked up in one pass over the texts, and items searched for at once.
VOCABULARY_ITEMS, SEARCH_ITEMS = 16384, 256
#: Documents of one hierarchy.
_GROUP_DOCS = 1024
#: Members of a node on each level, from the top, of documents and of items.
_DOC_NODES, _ITEM_NODES = (_GROUP_DOCS, 128, 16), (SEARCH_ITEMS, 64, 8)


def search_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` documents that score highest for every item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored. Terms are the longest runs of ASCII letters, digits and non-ASCII characters, A-Z read
    as a-z. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for scores above 0,
    highest first, equal ones by ascending ``doc_id``. Null, empty and sign-only texts have no terms:
    such documents are found by nothing and count in no average, such items find nothing. Rows
    without an id take no part. The rows that repeat an ``item_id`` are one item with the terms of
    all; documents that repeat a ``doc_id`` are ranked one by one.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("item_id is not null").select("item_id", "text")
    spark = docs.sparkSession
    path = new_work_path(spark, "lexical-search")
    blocks = math.ceil(items.select("item_id").distinct().count() / VOCABULARY_ITEMS)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        words = Words(pa.array([r.text for r in rows], pa.string()), letters=True, numbers=True)
        terms: dict[object, set[int]] = {}
        for row, start, end in zip(rows, words.first[:-1], words.first[1:]):
            terms.setdefault(row.item_id, set()).update(words.hashes[start:end].tolist())
        vocabulary = np.unique(words.hashes)
        _count_terms(docs, vocabulary).write.parquet(f"{path}/{block}")
        counted = spark.read.parquet(f"{path}/{block}")
        n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary))
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        ids = sorted(terms)
        for start in range(0, len(ids), SEARCH_ITEMS):
            some = {i: np.searchsorted(vocabulary, np.array(sorted(terms[i]), dtype=np.uint64)) for i in ids[start : start + SEARCH_ITEMS]}
            found.append(_search(counted, _Items(some, weights), n_docs, n_terms, count))
    kind = items.schema["item_id"].dataType.simpleString()
    if not found:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return best.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def _count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Length of every document in terms, and its counts of the terms in ``vocabulary`` (sorted hashes)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part in text_slices(batches):
            words = Words(part.column("text"), letters=True, numbers=True)
            lengths = np.diff(words.first)
            at = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            hit = known[at] == words.hashes if len(known) else np.zeros(len(at), dtype=bool)
            pairs = (np.repeat(np.arange(len(part)), lengths) * len(known) + at)[hit]
            pairs, counts = np.unique(pairs, return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(part) + 1) * len(known)).astype(np.int32)
            terms = (pairs % max(len(known), 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(values)) for values in (terms, counts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lengths), *lists], ["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class _Items:
    """Term weights of some items, arranged so that similar items are neighbours."""

    def __init__(self, terms: dict[object, np.ndarray], weights: np.ndarray):
        self.terms = np.unique(np.concatenate([*terms.values(), np.zeros(0, np.int64)])).astype(np.int64)
        self.weights = np.zeros((len(terms), len(self.terms)))
        for row, own in zip(self.weights, terms.values()):
            row[np.searchsorted(self.terms, own)] = weights[own]
        order = self._arrange(np.arange(len(terms)))
        self.ids = [list(terms)[i] for i in order]
        self.weights = self.weights[order]
        self.nodes = [_largest(self.weights, size) for size in _ITEM_NODES]

    def _arrange(self, items: np.ndarray) -> np.ndarray:
        """Halve the items by which of two unlike ones they resemble more, again and again."""
        if len(items) <= _ITEM_NODES[-1]:
            return items
        weights = self.weights[items]
        one = weights @ weights[0]
        other = weights @ weights[one.argmin()]
        order = items[np.argsort(other - one, kind="stable")]
        # Halves are whole numbers of the smallest nodes, so that no node spans two of them.
        half = math.ceil(len(items) / 2 / _ITEM_NODES[-1]) * _ITEM_NODES[-1]
        return np.concatenate((self._arrange(order[:half]), self._arrange(order[half:])))


def _largest(rows: np.ndarray, size: int) -> np.ndarray:
    """Largest values on each term of every run of ``size`` rows."""
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


def _search(counted: DataFrame, items: _Items, n_docs: int, n_terms: int, count: int) -> DataFrame:
    """The best documents that each task finds for every item."""
    shared = counted.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(shared.value, count)
        for batch in batches:
            for start in range(0, len(batch), _GROUP_DOCS):
                best.add(batch.slice(start, _GROUP_DOCS), n_docs, n_terms)
        places = np.repeat(np.arange(len(best.docs)), [len(docs) for docs in best.docs])
        ids = pa.array(best.items.ids, pa.string() if kind == "string" else pa.int64()).take(pa.array(places))
        scores = np.concatenate(best.scores).astype(np.int64)
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(best.docs)), pa.array(scores)], ["item_id", "doc_id", "score"])

    kind = "string" if isinstance(items.ids[0], str) else "long"
    return counted.where(F.size("terms") > 0).mapInArrow(search, f"item_id {kind}, doc_id long, score long")


class _Best:
    """The best documents for every item so far."""

    def __init__(self, items: _Items, count: int):
        self.items, self.count = items, count
        self.scores = [np.zeros(0) for _ in items.ids]
        self.docs = [np.zeros(0, np.int64) for _ in items.ids]
        #: What a document must score to be among the best.
        self.least = np.ones(len(items.ids))

    def add(self, batch: pa.RecordBatch, n_docs: int, n_terms: int) -> None:
        docs, impacts = self._impacts(batch, n_docs, n_terms)
        if not len(docs):
            return
        open_ = np.ones((1, 1), dtype=bool)
        sizes = [(len(docs), len(self.least)), *zip(_DOC_NODES, _ITEM_NODES)]
        for level, (doc_size, item_size) in enumerate(zip(_DOC_NODES, _ITEM_NODES)):
            bounds = _largest(impacts, doc_size) @ self.items.nodes[level].T
            weakest = np.minimum.reduceat(self.least, np.arange(0, len(self.least), item_size))
            if level:
                above_doc, above_item = sizes[level]
                rows = np.arange(len(bounds)) * doc_size // above_doc
                columns = np.arange(len(weakest)) * item_size // above_item
                open_ = open_[rows][:, columns]
            open_ = open_ & (bounds >= weakest)
            if not open_.any():
                return
        for node in np.flatnonzero(open_.any(axis=0)).tolist():
            rows = np.flatnonzero(np.repeat(open_[:, node], _DOC_NODES[-1])[: len(docs)])
            first = node * _ITEM_NODES[-1]
            scores = impacts[rows] @ self.items.weights[first : first + _ITEM_NODES[-1]].T
            for item, own in enumerate(scores.T, start=first):
                self._take(item, own, docs[rows])

    def _take(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        fit = scores >= self.least[item]
        if fit.any():
            scores, docs = np.append(self.scores[item], scores[fit]), np.append(self.docs[item], docs[fit])
            order = np.lexsort((docs, -scores))[: self.count]
            self.scores[item], self.docs[item] = scores[order], docs[order]
            if len(order) == self.count:
                self.least[item] = scores[order[-1]]

    def _impacts(self, batch: pa.RecordBatch, n_docs: int, n_terms: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents with a term of these items, similar ones side by side, and their impacts.

        Impacts and weights are whole numbers, and sums of their products stay below 2 ** 53, so
        that they are exact in floating point.
        """
        lists = batch.column("terms")
        owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        terms, counts = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
        at = np.minimum(np.searchsorted(self.items.terms, terms), max(len(self.items.terms) - 1, 0))
        hit = self.items.terms[at] == terms if len(self.items.terms) else np.zeros(len(at), dtype=bool)
        owner, at, counts = owner[hit], at[hit], counts[hit]
        length = 50 + 50 * batch.column("n_terms").to_numpy() * n_docs // n_terms
        impacts = np.zeros((len(batch), len(self.items.terms)))
        impacts[owner, at] = 1_000_000_000 * counts // (1000 * counts + 20 * length[owner])
        rows = np.unique(owner)
        if not len(rows):
            return np.zeros(0, np.int64), impacts[:0]
        # Documents led by the same item term are alike; the rarest of their terms leads.
        leading = (impacts[rows] * self.items.nodes[0].max(axis=0)).argmax(axis=1)
        rows = rows[np.lexsort((length[rows], leading))]
        return batch.column("doc_id").to_numpy()[rows], impacts[rows]
