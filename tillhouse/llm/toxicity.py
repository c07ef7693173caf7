"""Toxicity scores by weak supervision.

Words that mark toxic texts form a lexicon, which is dealt to several voters; further
voters look at patterns of its use. A generative model of the votes over the whole corpus
estimates how accurate and how correlated the voters are, and so how likely each
combination of votes is toxic. A linear classifier learns from those posteriors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.language_id import _sample
from tillhouse.llm.linear import softmax, train_ftrl
from tillhouse.llm.words import Words, text_slices
from tillhouse.session import stored

LEXICON_SIZE, LEXICON_VOTERS = 2048, 8
#: The lexicon's words are at least so many times as frequent in toxic texts, and found in so many and such a
#: share of them, so that words that are rare everywhere don't enter by chance.
LEAST_ODDS, LEAST_TEXTS, LEAST_SHARE = 6.0, 5, 0.02
#: After the lexicon's voters: several different words, three or more uses, one word in a hundred.
_PATTERNS = 3
VOTERS = LEXICON_VOTERS + _PATTERNS


class ToxicityModel:
    """The lexicon's word hashes in ascending order, and the classifier's weights for them."""

    def __init__(self, lexicon: np.ndarray, weights: np.ndarray):
        self.lexicon, self.weights = lexicon, weights

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` from 0 to 1 for every row; only ``text`` decides.

        A null or empty text scores as one without any word of the lexicon.
        """
        model = docs.sparkSession.sparkContext.broadcast((self.lexicon, self.weights))

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon, weights = model.value
            for part in text_slices(batches):
                sums = np.array([weights[found].sum(axis=0) + weights[-1] for found, _, _ in _uses(part, lexicon)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(softmax(sums)[:, 1])], ["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def _uses(part: pa.RecordBatch, lexicon: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
    """For each text, the places in the lexicon of its different words, all their uses and all its words."""
    words = Words(part.column("text"), letters=True)
    at = np.minimum(np.searchsorted(lexicon, words.hashes), max(0, len(lexicon) - 1))
    known = np.flatnonzero(lexicon[at] == words.hashes) if len(lexicon) else np.zeros(0, dtype=np.int64)
    cuts = np.searchsorted(known, words.first)
    for start, end, first, last in zip(cuts[:-1], cuts[1:], words.first[:-1], words.first[1:]):
        yield np.unique(at[known[start:end]]), int(end - start), int(last - first)


def _votes(found: np.ndarray, uses: int, words: int) -> int:
    """One bit for each voter that finds the text toxic."""
    votes = sum(1 << v for v in set((found % LEXICON_VOTERS).tolist()))
    patterns = (len(found) >= 2, uses >= 3, uses * 100 >= words > 0)
    return votes + sum(1 << (LEXICON_VOTERS + i) for i, true in enumerate(patterns) if true)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, rows_per_label: int = 4000) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the 0 or 1 in column ``toxic`` of ``labels``, joined by ``doc_id``.

    Null labels and texts teach nothing. The lexicon and the classifier are fitted on ``rows_per_label``
    labelled rows of each kind at most, those with the smallest hash of ``doc_id``; the votes are counted
    over all ``docs``.
    """
    docs = docs.where("text is not null").select("doc_id", "text")
    known = _sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic"), F.col("toxic"), rows_per_label)
    # The parameter bounds the labels that are sent to every task, so that the texts stay in place.
    known = stored(known, "labels-sample")
    sample = stored(docs.join(F.broadcast(known), "doc_id"), "labelled-texts")

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = Words(part.column("text"), letters=True)
            texts = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
            toxic = np.repeat(part.column("toxic").to_numpy().astype(np.int64), [len(t) for t in texts])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(texts).view(np.int64)), pa.array(toxic)], ["word", "toxic"])

    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.uint64), np.log([[1.0, 1e-3]]))
    counts = sample.mapInArrow(words, "word long, toxic long").groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
    odds = (F.col("bad") / sizes[1]) / ((F.col("all") - F.col("bad") + 0.5) / sizes[0])
    marks = counts.where((odds >= LEAST_ODDS) & (F.col("bad") >= max(LEAST_TEXTS, LEAST_SHARE * sizes[1]))).orderBy(F.desc("bad"), "word").limit(LEXICON_SIZE)
    lexicon = np.sort(np.array([r.word for r in marks.collect()], dtype=np.int64).view(np.uint64))

    def votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([_votes(*u) for u in _uses(part, lexicon)], pa.int64())], ["votes"])

    combined = docs.select("text").mapInArrow(votes, "votes long").groupBy("votes").count().collect()

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            uses = list(_uses(part, lexicon))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic").cast(pa.int64()), pa.array([_votes(*u) for u in uses], pa.int64()), pa.array([u[0].tolist() for u in uses], pa.list_(pa.int64()))],
                ["doc_id", "toxic", "votes", "found"],
            )

    rows = sample.mapInArrow(features, "doc_id long, toxic long, votes long, found array<long>").collect()
    rows.sort(key=lambda r: (r.doc_id, r.toxic))
    toxic = np.array([r.toxic for r in rows], dtype=bool)
    seen = np.array([[r.votes >> v & 1 for v in range(VOTERS)] for r in rows]).reshape(-1, VOTERS)
    start = np.stack([(seen[toxic == k].sum(axis=0) + 1) / ((toxic == k).sum() + 2) for k in (False, True)])
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    label_model = LabelModel({r.votes: r["count"] for r in combined}, start, share)
    chance = label_model.posterior(seen)
    inputs = [(np.array(r.found, dtype=np.int64), np.ones(len(r.found))) for r in rows]
    weights = train_ftrl(inputs, np.stack((1 - chance, chance), axis=1), len(lexicon), passes=6)
    # The sample holds more toxic texts than the corpus; the bias makes up for it.
    weights[-1, 1] += np.log(share / (1 - share)) - np.log(sizes[1] / sizes[0])
    return ToxicityModel(lexicon, weights)


class LabelModel:
    """Accuracies and correlations of voters, fitted to how often each combination of votes occurs.

    ``start`` holds first guesses of how often each voter speaks up on clean and on toxic texts, ``share``
    the share of toxic texts. Voters that agree beyond what a text's class explains share their say.
    """

    def __init__(self, counts: dict[int, int], start: np.ndarray, share: float, passes: int = 20):
        votes = np.array([[c >> v & 1 for v in range(VOTERS)] for c in counts], dtype=float).reshape(-1, VOTERS)
        rows = np.array(list(counts.values()), dtype=float)
        self.rates, self.share, self.say = start.clip(1e-4, 1 - 1e-4), share, np.ones(VOTERS)
        for _ in range(passes if rows.sum() else 0):
            chance = self.posterior(votes)
            weight = np.stack((rows * (1 - chance), rows * chance))
            total = weight.sum(axis=1, keepdims=True) + 2
            self.rates = ((weight @ votes + 2 * start) / total).clip(1e-4, 1 - 1e-4)
            self.say = 1 / (1 + self._correlation(votes, weight).clip(0).sum(axis=1))

    def _correlation(self, votes: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Correlation of each two voters among the texts of one class, averaged over both; no voter with itself."""
        out = np.zeros((VOTERS, VOTERS))
        for w, rate in zip(weight, self.rates):
            apart = (votes - rate) / np.sqrt(rate * (1 - rate))
            out += (apart * w[:, None]).T @ apart / (w.sum() + 2) / 2
        np.fill_diagonal(out, 0)
        return out

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a text with these votes is toxic. A pattern's voter that is silent abstains."""
        silent = (1 - votes) * (np.arange(VOTERS) < LEXICON_VOTERS)
        clean, toxic = (votes * np.log(r) + silent * np.log(1 - r) for r in self.rates)
        return 1 / (1 + np.exp(-np.clip(np.log(self.share / (1 - self.share)) + (toxic - clean) @ self.say, -30, 30)))
