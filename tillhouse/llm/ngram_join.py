"""Exact Jaccard self-join of texts on their word n-grams.

Two texts link when the share of distinct n-grams they have in common reaches a
threshold. No link is missed and no pair list is built:

1. Texts with equal sets are represented by the one with the smallest id.
2. A text that links with others lacks few n-grams of its own in them. So when n-grams are
   ordered by the number of sets that hold them, two linked texts have one in common among
   the first few of each. Texts that share such a rare n-gram form a block; a passage that
   many texts quote connects none of them, as each has enough n-grams of its own.
3. A block is compared in tiles of neighbouring sizes that fit in memory; a large
   block is cut into a grid of tiles. In a tile, hashed bitmaps bound the overlap
   of two sets from above, and pairs that pass are intersected exactly. Pairs
   already connected need no comparison.

Step 2 looks at a part of all n-grams, chosen by hash, that is large enough for the same
argument. Texts with too few n-grams in that part are also compared with each other by all they have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.groups import components, runs
from tillhouse.llm.words import Words, mix, text_slices
from tillhouse.session import stored

#: Distinct n-grams compared in one tile at most, unless a single pair has more.
TILE_SHINGLES = 1 << 23
#: Bits of all bitmaps of a tile.
_BITMAP_BITS = 1 << 29
_MAX_SIZE = 1 << 40
#: N-grams of this many sets or more count as equally frequent.
_FREQUENT = 1 << 16


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of texts whose sets of ``size``-word n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest ``doc_id``
    reachable over links. Words are cut at ASCII white space and A-Z is read as a-z. A text with
    fewer than ``size`` words has one n-gram, the whole text; null and blank texts have none and
    link with nothing. Rows that repeat a ``doc_id`` are one document in the links.
    """
    docs = docs.select("doc_id", "text")
    sets = _summaries(docs, size, percent).checkpoint()
    full = sets.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("n_shingles", "sum_a", "sum_b").agg(F.min("doc_id").alias("first_id"))
    copies = full.join(classes, ["n_shingles", "sum_a", "sum_b"]).select("doc_id", "first_id", "n_shingles").checkpoint()
    firsts = copies.where("doc_id = first_id").select("doc_id", "n_shingles").distinct()

    blocks = components(links_by_rare_ngrams(docs, sets, size, percent), "doc_id", "other_id")
    blocks = blocks.unionByName(blocks.select(F.col("root").alias("id"), "root").distinct())
    members = blocks.select(F.col("id").alias("doc_id"), F.col("root").alias("block")).join(firsts, "doc_id")
    links = _tile_links(docs, members, size, percent)
    links = links.unionByName(copies.where("doc_id > first_id").select("doc_id", F.col("first_id").alias("other_id")))
    roots = components(links, "doc_id", "other_id").select(F.col("id").alias("doc_id"), F.col("root").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _summaries(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size of every text, how many of its n-grams are in the chosen part, and two sums that identify the set."""

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values, first = _sets(Words(part.column("text")), size)
            sums = [_sums(mix(v), first).view(np.int64) for v in (values, ~values)]
            chosen = _sums(_chosen(values, percent).astype(np.uint64), first).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *map(pa.array, (np.diff(first), chosen, *sums))], ["doc_id", "n_shingles", "n_chosen", "sum_a", "sum_b"]
            )

    return docs.mapInArrow(summarise, "doc_id long, n_shingles long, n_chosen long, sum_a long, sum_b long")


def _chosen(values: np.ndarray, percent: int) -> np.ndarray:
    """Whether each n-gram is in the part that is compared: 2.5 times what linked sets may lack, or all."""
    share = min(1.0, 2.5 * (100 - percent) / 100)
    return (values >> np.uint64(11)) < share * 2**53


def _lacking(sizes, percent: int):
    """Most n-grams of a set that a set linked with it can lack, for numbers or a column."""
    return sizes * (100 - percent) / 100


def links_by_rare_ngrams(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``doc_id`` to ``other_id`` that connect all texts with a common n-gram among the rarest of each.

    ``sets`` are the summaries of ``docs``. Texts with equal sets count as one, the one with the smallest id.
    """

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values, first = _sets(Words(part.column("text")), size)
            owner = np.repeat(_sums(mix(values), first).view(np.int64), np.diff(first))
            chosen = _chosen(values, percent)
            few = _sums(chosen.astype(np.uint64), first).view(np.int64) <= np.floor(_lacking(np.diff(first), percent))
            # The last bit tells the chosen n-grams from all n-grams of texts with few chosen ones.
            few = np.repeat(few, np.diff(first))
            gram = np.concatenate((values[chosen] & ~np.uint64(1), values[few] | np.uint64(1)))
            owner = np.concatenate((owner[chosen], owner[few]))
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(owner)], ["gram", "sum_a"])

    shared = (
        docs.where("doc_id is not null")
        .mapInArrow(keys, "gram long, sum_a long")
        .repartition("gram")
        .sortWithinPartitions("gram", "sum_a")
        .mapInArrow(_held_by_several, "gram long, sum_a long, n_sets long")
    )
    firsts = sets.where("n_shingles > 0 and doc_id is not null").groupBy("sum_a", "sum_b", "n_shingles", "n_chosen").agg(F.min("doc_id").alias("doc_id"))
    is_whole = F.col("gram").bitwiseAND(F.lit(1)) == 1
    # All but the most frequent ones, of which a linked set holds at least one too many to lack them all.
    common = F.when(is_whole, F.col("n_shingles")).otherwise(F.col("n_chosen")) - F.floor(_lacking(F.col("n_shingles"), percent)) - 1
    by_frequency = Window.partitionBy("sum_a", "doc_id", is_whole).orderBy(F.desc("n_sets"), F.desc("gram"))
    rare = shared.join(firsts, "sum_a").withColumn("place", F.row_number().over(by_frequency)).where(F.col("place") > common)
    rare = stored(rare.select("gram", "doc_id"), "rare-ngrams")
    leaders = rare.groupBy("gram").agg(F.min("doc_id").alias("other_id"))
    return rare.join(leaders, "gram").where("doc_id > other_id").select("doc_id", "other_id").distinct()


def _held_by_several(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted pairs of n-gram and set, each once, whose n-gram is in several sets, with their number."""
    held, frequent = np.zeros((0, 2), np.int64), None
    for batch in chain(batches, [None]):
        rows = held
        if batch is not None:
            rows = np.concatenate((held, np.stack([column.to_numpy() for column in batch.columns], 1)))
        if not len(rows):
            continue
        rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
        starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
        lengths = np.diff(starts, append=len(rows))
        counts = np.minimum(lengths, _FREQUENT)
        if rows[0, 0] == frequent:
            counts[0] = _FREQUENT
        # The last n-gram may go on in the next batch. Once it is known to be frequent, one row of it is enough.
        end = len(rows)
        if batch is not None:
            end = len(rows) - 1 if counts[-1] == _FREQUENT else starts[-1]
            frequent = rows[-1, 0] if counts[-1] == _FREQUENT else None
        counts = np.repeat(counts, lengths)[:end]
        out = np.column_stack((rows[:end], counts))[counts > 1]
        yield pa.RecordBatch.from_arrays([pa.array(column.copy()) for column in out.T], ["gram", "sum_a", "n_sets"])
        held = rows[end:]


def _sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in ascending order, and the first index of each text."""
    values, first = words.shingles(size)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        values[start:end].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return values[new], np.concatenate(([0], np.cumsum(new)))[first]


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, modulo 2 ** 64."""
    return np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))[first])


def _most_different(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Most n-grams that only one of two linked sets has, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def band_edges(percent: int) -> list[int]:
    """Smallest set size of each band; sizes that can link are at most one band apart."""
    edges = [1]
    while edges[-1] < _MAX_SIZE:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


def _tile_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Verified links that connect each tile's linked texts: ``doc_id`` and ``other_id``."""
    total = members.groupBy("block").agg(F.sum("n_shingles").alias("total"))
    edges = band_edges(percent)
    band = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= F.col("n_shingles"))).cast("long")
    placed = members.join(total, "block").withColumn("band", band).select(
        "doc_id", "block", "n_shingles", F.explode(F.when(F.col("total") <= TILE_SHINGLES, F.array(F.lit(-1).cast("long"))).otherwise(F.array("band", F.col("band") + 1))).alias("band")
    )
    parts = placed.groupBy("block", "band").agg(F.ceil(F.sum("n_shingles") * 2 / TILE_SHINGLES).alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") <= 2, 1).otherwise(F.col("parts")))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    tiles = (
        placed.join(parts, ["block", "band"])
        .select("doc_id", "block", "band", "parts", part.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .where("parts = 1 or own != other")
        .select("doc_id", F.xxhash64("block", "band", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    )
    # Few texts are in a block, so that stored, they are mostly small enough to find the texts without a shuffle of all.
    tiles = stored(tiles, "tiles")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            ids = tile.column("doc_id").to_numpy()
            sets = []
            for part in text_slices(tile.to_batches()):
                values, first = _sets(Words(part.column("text")), size)
                sets += [values[a:b] for a, b in zip(first[:-1], first[1:])]
            roots = connect(sets, percent)
            linked = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[roots[linked]])], ["doc_id", "other_id"])

    return (
        docs.join(tiles, "doc_id")
        .select("tile", "doc_id", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link, "doc_id long, other_id long")
    )


def connect(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each of the sorted sets, the index of one set that stands for its component."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sets, sizes = [sets[i] for i in order], sizes[order]
    bits = _bitmaps(sets, int(sizes.max(initial=1)))
    labels = np.arange(len(sets))
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for i, end in enumerate(ends.tolist()):
        if not sizes[i]:
            continue
        others = np.flatnonzero(labels[i + 1 : end] != labels[i]) + i + 1
        differ = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        for j in others[differ <= _most_different(sizes[others] + sizes[i], percent)].tolist():
            if labels[j] != labels[i] and _overlap(sets[i], sets[j]) * (100 + percent) >= percent * (sizes[i] + sizes[j]):
                labels[labels == labels[j]] = labels[i]
    out = np.empty(len(sets), dtype=np.int64)
    out[order] = order[labels]
    return out


def _bitmaps(sets: list[np.ndarray], largest: int) -> np.ndarray:
    """Sets hashed into bitmaps: two differ in no more bits than the sets do in elements."""
    width = 64
    while width < 4 * largest and width * len(sets) < _BITMAP_BITS:
        width *= 2
    out = np.zeros((len(sets), width // 64), dtype=np.uint64)
    for row, values in zip(out, sets):
        flags = np.zeros(width, dtype=bool)
        flags[values & np.uint64(width - 1)] = True
        row[:] = np.packbits(flags).view(np.uint64)
    return out


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common elements of two ascending arrays without repeats; ``a`` is not longer than ``b``."""
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())
