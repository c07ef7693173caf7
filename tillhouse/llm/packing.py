"""Packing of tokenised documents into training sequences of several lengths.

Every document is routed to the smallest context size that holds it. Windows of each
size are opened by documents of their own tier, longest window first, and their gaps
are filled with documents of shorter tiers; when none fits, one is cut. Full windows
need no padding. Windows are then dealt to step groups of equal token counts.

Packing runs inside each Spark partition, so no token is shuffled, and a task that is
run again on the same partition makes the same sequences.
"""

from __future__ import annotations

import heapq
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillhouse.llm.words import text_slices

TIERS = (256, 512, 1024, 2048, 4096)
#: Tokens gathered in a task before they are packed.
PACK_TOKENS = 1 << 21
SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long, context_size long, step_group long"
)
_KEPT_PARTS, _KEPT_LENGTH = 200_000, 40
_LETTERS, _SIGNS = "a-zà-öø-ÿœ", "!-/:-@\\[-`{-~¡£§©«®°»¿‐-‧€"
#: Texts of these characters alone are cut by ``_PARTS`` as the vocabulary's own pattern cuts them.
_PLAIN = re.compile(f"[\\t-\\r A-Z0-9À-ÖØ-ÞŒ{_LETTERS}{_SIGNS}]*")
_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[0-9]|[{_SIGNS}]+")


class WordTokenizer:
    """Token ids of texts under a vocabulary that lower-cases and cuts texts into letters, digits and signs.

    Natural text repeats its words, so the ids of each part are kept. Texts with other characters, or with
    the mark that begins a special token, are encoded whole. The bounds on what is kept limit memory and
    have no effect on the ids.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.parts: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.parts) > _KEPT_PARTS:
            self.parts = {}
        cut = [_PARTS.findall(t.lower()) if "<|" not in t and _PLAIN.fullmatch(t) else [t] for t in texts]
        new = set().union(*cut).difference(self.parts)
        # Bytes beyond ASCII stand for other characters inside the model, and whole texts need its cutting.
        simple = {p for p in new if p.isascii() and _PARTS.fullmatch(p)}
        for part in simple:
            self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(part)], dtype="<u4").tobytes()
        other = list(new - simple)
        found = self.tokenizer.encode_batch_fast(other, add_special_tokens=False)
        self.parts.update((p, np.array(e.ids, dtype="<u4").tobytes()) for p, e in zip(other, found))
        out = [b"".join(map(self.parts.__getitem__, parts)) for parts in cut]
        for part in new:
            if len(part) > _KEPT_LENGTH:
                del self.parts[part]
        return out


class _Packer:
    """Pieces ``(length, document, start)`` waiting in their tiers, in ascending order."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tuple(sorted(tiers))
        self.waiting: dict[int, list[tuple[int, int, int]]] = {t: [] for t in self.tiers}

    def add(self, length: int, document: int, start: int) -> Iterator[tuple[int, list]]:
        """Route a document; yields the whole windows of one that exceeds the longest."""
        longest = self.tiers[-1]
        while length >= longest:
            yield longest, [(longest, document, start)]
            length, start = length - longest, start + longest
        if length:
            insort(self.waiting[next(t for t in self.tiers if t >= length)], (length, document, start))

    def _take(self, gap: int) -> tuple[int, int, int] | None:
        """The longest waiting piece that fits the gap, or else the beginning of the shortest one."""
        for tier in reversed(self.tiers):
            if at := bisect_right(self.waiting[tier], (gap, float("inf"), 0)):
                return self.waiting[tier].pop(at - 1)
        for tier in self.tiers:
            if self.waiting[tier]:
                length, document, start = self.waiting[tier].pop(0)
                list(self.add(length - gap, document, start + gap))
                return gap, document, start
        return None

    def windows(self, last: bool) -> Iterator[tuple[int, list]]:
        """Full windows of all waiting pieces. What fills none waits on, or ends in shorter windows if ``last``."""
        for tier in reversed(self.tiers):
            while self.waiting[tier]:
                window, gap = [self.waiting[tier].pop()], tier
                gap -= window[0][0]
                while gap and (piece := self._take(gap)):
                    window.append(piece)
                    gap -= piece[0]
                if not gap:
                    yield tier, window
                elif last:
                    yield from self._end(window)
                else:
                    for piece in window:
                        list(self.add(*piece))
                    return

    def _end(self, pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, list]]:
        left = sum(p[0] for p in pieces)
        while left:
            size = next((t for t in reversed(self.tiers) if t <= left), self.tiers[0])
            window, gap = [], min(size, left)
            left -= gap
            while gap:
                length, document, start = pieces.pop(0)
                window.append((min(length, gap), document, start))
                if length > gap:
                    pieces.insert(0, (length - gap, document, start + gap))
                gap -= window[-1][0]
            yield size, window


def pack_documents(
    docs: DataFrame, vocabulary: str, end_id: int, tiers: tuple[int, ...] = TIERS, step_tokens: int = 1 << 16
) -> DataFrame:
    """Sequences of at most ``max(tiers)`` tokens that hold every token of ``docs`` once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows are packed as
    often as they occur. ``vocabulary`` is a ``tokenizers`` file on the driver's machine, of a kind that
    drops white space. A document is its text's ids and then ``end_id``; a null or empty text has that id
    alone. Returns one row per piece: ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids`` as
    little-endian unsigned 32-bit numbers, ``doc_tokens``, ``sequence_id`` with the piece's ``offset`` in it,
    ``context_size`` (the length to pad to; only a partition's last sequence can need it) and ``step_group``,
    which holds about ``step_tokens`` tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(vocabulary).read_text())
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(definition.value), _Packer(tiers)
        base = TaskContext.get().partitionId() << 40
        held: dict[int, tuple[int | None, bytes]] = {}
        ready: list[tuple[int, list]] = []
        tokens = number = sequences = groups = 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal ready, sequences, groups, held
            ready += packer.windows(last)
            steps = _step_groups([sum(p[0] for p in w) for _, w in ready], step_tokens)
            rows = []
            for step, (size, window) in zip(steps, ready):
                offset = 0
                for length, document, start in window:
                    doc_id, ids = held[document]
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, part, len(ids) // 4, base + sequences, offset, size, base + groups + step))
                    offset += length
                sequences += 1
            groups += max(steps, default=-1) + 1
            ready = []
            kept = {p[1] for waiting in packer.waiting.values() for p in waiting}
            held = {k: v for k, v in held.items() if k in kept}
            for at in range(0, len(rows), 4096):
                columns = zip(*rows[at : at + 4096])
                kinds = [pa.binary() if i == 3 else pa.int64() for i in range(9)]
                names = [c.split()[0] for c in SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for part in text_slices(batches):
            texts = part.column("text").fill_null("").to_pylist()
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(texts)):
                held[number] = (doc_id, ids + end)
                ready += packer.add(len(ids) // 4 + 1, number, 0)
                tokens += len(ids) // 4 + 1
                number += 1
            if tokens >= PACK_TOKENS:
                yield from flush(last=False)
                tokens = 0
        yield from flush(last=True)
        # The Python worker lives on and may serve other stages.
        tokenizer.parts = {}

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


_LOADED: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer per Python worker, loaded by its first task."""
    key = hash(definition)
    if key not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        _LOADED.clear()
        _LOADED[key] = WordTokenizer(definition)
    return _LOADED[key]


def _step_groups(sizes: list[int], step_tokens: int) -> list[int]:
    """A group for each sequence: the longest first, always to the group with the fewest tokens."""
    groups = [(0, g) for g in range(max(1, round(sum(sizes) / step_tokens)))]
    out = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        filled, group = groups[0]
        out[i] = group
        heapq.heapreplace(groups, (filled + sizes[i], group))
    return out
