"""Words of whole Arrow text columns as NumPy arrays.

Texts are handled as one buffer of UTF-8 bytes per slice of a batch, so that
splitting and hashing cost a few vector passes instead of a Python object per
word. A word is a longest run of bytes other than space and 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACES = [0x20, *range(0x09, 0x0E)]
#: Bytes of text handled at once; bounds the memory of the vector passes.
SLICE_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _digits(lower: bool, letters: bool, numbers: bool) -> np.ndarray:
    """A 64-bit value for each byte; what separates words counts as zero."""
    code = np.arange(1, 257, dtype=np.uint64)
    if lower:
        code[ord("A") : ord("Z") + 1] += np.uint64(32)
    digits = mix(code * _ODD)
    digits[_SPACES] = 0
    if letters:
        digits[[b for b in range(128) if not (chr(b).isalpha() or numbers and chr(b).isdigit())]] = 0
    return digits


_DIGITS = {kind: _digits(*kind) for kind in product((False, True), repeat=3)}


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice holds about ``SLICE_BYTES`` of text, or a single longer text."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts; a null text is empty."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words:
    """Word hashes of a slice of texts.

    ``hashes`` holds one 64-bit hash for every word of every text in order and
    ``starts`` the byte at which it begins in ``data``; the words of text ``i``
    are ``hashes[first[i]:first[i + 1]]``. ``lower`` reads A-Z as a-z;
    ``letters`` also cuts words at ASCII signs and, unless ``numbers`` keeps them, digits.
    """

    def __init__(self, column: pa.Array, lower: bool = True, letters: bool = False, numbers: bool = False):
        self.data, self.bounds = text_bytes(column)
        digits = _DIGITS[lower, letters, numbers][self.data]
        inside = digits != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = self.bounds[:-1][np.diff(self.bounds) > 0]
        begins[heads] = inside[heads]
        self.starts = np.flatnonzero(begins)
        self.first = np.searchsorted(self.starts, self.bounds)
        self.hashes = self._hash(digits)

    def _hash(self, digits: np.ndarray) -> np.ndarray:
        """Each word's bytes as digits of a number in an odd base, scrambled."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        spans = np.diff(self.starts, append=len(digits))
        digits = digits[self.starts[0] :]
        place = np.arange(len(digits)) - np.repeat(self.starts - self.starts[0], spans)
        powers = np.full(spans.max(), _ODD)
        powers[0] = 1
        digits *= np.multiply.accumulate(powers)[place]
        return mix(np.add.reduceat(digits, self.starts - self.starts[0]))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words within a text, and each text's first index.

        A text with fewer words, but at least one, has a single run of all its words.
        """
        counts = np.diff(self.first)
        runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        first = np.concatenate(([0], np.cumsum(runs)))
        at = np.arange(first[-1]) + np.repeat(self.first[:-1] - first[:-1], runs)
        length = np.repeat(np.minimum(counts, size), runs)
        whole = bool((length == size).all())
        out = np.zeros(len(at), dtype=np.uint64)
        for k in range(size):
            word = self.hashes[at + k] if whole else self.hashes[np.minimum(at + k, len(self.hashes) - 1)]
            step = mix(out * _ODD + word) if k else word
            out = step if whole else np.where(length > k, step, out)
        return out, first
