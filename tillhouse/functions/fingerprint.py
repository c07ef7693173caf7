"""Order-independent fingerprints of sets of sales lines.

Each row is rendered as text in which every field is length-prefixed and NULL
has its own marker, so fields cannot run into one another and NULL differs
from empty text.  The SHA-256 of that text is cut into four 60-bit numbers and
each is summed over the rows as an exact decimal.  Sums do not depend on row
order or partitioning and can be merged from partial aggregates, so the
fingerprint of a 100 TB lake is one ordinary aggregation.  Repeated rows add
again instead of cancelling, as they would under XOR.  The final text is the
SHA-256 of the row count and the four sums.  It detects change; it is not
tamper-proof.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PIECES = 4
_PIECE_HEX = 15
_SUM_TYPE = T.DecimalType(38, 0)
# Pieces are summed in parts this wide: their sums fit a BIGINT for eight trillion rows.
_PART_BITS = 20


def field_text(text: Column) -> Column:
    """One field's text as 'V<length>:<value>', or 'N' for NULL."""
    return F.coalesce(F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text), F.lit("N"))


def row_digest(columns: Sequence[str]) -> Column:
    """Hex SHA-256 of an unambiguous rendering of ``columns``."""
    # Each value is turned into text once, though its rendering uses the text twice.
    texts = F.array(*[F.col(c).cast(T.StringType()) for c in columns])
    return F.sha2(F.concat_ws("|", F.transform(texts, field_text)), 256)


def digest_pieces(digest: Column) -> list[Column]:
    """The first four 15-hex-digit pieces of a digest, as numbers."""
    return [F.conv(F.substring(digest, 1 + i * _PIECE_HEX, _PIECE_HEX), 16, 10).cast("bigint") for i in range(_PIECES)]


def _exact_sum(piece: Column) -> Column:
    """Sum of 60-bit numbers as a decimal; adding up BIGINT parts is much faster than adding decimals."""
    total = F.lit(0).cast(_SUM_TYPE)
    for shift in range(0, 4 * _PIECE_HEX, _PART_BITS):
        part = F.shiftright(piece, shift).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
        total = total + F.sum(part).cast(_SUM_TYPE) * F.lit(1 << shift)
    return total.cast(_SUM_TYPE)


def checksum_aggregates(columns: Sequence[str]) -> list[Column]:
    """Aggregate expressions whose results :func:`checksum_text` combines."""
    digest = row_digest(columns)
    return [F.count(F.lit(1)).alias("rows")] + [_exact_sum(piece).alias(f"_fp{i}") for i, piece in enumerate(digest_pieces(digest))]


def checksum_text() -> Column:
    """Fingerprint text from the columns made by :func:`checksum_aggregates`."""
    parts = [F.col("rows").cast("string")] + [
        F.coalesce(F.col(f"_fp{i}").cast("string"), F.lit("0")) for i in range(_PIECES)
    ]
    return F.sha2(F.concat_ws(":", *parts), 256)


def piece_columns() -> list[str]:
    return [f"_fp{i}" for i in range(_PIECES)]
