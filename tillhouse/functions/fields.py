"""Splitting delimited text into fields, with double-quote quoting.

The split runs inside the JVM as one regular-expression scan per line: every
field is preceded by a separator (one is prepended to the line), and a field
is either a quoted run, in which doubled quotes stand for one quote and the
separator may appear, or a run without the separator.  The repeats inside a
quoted run are possessive: they never back up, so a quoted text of any length
needs neither more stack nor more than linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

_FIELD_PATTERNS = {
    ",": ',("(?:[^"]++|"")*+"|[^,]*)',
    ";": ';("(?:[^"]++|"")*+"|[^;]*)',
}


def split_raw(text: Column, separator: str) -> Column:
    """Fields of ``text`` as written, quotes kept; an empty text has no field."""
    return F.regexp_extract_all(
        F.concat(F.lit(separator), text), F.lit(_FIELD_PATTERNS[separator]), 1
    )


def split_raw_by(text: Column, separator: Column) -> Column:
    """Like :func:`split_raw`, with the separator (',' or ';') chosen per row."""
    return F.when(separator == ";", split_raw(text, ";")).otherwise(split_raw(text, ","))


def split_fields(text: Column, separator: Column) -> Column:
    """Unquoted field values of a delimited line; only lines that hold a quote need the regular expression."""
    plain = F.when(separator == ";", F.split(text, ";")).otherwise(F.split(text, ","))
    return F.when(text.contains('"'), F.transform(split_raw_by(text, separator), unquote)).otherwise(plain)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner ones."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def field_at(fields: Column, position: Column) -> Column:
    """Field at a 1-based position, NULL when the position is 0 or past the end.

    An empty field is NULL, as in the source systems' exports.
    """
    value = F.get(fields, position - 1)
    return F.when(position > 0, F.nullif(value, F.lit("")))


def strip_bom(text: Column) -> Column:
    """Text without one leading byte-order mark."""
    return F.when(text.startswith(BOM), F.substring(text, 2, 1 << 30)).otherwise(text)
