"""Strict parsers for the text fields of store files.

Each parser returns NULL for text it does not accept, so callers can tell an
empty field (NULL in, NULL out) from an unparseable one (text in, NULL out)
and reject the file instead of failing the job.  Formats are checked with a
pattern first because Spark's casts are lenient (they trim blanks and accept
partial dates); the cast then checks that the value is real, such as no
31 February.  Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillhouse.schema import PRICE_TYPE, QTY_TYPE

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
_ISO_WALL_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY_FIRST = r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
_EPOCH = r"^[+-]?[0-9]{1,12}$"
_YYYYMMDD = r"^([0-9]{4})([0-9]{2})([0-9]{2})$"


def parse_int(text: Column) -> Column:
    """A signed whole number that fits an INT."""
    return F.when(text.rlike(_INTEGER), text.try_cast(T.IntegerType()))


def parse_qty(text: Column) -> Column:
    """A signed decimal rounded half up to three places."""
    return F.when(text.rlike(_DECIMAL), text.try_cast(QTY_TYPE))


def parse_price(text: Column) -> Column:
    """A signed decimal rounded half up to two places."""
    return F.when(text.rlike(_DECIMAL), text.try_cast(PRICE_TYPE))


def parse_wall_clock(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss', taken as written."""
    return F.when(text.rlike(_ISO_WALL_CLOCK), text.try_cast(T.TimestampNTZType()))


def parse_day_first(text: Column) -> Column:
    """'dd-MM-yyyy HH:mm:ss', taken as written."""
    iso = F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1 $4")
    return F.when(text.rlike(_DAY_FIRST), iso.try_cast(T.TimestampNTZType()))


def epoch_to_wall_clock(seconds: Column, zone: str = "UTC") -> Column:
    """Whole epoch seconds shown as wall-clock time in ``zone``."""
    utc_wall = F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))
    if zone == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def parse_epoch(text: Column, zone: str = "UTC") -> Column:
    """Epoch seconds written as digits, shown as wall-clock time in ``zone``."""
    seconds = F.when(text.rlike(_EPOCH), text.try_cast(T.LongType()))
    return epoch_to_wall_clock(seconds, zone)


def parse_yyyymmdd(text: Column) -> Column:
    """A real calendar date written as yyyyMMdd, else NULL."""
    iso = F.regexp_replace(text, _YYYYMMDD, "$1-$2-$3")
    return F.when(text.rlike(_YYYYMMDD), iso.try_cast(T.DateType()))
