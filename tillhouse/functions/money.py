"""Revenue rules of the warehouse, as exact decimal expressions.

There are three revenues and they are not meant to agree:

* billed: ``qty * unit_price`` for every line type, as the till charged it;
* list: ``qty * selling_price``, the list price in force on the sale day;
* net: by line type, the rule finance books by (see :func:`signed_amount`).

Amounts are summed exactly and rounded half up to paise after summing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schema import AMOUNT_TYPE, MONEY_TYPE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billed_amount(qty: str | Column = "qty", price: str | Column = "unit_price") -> Column:
    """Quantity times a unit price, exact, DECIMAL(31,5)."""
    return _col(qty) * _col(price)


def signed_amount(
    line_type: str | Column = "line_type",
    qty: str | Column = "qty",
    unit_price: str | Column = "unit_price",
) -> Column:
    """Net amount of a line by its type, the rule finance uses.

    Ignoring case (but not blanks), SALE and RETURN count as billed (returns
    arrive with a negative quantity), DISCOUNT always reduces revenue, and any
    other type, NULL included, counts zero.
    """
    kind = F.upper(_col(line_type))
    amount = billed_amount(qty, unit_price)
    return (
        F.when(kind.isin("SALE", "RETURN"), amount)
        .when(kind == "DISCOUNT", -F.abs(amount))
        .otherwise(F.lit(0).cast(AMOUNT_TYPE))
        .cast(AMOUNT_TYPE)
    )


def rounded_sum(amount: Column) -> Column:
    """Exact sum rounded half up to two places; NULL when every amount is NULL."""
    return F.round(F.sum(amount), 2).cast(MONEY_TYPE)


def month_of(date: str | Column = "business_date") -> Column:
    """Calendar month of a date as 'yyyy-MM' text."""
    return F.date_format(_col(date), "yyyy-MM")
