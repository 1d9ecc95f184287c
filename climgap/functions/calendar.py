"""Month names and year-month arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climgap.functions.text import col

# English month names in calendar order, as the stage text layouts spell them (upper case).
MONTH_NAMES = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]


def month_name(month: str | Column) -> Column:
    """Upper-case English name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), col(month).cast("int"))


def month_title(month: str | Column) -> Column:
    """Capitalised English name of a month number ('July')."""
    return F.initcap(month_name(month))


def month_number(name: str | Column) -> Column:
    """Month number 1-12 of an upper-case English month name; NULL if unknown."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), col(name))
    return F.when(pos > 0, pos.cast("int"))


def days_in_year(year: str | Column) -> Column:
    y = col(year)
    return F.datediff(F.make_date(y + 1, F.lit(1), F.lit(1)), F.make_date(y, F.lit(1), F.lit(1)))
