"""Column expressions for raw text: splitting, trimming and number and date parsing.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as the line formats write it: optional sign, digits with an
# optional point, or a point followed by digits. No exponents, no NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# One CSV field after a comma: either wholly quoted (doubled quotes inside),
# ending at a comma or the end of the line, or anything up to the next comma.
_QUOTED_FIELD = r',("(?:[^"]|"")*"(?=,|\z)|[^,]*)'


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Java's trim strips every character up to and including the space.
_TRIMMED = "".join(chr(i) for i in range(0x21))


def strip_trailing_cr(c: str | Column) -> Column:
    """Drop one carriage return at the end of a line (files written on Windows)."""
    c = col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def java_trim(c: str | Column) -> Column:
    """Trim every control character and space from both ends, as Java's trim does."""
    return F.btrim(col(c), F.lit(_TRIMMED))


def is_decimal(c: str | Column) -> Column:
    return col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: str | Column, type_name: str = "decimal(10,2)") -> Column:
    """Parse trimmed text as a decimal; NULL unless the text is a plain decimal number."""
    c = col(c)
    return F.when(is_decimal(c), c.try_cast(type_name))


def parse_compact_date(c: str | Column) -> Column:
    """Parse ``yyyyMMdd``; NULL for anything that is not a real calendar date.

    Checked with integer arithmetic (month 1-12, day within the month) rather
    than a date-format parser, which keeps it cheap on every line.
    """
    c = col(c)
    y, m, d = (c.substr(a, n).try_cast("int") for a, n in ((1, 4), (5, 2), (7, 2)))
    real = (
        c.rlike(r"^[0-9]{8}$")
        & m.between(1, 12)
        & (d >= 1)
        & (d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))))
    )
    return F.when(real, F.make_date(y, m, d))


def split_fields(c: str | Column) -> Column:
    """Split on every comma with no quote handling, dropping trailing empty fields."""
    return F.split(F.regexp_replace(col(c), r",+\z", ""), ",")


def split_quoted_fields(c: str | Column) -> Column:
    """Split a CSV line with double-quote quoting, dropping trailing empty fields.

    A field wholly in double quotes loses them and may hold commas; a doubled
    quote inside it stands for one quote. Other fields are kept as written.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), col(c)), F.lit(_QUOTED_FIELD), F.lit(1))
    fields = F.transform(
        tokens,
        lambda t: F.when(
            (F.length(t) >= 2) & t.startswith('"') & t.endswith('"'),
            F.regexp_replace(t.substr(F.lit(2), F.length(t) - 2), '""', '"'),
        ).otherwise(t),
    )
    # Count the trailing empty fields by finding the first non-empty one from the end.
    n = F.size(fields)
    first_filled_from_end = F.array_position(F.reverse(F.transform(fields, lambda t: t != "")), True)
    keep = F.when(first_filled_from_end > 0, n - first_filled_from_end + 1).otherwise(F.lit(0))
    return F.slice(fields, 1, keep)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(arr, i)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    day = 86_400_000_000
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))


def utc_midnight_micros(d: str | Column) -> Column:
    """Microseconds since the epoch at midnight UTC starting date ``d``."""
    return F.unix_date(col(d)).cast("bigint") * F.lit(86_400_000_000)
