"""Fixed-width daily reading lines.

Data line layout (0-based, end exclusive): station id ``[0,6)``, WBAN
``[7,12)``, date ``yyyyMMdd`` ``[14,22)``, mean temperature right-aligned in
``[24,30)``, number of readings ``[31,33)``. A block header starts with
``STN---``; blank lines separate blocks.

Two temperature layouts are supported:

* ``narrow`` reads the four characters ``[26,30)``, the ranking's standard read,
  so ``-12.3`` reads 12.3, ``102.4`` reads 2.4 and the marker ``9999.9``
  reads 99.9.
* ``full`` reads the whole field ``[24,30)``, keeping signs and three-digit
  values; the missing-value marker ``9999.9`` gives no reading.

Each line gets a ``kind``: ``blank``, ``header``, ``short``, ``bad_date``,
``bad_number``, ``missing`` (full layout only) or ``data``. Malformed kinds are
kept by :func:`malformed_reading_lines` rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgap.functions.means import TEMP_TYPE
from climgap.functions.text import java_trim, parse_compact_date, parse_decimal, strip_trailing_cr
from climgap.operators.project import with_columns_once

MIN_LENGTH = 33
HEADER_PREFIX = "STN---"
MISSING_TEMP = "9999.9"
MALFORMED_KINDS = ("short", "bad_date", "bad_number")

# (1-based start, length) of the temperature for each layout.
TEMP_SLICES = {"narrow": (27, 4), "full": (25, 6)}

READING_COLUMNS = ["line_id", "file_name", "station_id", "wban", "obs_date", "temp", "n_obs"]


def classify_reading_lines(lines: DataFrame, layout: str = "narrow") -> DataFrame:
    """Every line with its ``kind`` and parsed fields (NULL where they do not parse).

    Keeps all input columns and adds ``body`` (the line without a trailing
    carriage return), ``kind``, ``station_id``, ``wban``, ``obs_date``,
    ``temp_text``, ``temp`` (two-place decimal) and ``n_obs`` (int).
    """
    if layout not in TEMP_SLICES:
        raise ValueError(f"layout must be one of {sorted(TEMP_SLICES)}, not {layout!r}")
    start, length = TEMP_SLICES[layout]
    with_body = with_columns_once(lines, {"body": strip_trailing_cr("line")})
    body = F.col("body")
    temp_text = java_trim(F.substring(body, start, length))
    count_text = java_trim(F.substring(body, 32, 2))
    parsed = with_columns_once(
        with_body,
        {
            "station_id": F.substring(body, 1, 6),
            "wban": F.substring(body, 8, 5),
            "obs_date": parse_compact_date(F.substring(body, 15, 8)),
            "temp_text": temp_text,
            "temp": parse_decimal(temp_text, TEMP_TYPE),
            "n_obs": parse_decimal(count_text, "decimal(10,2)").cast("int"),
        },
    )
    kind = (
        F.when(body == "", F.lit("blank"))
        .when(body.startswith(HEADER_PREFIX), F.lit("header"))
        .when(F.length(body) < MIN_LENGTH, F.lit("short"))
        .when(F.col("obs_date").isNull(), F.lit("bad_date"))
        .when(F.col("temp").isNull() | F.col("n_obs").isNull(), F.lit("bad_number"))
    )
    if layout == "full":
        kind = kind.when(F.col("temp_text") == MISSING_TEMP, F.lit("missing"))
    return with_columns_once(parsed, {"kind": kind.otherwise(F.lit("data"))})


def parse_reading_lines(lines: DataFrame, layout: str = "narrow", keep: tuple[str, ...] = (),
                        on_malformed: str = "drop") -> DataFrame:
    """Typed readings from the data lines: ``line_id, file_name, station_id, wban, obs_date, temp, n_obs``.

    ``temp`` is a two-place decimal. ``keep`` names extra input columns to carry
    along (for example ``landed_at``). Malformed lines are left out
    (``on_malformed="drop"``, the default; :func:`malformed_reading_lines`
    lists them) or stop the job with an error naming the first one met
    (``on_malformed="fail"``), for loads that must not proceed on bad input.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    c = classify_reading_lines(lines, layout)
    if on_malformed == "fail":
        bad = F.col("kind").isin(*MALFORMED_KINDS)
        message = F.concat(F.lit("malformed reading line "), F.col("line_id").cast("string"), F.lit(" ("),
                           F.col("kind"), F.lit("): "), F.col("line"))
        c = c.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))
    return c.where(F.col("kind") == "data").select(*READING_COLUMNS, *keep)


def malformed_reading_lines(lines: DataFrame, layout: str = "narrow") -> DataFrame:
    """Quarantine: ``line_id, file_name, line, reason`` for every line that cannot be parsed."""
    c = classify_reading_lines(lines, layout)
    return c.where(F.col("kind").isin(*MALFORMED_KINDS)).select(
        "line_id", "file_name", "line", F.col("kind").alias("reason")
    )
