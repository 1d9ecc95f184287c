"""Station list parsing.

The list is comma-separated text: field 0 is the station id, 3 the country and
4 the state. The position-based reader splits on every comma with no quote
handling, the ranking's standard read; the quoted reader honours CSV quoting.
Both drop trailing empty fields, keep lines with at least seven fields and
drop header lines whose first field is ``USAF``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgap.functions.text import field, java_trim, parse_compact_date, split_fields, split_quoted_fields

MIN_FIELDS = 7
HEADER_ID = "USAF"
STATION_COLUMNS = ["station_id", "wban", "name", "country", "state", "lat", "lon"]


def _reason(fields: Column) -> Column:
    return (
        F.when(F.size(fields) < MIN_FIELDS, F.lit("too_few_fields"))
        .when(field(fields, 0) == HEADER_ID, F.lit("header"))
    )


def _with_fields(lines: DataFrame, quoted: bool) -> DataFrame:
    splitter = split_quoted_fields if quoted else split_fields
    return lines.select("line_id", "line", splitter("line").alias("_fields"))


def _station_rows(with_fields: DataFrame) -> DataFrame:
    f = F.col("_fields")
    return with_fields.where(_reason(f).isNull()).select(
        "line_id", *[field(f, i).alias(name) for i, name in enumerate(STATION_COLUMNS)]
    )


def parse_station_list(lines: DataFrame) -> DataFrame:
    """Station rows read by field position: ``line_id`` and fields 0-6 as raw strings."""
    return _station_rows(_with_fields(lines, quoted=False))


def parse_station_list_quoted(lines: DataFrame) -> DataFrame:
    """Station rows read as quoted CSV: ``line_id`` and fields 0-6."""
    return _station_rows(_with_fields(lines, quoted=True))


def malformed_station_lines(lines: DataFrame) -> DataFrame:
    """Lines the position-based reader drops, with ``too_few_fields`` or ``header``."""
    w = _with_fields(lines, quoted=False)
    return w.select("line_id", "line", _reason(F.col("_fields")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def select_stations(stations: DataFrame, country: str = "US") -> DataFrame:
    """Rows of one country with a non-empty state, as ``line_id, station_id, state``.

    The country must match exactly (case and spaces count); the state is kept
    as written. An id listed on several lines gives several rows.
    """
    return stations.where((F.col("country") == F.lit(country)) & (F.col("state") != "")).select(
        "line_id", "station_id", "state"
    )


def us_stations_with_state(stations: DataFrame) -> DataFrame:
    return select_stations(stations, "US")


def listing_periods(lines: DataFrame, country: str = "US") -> DataFrame:
    """The kept rows of one country with the days they hold for: ``line_id, station_id, state, begin, end``.

    Both days are included; one that is absent or no real date is null and leaves its side open.
    """
    f = F.col("_fields")
    rows = _with_fields(lines, quoted=False).where(_reason(f).isNull()).select(
        "line_id", field(f, 0).alias("station_id"), field(f, 3).alias("country"), field(f, 4).alias("state"),
        *[parse_compact_date(java_trim(field(f, i))).alias(name) for i, name in ((8, "begin"), (9, "end"))])
    return rows.where((F.col("country") == country) & (F.col("state") != "")).drop("country")
