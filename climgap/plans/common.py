"""Shared building blocks for the jobs: inputs, calendar columns and output helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.session import new_run_dir, path_exists
from climgap.sources.readings import (
    MALFORMED_KINDS, classify_reading_lines, parse_reading_lines,
)
from climgap.sources.stations import parse_station_list, parse_station_list_quoted, select_stations
from climgap.sources.tables import reading_lines, station_lines


def stations_for(spark: SparkSession, folder: str, country: str = "US", quoted: bool = False) -> DataFrame:
    """Kept station rows (``line_id, station_id, state``) of one country, read from ``folder``."""
    lines = station_lines(spark, folder)
    parsed = parse_station_list_quoted(lines) if quoted else parse_station_list(lines)
    return select_stations(parsed, country)


def readings_for(spark: SparkSession, folder: str, layout: str = "narrow", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed readings of the yearly files in ``folder``."""
    return parse_reading_lines(reading_lines(spark, folder), layout, keep)


def classified_for(spark: SparkSession, folder: str, layout: str = "narrow") -> DataFrame:
    return classify_reading_lines(reading_lines(spark, folder), layout)


def typed_readings(spark: SparkSession, folder: str, out: str, layout: str = "narrow",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse the reading lines once, saving typed readings and the quarantine together.

    One pass over the raw lines writes ``out/typed/part=data`` (typed rows)
    and ``out/typed/part=malformed`` (the malformed lines with their reason);
    blank and header lines are dropped. The returned typed readings are read
    back from the saved table, so jobs aggregate compact columns instead of
    parsing the text a second time for the quarantine.
    """
    return save_typed(spark, reading_lines(spark, folder), out, layout, keep)


def save_typed(spark: SparkSession, lines: DataFrame, out: str, layout: str = "narrow",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """:func:`typed_readings` for reading lines from any source."""
    c = classify_reading_lines(lines, layout)
    bad = F.col("kind").isin(*MALFORMED_KINDS)
    # Lines holding the missing-value marker (full layout only) are kept apart for counting.
    part = F.when(bad, F.lit("malformed")).when(F.col("kind") == "missing", F.lit("missing")).otherwise(F.lit("data"))
    rows = c.where(F.col("kind").isin("data", "missing") | bad).select(
        "line_id", "file_name", "station_id", "wban", "obs_date", "temp", "n_obs", *keep,
        F.when(bad, F.col("line")).alias("line"), F.when(bad, F.col("kind")).alias("reason"), part.alias("part"),
    )
    rows.write.mode("overwrite").partitionBy("part").parquet(f"{out}/typed")
    if not path_exists(spark, f"{out}/typed/part=data"):
        return rows.where(F.lit(False)).drop("line", "reason", "part")
    return spark.read.parquet(f"{out}/typed/part=data").drop("line", "reason")


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """The malformed lines saved by :func:`typed_readings` under ``out``."""
    path = f"{out}/typed/part=malformed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "line_id long, file_name string, line string, reason string")
    return spark.read.parquet(path).select("line_id", "file_name", "line", "reason")


def with_year_month(df: DataFrame, date: str = "obs_date") -> DataFrame:
    return df.withColumns({"year": F.year(date), "month": F.month(date)})


def as_double(*names: str) -> list[Column]:
    return [F.col(n).cast("double").alias(n) for n in names]


def save_and_reload(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the saved table.

    Returning the saved table instead of the plan keeps the caller from
    computing the result a second time and cuts its lineage.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def saved(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Save a table that a job reads more than once in a new work folder, so that the text is parsed once."""
    return save_and_reload(spark, df, new_run_dir(spark, label))


def write_ordered_text(lines: DataFrame, order: Sequence[str | Column], path: str, mode: str = "overwrite") -> None:
    """Write a ``value`` column as one text file, rows in ``order``.

    One task takes all lines and sorts them. Reports
    have one line per state or station, so the single task stays bounded by
    the report, not by the input.
    """
    lines.repartition(1).sortWithinPartitions(*order).select("value").write.mode(mode).text(path)
