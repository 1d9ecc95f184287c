"""Scan jobs: raw lines to typed rows, with the rejected lines kept beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.plans.common import as_double, typed_readings
from climgap.session import new_run_dir
from climgap.sources import readings as rd
from climgap.sources import stage_text as st
from climgap.sources import stations as sta
from climgap.sources.tables import joined_lines, reading_lines, station_lines


def parse_station_list(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Station rows by field position; the dropped lines are saved for review."""
    out = out or new_run_dir(spark, "parse_station_list")
    lines = station_lines(spark, folder)
    sta.malformed_station_lines(lines).write.mode("overwrite").parquet(f"{out}/dropped")
    return sta.parse_station_list(lines)


def parse_station_list_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Station rows read as quoted CSV."""
    return sta.parse_station_list_quoted(station_lines(spark, folder))


def us_stations_with_state(spark: SparkSession, folder: str) -> DataFrame:
    """The station rows that take part in the join: US, non-empty state."""
    return sta.us_stations_with_state(sta.parse_station_list(station_lines(spark, folder)))


def malformed_station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Station lines the position-based reader drops, with the reason."""
    return sta.malformed_station_lines(station_lines(spark, folder))


def _typed(df: DataFrame) -> DataFrame:
    return df.select("line_id", "file_name", "station_id", "wban", "obs_date", *as_double("temp"), "n_obs")


def parse_reading_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings with the four-character (narrow) temperature read; malformed lines quarantined."""
    out = out or new_run_dir(spark, "parse_reading_lines")
    return _typed(typed_readings(spark, folder, out, "narrow"))


def parse_reading_lines_full(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings from the whole temperature field; malformed lines quarantined, missing values counted."""
    out = out or new_run_dir(spark, "parse_reading_lines_full")
    rows = typed_readings(spark, folder, out, "full")
    typed = spark.read.parquet(f"{out}/typed")
    typed.groupBy("file_name").agg(
        F.sum((F.col("part") == "missing").cast("bigint")).alias("missing_lines")
    ).write.mode("overwrite").parquet(f"{out}/missing_per_file")
    return _typed(rows)


def malformed_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading line that cannot be parsed, unchanged, with its reason."""
    return rd.malformed_reading_lines(reading_lines(spark, folder), "narrow")


def parse_saved_join(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Saved join lines as typed rows; wrong-locale and cut-off lines quarantined."""
    out = out or new_run_dir(spark, "parse_saved_join")
    lines = joined_lines(spark, folder)
    st.malformed_saved_join(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    rows = st.parse_saved_join(lines)
    return rows.select("line_id", "file_name", "obs_date", *as_double("temp", "n_obs"), "state", "station_id")


def fixed_width_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines sliced by character position into raw strings, before any typing.

    ``station_id`` [0,6), ``wban`` [7,12), ``date_text`` [14,22), the
    four-character ``temp_text`` [26,30) and ``count_text`` [31,33) of every
    line that is neither blank nor a block header, as written (untrimmed).
    """
    lines = reading_lines(spark, folder)
    c = rd.classify_reading_lines(lines, "narrow")
    body = F.col("body")
    return c.where(~F.col("kind").isin("blank", "header")).select(
        "line_id", "file_name", F.substring(body, 1, 6).alias("station_id"), F.substring(body, 8, 5).alias("wban"),
        F.substring(body, 15, 8).alias("date_text"), F.substring(body, 27, 4).alias("temp_text"),
        F.substring(body, 32, 2).alias("count_text"),
    )
