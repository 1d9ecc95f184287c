"""Loading the raw line tables.

Each source is stored as Parquet with one row per text line. Readers take the
folder as an argument and select only the columns a job needs, so the scan
reads no more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATION_LINES = "station_lines"
READING_LINES = "reading_lines"
JOINED_LINES = "joined_lines"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def station_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, line`` of the station list."""
    return read_table(spark, folder, STATION_LINES).select("line_id", "line")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, file_name, line, landed_at`` of the yearly reading files."""
    return read_table(spark, folder, READING_LINES).select("line_id", "file_name", "line", "landed_at")


def joined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, file_name, line`` of a saved join stage output."""
    return read_table(spark, folder, JOINED_LINES).select("line_id", "file_name", "line")
