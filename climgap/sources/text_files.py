"""Reading the raw sources as plain text files, into the same columns as the line tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.functions.text import strip_trailing_cr


def _lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Lines with an id that is unique within one read; a carriage return before the newline ends the line too."""
    return spark.read.text(list(paths), lineSep="\n").select(
        strip_trailing_cr("value").alias("line"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ).withColumn("line_id", F.monotonically_increasing_id())


def station_text(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, line`` of a station list."""
    return _lines(spark, [path]).select("line_id", "line")


def reading_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``line_id, file_name, line, landed_at`` of any number of yearly files; a file lands when it was last changed."""
    return _lines(spark, paths).select("line_id", "file_name", "line", "landed_at")
