"""Distinct stations over any span of years, from small sketches that are saved once for each yearly file.

A sketch of a few kilobytes stands for the ids of a state and year. Sketches can be joined, so a new
file adds its own, and no question about older years has to read their text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.plans.common import readings_for, stations_for
from climgap.session import new_run_dir

# Two to this power registers: a standard error of 1.04 / sqrt(4096), or 1.6 %.
REGISTER_BITS = 12


def save_station_sketches(readings: DataFrame, stations: DataFrame, path: str) -> None:
    """Save a sketch of the reporting stations for each file, state and year, in a folder for each file.

    Files that ``path`` holds already and that come again are replaced, so a file counts once.
    """
    seen = readings.select("file_name", "station_id", F.year("obs_date").alias("year")).distinct()
    rows = seen.join(stations.select("station_id", "state").distinct(), "station_id").groupBy("file_name", "state", "year").agg(
        F.hll_sketch_agg("station_id", REGISTER_BITS).alias("sketch"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)


def stations_by_span(sketches: DataFrame) -> DataFrame:
    """``state, first_year, last_year, n_stations``: about how many stations reported in each span of years."""
    years = sketches.groupBy("state", "year").agg(F.hll_union_agg("sketch").alias("sketch"))
    starts = years.select("state", F.col("year").alias("first_year"))
    ends = years.select("state", F.col("year").alias("last_year"))
    spans = starts.join(ends, "state").where("first_year <= last_year")  # a row for every two years of a state
    return spans.join(years, "state").where("year between first_year and last_year").groupBy(
        "state", "first_year", "last_year").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_stations"))


def distinct_stations_by_span(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """About how many stations of each state reported in every span of years, from saved sketches."""
    out = out or new_run_dir(spark, "station_sketches")
    save_station_sketches(readings_for(spark, folder), stations_for(spark, folder), f"{out}/sketches")
    return stations_by_span(spark.read.parquet(f"{out}/sketches"))
