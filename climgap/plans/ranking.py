"""The state gap ranking and its variants.

For each state: the observation-weighted mean temperature of every month,
the coldest and the warmest of those means, and the gap between them; states
are ranked by the gap, ascending. The ranking is one lazy plan: two scans,
a per-station pre-aggregation, a join of aggregated rows to the station
listings, two small aggregates and a window over one row per state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.functions.calendar import month_name, month_title
from climgap.operators.aggregate import extremes, with_mean
from climgap.operators.join import state_period_sums
from climgap.operators.rank import position_checked
from climgap.plans.common import (
    as_double, save_and_reload, stations_for, typed_readings, with_year_month, write_ordered_text,
)
from climgap.session import new_run_dir
from climgap.sources.stage_text import extremes_text, pooled_report_text, two_places



def monthly_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``state, year, month, mean_temp`` (two-place decimal, NULL at zero weight) over the joined rows."""
    sums = state_period_sums(with_year_month(readings), stations, ["year", "month"])
    return with_mean(sums).select("state", "year", "month", "mean_temp")


def pooled_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``state, month, mean_temp`` with all years pooled into one sum per calendar month."""
    sums = state_period_sums(readings.withColumn("month", F.month("obs_date")), stations, ["month"])
    return with_mean(sums).select("state", "month", "mean_temp")


def state_extremes(means: DataFrame) -> DataFrame:
    """Per state: lowest and highest year-month mean (earliest wins ties) and their gap, as decimals."""
    return extremes(means, ["state"], ["year", "month"])


def ranked_extremes(ext: DataFrame) -> DataFrame:
    """Extremes with month names and doubles, numbered by gap then state.

    The extremes are saved and counted first; one task numbers them only
    when they are few, as they are with real state codes.
    """
    return ranking_columns(position_checked(ext, ["gap", "state"]))


def ranking_columns(ranked: DataFrame) -> DataFrame:
    """The published ranking layout: month names, doubles and the position."""
    return ranked.select(
        "state",
        month_name("low_month").alias("low_month"), F.col("low_temp").cast("double").alias("low_temp"),
        month_name("high_month").alias("high_month"), F.col("high_temp").cast("double").alias("high_temp"),
        F.col("gap").cast("double").alias("gap"), "position",
    )


def _ranking_job(spark: SparkSession, folder: str, label: str, country: str = "US", layout: str = "narrow",
                 quoted: bool = False, out: str | None = None) -> DataFrame:
    """Run one ranking: quarantine bad reading lines, save the ranking and its ordered report."""
    out = out or new_run_dir(spark, label)
    readings = typed_readings(spark, folder, out, layout)
    stations = stations_for(spark, folder, country, quoted)
    ext = save_and_reload(spark, state_extremes(monthly_means(readings, stations)), f"{out}/extremes")
    ranking = position_checked(ext, ["gap", "state"], saved=True)
    write_ordered_text(extremes_text(ranking, "position"), ["position"], f"{out}/report")
    return ranking_columns(ranking)


def state_gap_ranking(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """US states ranked by the gap between their coldest and warmest year-month, as the four stages compute it."""
    return _ranking_job(spark, folder, "state_gap_ranking", out=out)


def state_gap_ranking_full_temperature(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ranking with the whole temperature field read and missing values dropped."""
    return _ranking_job(spark, folder, "state_gap_ranking_full", layout="full", out=out)


def state_gap_ranking_quoted_stations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The ranking with the station list read as quoted CSV."""
    return _ranking_job(spark, folder, "state_gap_ranking_quoted", quoted=True, out=out)


def region_gap_ranking_for_country(spark: SparkSession, folder: str, country: str = "CA",
                                   out: str | None = None) -> DataFrame:
    """The ranking for the regions of any one country (field 3 matched exactly)."""
    return _ranking_job(spark, folder, f"region_gap_ranking_{country}", country=country, out=out)


def pooled_report(means: DataFrame) -> DataFrame:
    """``state, highest, lowest, gap (decimal), position`` over calendar-month means.

    ``highest`` and ``lowest`` read like ``82.50, July``; the earliest month
    wins ties.
    """
    ext = extremes(means, ["state"], ["month"])
    ranked = position_checked(ext, ["gap", "state"])
    return ranked.select(
        "state",
        F.concat(two_places("high_temp"), F.lit(", "), month_title("high_month")).alias("highest"),
        F.concat(two_places("low_temp"), F.lit(", "), month_title("low_month")).alias("lowest"),
        "gap", "position",
    )


def state_gap_ranking_pooled(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """US states ranked by the gap between their warmest and coldest calendar month, all years pooled."""
    out = out or new_run_dir(spark, "state_gap_ranking_pooled")
    report = pooled_report(pooled_means(typed_readings(spark, folder, out), stations_for(spark, folder)))
    saved = save_and_reload(spark, report, f"{out}/ranking")
    write_ordered_text(pooled_report_text(saved, "position"), ["position"], f"{out}/report")
    return saved.select("state", "highest", "lowest", *as_double("gap"), "position")
