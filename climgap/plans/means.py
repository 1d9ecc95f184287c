"""Weighted means per state and station, and the reports built on them.

Every state-level aggregate goes through
:func:`climgap.operators.join.state_period_sums`: readings are summed per
station and period before they meet the station listings, so a station id
holding a large share of the lines never becomes one huge shuffle group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climgap.functions.calendar import month_name
from climgap.operators.aggregate import extremes, weighted_sums, with_mean
from climgap.operators.join import state_period_sums
from climgap.operators.rank import position_within
from climgap.plans.common import as_double, readings_for, saved, stations_for, with_year_month
from climgap.plans.ranking import monthly_means, pooled_means, state_extremes
from climgap.plans.stages import joined_rows

MONTH_COLUMNS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_means(readings_for(spark, folder), stations_for(spark, folder))


def _pooled(spark: SparkSession, folder: str) -> DataFrame:
    return pooled_means(readings_for(spark, folder), stations_for(spark, folder))


def monthly_weighted_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean temperature per state, year and month over the joined rows."""
    return _monthly(spark, folder).select("state", "year", "month", *as_double("mean_temp"))


def pooled_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean per state and calendar month, every year's rows pooled into one sum."""
    return _pooled(spark, folder).select("state", "month", *as_double("mean_temp"))


def state_lowest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's lowest monthly mean and the year-month it occurred (earliest on ties)."""
    e = state_extremes(_monthly(spark, folder))
    return e.select("state", "low_year", "low_month", *as_double("low_temp"))


def state_highest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's highest monthly mean and the year-month it occurred (earliest on ties)."""
    e = state_extremes(_monthly(spark, folder))
    return e.select("state", "high_year", "high_month", *as_double("high_temp"))


def state_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's spread between its highest and lowest rounded monthly mean."""
    return state_extremes(_monthly(spark, folder)).select("state", *as_double("gap"))


def state_extremes_table(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest month, highest month and gap per state, unsorted, months named."""
    e = state_extremes(_monthly(spark, folder))
    return e.select(
        "state", month_name("low_month").alias("low_month"), *as_double("low_temp"),
        month_name("high_month").alias("high_month"), *as_double("high_temp", "gap"),
    )


def station_monthly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, year and month from the full temperature field, before any join."""
    r = with_year_month(readings_for(spark, folder, "full"))
    sums = with_mean(weighted_sums(r, ["station_id", "year", "month"]))
    return sums.select(
        "station_id", "year", "month", F.col("n_rows").alias("n_lines"), F.col("w").alias("weight"),
        *as_double("mean_temp"),
    )


def state_annual_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean per state and year over all joined rows of the year."""
    r = readings_for(spark, folder).withColumn("year", F.year("obs_date"))
    sums = with_mean(state_period_sums(r, stations_for(spark, folder), ["year"]))
    return sums.select("state", "year", *as_double("mean_temp"))


def state_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted mean and joined row count per state and day."""
    sums = with_mean(state_period_sums(readings_for(spark, folder), stations_for(spark, folder), ["obs_date"]))
    return sums.select("state", "obs_date", "n_rows", *as_double("mean_temp"))


def state_year_gap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked within each year by the gap between that year's coldest and warmest month."""
    e = extremes(_monthly(spark, folder), ["year", "state"], ["month"])
    ranked = position_within(e, ["year"], ["gap", "state"])
    return ranked.select(
        "year", "state", "low_month", *as_double("low_temp"), "high_month", *as_double("high_temp", "gap"),
        "position",
    )


def warmest_months_top3(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's three warmest calendar months by pooled mean (earlier month first on ties)."""
    p = _pooled(spark, folder).where(F.col("mean_temp").isNotNull())
    ranked = position_within(p, ["state"], [F.col("mean_temp").desc(), "month"], "rank")
    return ranked.where(F.col("rank") <= 3).select("state", "rank", "month", *as_double("mean_temp"))


def state_rank_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked within each calendar month from warmest to coldest pooled mean."""
    p = _pooled(spark, folder).where(F.col("mean_temp").isNotNull())
    ranked = position_within(p, ["month"], [F.col("mean_temp").desc(), "state"])
    n_states = F.count(F.lit(1)).over(Window.partitionBy("month")).cast("int")
    return ranked.select("month", "state", *as_double("mean_temp"), "position", n_states.alias("n_states"))


def monthly_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each year-month mean lies from the state's pooled mean of that calendar month."""
    sums = saved(spark, state_period_sums(with_year_month(readings_for(spark, folder)), stations_for(spark, folder),
                                          ["year", "month"]), "monthly_sums")
    pooled = sums.groupBy("state", "month").agg(F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("w").alias("w"))
    normal = with_mean(pooled, "normal").select("state", "month", "normal")
    j = with_mean(sums).where(F.col("mean_temp").isNotNull()).join(normal, ["state", "month"])
    return j.select(
        "state", "year", "month", *as_double("mean_temp", "normal"),
        (F.col("mean_temp") - F.col("normal")).cast("double").alias("anomaly"),
    )


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each monthly mean against the same month of the previous year."""
    m = saved(spark, _monthly(spark, folder).where(F.col("mean_temp").isNotNull()), "monthly_means")
    prev = m.select("state", (F.col("year") + 1).alias("year"), "month", F.col("mean_temp").alias("prev_mean"))
    j = m.join(prev, ["state", "year", "month"])
    return j.select(
        "state", "year", "month", *as_double("mean_temp", "prev_mean"),
        (F.col("mean_temp") - F.col("prev_mean")).cast("double").alias("change"),
    )


def state_month_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per state with its twelve pooled monthly means as columns ``jan`` to ``dec``."""
    p = _pooled(spark, folder)
    wide = p.groupBy("state").pivot("month", list(range(1, 13))).agg(F.first("mean_temp"))
    cols = [F.col(f"`{i}`").cast("double").alias(name) for i, name in enumerate(MONTH_COLUMNS, start=1)]
    out = wide.select("state", *cols)
    return out.where(F.greatest(*[F.col(c).isNotNull() for c in MONTH_COLUMNS]))


def station_climate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's weighted normal per calendar month across all years."""
    r = with_year_month(readings_for(spark, folder, "full"))
    per_year = weighted_sums(r, ["station_id", "month", "year"])
    per_month = per_year.groupBy("station_id", "month").agg(
        F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("w").alias("w"), F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).cast("int").alias("n_years"),
    )
    return with_mean(per_month, "normal").select("station_id", "month", *as_double("normal"), "n_years", "n_rows")


def frost_and_heat_days(spark: SparkSession, folder: str) -> DataFrame:
    """Freezing (at most 32.0) and hot (at least 90.0) station days per state and year, full temperatures."""
    r = readings_for(spark, folder, "full").withColumn("year", F.year("obs_date"))
    extra = {"frost_rows": (F.col("temp") <= 32).cast("int"), "heat_rows": (F.col("temp") >= 90).cast("int")}
    sums = state_period_sums(r, stations_for(spark, folder), ["year"], extra)
    return sums.select("state", "year", "n_rows", "frost_rows", "heat_rows")


def state_year_reading_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows, their total weight and zero-weight rows per state and year."""
    r = readings_for(spark, folder).withColumn("year", F.year("obs_date"))
    extra = {"zero_weight_rows": (F.col("n_obs") == 0).cast("int")}
    sums = state_period_sums(r, stations_for(spark, folder), ["year"], extra)
    return sums.select("state", "year", "n_rows", F.col("w").alias("total_weight"), "zero_weight_rows")


def station_rolling_7day_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-calendar-day weighted mean per station and day (WBAN ignored)."""
    daily = weighted_sums(readings_for(spark, folder, "full"), ["station_id", "obs_date"])
    # One row per station and day, so each window partition is bounded by the days covered.
    w = Window.partitionBy("station_id").orderBy(F.unix_date("obs_date")).rangeBetween(-6, 0)
    rolled = daily.select(
        "station_id", "obs_date",
        F.sum("n_rows").over(w).alias("n_rows"),
        F.sum("w").over(w).alias("weight"),
        F.sum("s").over(w).alias("s7"),
    )
    mean = F.when(F.col("weight") != 0, F.col("s7").cast("double") / F.col("weight") / 100)
    return rolled.select("station_id", "obs_date", "n_rows", "weight", mean.alias("mean_7d"))


def joined_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows with their calendar columns and weighted term ``temp * n_obs``."""
    rows = with_year_month(joined_rows(readings_for(spark, folder), stations_for(spark, folder)))
    return rows.select(
        "obs_date", "state", "station_id", "year", "month", month_name("month").alias("month_name"),
        *as_double("temp"), "n_obs", (F.col("temp") * F.col("n_obs")).cast("double").alias("weighted"),
    )


def means_without_year(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly means with the year dropped and nothing re-aggregated: one row per state, year and month."""
    return _monthly(spark, folder).select("state", "month", *as_double("mean_temp"))
