"""Data-quality reports over the raw lines: coverage, orphans, duplicates, late and corrected deliveries.

Reports that count per station aggregate first and join aggregated rows only;
distinct counts are done as two grouping levels so Spark never has to expand
rows for a ``DISTINCT`` aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climgap.functions.calendar import days_in_year
from climgap.functions.means import TEMP_TYPE
from climgap.functions.ordering import delivery_key
from climgap.functions.text import java_trim, parse_decimal, utc_date
from climgap.plans.common import as_double, classified_for, readings_for, save_and_reload, saved, stations_for
from climgap.session import new_run_dir
from climgap.sources.readings import MALFORMED_KINDS, MISSING_TEMP
from climgap.sources.stations import parse_station_list
from climgap.sources.tables import station_lines


def orphan_reading_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Ids with readings but no kept US station with a state: their readings vanish from the join."""
    per_id = readings_for(spark, folder).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    kept_ids = stations_for(spark, folder).select("station_id").distinct()
    return per_id.join(kept_ids, "station_id", "left_anti")


def stations_without_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept US stations with a state whose id has no reading at all."""
    listed = stations_for(spark, folder).groupBy("station_id", "state").agg(
        F.count(F.lit(1)).alias("n_listings")
    )
    reporting = readings_for(spark, folder).select("station_id").distinct()
    return listed.join(reporting, "station_id", "left_anti")


def duplicate_station_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Station ids listed on more than one line, with their states and kept-line count."""
    s = parse_station_list(station_lines(spark, folder))
    kept = ((F.col("country") == "US") & (F.col("state") != "")).cast("int")
    per_state = s.groupBy("station_id", "state").agg(F.count(F.lit(1)).alias("n"), F.sum(kept).alias("k"))
    # The distinct states of one id are few (bounded by the state codes), so collecting them is safe.
    per_id = per_state.groupBy("station_id").agg(
        F.sum("n").alias("n_lines"), F.sort_array(F.collect_list("state")).alias("states"),
        F.sum("k").alias("n_us_with_state"),
    )
    return per_id.where(F.col("n_lines") > 1)


def join_fanout_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows each id produces (readings times kept station lines) and its share of the total."""
    r = readings_for(spark, folder).groupBy("station_id").agg(F.count(F.lit(1)).alias("n_readings"))
    s = stations_for(spark, folder).groupBy("station_id").agg(F.count(F.lit(1)).alias("n_station_rows"))
    j = saved(spark, r.join(s, "station_id").withColumn(
        "n_joined", F.col("n_readings") * F.col("n_station_rows")), "join_fanout")
    total = j.agg(F.sum("n_joined")).first()[0] or 0
    share = F.col("n_joined") / F.lit(total) if total else F.lit(None).cast("double")
    return j.select("station_id", "n_readings", "n_station_rows", "n_joined", share.alias("share"))


def station_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct reporting days of each station series per year against the days in that year."""
    r = readings_for(spark, folder)
    per_day = r.groupBy("station_id", "wban", "obs_date").agg(F.count(F.lit(1)).alias("n"))
    per_year = per_day.groupBy("station_id", "wban", F.year("obs_date").alias("year")).agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_days")
    )
    return per_year.withColumn("coverage", F.col("n_days") / days_in_year("year"))


def missing_temperature_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose full temperature field is the missing marker, per station and year."""
    c = classified_for(spark, folder, "narrow").where(F.col("kind") == "data")
    missing = (java_trim(F.substring("body", 25, 6)) == MISSING_TEMP).cast("int")
    agg = c.groupBy("station_id", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(missing).cast("bigint").alias("n_missing")
    )
    return agg.withColumn("missing_share", F.col("n_missing") / F.col("n_lines"))


def stations_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Listed stations per raw (country, state) pair, before any filter."""
    s = parse_station_list(station_lines(spark, folder))
    per_id = s.groupBy("country", "state", "station_id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("country", "state").agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_ids"))


def _with_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return readings_for(spark, folder, "full", keep=("landed_at",)).withColumn(
        "delivery", delivery_key("landed_at", "line_id")
    )


def conflicting_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Station days delivered more than once with different temperatures."""
    r = _with_delivery(spark, folder)
    per_value = r.groupBy("station_id", "wban", "obs_date", "temp").agg(
        F.count(F.lit(1)).alias("n"), F.max("delivery").alias("latest")
    )
    per_day = per_value.groupBy("station_id", "wban", "obs_date").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_values"),
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.max_by("temp", "latest").alias("latest_temp"),
    )
    return per_day.where(F.col("n_values") >= 2).select(
        "station_id", "wban", "obs_date", "n_lines", "n_values", *as_double("min_temp", "max_temp", "latest_temp")
    )


def latest_reading_per_station_day(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One reading per station series and day: the latest delivery (ties to the larger line id).

    Saves the deduplicated rows and a one-row count of how many rows were
    collapsed next to them.
    """
    out = out or new_run_dir(spark, "latest_reading_per_station_day")
    r = _with_delivery(spark, folder)
    latest = r.groupBy("station_id", "wban", "obs_date").agg(
        *[F.max_by(c, "delivery").alias(c) for c in ("line_id", "temp", "n_obs")], F.count(F.lit(1)).alias("n")
    )
    saved = save_and_reload(spark, latest.select(
        "station_id", "wban", "obs_date", "line_id", F.col("temp").cast("double").alias("temp"), "n_obs", "n",
    ), f"{out}/latest")
    saved.agg(F.sum(F.col("n") - 1).alias("collapsed_rows"), F.count(F.lit(1)).alias("kept_rows")) \
        .write.mode("overwrite").parquet(f"{out}/collapsed")
    return saved.drop("n")


def misfiled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose date falls in another year than the yearly file they came in."""
    r = readings_for(spark, folder)
    file_year = F.regexp_extract("file_name", r"^([0-9]{4})", 1).try_cast("int")
    return r.withColumn("file_year", file_year).where(F.year("obs_date") != F.col("file_year")).select(
        "line_id", "file_name", "file_year", "station_id", "obs_date"
    )


def late_arrivals(spark: SparkSession, folder: str, min_days: int = 2) -> DataFrame:
    """Reading lines that landed more than ``min_days`` whole UTC days after the day they describe."""
    r = readings_for(spark, folder, keep=("landed_at",))
    days_late = F.datediff(utc_date("landed_at"), F.col("obs_date"))
    return r.withColumn("days_late", days_late).where(F.col("days_late") > min_days).select(
        "line_id", "file_name", "station_id", "obs_date", "landed_at", "days_late"
    )


def reading_file_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per yearly file: line kinds, malformed lines, stations, date range and misfiled lines."""
    c = classified_for(spark, folder, "narrow")
    kind = F.col("kind")
    is_data = kind == "data"
    file_year = F.regexp_extract("file_name", r"^([0-9]{4})", 1).try_cast("int")
    per_station = c.groupBy("file_name", F.when(is_data, F.col("station_id")).alias("sid")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((kind == "header").cast("int")).alias("header_lines"),
        F.sum((kind == "blank").cast("int")).alias("blank_lines"),
        F.sum(kind.isin(*MALFORMED_KINDS).cast("int")).alias("malformed_lines"),
        F.sum(is_data.cast("int")).alias("data_lines"),
        F.min(F.when(is_data, F.col("obs_date"))).alias("first_date"),
        F.max(F.when(is_data, F.col("obs_date"))).alias("last_date"),
        F.sum((is_data & (F.year("obs_date") != file_year)).cast("int")).alias("misfiled_lines"),
    )
    return per_station.groupBy("file_name").agg(
        F.sum("lines").alias("lines"), F.sum("header_lines").cast("bigint").alias("header_lines"),
        F.sum("blank_lines").cast("bigint").alias("blank_lines"),
        F.sum("malformed_lines").cast("bigint").alias("malformed_lines"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
        F.count("sid").alias("stations"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), F.sum("misfiled_lines").cast("bigint").alias("misfiled_lines"),
    )


def temperature_layout_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines whose four-character temperature differs from the full field (or the full one is missing)."""
    c = classified_for(spark, folder, "narrow").where(F.col("kind") == "data")
    full_text = java_trim(F.substring("body", 25, 6))
    full = F.when(full_text != MISSING_TEMP, parse_decimal(full_text, TEMP_TYPE))
    d = c.select("line_id", "station_id", "obs_date", F.col("temp").alias("narrow_temp"), full.alias("full_temp"))
    return d.where(F.col("full_temp").isNull() | (F.col("full_temp") != F.col("narrow_temp"))).select(
        "line_id", "station_id", "obs_date", *as_double("narrow_temp", "full_temp")
    )


def delivery_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each yearly file's readings land: shares within 1, 2, 7 and 30 days, and lag percentiles.

    Days late are whole UTC days from the reading's date to its landing date.
    The percentiles are exact: lines are counted per file and lag first, a
    table bounded by the range of lags, and the q-th percentile is the
    smallest lag whose running count reaches q * n. Useful for choosing the
    lateness limit of the on-time means and the streaming watermark.
    """
    r = readings_for(spark, folder, keep=("landed_at",))
    lag = F.datediff(utc_date("landed_at"), F.col("obs_date"))
    hist = r.groupBy("file_name", lag.alias("lag")).agg(F.count(F.lit(1)).alias("c"))
    per_file = Window.partitionBy("file_name")
    running = hist.select(
        "file_name", "lag", "c",
        F.sum("c").over(per_file.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(per_file).alias("n"),
    )

    def share_within(days: int):
        return (F.sum(F.when(F.col("lag") <= days, F.col("c")).otherwise(0)) / F.first("n")).alias(
            f"share_within_{days}d")

    def pct(q: float, name: str):
        return F.min(F.when(F.col("cum") >= F.col("n") * F.lit(q), F.col("lag"))).alias(name)

    return running.groupBy("file_name").agg(
        F.first("n").alias("n_lines"), share_within(1), share_within(2), share_within(7), share_within(30),
        pct(0.5, "p50_days"), pct(0.9, "p90_days"), pct(0.99, "p99_days"), F.max("lag").alias("max_days"),
    )


def station_quality_scorecard(spark: SparkSession, folder: str, late_days: int = 2) -> DataFrame:
    """Per station id, how trustworthy its lines are: malformed, missing, repeated, corrected and late lines.

    Over every line that is neither blank nor a block header, keyed by the
    id in characters 1-6: ``n_lines``; ``n_malformed`` (malformed kinds);
    ``n_missing`` (data lines whose whole temperature field is ``9999.9``);
    ``n_repeated`` (lines repeating an earlier line of the id verbatim);
    ``n_late`` (data lines landing more than ``late_days`` UTC days after
    their date); ``n_corrected_days`` (station days delivered with two or
    more different full temperatures); ``clean_share`` = share of lines that
    are none of malformed, missing or repeated.
    """
    c = classified_for(spark, folder, "narrow").where(~F.col("kind").isin("blank", "header"))
    full_text = java_trim(F.substring("body", 25, 6))
    is_data = F.col("kind") == "data"
    flagged = c.select(
        "station_id", "body",
        F.col("kind").isin(*MALFORMED_KINDS).cast("int").alias("malformed"),
        (is_data & (full_text == MISSING_TEMP)).cast("int").alias("missing"),
        (is_data & (F.datediff(utc_date("landed_at"), F.col("obs_date")) > late_days)).cast("int").alias("late"),
    )
    # Same text, same id: one group per distinct line, so repeats are count - 1.
    per_text = flagged.groupBy("station_id", "body").agg(
        F.count(F.lit(1)).alias("c"), F.sum("late").alias("late"),
        F.max("malformed").alias("malformed"), F.max("missing").alias("missing"),
    )
    lines = per_text.groupBy("station_id").agg(
        F.sum("c").alias("n_lines"),
        F.sum(F.col("malformed") * F.col("c")).alias("n_malformed"),
        F.sum(F.col("missing") * F.col("c")).alias("n_missing"),
        F.sum(F.col("c") - 1).alias("n_repeated"),
        F.sum("late").cast("bigint").alias("n_late"),
        F.sum(F.when((F.col("malformed") + F.col("missing")) == 0, F.col("c") - 1).otherwise(F.col("c")))
        .alias("n_flagged"),
    )
    full = readings_for(spark, folder, "full")
    per_value = full.groupBy("station_id", "wban", "obs_date", "temp").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_value.groupBy("station_id", "wban", "obs_date").agg(F.count(F.lit(1)).alias("n_values"))
    corrected = per_day.groupBy("station_id").agg(
        F.sum((F.col("n_values") >= 2).cast("bigint")).alias("n_corrected_days")
    )
    out = lines.join(corrected, "station_id", "left")
    return out.select(
        "station_id", "n_lines", "n_malformed", "n_missing", "n_repeated", "n_late",
        F.coalesce("n_corrected_days", F.lit(0).cast("bigint")).alias("n_corrected_days"),
        (1 - F.col("n_flagged") / F.col("n_lines")).alias("clean_share"),
    )


def station_outages(spark: SparkSession, folder: str, least_days: int = 7) -> DataFrame:
    """Every stretch of ``least_days`` days or more without a line of a station, after a day with one.

    The days of all files count together. A stretch that lasts to the latest day of the data has no
    ``next_day``. Lines are first brought down to the days of each station, so a busy id is no larger
    than any other.
    """
    days = saved(spark, readings_for(spark, folder).select("station_id", "obs_date").distinct(), "reported_days")
    latest = days.agg(F.max("obs_date").alias("latest"))
    following = days.withColumn("next_day", F.lead("obs_date").over(Window.partitionBy("station_id").orderBy("obs_date")))
    # A row that is still silent counts to the day after the latest one.
    until = F.coalesce("next_day", F.date_add("latest", 1))
    return following.crossJoin(F.broadcast(latest)).select(
        "station_id", F.col("obs_date").alias("last_day"), "next_day",
        (F.date_diff(until, "obs_date") - 1).alias("n_days")).where(F.col("n_days") >= least_days)
