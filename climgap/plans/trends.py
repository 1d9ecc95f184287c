"""How sure the results are: warming trends that single faulty months do not move, and ranges for the ranking."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climgap.operators.aggregate import weighted_sums, with_mean
from climgap.operators.join import station_listings
from climgap.plans.common import readings_for, save_and_reload, stations_for, typed_readings, with_year_month
from climgap.plans.ranking import monthly_means, ranked_extremes, state_extremes
from climgap.plans.stages import saved_join_sums
from climgap.session import new_run_dir
from climgap.sources.stage_text import parse_saved_join
from climgap.sources.tables import joined_lines


def station_month_means(spark: SparkSession, folder: str) -> DataFrame:
    """``station_id, year, month, mean_temp`` over saved and new years together; months without weight are left out."""
    keys = ["station_id", "year", "month"]
    fresh = weighted_sums(with_year_month(readings_for(spark, folder, "full")), keys)
    # Saved counts have two decimals, so both sums of the new years go to hundredths of a count as well.
    fresh = fresh.select(*keys, (F.col("s") * 100).alias("s"), (F.col("w") * 100).alias("w"))
    old = saved_join_sums(with_year_month(parse_saved_join(joined_lines(spark, folder))), keys).select(*keys, "s", "w")
    both = fresh.unionByName(old).groupBy(*keys).agg(F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("w").alias("w"))
    return with_mean(both).where("mean_temp is not null").select(*keys, "mean_temp")


def station_warming_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's median change in degrees per year, over all pairs of years of the same calendar month.

    Comparing like months keeps seasons out, and the median keeps single faulty months out. The pairs of a
    station grow with its years, not with its readings: 150 years give some 134,000 numbers.
    """
    point = F.struct("year", (F.col("mean_temp") * 100).cast("long").alias("h"))
    months = station_month_means(spark, folder).groupBy("station_id", "month").agg(F.sort_array(F.collect_list(point)).alias("m"))

    def later(a: F.Column, i: F.Column) -> F.Column:
        return F.transform(F.slice("m", i + 2, F.size("m")), lambda b: (b["h"] - a["h"]) / (100.0 * (b["year"] - a["year"])))

    stations = months.select("station_id", F.flatten(F.transform("m", later)).alias("slopes"), F.get("m", F.lit(0))["year"].alias(
        "first"), F.element_at("m", -1)["year"].alias("last")).groupBy("station_id").agg(
        F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"), F.min("first").alias("first_year"), F.max("last").alias("last_year"))
    n = F.size("slopes")
    middle = (F.get("slopes", F.floor((n - 1) / 2).cast("int")) + F.get("slopes", F.floor(n / 2).cast("int"))) / 2
    return stations.where(n > 0).select("station_id", middle.alias("trend"), n.cast("long").alias("n_slopes"), "first_year", "last_year")


# Chance that a station is drawn at most 0, 1, 2, ... times in a resample: Poisson with mean 1.
_AT_MOST = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1, dtype=float)) for k in range(20)])


def draws(keys: np.ndarray, resamples: int) -> np.ndarray:
    """How often each 64-bit key is drawn in each resample; the same key always gives the same draws."""
    x = keys.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) / (1 << 53)
    return np.searchsorted(_AT_MOST, chance, side="right").astype(np.int64)


def resampled_means(sums: DataFrame, resamples: int) -> DataFrame:
    """``state, resample, low, high``: extreme monthly means, in hundredths, of every resample of the stations.

    ``sums`` has ``state, key, year, month, s, w`` for each station. All stations of a state's month pass
    through one task a batch at a time, which keeps two numbers for each resample.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 2_000):
                part = batch.slice(start, 2_000)
                times = draws(part["key"].to_numpy(), resamples)
                s, w = part["s"].to_numpy()[:, None] * times, part["w"].to_numpy()[:, None] * times
                groups: dict[tuple, list[int]] = {}
                for i, group in enumerate(zip(*(part[c].to_pylist() for c in ("state", "year", "month")))):
                    groups.setdefault(group, []).append(i)
                for group, rows in groups.items():
                    held[group] = held.get(group, 0) + np.stack([s[rows].sum(axis=0), w[rows].sum(axis=0)])
        for (state, *_), (s, w) in held.items():
            drawn = np.flatnonzero(w)
            s, w = s[drawn], w[drawn]
            yield pa.record_batch({"state": pa.array([state] * len(drawn), pa.string()), "resample": pa.array(drawn, pa.int32()),
                                   "mean": pa.array(np.sign(s) * ((2 * np.abs(s) + w) // (2 * w)), pa.int64())})

    means = sums.repartition("state", "year", "month").mapInArrow(run, "state string, resample int, mean long")
    return means.groupBy("state", "resample").agg(F.min("mean").alias("low"), F.max("mean").alias("high"))


def gap_ranking_uncertainty(spark: SparkSession, folder: str, resamples: int = 2_000, out: str | None = None) -> DataFrame:
    """The state gap ranking with a 90 % range for each gap and position, over resampled stations.

    A resample counts every station of a state a random number of times, on average once. Ranges that
    overlap widely say that another choice of stations could have ranked the states otherwise. The draws
    follow from the station's id and state, so the same tables give the same ranges.
    """
    out = out or new_run_dir(spark, "gap_ranking_uncertainty")
    readings, stations = typed_readings(spark, folder, out), stations_for(spark, folder)
    ranking = ranked_extremes(state_extremes(monthly_means(readings, stations)))
    listed = station_listings(stations)
    sums = weighted_sums(with_year_month(readings), ["station_id", "year", "month"]).join(listed, "station_id").select(
        "state", F.xxhash64("state", "station_id").alias("key"), "year", "month",
        *[(F.col(c) * F.col("n_listings")).cast("long").alias(c) for c in ("s", "w")])
    gaps = save_and_reload(spark, resampled_means(sums, resamples).select(
        "state", "resample", (F.col("high") - F.col("low")).alias("gap")), f"{out}/gaps")
    placed = gaps.withColumn("position", F.row_number().over(Window.partitionBy("resample").orderBy("gap", "state")))

    def at(values: str, share: float) -> F.Column:
        return F.get(values, F.ceil(F.size(values) * share).cast("int") - 1)

    ranges = placed.groupBy("state").agg(*[F.sort_array(F.collect_list(c)).alias(f"{c}s") for c in ("gap", "position")])
    return ranking.join(ranges, "state").select(
        "state", "gap", (at("gaps", 0.05) / 100).alias("gap_low"), (at("gaps", 0.95) / 100).alias("gap_high"),
        "position", at("positions", 0.05).alias("position_low"), at("positions", 0.95).alias("position_high"))
