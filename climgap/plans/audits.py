"""Audits of the gap ranking: how it was revised, which stations it hangs on, and which series shifted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climgap.functions.means import weight_sum, weighted_sum
from climgap.functions.text import utc_date
from climgap.operators.aggregate import extremes, weighted_sums, with_mean
from climgap.operators.join import state_period_sums, station_listings
from climgap.operators.rank import position_checked, position_within
from climgap.plans.common import as_double, readings_for, saved, stations_for, with_year_month
from climgap.plans.ranking import state_extremes
from climgap.sources.tables import reading_lines

# Months that a series needs before a shift in it is looked for.
LEAST_MONTHS = 12
# Deviations up to this one are rounding noise of equal values.
NO_DEVIATION = 1e-9


def _landing_month() -> Column:
    return F.trunc(utc_date("landed_at"), "month")


def ranking_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """The state gap ranking as known at the end of each month in which lines landed, beside the one before.

    Readings are summed once by landing month. A state's sums for a year and month change only when
    lines for it land, so each running total is repeated for the snapshots up to its next change.
    The rows thus grow with the calendar and the states, not with the readings.
    """
    landed = reading_lines(spark, folder).select(_landing_month().alias("landed")).distinct()
    snapshots = saved(spark, landed.withColumn("number", F.row_number().over(Window.orderBy("landed"))), "snapshots")
    last = snapshots.agg(F.max("landed")).first()[0]

    readings = with_year_month(readings_for(spark, folder, keep=("landed_at",))).withColumn("landed", _landing_month())
    sums = state_period_sums(readings, stations_for(spark, folder), ["year", "month", "landed"])
    in_order = Window.partitionBy("state", "year", "month").orderBy("landed")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("landed").over(in_order), -1), F.lit(last).cast("date"))
    known = sums.select("state", "year", "month", "landed", until.alias("until"), F.sum("s").over(so_far).cast(
        "decimal(38,0)").alias("s"), F.sum("w").over(so_far).alias("w"))
    each = with_mean(known).withColumn("landed", F.explode(F.expr("sequence(landed, until, interval 1 month)")))

    gaps = extremes(each.join(snapshots, "landed"), ["number", "landed", "state"], ["year", "month"])
    ranked = position_within(gaps, ["number", "landed"], ["gap", "state"])
    earlier = Window.partitionBy("state").orderBy("number")
    follows = F.lag("number").over(earlier) == F.col("number") - 1
    return ranked.select(
        F.add_months("landed", 1).alias("snapshot_end"), "state", *as_double("gap"), "position",
        F.when(follows, F.lag("gap").over(earlier)).cast("double").alias("previous_gap"),
        F.when(follows, F.lag("position").over(earlier)).alias("previous_position"))


def _places_among(asked: DataFrame, ranking: DataFrame) -> DataFrame:
    """``state, gap, before`` for each asked ``state, gap``: how many ranked rows come before it by gap, then state.

    Both tables are cut by whole degrees; counts within a degree are added to those of all lower ones.
    """
    rows = ranking.select("state", "gap", F.lit(1).alias("ranked")).unionByName(
        asked.select("state", "gap", F.lit(0).alias("ranked")).distinct()).withColumn("degree", F.floor("gap"))
    lower = Window.orderBy("degree").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each whole degree that a gap can have.
    offsets = rows.groupBy("degree").agg(F.sum("ranked").alias("n")).select(
        "degree", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("offset"))
    within = Window.partitionBy("degree").orderBy("gap", "state", "ranked").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("before", F.sum("ranked").over(within)).where("ranked = 0").join(offsets, "degree").select(
        "state", "gap", (F.col("before") + F.col("offset")).alias("before"))


def station_influence_on_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's gap and position with and without each of its stations.

    Leaving a station out changes only the months it reports in; their means are recomputed from
    the state's sums less the station's. Of all other months only the warmest and the coldest
    count. They are found by rank: the first rank that is missing among the station's own months.
    """
    per_station = with_year_month(readings_for(spark, folder)).groupBy("station_id", "year", "month").agg(
        weighted_sum("temp", "n_obs").alias("s"), weight_sum("n_obs").alias("w"))
    k = F.col("n_listings")
    own = saved(spark, per_station.join(station_listings(stations_for(spark, folder)), "station_id").select(
        "state", "station_id", "year", "month", (F.col("s") * k).cast("decimal(38,0)").alias("s"),
        (F.col("w") * k).alias("w")), "station_sums")

    means = with_mean(own.groupBy("state", "year", "month").agg(
        F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("w").alias("w")))
    by_state = Window.partitionBy("state")
    known = F.col("mean_temp").isNotNull()
    months = saved(spark, means.select(
        "state", "year", "month", "mean_temp", F.col("s").alias("all_s"), F.col("w").alias("all_w"),
        F.when(known, F.row_number().over(by_state.orderBy(F.desc_nulls_last("mean_temp"), "year", "month"))).alias("warm"),
        F.when(known, F.row_number().over(by_state.orderBy(F.asc_nulls_last("mean_temp"), "year", "month"))).alias("cold"),
    ), "state_months")
    ranking = saved(spark, position_checked(state_extremes(months), ["gap", "state"]).select(
        "state", "gap", "position"), "ranking")

    station = Window.partitionBy("state", "station_id")
    rest = with_mean(own.join(months, ["state", "year", "month"]).withColumns({
        "s": (F.col("all_s") - F.col("s")).cast("decimal(38,0)"), "w": F.col("all_w") - F.col("w")}), "rest")
    rest = rest.withColumns({f"{side}_first": F.col(side) == F.row_number().over(station.orderBy(F.asc_nulls_last(side)))
                             for side in ("warm", "cold")})
    without = rest.groupBy("state", "station_id").agg(
        F.max("rest").alias("high"), F.min("rest").alias("low"),
        *[(F.count_if(f"{side}_first") + 1).alias(side) for side in ("warm", "cold")])
    for side in ("warm", "cold"):
        without = without.join(months.select("state", side, F.col("mean_temp").alias(f"{side}est")), ["state", side], "left")
    gap = F.greatest("high", "warmest") - F.least("low", "coldest")
    without = saved(spark, without.select("state", "station_id", gap.alias("gap_without")), "gaps_without")

    places = _places_among(without.where("gap_without is not null").withColumnRenamed("gap_without", "gap"), ranking)
    out = without.join(ranking, "state", "left").join(
        places.withColumnRenamed("gap", "gap_without"), ["state", "gap_without"], "left")
    itself = F.coalesce(F.col("gap") < F.col("gap_without"), F.lit(False)).cast("int")
    return out.select("state", "station_id", *as_double("gap", "gap_without"), "position",
                      (F.col("before") + 1 - itself).cast("int").alias("position_without"))


def station_series_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """When each station's monthly means shifted most against the other stations of its state.

    The standardised difference to the others' average is cut in two at every month; the cut with
    the most unlike halves is the break. Series under ``LEAST_MONTHS`` months are left out, and
    those that never deviate.
    """
    monthly = with_mean(weighted_sums(with_year_month(readings_for(spark, folder, "full")), ["station_id", "year", "month"]))
    pairs = stations_for(spark, folder).select("station_id", "state").distinct()
    rows = saved(spark, monthly.where(F.col("mean_temp").isNotNull()).join(pairs, "station_id").select(
        "state", "station_id", F.make_date("year", "month", F.lit(1)).alias("month"), "mean_temp"), "series")
    all_of = rows.groupBy("state", "month").agg(F.sum("mean_temp").alias("total"), F.count(F.lit(1)).alias("stations"))
    others = (F.col("total") - F.col("mean_temp")).cast("double") / (F.col("stations") - 1)
    apart = rows.join(all_of.where("stations > 1"), ["state", "month"]).select(
        "state", "station_id", "month", (F.col("mean_temp").cast("double") - others).alias("d"))

    series = Window.partitionBy("state", "station_id")
    in_order = series.orderBy("month")
    z = apart.select("*", F.count(F.lit(1)).over(series).alias("n"), F.avg("d").over(series).alias("mean"),
                     F.stddev_pop("d").over(series).alias("deviation")).where(
        (F.col("n") >= LEAST_MONTHS) & (F.col("deviation") > NO_DEVIATION))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    cuts = z.select("state", "station_id", "n", "mean", "deviation", F.row_number().over(in_order).alias("k"),
                    F.lead("month").over(in_order).alias("next"), F.sum(F.col("d") - F.col("mean")).over(so_far).alias("sum"))
    # The differences to the mean add up to 0, so the second half's sum is the first one's with the other sign.
    before, after = F.col("sum") / F.col("k"), -F.col("sum") / (F.col("n") - F.col("k"))
    score = (F.col("k") * before * before + (F.col("n") - F.col("k")) * after * after) / (F.col("deviation") * F.col("deviation"))
    best = cuts.where("k < n").groupBy("state", "station_id").agg(F.max(F.struct(
        F.round(score, 9).alias("rounded"), (-F.col("k")).alias("earliest"), "next", "n", score.alias("score"),
        (after - before).alias("shift"))).alias("best"))
    return best.select("state", "station_id", F.col("best.n").cast("int").alias("n_months"),
                       F.col("best.next").alias("break_month"), "best.score", "best.shift")
