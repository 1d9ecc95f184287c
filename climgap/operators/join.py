"""Joining readings to the station list.

The join is an inner equi-join on the station id as an exact string and is
many-to-many: a reading counts once for every station line listing its id,
so an id listed twice doubles its weight or credits two states.

Two strategies are offered:

* :func:`state_period_sums` serves every aggregate over joined rows. It sums
  readings per station and period first (combined map-side, so a hot station
  id collapses to a handful of partial rows per task), then joins those sums to
  the listing count of each ``(station_id, state)`` and scales by it. The join
  sees aggregated rows only; Spark's adaptive execution chooses broadcast or
  sort-merge from their measured size.
* :func:`attach_stations` produces the joined rows themselves. It broadcasts
  the station side only after counting it, and otherwise splits off the
  readings of hot ids, joins them against a broadcast of just those ids'
  listings, and sort-merge joins the rest.

:func:`attach_periods` joins rows to the periods that hold their date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgap.functions.means import weight_sum, weighted_sum

# Station rows a broadcast may hold; above this the station side is shuffled.
BROADCAST_ROW_LIMIT = 2_000_000
# An id is hot when it carries at least this share of the reading rows.
HOT_SHARE = 0.01


def station_listings(stations: DataFrame) -> DataFrame:
    """``station_id, state, n_listings``: how many kept lines list each id with each state."""
    return stations.groupBy("station_id", "state").agg(F.count(F.lit(1)).alias("n_listings"))


def state_period_sums(readings: DataFrame, stations: DataFrame, period: Sequence[str],
                      extra: dict[str, F.Column] | None = None) -> DataFrame:
    """Sums over the joined rows per ``state`` and ``period`` columns.

    ``readings`` needs ``station_id``, the period columns, ``temp`` and
    ``n_obs``; ``stations`` needs ``station_id`` and ``state``. The result has
    ``state, *period, s, w, n_rows`` where ``s`` is sum(temp * n_obs) in
    hundredths, ``w`` sum(n_obs) and ``n_rows`` the joined row count, each
    counting a reading once per matching station line. ``extra`` adds more
    additive per-reading counts (for example threshold hits), summed the
    same way.
    """
    extra = extra or {}
    per_station = readings.groupBy("station_id", *period).agg(
        weighted_sum("temp", "n_obs").alias("s"),
        weight_sum("n_obs").alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(c.cast("bigint")).alias(name) for name, c in extra.items()],
    )
    joined = per_station.join(station_listings(stations), "station_id")
    k = F.col("n_listings")
    return joined.groupBy("state", *period).agg(
        F.sum(F.col("s") * k).cast("decimal(38,0)").alias("s"),
        F.sum(F.col("w") * k).alias("w"),
        F.sum(F.col("n_rows") * k).alias("n_rows"),
        *[F.sum(F.col(name) * k).alias(name) for name in extra],
    )


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> list:
    """Keys holding at least ``min_share`` of the rows.

    At most ``1 / min_share`` keys can qualify, so the list brought to the
    driver has a fixed bound whatever the data size.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return []
    rows = counts.where(F.col("n") >= F.lit(min_share * total)).select(key).collect()
    return [r[0] for r in rows]


def attach_stations(readings: DataFrame, stations: DataFrame, on: str = "station_id",
                    broadcast_limit: int = BROADCAST_ROW_LIMIT, hot_share: float = HOT_SHARE) -> DataFrame:
    """Inner join of reading rows to station rows on ``on``, one row per matching pair."""
    if stations.count() <= broadcast_limit:
        return readings.join(F.broadcast(stations), on)
    hot = hot_keys(readings.select(on), on, hot_share)
    if not hot:
        return readings.join(stations, on)
    is_hot = F.col(on).isin(hot)
    hot_stations = stations.where(is_hot)
    if hot_stations.count() > broadcast_limit:
        return readings.join(stations, on)
    hot_part = readings.where(is_hot).join(F.broadcast(hot_stations), on)
    rest = readings.where(~is_hot).join(stations.where(~is_hot), on)
    return hot_part.unionByName(rest)


def attach_periods(rows: DataFrame, periods: DataFrame, on: str, date: str, begin: str = "begin", end: str = "end",
                   **limits: float) -> DataFrame:
    """Inner join on ``on`` of rows to the periods that hold their ``date``, first and last day included.

    A null ``begin`` or ``end`` leaves that side open, and a period that ends before it begins holds no day.
    Periods are dealt to the calendar years that they touch, and rows meet those of their own year only: a
    key with many periods is not compared with all of them, and a hot key is spread over its years.
    ``limits`` are those of :func:`attach_stations`. Read ``rows`` from a saved table: their dates are looked
    at first, so that open sides end with the data.
    """
    first, last = rows.agg(F.min(F.year(date)), F.max(F.year(date))).first()
    if first is None:
        first, last = 1, 0
    years = [F.greatest(F.coalesce(F.year(begin), F.lit(first)), F.lit(first)),
             F.least(F.coalesce(F.year(end), F.lit(last)), F.lit(last))]
    dealt = periods.withColumn("_year", F.explode(F.when(years[0] <= years[1], F.sequence(*years)))).withColumn(
        "_at", F.concat_ws(" ", "_year", on)).drop("_year", on)
    met = attach_stations(rows.withColumn("_at", F.concat_ws(" ", F.year(date), on)), dealt, "_at", **limits)
    inside = F.coalesce(F.col(begin) <= F.col(date), F.lit(True)) & F.coalesce(F.col(date) <= F.col(end), F.lit(True))
    return met.where(inside).drop("_at")
