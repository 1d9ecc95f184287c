"""Fill gaps in daily series so that every estimate is the mean of its neighbours.

The neighbours of a missing day are the same station's day before and after, and the mean of
that day over the other stations of its state. As estimates are neighbours of each other, this
is a system of linear equations. It is solved directly: with the sum of each state's day as
further unknowns, the days of each station depend only on each other and on those sums. So each
station reports how its gaps answer to the sums, these answers are added up by state and day,
one small system for each state gives the sums, and each station then fills its own gaps.

The answer to a change in one day's sum falls by more than half with each day, so answers over
more than ``BAND`` days are left out: together they are far below a thousandth of a degree.
A group holds one station's or one state's days, however many readings or stations there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgap.plans.common import saved

BAND = 24
ANSWERS = [f"g{i}" for i in range(BAND + 1)]


class _Series:
    """The equations of one station: ``diagonal[d] * v[d]`` less its linked neighbours is ``known[d]``."""

    def __init__(self, days: pd.DataFrame):
        temp, stations = days["t"].to_numpy(float), days["n_stations"].fillna(0).to_numpy(float)
        self.missing = np.isnan(temp)
        self.reports = not self.missing.all()
        others = stations - self.reports
        # The share of the state's sum in an estimate. A station alone on a day is itself the sum.
        one_other = 1 / np.maximum(others, 1)
        self.share = np.where(self.missing & (stations > 0), one_other, 0.0)
        beside = np.full(len(temp), 2.0)
        beside[0] -= 1
        beside[-1] -= 1
        own_share = self.share if self.reports else 0.0
        self.diagonal = np.where(self.missing, beside + (others > 0) + own_share, 1.0)
        # linked[d]: day d and the day before are both estimated.
        self.linked = np.r_[False, self.missing[1:] & self.missing[:-1]]
        value = np.where(self.missing, 0.0, temp)
        near = np.r_[0.0, value[:-1]] + np.r_[value[1:], 0.0]
        self.known = np.where(self.missing, near, value)
        self.solvable = self.reports or bool((others > 0).any())

    def pivots(self, backwards: bool = False) -> np.ndarray:
        left, linked = self.diagonal.copy(), self.linked
        if backwards:
            left, linked = left[::-1].copy(), np.r_[False, linked[:0:-1]]
        for d in np.flatnonzero(linked):
            left[d] -= 1 / left[d - 1]
        return left[::-1] if backwards else left

    def solve(self, known: np.ndarray) -> np.ndarray:
        pivots, v = self.pivots(), known.copy()
        links = np.flatnonzero(self.linked)
        for d in links:
            v[d] += v[d - 1] / pivots[d - 1]
        v /= pivots
        for d in links[::-1]:
            v[d - 1] += v[d] / pivots[d - 1]
        return v


def _answers(days: pd.DataFrame) -> pd.DataFrame:
    """A station's values if all sums were 0, and its answer on each day to the sums 0 to ``BAND`` days later."""
    days = days.sort_values("obs_date")
    series = _Series(days)
    back = series.pivots(backwards=True)
    answer = np.where(series.missing, 1 / (series.pivots() + back - series.diagonal), 0.0)
    passed_on = series.linked / back
    out = {"state": days["state"].to_numpy(), "obs_date": days["obs_date"].to_numpy(), "base": series.solve(series.known)}
    for i, name in enumerate(ANSWERS):
        if i:
            step = np.zeros(len(days))
            step[:max(0, len(days) - i)] = passed_on[i:]
            answer = answer * step
        out[name] = answer
    return pd.DataFrame(out)


def _state_sums(days: pd.DataFrame) -> pd.DataFrame:
    """The sum of all values on each day of one state, by elimination within the band."""
    at = (pd.to_datetime(days["obs_date"]) - pd.to_datetime(days["obs_date"]).min()).dt.days.to_numpy()
    size = at.max() + 1
    rows, x = np.zeros((size + BAND, BAND + 1)), np.zeros(size + BAND)
    rows[:, 0] = 1.0
    others = np.maximum(days["n_stations"].to_numpy(float) - 1, 1)
    rows[at] = -days[ANSWERS].to_numpy(float)
    rows[at, 0] += others
    x[at] = days["base"].to_numpy(float)
    for d in range(size):
        factor = rows[d] / rows[d, 0]
        for i in np.flatnonzero(factor[1:]) + 1:
            rows[d + i, :BAND + 1 - i] -= factor[i] * rows[d, i:]
        x[d + 1:d + BAND + 1] -= factor[1:] * x[d]
    for d in range(size - 1, -1, -1):
        x[d] = (x[d] - rows[d, 1:] @ x[d + 1:d + BAND + 1]) / rows[d, 0]
    return pd.DataFrame({"state": days["state"].to_numpy(), "obs_date": days["obs_date"].to_numpy(), "total": x[at] * others})


def _filled(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("obs_date")
    series = _Series(days)
    temp = np.full(len(days), np.nan)
    if series.solvable:
        temp = series.solve(series.known + series.share * days["total"].fillna(0).to_numpy(float))
    return pd.DataFrame({"station_id": days["station_id"].to_numpy(), "obs_date": days["obs_date"].to_numpy(),
                         "temp": temp, "observed": ~series.missing})


def fill_gaps(days: DataFrame) -> DataFrame:
    """``station_id, obs_date, temp, observed`` for ``station_id, state, obs_date, t`` with NULL for a missing ``t``.

    Each station has one row for every day from its first to its last, and one state or NULL.
    A station without a state has only its own days as neighbours. One without any value takes
    its state's means but does not count in them; if there are none, it stays NULL.
    """
    spark = days.sparkSession
    reporting = days.groupBy("station_id").agg(F.count("t").alias("n")).where("n > 0").select("station_id")
    counted = saved(spark, days.where(F.col("state").isNotNull()).join(reporting, "station_id", "left_semi"), "gap_days")
    n_stations = saved(spark, counted.groupBy("state", "obs_date").agg(F.count(F.lit(1)).alias("n_stations")), "gap_counts")
    answers = counted.join(n_stations, ["state", "obs_date"]).groupBy("station_id").applyInPandas(
        _answers, "state string, obs_date date, base double, " + ", ".join(f"{g} double" for g in ANSWERS))
    by_day = answers.groupBy("state", "obs_date").agg(*[F.sum(c).alias(c) for c in ["base", *ANSWERS]])
    totals = by_day.join(n_stations, ["state", "obs_date"]).groupBy("state").applyInPandas(
        _state_sums, "state string, obs_date date, total double")
    totals = saved(spark, totals.join(n_stations, ["state", "obs_date"]), "gap_totals")
    filled = days.join(totals, ["state", "obs_date"], "left").groupBy("station_id").applyInPandas(
        _filled, "station_id string, obs_date date, temp double, observed boolean")
    return filled.withColumn("temp", F.nanvl("temp", F.lit(None).cast("double")))
