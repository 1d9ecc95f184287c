"""Period joins, outages, trends, ranges and repaired lines against plain recomputation."""

import datetime as dt
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_audits import half_up

from climgap.operators.join import attach_periods
from climgap.plans import parsing, quality, ranking, stages, trends
from climgap.session import new_run_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("limits", [{}, {"broadcast_limit": 3, "hot_share": 0.05}, {"broadcast_limit": 0}])
def test_period_join_equals_comparing_all(spark, limits):
    rng = random.Random(7)

    def day():
        return dt.date(2010, 1, 1) + dt.timedelta(rng.randrange(1500))

    rows = [(i, rng.choice("aaaaabcd"), day()) for i in range(300)]
    periods = [(i, rng.choice("abce"), rng.choice([day(), None]), rng.choice([day(), None])) for i in range(60)]
    periods += [(60, "d", dt.date(1900, 1, 1), dt.date(2500, 1, 1)), (61, "d", dt.date(2600, 1, 1), None), (62, "d", None, dt.date(1800, 1, 1))]
    got = attach_periods(spark.createDataFrame(rows, "row int, id string, on_day date"),
                         spark.createDataFrame(periods, "period int, id string, begin date, end date"), "id", "on_day", **limits)
    want = {(r, p) for r, i, d in rows for p, j, b, e in periods if i == j and (b or d) <= d <= (e or d)}
    assert sorted((r.row, r.period) for r in got.collect()) == sorted(want)
    none = spark.createDataFrame([], "row int, id string, on_day date")
    assert attach_periods(none, spark.createDataFrame(periods, "period int, id string, begin date, end date"), "id", "on_day").count() == 0


def test_outages_equal_a_scan(spark, folder):
    days = defaultdict(set)
    for r in parsing.parse_reading_lines(spark, folder).collect():
        days[r.station_id].add(r.obs_date)
    latest, want = max(max(d) for d in days.values()), set()
    for station, seen in days.items():
        order = sorted(seen)
        for a, b in zip(order, [*order[1:], None]):
            n = ((b or latest + dt.timedelta(1)) - a).days - 1
            want |= {(station, a, b, n)} if n >= 7 else set()
    got = quality.station_outages(spark, folder).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_trend_is_the_median_of_all_slopes(spark, folder):
    sums = defaultdict(lambda: [0, 0])
    for rows in (parsing.parse_reading_lines_full(spark, folder), parsing.parse_saved_join(spark, folder)):
        for r in rows.collect():
            n, own = round(r.n_obs * 100), sums[r.station_id, r.obs_date.month, r.obs_date.year]
            own[0] += round(r.temp * 100) * n
            own[1] += n
    means, years, slopes = defaultdict(list), defaultdict(set), defaultdict(list)
    for (station, month, year), (s, w) in sums.items():
        if w:
            means[station, month].append((year, half_up(s, w)))
            years[station].add(year)
    for (station, _), found in means.items():
        slopes[station] += [(b - a) / (y - x) / 100 for x, a in found for y, b in found if x < y]
    got = {r.station_id: r for r in trends.station_warming_trend(spark, folder).collect()}
    assert set(got) == {s for s, v in slopes.items() if v}
    for station, r in got.items():
        assert r.trend == pytest.approx(median(slopes[station]))
        assert (r.n_slopes, r.first_year, r.last_year) == (len(slopes[station]), min(years[station]), max(years[station]))


def test_ranges_equal_resampling_the_joined_rows(spark, sf001):
    got = {r.state: r for r in trends.gap_ranking_uncertainty(spark, sf001).collect()}
    official = {r.state: (r.gap, r.position) for r in ranking.state_gap_ranking(spark, sf001).collect()}
    assert {s: (r.gap, r.position) for s, r in got.items()} == official
    sums = defaultdict(lambda: np.zeros(2, np.int64))
    for r in stages.station_join_stage(spark, sf001).collect():
        sums[r.state, r.station_id, r.obs_date.year, r.obs_date.month] += (round(r.temp * 100) * r.n_obs, r.n_obs)
    members, trials, rng = sorted({k[:2] for k in sums}), 4_000, np.random.default_rng(1)
    times = dict(zip(members, rng.poisson(1, (len(members), trials))))
    months = defaultdict(lambda: np.zeros((2, trials), np.int64))
    for (state, station, *month), (s, w) in sums.items():
        months[state, *month] += np.stack([s * times[state, station], w * times[state, station]])
    states = sorted(official)
    low, high = np.full((len(states), trials), np.inf), np.full((len(states), trials), -np.inf)
    for (state, *_), (s, w) in months.items():
        mean = np.where(w > 0, np.round(s / np.maximum(w, 1)), np.nan)
        i = states.index(state)
        low[i], high[i] = np.fmin(low[i], mean), np.fmax(high[i], mean)
    gap = np.where(np.isfinite(low), high - low, np.inf)
    position = np.argsort(np.argsort(gap, axis=0, kind="stable"), axis=0) + 1
    for i, state in enumerate(states):
        drawn, r = np.isfinite(gap[i]), got[state]
        for values, least, most in ((gap[i][drawn] / 100, r.gap_low, r.gap_high), (position[i][drawn], r.position_low, r.position_high)):
            for share, value in ((0.05, least), (0.95, most)):
                assert np.mean(values <= value + 0.011) >= share - 0.03 and np.mean(values < value - 0.011) <= share + 0.03
        if sum(m[0] == state for m in members) == 1:
            assert r.gap_low == r.gap_high == r.gap


def test_decimal_commas_are_repaired(spark, folder):
    out = new_run_dir(spark, "repair")
    got = {r.line_id: r for r in stages.repair_saved_join(spark, folder, out).collect()}
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{folder}/joined_lines.parquet").collect()}
    good = {r.line_id for r in parsing.parse_saved_join(spark, folder).collect()}
    assert set(got) == set(lines) - good
    fixed = 0
    for i, r in got.items():
        f = r.line.split(",")
        whole = len(f) == 6 and "\t" in f[4]
        assert r.line == lines[i] and r.repaired == (f"{f[0]},{f[1]}.{f[2]},{f[3]}.{f[4]},{f[5]}" if whole else None)
        fixed += whole
    assert fixed
    stages.stage_means(spark, f"{out}/joined", f"{out}/means", f"{out}/quarantine")
    assert spark.read.text(f"{out}/means").count()
    assert spark.read.text(f"{out}/joined").where(F.length("value") > 0).count() == fixed
