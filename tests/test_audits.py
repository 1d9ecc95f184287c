"""The audits of the ranking against plain recomputation on small tables."""

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from climgap.plans import audits, means, parsing, ranking, stages


def half_up(s, w):
    return None if w == 0 else (1 if s >= 0 else -1) * ((2 * abs(s) + w) // (2 * w))


def gap_of(rows):
    """Highest less lowest monthly mean, in hundredths, of (year-month, temp in hundredths, count) rows."""
    sums = defaultdict(lambda: [0, 0])
    for month, temp, n in rows:
        sums[month][0] += temp * n
        sums[month][1] += n
    found = [m for m in (half_up(s, w) for s, w in sums.values()) if m is not None]
    return max(found) - min(found) if found else None


def test_each_snapshot_is_the_ranking_of_the_lines_landed_by_then(spark, sf001, tmp_path):
    history = defaultdict(dict)
    for r in audits.ranking_revision_history(spark, sf001).collect():
        history[r.snapshot_end][r.state] = r
    ends = sorted(history)
    lines = spark.read.parquet(f"{sf001}/reading_lines.parquet")
    spark.read.parquet(f"{sf001}/station_lines.parquet").write.parquet(str(tmp_path / "station_lines.parquet"))
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        known = lines.where(F.col("landed_at") < F.lit(dt.datetime(end.year, end.month, 1, tzinfo=dt.timezone.utc)))
        known.write.mode("overwrite").parquet(str(tmp_path / "reading_lines.parquet"))
        want = {r.state: (r.gap, r.position) for r in ranking.state_gap_ranking(spark, str(tmp_path)).collect()}
        assert {s: (r.gap, r.position) for s, r in history[end].items()} == want
    for before, end in zip([None, *ends], ends):
        for state, r in history[end].items():
            old = history[before].get(state) if before else None
            assert (r.previous_gap, r.previous_position) == ((old.gap, old.position) if old else (None, None))


def test_influence_equals_leaving_each_station_out(spark, sf001):
    by_state = defaultdict(list)
    for r in stages.station_join_stage(spark, sf001).collect():
        by_state[r.state].append((r.station_id, ((r.obs_date.year, r.obs_date.month), round(r.temp * 100), r.n_obs)))
    gaps = {state: gap_of(x for _, x in rows) for state, rows in by_state.items()}
    want = {}
    for state, rows in by_state.items():
        for station in {s for s, _ in rows}:
            gap = gap_of(x for s, x in rows if s != station)

            def place(g, state=state):
                return None if g is None else 1 + sum(
                    (other, name) < (g, state) for name, other in gaps.items() if other is not None and name != state)

            want[state, station] = (gaps[state], gap, place(gaps[state]), place(gap))
    got = {(r.state, r.station_id): (*(None if g is None else round(g * 100) for g in (r.gap, r.gap_without)),
                                     r.position, r.position_without)
           for r in audits.station_influence_on_gap(spark, sf001).collect()}
    assert got == want


def test_breaks_equal_trying_every_cut(spark, sf001):
    pairs = {(r.station_id, r.state) for r in parsing.us_stations_with_state(spark, sf001).collect()}
    own = {(r.station_id, r.year, r.month): r.mean_temp for r in means.station_monthly_means(spark, sf001).collect()
           if r.mean_temp is not None}
    in_state, series = defaultdict(dict), defaultdict(list)
    for station, state in pairs:
        for (s, year, month), mean in own.items():
            if s == station:
                in_state[state, year, month][station] = mean
    for (state, year, month), found in sorted(in_state.items()):
        for station, mean in found.items():
            others = [m for s, m in found.items() if s != station]
            if others:
                series[state, station].append((dt.date(year, month, 1), mean - sum(others) / len(others)))
    want = {}
    for key, rows in series.items():
        d = np.array([x for _, x in rows])
        if len(d) >= 12 and d.std() > 1e-9:
            z = (d - d.mean()) / d.std()
            scores = [k * z[:k].mean() ** 2 + (len(z) - k) * z[k:].mean() ** 2 for k in range(1, len(z))]
            k = int(np.argmax(np.round(scores, 9))) + 1
            want[key] = (len(d), rows[k][0], scores[k - 1], d[k:].mean() - d[:k].mean())
    got = {(r.state, r.station_id): r for r in audits.station_series_breaks(spark, sf001).collect()}
    assert want and got.keys() == want.keys()
    for key, (n, month, score, shift) in want.items():
        r = got[key]
        assert (r.n_months, r.break_month) == (n, month)
        assert abs(r.score - score) < 1e-6 and abs(r.shift - shift) < 1e-6
