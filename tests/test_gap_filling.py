"""Filled gaps against the same averaging repeated until nothing changes."""

import datetime
import random

from climgap.operators.gaps import fill_gaps

START = datetime.date(2012, 2, 1)


def averaged_until_stable(series, states):
    """``series``: station -> list of values or None. Each gap takes the mean of its neighbours, again and again."""
    v = {s: [20.0 if x is None else x for x in xs] for s, xs in series.items()}
    reports = {s for s, xs in series.items() if any(x is not None for x in xs)}
    for _ in range(20_000):
        moved = 0.0
        for s, xs in series.items():
            for d, x in enumerate(xs):
                if x is not None:
                    continue
                near = [v[s][k] for k in (d - 1, d + 1) if 0 <= k < len(xs)]
                others = [v[o][d] for o in reports if o != s and states[o] and states[o] == states[s] and d < len(v[o])]
                near += [sum(others) / len(others)] if others else []
                if near:
                    new = sum(near) / len(near)
                    moved, v[s][d] = max(moved, abs(new - v[s][d])), new
        if moved < 1e-10:
            return v
    raise AssertionError("the averaging did not settle")


def test_gaps_equal_repeated_averaging(spark):
    rng = random.Random(5)

    def readings(n, share, gap=range(0)):
        return [None if d in gap or rng.random() > share else rng.uniform(-20, 110) for d in range(n)]

    # All stations of KS miss the same 40 days, B2 is alone in its state from day 30 on, and D1 never has a value.
    series = {"A1": readings(90, 0.5, range(20, 60)), "A2": readings(90, 0.3, range(20, 60)), "A3": readings(70, 0.9, range(20, 60)),
              "B1": readings(30, 0.3), "B2": readings(80, 0.1), "C1": readings(50, 0.2), "D1": [None] * 25, "E1": [7.0]}
    states = {"A1": "KS", "A2": "KS", "A3": "KS", "B1": "TX", "B2": "TX", "C1": None, "D1": "KS", "E1": "NY"}
    rows = [(s, states[s], START + datetime.timedelta(d), x) for s, xs in series.items() for d, x in enumerate(xs)]
    rows += [("F1", None, START, None)]
    got = fill_gaps(spark.createDataFrame(rows, "station_id string, state string, obs_date date, t double").repartition(5)).collect()
    assert len(got) == len(rows)
    want = averaged_until_stable(series, states)
    for r in got:
        if r.station_id == "F1":
            assert r.temp is None and not r.observed
            continue
        d = (r.obs_date - START).days
        assert r.observed == (series[r.station_id][d] is not None)
        assert abs(r.temp - want[r.station_id][d]) < 1e-6
    assert fill_gaps(spark.createDataFrame([], "station_id string, state string, obs_date date, t double")).count() == 0
