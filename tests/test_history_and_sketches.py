"""Past station lists come back exactly, and sketches count stations over any years."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from climgap.plans import sketches
from climgap.plans.common import readings_for, stations_for
from climgap.plans.listing_history import ListingHistory, list_on
from climgap.session import new_run_dir, remove_own


def test_every_past_list_comes_back(spark):
    rng = random.Random(4)
    history = ListingHistory(spark, new_run_dir(spark, "history"))
    assert history.table().count() == 0
    lists = {}
    for month in range(1, 7):  # invented lines; some lists repeat lines, and one is empty
        day = dt.date(2020, month, 1)
        lists[day] = [] if month == 4 else [f"00{rng.randrange(12):04d},1,A,US,KS" for _ in range(15)] + ["", "n/a"]
        lines = spark.createDataFrame([(x,) for x in lists[day]], "line string")
        assert history.add(lines, day) and not history.add(lines, day)
    for day, lines in lists.items():
        for on in (day, day + dt.timedelta(20)):
            assert Counter(r.line for r in list_on(history.table(), on).collect()) == Counter(lines)
    assert list_on(history.table(), dt.date(2019, 12, 31)).count() == 0
    other = spark.createDataFrame([("x",)], "line string")
    with pytest.raises(ValueError, match="comes after"):
        history.add(other, dt.date(2020, 1, 15))
    # A list whose writing was stopped does not count and is written again.
    remove_own(spark, f"{history.root}/list-2020-06-01/_SUCCESS")
    assert history.days()[-1] == dt.date(2020, 5, 1)
    assert history.add(other, dt.date(2020, 6, 1)) and [r.line for r in list_on(history.table(), dt.date(2020, 7, 1)).collect()] == ["x"]


def test_sketches_count_the_stations_of_every_span(spark, data_dir):
    folder, path = f"{data_dir}/sf0.1", new_run_dir(spark, "sketches")
    readings, stations = readings_for(spark, folder), stations_for(spark, folder)
    for file in ("2012.txt", "2013.txt", "2014.txt", "2015.txt", "2013.txt"):  # one file comes twice
        sketches.save_station_sketches(readings.where(readings.file_name == file), stations, path)
    states, seen = defaultdict(set), defaultdict(set)
    for r in stations.collect():
        states[r.station_id].add(r.state)
    for r in readings.selectExpr("station_id", "year(obs_date) y").distinct().collect():
        for state in states[r.station_id]:
            seen[state, r.y].add(r.station_id)
    got = sketches.stations_by_span(spark.read.parquet(path)).collect()
    years = defaultdict(set)
    for state, year in seen:
        years[state].add(year)
    assert len(got) == sum(len(y) * (len(y) + 1) // 2 for y in years.values())
    for r in got:
        exact = len(set().union(*(seen[r.state, y] for y in range(r.first_year, r.last_year + 1))))
        assert abs(r.n_stations - exact) <= 0.05 * exact
