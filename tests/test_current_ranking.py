"""A ranking kept current equals the one over all lines so far, and leaves untouched states alone."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from frames import diff, spark_rows

from climgap.plans.current_ranking import CurrentRanking, ranking_from_deliveries
from climgap.plans.ranking import monthly_means, ranked_extremes, state_extremes, state_gap_ranking

READINGS = "station_id string, obs_date date, temp decimal(10,2), n_obs int"


def test_ranking_equals_a_full_run_after_each_delivery(spark, tmp_path):
    rng = random.Random(8)
    stations = spark.createDataFrame([("a", "KS"), ("a", "01"), ("b", "KS"), ("c", "TX"), ("d", "NY")], "station_id string, state string")
    current = CurrentRanking(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        current.ranking()
    rows = []
    # The third delivery is empty, and the first brings NY only readings without weight.
    for name, ids in {"one": "abcd", "two": "ab", "three": "", "four": "d", "five": "cx"}.items():
        new = [(s, dt.date(2012, rng.randrange(1, 13), 3), Decimal(rng.randrange(-900, 9000)) / 100, 0 if name == "one" and s == "d" else 24)
               for s in ids for _ in range(9)]
        rows += new
        delivery = spark.createDataFrame(new, READINGS)
        if name == "two":
            # Made-up damage: the sums of a state that the delivery does not touch can't be read any more.
            files = {p: p.read_bytes() for p in tmp_path.glob("data/*/sums/state=TX/*.parquet")}
            assert files
            for p in files:
                p.write_bytes(b"damaged")
        assert current.add(delivery, stations, name) and not current.add(delivery, stations, name)
        if name == "two":
            for p, data in files.items():
                p.write_bytes(data)
        every = spark.createDataFrame(rows, READINGS)
        want = spark_rows(ranked_extremes(state_extremes(monthly_means(every, stations))))
        got = spark_rows(current.ranking().drop("changed_by"))
        assert got == want, diff(got, want)
    assert {r.state: r.changed_by for r in current.ranking().collect()} == {"KS": "two", "01": "two", "TX": "five", "NY": "four"}


def test_deliveries_of_the_last_days_give_the_ranking(spark, sf001):
    got, want = spark_rows(ranking_from_deliveries(spark, sf001).drop("changed_by")), spark_rows(state_gap_ranking(spark, sf001))
    assert got == want, diff(got, want)
