"""Streamed means with corrections against the latest delivery of each day, for several orders of arrival."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from test_audits import half_up

from climgap.plans.common import readings_for, stations_for
from climgap.session import list_children, new_run_dir
from climgap.streaming import corrections, jobs


def latest_deliveries(spark, folder):
    """State means over the latest delivery of each series and day, worked out in one go."""
    days, states = defaultdict(list), defaultdict(set)
    for r in readings_for(spark, folder, "full", ("landed_at",)).collect():
        days[r.station_id, r.wban, r.obs_date].append((r.landed_at, r.line_id, round(r.temp * 100), r.n_obs))
    for r in stations_for(spark, folder).collect():
        states[r.station_id].add(r.state)
    sums = defaultdict(lambda: [0, 0, 0, 0])
    for (station, _, day), found in days.items():
        *_, temp, n = max(found)
        for state in states[station]:
            own = sums[state, day.year, day.month]
            for i, x in enumerate((temp * n, n, 1, len(found) - 1)):
                own[i] += x
    return {k: (None if (mean := half_up(s, w)) is None else mean / 100, n, old) for k, (s, w, n, old) in sums.items()}


@pytest.mark.parametrize("folder, order", [("sf0.01", "landed_at desc"), ("odd", "xxhash64(line_id)")])
def test_order_of_arrival_and_restarts_change_nothing(spark, data_dir, folder, order):
    folder, root = f"{data_dir}/{folder}", new_run_dir(spark, "corrections")
    lines = spark.read.parquet(f"{folder}/reading_lines.parquet").withColumn("_part", F.expr(f"ntile(4) over (order by {order})"))
    for i in range(1, 5):
        lines.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{root}/landing/{i}")
        if i != 2:  # a stop after the first part, then two parts at once, then one more
            stream = jobs.read_reading_stream(spark, f"{root}/landing/*")
            corrections.start_corrected_means(stream, stations_for(spark, folder), f"{root}/means", f"{root}/checkpoint").awaitTermination()
    got = corrections.corrected_means_result(spark, f"{root}/means").collect()
    want = latest_deliveries(spark, folder)
    assert sum(old for *_, old in want.values()) > 0
    assert {(r.state, r.year, r.month): (r.mean_temp, r.n_readings, r.n_replaced) for r in got} == want


def test_a_batch_run_again_adds_nothing(spark, sf001):
    root = new_run_dir(spark, "replayed")
    spark.read.parquet(f"{sf001}/reading_lines.parquet").write.parquet(f"{root}/landing/1")
    for checkpoint in ("first", "second"):  # a new checkpoint starts with batch 0 again, over the published one
        stream = jobs.read_reading_stream(spark, f"{root}/landing/*", 100)
        corrections.start_corrected_means(stream, stations_for(spark, sf001), f"{root}/means", f"{root}/{checkpoint}").awaitTermination()
    got = corrections.corrected_means_result(spark, f"{root}/means").collect()
    assert {(r.state, r.year, r.month): (r.mean_temp, r.n_readings, r.n_replaced) for r in got} == latest_deliveries(spark, sf001)


def test_files_that_landed_together_make_one_batch(spark, sf001):
    root = new_run_dir(spark, "landed_together")
    spark.read.parquet(f"{sf001}/reading_lines.parquet").repartition(6).write.parquet(f"{root}/landing")
    for limit, n_batches in ((None, 1), (3, 2)):
        stream = jobs.read_reading_stream(spark, f"{root}/landing", limit)
        jobs.start_station_activity(stream, f"{root}/activity-{limit}", f"{root}/checkpoint-{limit}").awaitTermination()
        assert len([n for n in list_children(spark, f"{root}/activity-{limit}") if n.startswith("batch_id=")]) == n_batches
