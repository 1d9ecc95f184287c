"""Streaming jobs with few keys keep their state in few partitions, whatever the session uses for its shuffles."""

import pytest

from climgap.plans.common import stations_for
from climgap.session import list_children, new_run_dir
from climgap.streaming import jobs

KEY = "spark.sql.shuffle.partitions"


@pytest.mark.parametrize("start, joined", [
    (jobs.start_monthly_means, True),
    (jobs.start_state_gap_ranking, True),
    (jobs.start_station_activity, False),
    (jobs.start_malformed_counts, False),
])
def test_small_state_has_at_most_a_partition_per_core(spark, sf001, start, joined):
    root, cores = new_run_dir(spark, "small_state"), spark.sparkContext.defaultParallelism
    spark.read.parquet(f"{sf001}/reading_lines.parquet").limit(200).write.parquet(f"{root}/landing")
    args = [jobs.read_reading_stream(spark, f"{root}/landing"), *([stations_for(spark, sf001)] if joined else [])]
    before = spark.conf.get(KEY)
    spark.conf.set(KEY, 3 * cores)
    try:
        start(*args, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        assert spark.conf.get(KEY) == str(3 * cores)
    finally:
        spark.conf.set(KEY, before)
    assert len([n for n in list_children(spark, f"{root}/checkpoint/state/0") if n.isdigit()]) == cores
