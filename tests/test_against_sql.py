"""Every restated query against its Spark job on the sf0.01 tables and the odd-row tables."""

import pytest
from frames import diff, spark_rows

from climgap.plans import incremental, means, parsing, ranking


def test_incremental_merge_equals_batch_means(spark, sf001, tmp_path):
    table = incremental.MonthlyMeansTable(spark, str(tmp_path / "table"))
    from climgap.plans.common import readings_for, stations_for

    r, s = readings_for(spark, sf001), stations_for(spark, sf001)
    got = incremental.merge_files_in_order(spark, table, r, s)
    versions = table.current()
    last = sorted(x[0] for x in r.select("file_name").distinct().collect())[-1]
    assert table.merge(r, s, last) is False and table.current() == versions
    assert spark_rows(got) == spark_rows(means.monthly_weighted_means(spark, sf001))


def test_one_pass_quarantine_equals_malformed_lines(spark, sf001, tmp_path):
    from climgap.plans.common import quarantined

    out = str(tmp_path / "run")
    ranking.state_gap_ranking(spark, sf001, out=out)
    got = spark_rows(quarantined(spark, out))
    want = spark_rows(parsing.malformed_reading_lines(spark, sf001).select("line_id", "file_name", "line", "reason"))
    assert got == want and sum(got.values()) > 0
