"""Plan shape: the ranking stays JVM-side, never pairs rows wholesale, and pre-aggregates readings."""

from climgap.plans.common import readings_for, stations_for
from climgap.plans.ranking import monthly_means, state_extremes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_plan(spark, sf001):
    # The extremes are the whole computation; the ranking then numbers their saved rows.
    plan = _plan(state_extremes(monthly_means(readings_for(spark, sf001), stations_for(spark, sf001))))
    assert "Cartesian" not in plan and "BroadcastNestedLoop" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("reading_lines.parquet") == 1
    assert "partial_sum" in plan
    assert "SortAggregate" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(readings_for(spark, sf001).select("station_id"))
    assert "ReadSchema: struct<line:string>" in plan
