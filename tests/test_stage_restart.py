"""What each stage does with output that is already there, and how a stopped run goes on."""

import pytest
from frames import spark_rows

from climgap.plans import ranking, stages
from climgap.session import is_complete, list_children, new_run_dir, remove_own


def leave_old_output(spark, path):
    """Invented lines under ``path``, as an older run might have left."""
    spark.createDataFrame([("XX\tleft by an older run",)], "value string").write.text(path)


def texts(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_stages_one_two_and_four_replace_old_output(spark, sf001):
    out, clean = new_run_dir(spark, "old"), new_run_dir(spark, "clean")
    for stage in ("joined", "means", "extremes", "ranking"):
        leave_old_output(spark, f"{out}/{stage}")
    with pytest.raises(Exception, match="already exists"):
        stages.stage_extremes(spark, f"{out}/means", f"{out}/extremes")
    for root in (out, clean):
        stages.stage_join(spark, sf001, f"{root}/joined")
        stages.stage_means(spark, f"{root}/joined", f"{root}/means", f"{root}/quarantine")
        stages.stage_extremes(spark, f"{root}/means", f"{root}/fresh")
        stages.stage_sort(spark, f"{root}/fresh", f"{root}/ranking")
    for stage in ("joined", "means", "ranking"):
        assert texts(spark, f"{out}/{stage}") == texts(spark, f"{clean}/{stage}")
    assert texts(spark, f"{out}/extremes") == ["XX\tleft by an older run"]


@pytest.mark.parametrize("stage", ["joined", "means", "extremes", "ranking"])
def test_resume_discards_partial_output(spark, sf001, stage):
    root = new_run_dir(spark, "stopped")
    want = spark_rows(stages.run_all_stages(spark, sf001, root))
    assert want == spark_rows(ranking.state_gap_ranking(spark, sf001))
    remove_own(spark, f"{root}/{stage}")
    leave_old_output(spark, f"{root}/{stage}")
    remove_own(spark, f"{root}/{stage}/_SUCCESS")
    before = {s for s in ("joined", "means", "extremes", "ranking") if is_complete(spark, f"{root}/{s}")}
    assert spark_rows(stages.run_all_stages(spark, sf001, root, resume=True)) == want
    assert before == {"joined", "means", "extremes", "ranking"} - {stage}
    latest = stages.StageRun(spark, root).outputs(stage)[-1]
    assert not any("older run" in t for t in texts(spark, latest))
    # Only a complete stage 3 that an earlier stage has overtaken gets a folder beside it.
    assert any("retry" in n for n in list_children(spark, root)) == (stage in ("joined", "means"))


def test_output_older_than_its_input_is_made_again(spark, sf001):
    root = new_run_dir(spark, "overtaken")
    want = spark_rows(stages.run_all_stages(spark, sf001, root))
    # A second run stopped right after it had made the means anew: the extremes are complete, but old.
    leave_old_output(spark, f"{root}/unused")
    stages.stage_means(spark, f"{root}/joined", f"{root}/means")
    run = stages.StageRun(spark, root)
    assert run.completed("means", f"{root}/joined/_SUCCESS")
    assert run.completed("extremes", f"{root}/means/_SUCCESS") is None
    assert spark_rows(stages.run_all_stages(spark, sf001, root, resume=True)) == want


def test_joined_lines_keep_odd_states_and_set_bad_lines_aside(spark):
    lines = ["20090314,41.20,24.00\tNEW  YORK,001234", "20090314,-1.00,2.00\tA,B,001234", "20090314,41.20\tKS,1", "20091314,1.00,1.00\tKS,1",
             "20090314,1.00,1.00 KS,1", "20090314,x,1.00\tKS,1", "", "\t", "20090314,1.00,1.00\tKS", "20090314,1.00,1.00\t,"]
    out = new_run_dir(spark, "joined_lines")
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{out}/joined")
    stages.stage_means(spark, f"{out}/joined", f"{out}/means", f"{out}/bad")
    assert texts(spark, f"{out}/means") == ["2009_MARCH\t1.00", "A,B2009_MARCH\t-1.00", "NEW  YORK2009_MARCH\t41.20"]
    assert sorted(r.line for r in spark.read.parquet(f"{out}/bad").collect()) == sorted(lines[2:9])
