"""The worked example end to end: joined rows, monthly means, ranking and pooled report."""

import golden
from pyspark.sql import functions as F

from climgap.plans import means, ranking, stages
from climgap.sources import stage_text as st


def _folder(spark, tmp_path):
    return golden.write_tables(spark, str(tmp_path / "in"))


def test_ranking_matches_worked_example(spark, tmp_path):
    got = ranking.state_gap_ranking(spark, _folder(spark, tmp_path), out=str(tmp_path / "run"))
    rows = [tuple(r) for r in got.orderBy("position").collect()]
    assert rows == [
        ("HI", "JANUARY", 72.5, "JANUARY", 72.5, 0.0, 1),
        ("CA", "JANUARY", 42.5, "JULY", 90.0, 47.5, 2),
        ("MN", "FEBRUARY", -5.5, "AUGUST", 95.0, 100.5, 3),
    ]
    report = [r.value for r in spark.read.text(str(tmp_path / "run/report")).collect()]
    assert report == [
        "HI\tJANUARY,72.5,JANUARY,72.5,0.0",
        "CA\tJANUARY,42.5,JULY,90.0,47.5",
        "MN\tFEBRUARY,-5.5,AUGUST,95.0,100.5",
    ]


def test_monthly_means_are_weighted(spark, tmp_path):
    got = means.monthly_weighted_means(spark, _folder(spark, tmp_path))
    rows = {(r.state, r.year, r.month): r.mean_temp for r in got.collect()}
    assert rows == {
        ("CA", 2006, 1): 42.5, ("CA", 2006, 7): 80.0, ("CA", 2007, 1): 52.5, ("CA", 2007, 7): 90.0,
        ("HI", 2006, 1): 72.5, ("MN", 2008, 2): -5.5, ("MN", 2009, 8): 95.0,
    }


def test_pooled_report_layout(spark, tmp_path):
    got = ranking.state_gap_ranking_pooled(spark, _folder(spark, tmp_path), out=str(tmp_path / "run"))
    rows = [tuple(r) for r in got.orderBy("position").collect()]
    assert rows == [
        ("HI", "72.50, January", "72.50, January", 0.0, 1),
        ("CA", "82.50, July", "44.50, January", 38.0, 2),
        ("MN", "95.00, August", "-5.50, February", 100.5, 3),
    ]
    report = [r.value for r in spark.read.text(str(tmp_path / "run/report")).collect()]
    assert report[1] == "CA\t82.50, July\t44.50, January\t38.00"


def test_joined_text_layout(spark, tmp_path):
    got = stages.station_join_stage(spark, _folder(spark, tmp_path), out=str(tmp_path / "run"))
    text = sorted(r.value for r in spark.read.text(str(tmp_path / "run/joined")).collect())
    assert got.count() == 8
    assert text == sorted([
        "20080201,-5.50,24.00\tMN,000004", "20090801,95.00,24.00\tMN,000004",
        "20060101,40.00,24.00\tCA,100001", "20060701,80.00,24.00\tCA,100001",
        "20070101,52.50,8.00\tCA,100001", "20070701,90.00,8.00\tCA,100001",
        "20060102,50.00,8.00\tCA,100002", "20060115,72.50,24.00\tHI,100003",
    ])


def test_four_stages_give_the_same_ranking(spark, tmp_path):
    folder = _folder(spark, tmp_path)
    got = stages.run_all_stages(spark, folder, str(tmp_path / "stages"))
    want = ranking.state_gap_ranking(spark, folder, out=str(tmp_path / "direct"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    means_text = sorted(r.value for r in spark.read.text(str(tmp_path / "stages/means")).collect())
    assert "CA2006_JANUARY\t42.50" in means_text and "MN2008_FEBRUARY\t-5.50" in means_text
    sorted_lines = [r.value for r in spark.read.text(str(tmp_path / "stages/ranking")).collect()]
    assert [line.split("\t")[0] for line in sorted_lines] == ["HI", "CA", "MN"]


def test_means_text_round_trip_keeps_long_states(spark):
    means_df = spark.createDataFrame(
        [("ABC", 2006, 1, 12.5), ("CA", 2006, 12, None), ("X1", 1999, 7, -0.05)],
        "state string, year int, month int, mean_temp double",
    ).withColumn("mean_temp", F.col("mean_temp").cast("decimal(18,2)"))
    back = st.read_means_text(st.means_text(means_df))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, means_df.collect()), key=str)


def test_extremes_text_round_trip_with_odd_states(spark):
    # Made-up states: a comma, a leading space and three letters all survive the layout.
    rows = [("A,B", 1, "-5.50", 8, "95.00", "100.50"), (" CA", 2, "0.00", 2, "0.00", "0.00"),
            ("ABC", 12, "42.05", 7, "90.10", "48.05")]
    ext = spark.createDataFrame(rows, "state string, low_month int, low_temp string, high_month int, "
                                      "high_temp string, gap string")
    ext = ext.select("state", "low_month", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("low_temp",)],
                     "high_month", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("high_temp", "gap")])
    text = st.extremes_text(ext)
    lines = sorted(r.value for r in text.collect())
    assert " CA\tFEBRUARY,0.0,FEBRUARY,0.0,0.0" in lines and "ABC\tDECEMBER,42.05,JULY,90.1,48.05" in lines
    back = st.read_extremes_text(text).drop("line")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ext.collect()))
