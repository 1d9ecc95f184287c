"""Parsing and aggregation rules on small inputs built here, including odd rows."""

import csv
import decimal

import golden
from hypothesis import given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from climgap.functions.means import half_up_mean
from climgap.operators.aggregate import extremes
from climgap.operators.rank import global_position
from climgap.plans import means, ranking
from climgap.sources import readings as rd
from climgap.sources import stations as sta


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def _reading_lines(spark, lines, name="2006.txt"):
    rows = [(i, name, line, golden.LANDED) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line string, landed_at timestamp")


def test_temperature_layouts(spark):
    lines = [golden.reading("100001", "20060101", t, "24") for t in ("-12.3", "102.4", "9999.9", "55.5")]
    narrow = [float(r.temp) for r in rd.parse_reading_lines(_reading_lines(spark, lines), "narrow").collect()]
    full = [float(r.temp) for r in rd.parse_reading_lines(_reading_lines(spark, lines), "full").collect()]
    assert narrow == [12.3, 2.4, 99.9, 55.5]
    assert full == [-12.3, 102.4, 55.5]


def test_malformed_reasons_and_carriage_return(spark):
    lines = [
        "123",
        golden.reading("100001", "20061301", "40.0", "24"),
        golden.reading("100001", "20060231", "40.0", "24"),
        golden.reading("100001", "20060101", "abcd", "24"),
        golden.reading("100001", "20060101", "40.0", "24") + "\r",
        "",
        "STN--- header",
    ]
    bad = {r.line_id: r.reason for r in rd.malformed_reading_lines(_reading_lines(spark, lines)).collect()}
    assert bad == {0: "short", 1: "bad_date", 2: "bad_date", 3: "bad_number"}
    good = rd.parse_reading_lines(_reading_lines(spark, lines)).collect()
    assert [(r.line_id, float(r.temp), r.n_obs) for r in good] == [(4, 40.0, 24)]


def test_station_field_rules(spark):
    # Made-up station lines: trailing empties, a header, quotes and a comma inside a name.
    lines = ["1,2,N,US,TX,,", "1,2,N,US,TX,,,9", "USAF,W,N,C,S,A,B", '"1","2","N","US","CA","1","2"',
             '1,2,"A, B",US,CA,1,2', "x"]
    kept = {r.line_id: (r.country, r.state) for r in sta.parse_station_list(_lines(spark, lines)).collect()}
    assert kept == {1: ("US", "TX"), 3: ('"US"', '"CA"'), 4: (" B\"", "US")}
    bad = {r.line_id: r.reason for r in sta.malformed_station_lines(_lines(spark, lines)).collect()}
    assert bad == {0: "too_few_fields", 2: "header", 5: "too_few_fields"}


def test_quoted_reader_matches_python_csv(spark):
    # Made-up lines with quoted fields, doubled quotes and commas inside quotes.
    lines = ['"1","2","N","US","CA","1","2"', '1,2,"A, B",US,CA,1,2', '7,8,"say ""hi""",US,NY,,x',
             '9,9,N,US,"",,', '"USAF",a,b,c,d,e,f', 'a,b,c,d,e,f,"g,h",,', ',,,,,,1']
    got = {r.line_id: tuple(r)[1:] for r in sta.parse_station_list_quoted(_lines(spark, lines)).collect()}
    want = {}
    for i, line in enumerate(lines):
        fields = next(csv.reader([line]))
        while fields and fields[-1] == "":
            fields.pop()
        if len(fields) >= 7 and fields[0] != "USAF":
            want[i] = tuple(fields[:7])
    assert got == want


def test_duplicate_listing_adds_weight_and_ids_match_exactly(spark, tmp_path):
    stations = golden.STATIONS + ["100002,99999,BRAVO,US,CA,37.0,-122.0", "4,99999,SHORT,US,MN,1,1"]
    folder = golden.write_tables(spark, str(tmp_path / "in"), stations=stations)
    got = {(r.state, r.year, r.month): r.mean_temp for r in means.monthly_weighted_means(spark, folder).collect()}
    assert got[("CA", 2006, 1)] == 44.0
    assert ("MN", 2008, 2) in got


def test_zero_weight_month_is_ignored(spark, tmp_path):
    files = {"2006.txt": [golden.reading("100001", "20060101", "10.0", " 0"),
                          golden.reading("100001", "20060701", "60.0", "24"),
                          golden.reading("100003", "20060101", "20.0", " 0")]}
    folder = golden.write_tables(spark, str(tmp_path / "in"), files=files)
    m = {(r.state, r.month): r.mean_temp for r in means.monthly_weighted_means(spark, folder).collect()}
    assert m[("CA", 1)] is None and m[("HI", 1)] is None
    r = [tuple(x) for x in ranking.state_gap_ranking(spark, folder, out=str(tmp_path / "run")).collect()]
    assert r == [("CA", "JULY", 60.0, "JULY", 60.0, 0.0, 1)]


def test_zero_is_ordinary_and_ties_go_to_earliest(spark):
    rows = [("CA", 2006, 1, "0.00"), ("CA", 2006, 7, "60.00"), ("WA", 2006, 3, "50.00"), ("WA", 2006, 4, "50.00"),
            ("WA", 2006, 7, "80.00"), ("WA", 2006, 8, "80.00")]
    df = spark.createDataFrame(rows, "state string, year int, month int, t string").select(
        "state", "year", "month", F.col("t").cast("decimal(18,2)").alias("mean_temp"))
    got = {r.state: (r.low_month, float(r.low_temp), r.high_month, float(r.gap))
           for r in extremes(df, ["state"], ["year", "month"]).collect()}
    assert got == {"CA": (1, 0.0, 7, 60.0), "WA": (3, 50.0, 7, 30.0)}


@settings(max_examples=60, deadline=None)
@given(st_.lists(st_.tuples(st_.integers(-99999, 99999), st_.integers(-3, 99)), min_size=1, max_size=6))
def test_half_up_mean_is_exact(spark, pairs):
    s = sum(t * n for t, n in pairs)
    w = sum(n for _, n in pairs)
    df = spark.createDataFrame([(decimal.Decimal(s), w)], "s decimal(38,0), w bigint")
    got = df.select(half_up_mean("s", "w").alias("m")).first().m
    if w == 0:
        assert got is None
    else:
        q = decimal.Decimal(s) / decimal.Decimal(w) / 100
        assert got == q.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


def test_global_position_matches_sorting(spark):
    # Many ties in the first key, spread over several partitions.
    rows = [(i % 7, f"id{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "gap int, station_id string").repartition(5)
    got = [(r.gap, r.station_id, r.position) for r in global_position(df, ["gap", "station_id"]).collect()]
    want = [(g, s, i + 1) for i, (g, s) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda r: r[2]) == want


def test_checked_position_switches_strategy(spark):
    from climgap.operators.rank import position_checked

    rows = [(i % 5, f"s{i:03d}") for i in range(60)]
    df = spark.createDataFrame(rows, "gap int, state string")
    small = {(r.gap, r.state): r.position for r in position_checked(df, ["gap", "state"]).collect()}
    large = {(r.gap, r.state): r.position for r in position_checked(df, ["gap", "state"], small_rows=10).collect()}
    assert small == large == {k: i + 1 for i, k in enumerate(sorted(rows))}


def test_malformed_lines_can_stop_the_load(spark):
    import pytest

    good = golden.reading("100001", "20060101", "40.0", "24")
    # A made-up line with an impossible date.
    bad = golden.reading("100001", "20061301", "40.0", "24")
    ok = rd.parse_reading_lines(_reading_lines(spark, [good, "", "STN--- x"]), on_malformed="fail")
    assert ok.count() == 1
    with pytest.raises(Exception, match="malformed reading line 1"):
        rd.parse_reading_lines(_reading_lines(spark, [good, bad]), on_malformed="fail").collect()
