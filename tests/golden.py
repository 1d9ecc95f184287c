"""A small hand-made input whose results are worked out by hand, as line tables.

All station names, ids and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

STATIONS = """USAF,WBAN,NAME,CTRY,STATE,LAT,LON
100001,99999,ALPHA,US,CA,34.0,-118.0
100002,99999,BRAVO,US,CA,37.0,-122.0
100003,99999,CHARLIE,US,HI,21.0,-157.0
000004,99999,DELTA,US,MN,45.0,-93.0
100005,99999,ECHO,CA,ON,43.0,-79.0
100006,99999,FOXTROT,US,,30.0,-90.0
100007,99999,GOLF,US,TX,,
100008,99999,HOTEL,US,NV,36.0,-115.0""".split("\n")

HEADER = "STN--- WBAN   YEARMODA    TEMP"
FILES = {
    "2006.txt": [HEADER, "100001 99999  20060101    40.0 24", "100002 99999  20060102    50.0  8",
                 "100001 99999  20060701    80.0 24", "", HEADER, "100003 99999  20060115    72.5 24",
                 "100005 99999  20060101    10.0 24"],
    "2007.txt": [HEADER, "100001 99999  20070101    52.5  8", "100001 99999  20070701    90.0  8",
                 "100006 99999  20070701    85.0 24"],
    "2008.txt": [HEADER, "000004 99999  20080201    -5.5 24", "100007 99999  20080801    95.0 24"],
    "2009.txt": [HEADER, "000004 99999  20090801    95.0 24", "999999 99999  20090801    60.0 24"],
}

LANDED = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)


def reading(station: str, date: str, temp: str, count: str, wban: str = "99999") -> str:
    """One fixed-width data line with the temperature right-aligned in its six characters."""
    return f"{station:<6} {wban:<5}  {date:<8}  {temp:>6} {count:>2}"


def write_tables(spark, folder: str, stations=STATIONS, files=FILES, landed=LANDED) -> str:
    spark.createDataFrame(list(enumerate(stations)), "line_id bigint, line string").write.parquet(
        f"{folder}/station_lines.parquet")
    rows, i = [], 0
    for name, lines in files.items():
        for line in lines:
            rows.append((i, name, line, landed))
            i += 1
    spark.createDataFrame(rows, "line_id bigint, file_name string, line string, landed_at timestamp").write.parquet(
        f"{folder}/reading_lines.parquet")
    return folder
