"""Packed ordering keys sort exactly like the tuples they stand for."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from climgap.functions.ordering import delivery_key, order_index, unpack_order

UTC = dt.timezone.utc


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4_000_000_000), st.integers(-(2**63), 2**63 - 1)), min_size=2, max_size=8,
                unique=True))
def test_delivery_key_orders_like_the_pair(spark, pairs):
    rows = [(dt.datetime.fromtimestamp(s, UTC), i) for s, i in pairs]
    df = spark.createDataFrame(rows, "landed_at timestamp, line_id bigint")
    got = [r.line_id for r in df.orderBy(delivery_key("landed_at", "line_id")).collect()]
    assert got == [i for _, i in sorted((t, i) for t, i in rows)]


def test_order_index_round_trip(spark):
    rows = [(y, m) for y in (0, 1, 1999, 2012, 9999) for m in range(1, 13)]
    df = spark.createDataFrame(rows, "year int, month int").withColumn("i", order_index(["year", "month"]))
    back = df.select(*[c.alias(n) for n, c in unpack_order(F.col("i"), ["year", "month"]).items()], "i")
    got = back.orderBy("i").collect()
    assert [(r.year, r.month) for r in got] == sorted(rows)
