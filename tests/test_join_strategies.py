"""The row-level station join gives the same rows whichever strategy its size checks pick."""

from frames import spark_rows

from climgap.operators.join import attach_stations, hot_keys


def _inputs(spark):
    # A made-up hot id holding most readings, a duplicated listing and ids with no match on either side.
    readings = [("999999", i) for i in range(300)] + [(f"{i % 20:06d}", i) for i in range(200)] + [("777777", 1)]
    stations = [("999999", "NY"), ("999999", "NY"), ("999999", "PA")] + [(f"{i:06d}", "S" + str(i % 3))
                                                                     for i in range(25)]
    r = spark.createDataFrame(readings, "station_id string, v int").repartition(4)
    s = spark.createDataFrame(stations, "station_id string, state string")
    return r, s


def test_strategies_agree(spark):
    r, s = _inputs(spark)
    broadcast = spark_rows(attach_stations(r, s))
    split = spark_rows(attach_stations(r, s, broadcast_limit=5, hot_share=0.2))
    shuffled = spark_rows(attach_stations(r, s, broadcast_limit=0, hot_share=0.2))
    assert broadcast == split == shuffled
    assert sum(broadcast.values()) == 300 * 3 + 200


def test_hot_keys_have_a_bound(spark):
    r, _ = _inputs(spark)
    assert hot_keys(r, "station_id", 0.2) == ["999999"]
    assert len(hot_keys(r, "station_id", 0.01)) <= 100
