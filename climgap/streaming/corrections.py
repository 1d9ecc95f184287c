"""Monthly state means that stay right while corrected and repeated deliveries stream in.

A correction must replace the reading that it corrects, not count beside it. For each series and
month, the job keeps the counted reading of every day: the delivery that landed last. A later
delivery of a day takes its place; an older one that arrives late changes nothing. Each micro-batch
publishes the sums of the series' months that it touched, and the newest sums of each add up to the
state means.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climgap.functions.means import half_up_mean, temp_hundredths
from climgap.plans.common import with_year_month
from climgap.sources.readings import classify_reading_lines
from climgap.streaming.jobs import latest_per_key, start_batches, static_side

SERIES = ["station_id", "wban", "year", "month"]
TOTALS = ["s", "w", "n_readings", "n_replaced"]
_DAYS = [f"day_{i}" for i in range(1, 32)]


def series_month_sums(stream: DataFrame) -> DataFrame:
    """Each series' monthly sums over the latest delivery of every day, as reading lines arrive in any order."""
    rows = with_year_month(classify_reading_lines(stream, "full").where("kind = 'data'")).select(
        *SERIES, F.dayofmonth("obs_date").alias("day"),
        # Compared field by field: the latest landing counts, then the larger line id.
        F.struct(F.unix_micros("landed_at").alias("landed"), "line_id", temp_hundredths("temp").cast("long").alias("temp"),
                 F.col("n_obs").cast("long").alias("n_obs")).alias("delivery"))
    held = rows.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"), *[F.max(F.when(F.col("day") == i, F.col("delivery"))).alias(d) for i, d in enumerate(_DAYS, 1)])

    def over_days(value) -> F.Column:
        return reduce(add, [F.coalesce(value(F.col(d)), F.lit(0)) for d in _DAYS])

    n_readings = over_days(lambda d: d.isNotNull().cast("long"))
    return held.select(*SERIES, over_days(lambda d: d["temp"] * d["n_obs"]).alias("s"), over_days(lambda d: d["n_obs"]).alias("w"),
                       n_readings.alias("n_readings"), (F.col("n") - n_readings).alias("n_replaced"))


def start_corrected_means(stream: DataFrame, stations: DataFrame, out: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the monthly state means over the latest delivery of each series and day current.

    Each station and state counts once, however often it is listed. A batch that is run again after a
    failure replaces what it published, so nothing is added twice.
    """
    listed = static_side(stations.select("station_id", "state").distinct())

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.join(listed, "station_id").select("state", *SERIES, *TOTALS).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return start_batches(series_month_sums(stream), "corrected_means", checkpoint, "update", publish, available_now)


def corrected_means_result(spark: SparkSession, out: str) -> DataFrame:
    """The means as of the latest batch, with the readings counted and the deliveries that they replaced."""
    totals = latest_per_key(spark, out, ["state", *SERIES]).groupBy("state", "year", "month").agg(
        F.sum("s").cast("decimal(38,0)").alias("s"), *[F.sum(c).alias(c) for c in TOTALS[1:]])
    return totals.select("state", "year", "month", half_up_mean("s", "w").cast("double").alias("mean_temp"), "n_readings", "n_replaced")
