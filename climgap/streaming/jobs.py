"""Structured Streaming versions of the jobs, fed by reading lines as they land.

Reading lines arrive as Parquet files with the ``reading_lines`` columns; the
station list is a static table joined to every micro-batch. Each job keeps
its progress and aggregation state in a checkpoint folder, so a stopped job
restarted with the same folders neither skips nor repeats a line.

Results leave through ``foreachBatch`` into one sub-folder per batch id.
Writing a batch again replaces its folder, so a batch replayed after a
failure lands once. Aggregates either publish their whole (small) result
table every batch, read back with :func:`latest_batch`, or publish only the
rows a batch changed, folded back with :func:`latest_per_key`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from climgap.functions.means import half_up_mean, temp_hundredths
from climgap.functions.text import utc_date
from climgap.operators.aggregate import extremes
from climgap.operators.join import station_listings
from climgap.operators.rank import position_checked
from climgap.plans.common import with_year_month
from climgap.plans.ranking import ranking_columns
from climgap.session import list_children
from climgap.sources.readings import MALFORMED_KINDS, classify_reading_lines

READING_LINE_SCHEMA = "line_id bigint, file_name string, line string, landed_at timestamp"


def read_reading_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Reading lines landing as Parquet files under ``landing``, oldest files first.

    A micro-batch takes all files that have landed since the one before, or at most ``files_per_batch``
    of them. Every batch saves the whole job's progress and state, so a low limit makes a landing of many
    files slow.
    """
    stream = spark.readStream.schema(READING_LINE_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing)


def _batch_writer(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The table published by the most recent batch under ``path``."""
    batches = [int(n.split("=", 1)[1]) for n in list_children(spark, path) if n.startswith("batch_id=")]
    if not batches:
        raise FileNotFoundError(f"no batch published under {path}")
    return spark.read.parquet(f"{path}/batch_id={max(batches)}")


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Fold a changelog of updated rows back to the newest row per key."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    # A key appears at most once per batch, so the batch id alone picks the newest row.
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def start_batches(df: DataFrame, name: str, checkpoint: str, mode: str, writer, available_now: bool,
                  small_state: bool = False) -> StreamingQuery:
    """Start a job that hands each batch's result to ``writer``.

    Every batch saves each partition of the state in files of its own. With ``small_state``, for sums over
    few keys, a new job has at most one partition per core, so that saving them takes less time than the
    lines do. A job that goes on from its checkpoint keeps the number it began with.
    """
    w = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    if not small_state:
        return w.start()
    # A started job has its own copy of the settings, so the session's can go back at once.
    conf, key = df.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(key)
    conf.set(key, min(int(before), df.sparkSession.sparkContext.defaultParallelism))
    try:
        return w.start()
    finally:
        conf.set(key, before)


def quarantine_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every malformed reading line, with its reason, to a Parquet table as it arrives."""
    c = classify_reading_lines(stream, "narrow")
    bad = c.where(F.col("kind").isin(*MALFORMED_KINDS)).select(
        "line_id", "file_name", "line", F.col("kind").alias("reason"), "landed_at"
    )
    w = bad.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def static_side(df: DataFrame) -> DataFrame:
    """Save a static table once, so micro-batches join the saved rows instead of recomputing them."""
    return df.checkpoint(eager=True)


def monthly_sums(stream: DataFrame, stations: DataFrame) -> DataFrame:
    """Running sums per state, year and month over the joined stream (narrow temperatures)."""
    c = classify_reading_lines(stream, "narrow").where(F.col("kind") == "data")
    joined = with_year_month(c.join(static_side(station_listings(stations)), "station_id"))
    k = F.col("n_listings")
    return joined.groupBy("state", "year", "month").agg(
        F.sum(temp_hundredths("temp") * F.col("n_obs") * k).cast("decimal(38,0)").alias("s"),
        F.sum(F.col("n_obs").cast("bigint") * k).alias("w"),
    )


def _means_of(sums: DataFrame) -> DataFrame:
    return sums.select("state", "year", "month", half_up_mean("s", "w").cast("double").alias("mean_temp"))


def start_monthly_means(stream: DataFrame, stations: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the weighted monthly means per state current; each batch publishes the whole table.

    No watermark: late lines of any age still count. The state holds one row
    per state, year and month, so it stays small however many lines arrive.
    """
    return start_batches(monthly_sums(stream, stations), "monthly_means", checkpoint, "complete",
                  _batch_writer(out, _means_of), available_now, small_state=True)


def _ranking_of(sums: DataFrame) -> DataFrame:
    means = sums.select("state", "year", "month", half_up_mean("s", "w").alias("mean_temp"))
    ext = extremes(means, ["state"], ["year", "month"])
    return ranking_columns(position_checked(ext, ["gap", "state"]))


def start_state_gap_ranking(stream: DataFrame, stations: DataFrame, out: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Keep the state gap ranking current; each batch publishes the full ranking."""
    return start_batches(monthly_sums(stream, stations), "state_gap_ranking", checkpoint, "complete",
                  _batch_writer(out, _ranking_of), available_now, small_state=True)


def start_station_join(stream: DataFrame, stations: DataFrame, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Append joined rows (``obs_date, temp, n_obs, state, station_id``) to a Parquet table.

    The file sink records committed batches in its own log, so after a
    restart no row is appended twice.
    """
    c = classify_reading_lines(stream, "narrow").where(F.col("kind") == "data")
    kept = static_side(stations.select("station_id", "state"))
    rows = c.join(kept, "station_id").select(
        "obs_date", F.col("temp").cast("double").alias("temp"), "n_obs", "state", "station_id"
    )
    w = rows.writeStream.outputMode("append").format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint
    )
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_malformed_counts(stream: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Count all and malformed lines per file and UTC landing day; changed rows published per batch.

    The state holds one row per file and day, so all of it is kept, and lines
    count however late they arrive.
    """
    c = classify_reading_lines(stream, "narrow")
    kind = F.col("kind")
    counts = c.groupBy("file_name", F.window("landed_at", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum((kind == "short").cast("bigint")).alias("n_short"),
        F.sum((kind == "bad_date").cast("bigint")).alias("n_bad_date"),
        F.sum((kind == "bad_number").cast("bigint")).alias("n_bad_number"),
    ).select("file_name", utc_date("day.start").alias("landed_date"), "n_lines", "n_short", "n_bad_date",
             "n_bad_number")
    return start_batches(counts, "malformed_counts", checkpoint, "update", _batch_writer(out), available_now,
                         small_state=True)


def malformed_counts_result(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(spark, out, ["file_name", "landed_date"])
    return latest.where((F.col("n_short") + F.col("n_bad_date") + F.col("n_bad_number")) > 0)


def start_station_activity(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per station id: lines arrived, latest observation date and latest landing time."""
    c = classify_reading_lines(stream, "narrow").where(F.col("kind") == "data")
    activity = c.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.max("obs_date").alias("last_obs_date"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return start_batches(activity, "station_activity", checkpoint, "update", _batch_writer(out), available_now,
                         small_state=True)


def station_activity_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["station_id"])
