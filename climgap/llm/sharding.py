"""Deal rows out to shards by jump consistent hashing of a stable key.

A row's shard depends on its key and the number of shards only. When shards are
appended, a row either stays or moves to one of the new shards, and no table of
ring positions has to be kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

_MULTIPLIER = np.uint64(2862933555777941757)
# Rows that one window numbers at a time.
ROWS_A_RUN = 20_000


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key."""
    keys = keys.astype(np.uint64)
    shard, jump = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        keys[moving] = keys[moving] * _MULTIPLIER + np.uint64(1)
        steps = (keys[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / steps)).astype(np.int64)
        moving = moving[jump[moving] < n_shards]
    return shard


def shard_of(key: str | Column, n_shards: int) -> Column:
    """The shard of a row by its key; rows with a null key share one shard."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), n_shards).astype(np.int32))

    return place(F.xxhash64(F.col(key) if isinstance(key, str) else key))


def shard_documents(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard, slot within the shard, size and checksum of every document, without its text.

    ``grown_shard`` is the shard that the row gets when one shard is appended. Slots count
    from 0 without gaps. They are numbered in runs of about ``ROWS_A_RUN`` rows whose first
    slots follow from the counts of the runs before, so no task holds a whole shard. A null
    text has no bytes; repeated rows take a slot each.
    """
    spark = docs.sparkSession
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    placed = docs.select(
        F.col(key), (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"),
        shard_of(key, n_shards).alias("shard"), shard_of(key, n_shards + 1).alias("grown_shard"))
    saved = save_and_reload(spark, placed, new_run_dir(spark, "shards"))
    runs = saved.count() // (ROWS_A_RUN * n_shards) + 1
    saved = saved.withColumn("_run", F.pmod(F.xxhash64(F.lit(1), key), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = saved.groupBy("shard", "_run").count().select(
        "shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_run").orderBy(key, "size", "text_crc32")
    return saved.withColumn("_place", F.row_number().over(within) - 1).join(firsts, ["shard", "_run"]).select(
        key, "size", "text_crc32", "shard", (F.col("_first") + F.col("_place")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, n_shards: int, path: str, key: str = "doc_id") -> None:
    """Write all rows, with all their columns, to a folder ``shard=N`` for each shard."""
    docs.withColumn("shard", shard_of(key, n_shards)).write.partitionBy("shard").parquet(path)
