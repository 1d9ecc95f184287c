"""Weighted means and per-group extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgap.functions.means import MEAN_TYPE, half_up_mean, weight_sum, weighted_sum
from climgap.functions.ordering import INDEX_BITS, order_index, unpack_order


def weighted_sums(df: DataFrame, keys: Sequence[str], temp: str = "temp", n_obs: str = "n_obs") -> DataFrame:
    """Per group: ``s`` = sum(temp * n_obs) in hundredths, ``w`` = sum(n_obs), ``n_rows``.

    Rows whose temperature or weight is NULL are left out of both sums. The
    sums are plain ``sum`` aggregates, so Spark combines them map-side before
    the shuffle.
    """
    valid = df.where(F.col(temp).isNotNull() & F.col(n_obs).isNotNull())
    return valid.groupBy(*keys).agg(
        weighted_sum(temp, n_obs).alias("s"),
        weight_sum(n_obs).alias("w"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def with_mean(sums: DataFrame, name: str = "mean_temp") -> DataFrame:
    """Add the rounded mean of ``s`` and ``w`` as a two-place decimal."""
    return sums.withColumn(name, half_up_mean("s", "w"))


def weighted_mean(df: DataFrame, keys: Sequence[str], temp: str = "temp", n_obs: str = "n_obs",
                  name: str = "mean_temp") -> DataFrame:
    """``keys..., mean_temp``: the weighted mean per group, NULL at zero total weight."""
    return with_mean(weighted_sums(df, keys, temp, n_obs), name).select(*keys, name)


def extremes(means: DataFrame, keys: Sequence[str], order: Sequence[str], value: str = "mean_temp",
             low: str = "low", high: str = "high") -> DataFrame:
    """Lowest and highest ``value`` per group with the ``order`` columns they occur at.

    ``value`` is a two-place decimal; ``order`` are calendar columns (year,
    month, day). NULL values are ignored. Ties go to the smallest ``order``
    tuple (the earliest year and month) for both the low and the high. The
    result has the key columns, ``{low}_temp``, ``{low}_<order>``,
    ``{high}_temp``, ``{high}_<order>`` and ``gap`` (high minus low, exact).
    Zero is an ordinary value.

    Each value and its position are packed into one long (value in
    hundredths above the position index), so both extremes are plain
    ``min`` and ``max`` aggregates that Spark combines map-side in hash maps.
    """
    valid = means.where(F.col(value).isNotNull())
    v = (F.col(value) * 100).cast("long")
    idx = order_index(order)
    top = F.lit((1 << INDEX_BITS) - 1)
    agg = valid.groupBy(*keys).agg(
        F.min(F.shiftleft(v, INDEX_BITS) + idx).alias("_low"),
        F.max(F.shiftleft(v, INDEX_BITS) + (top - idx)).alias("_high"),
    )
    low_v, high_v = F.shiftright("_low", INDEX_BITS), F.shiftright("_high", INDEX_BITS)
    low_pos = unpack_order(F.col("_low").bitwiseAND(top), order)
    high_pos = unpack_order(top - F.col("_high").bitwiseAND(top), order)

    def two_places(h: Column) -> Column:
        return (h.cast("decimal(20,0)") / 100).cast(MEAN_TYPE)

    cols = [*keys, two_places(low_v).alias(f"{low}_temp")]
    cols += [low_pos[o].alias(f"{low}_{o}") for o in order]
    cols += [two_places(high_v).alias(f"{high}_temp")]
    cols += [high_pos[o].alias(f"{high}_{o}") for o in order]
    cols += [two_places(high_v - low_v).alias("gap")]
    return agg.select(*cols)
