"""Numbering ordered rows: positions in a ranking.

``position_small`` uses one window over all rows, for tables with a fixed
bound. ``position_checked`` saves its input, counts it, and uses that
window only below ``SMALL_ROWS``, numbering larger tables with
``global_position``. ``position_within`` numbers rows inside
each group. ``global_position`` numbers an unbounded table without pulling it
into one task: it range-sorts the rows across partitions, tags each row with
its partition and index, saves that (cutting the lineage so the tags never
change), and adds to each index the row count of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INDEX_BITS = 33
# Rows one task may number in a single window.
SMALL_ROWS = 1_000_000


def position_small(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, ... in ``order``; for bounded tables only."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def position_within(df: DataFrame, groups: Sequence[str], order: Sequence[str | Column],
                    name: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def global_position(df: DataFrame, order: Sequence[str | Column], name: str = "position") -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` with work spread over all partitions."""
    tagged = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_rid", _INDEX_BITS)
    index = F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a fixed, small table, safe to broadcast.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.col("_offset") + index + 1).drop("_rid", "_part", "_offset")


def position_checked(df: DataFrame, order: Sequence[str | Column], name: str = "position",
                     small_rows: int = SMALL_ROWS, saved: bool = False) -> DataFrame:
    """Number the rows 1, 2, ... in ``order``, in one task only when the table is proven small.

    The input is checkpointed first so that counting it does not compute it
    twice; pass ``saved=True`` when it is already a saved table.
    """
    table = df if saved else df.checkpoint(eager=True)
    if table.count() <= small_rows:
        return position_small(table, order, name)
    return global_position(table, order, name).withColumn(name, F.col(name).cast("int"))
