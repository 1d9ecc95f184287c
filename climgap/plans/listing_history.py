"""The history of the station list: every line that ever stood in it, with the days from and to which it did.

Lists arrive as whole files. Only what changed since the list before is new, so a history of many
lists is little larger than one of them, and any past list can be read from it exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.session import is_complete, list_children

SCHEMA = "line string, copies long, valid_from date, valid_to date"


def with_list(history: DataFrame, lines: DataFrame, day: dt.date) -> DataFrame:
    """The history after the list of ``day`` (column ``line``) has been added to it.

    ``valid_to`` is the first day on which a line no longer stood there, and null for lines of the
    latest list. A line that comes back, or stands there more or less often, starts a new row.
    """
    now = lines.groupBy("line").agg(F.count(F.lit(1)).alias("now"))
    past, latest = history.where("valid_to is not null"), history.where("valid_to is null")
    met = latest.join(now, "line", "full_outer")
    same = F.coalesce(F.col("copies") == F.col("now"), F.lit(False))
    kept = met.where(F.col("copies").isNotNull()).select(
        "line", "copies", "valid_from", F.when(~same, F.lit(day)).cast("date").alias("valid_to"))
    new = met.where(F.col("now").isNotNull() & ~same).select(
        "line", F.col("now").alias("copies"), F.lit(day).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return past.unionByName(kept).unionByName(new)


def list_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The lines of the list that held on ``day``, repeated ones included; none before the first list."""
    held = (F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") > F.lit(day), F.lit(True))
    return history.where(held).select("line", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("line")


class ListingHistory:
    """A history kept under ``root``, a folder for each list that was added.

    A folder counts once Spark has committed it. A run that stopped in between leaves the history as it
    was, and the same list can be added again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def days(self) -> list[dt.date]:
        """The days of all lists added so far."""
        names = [n for n in list_children(self.spark, self.root) if n.startswith("list-")]
        return [dt.date.fromisoformat(n[5:]) for n in names if is_complete(self.spark, f"{self.root}/{n}")]

    def table(self) -> DataFrame:
        days = self.days()
        return self.spark.read.parquet(f"{self.root}/list-{days[-1]}") if days else self.spark.createDataFrame([], SCHEMA)

    def add(self, lines: DataFrame, day: dt.date) -> bool:
        """Add the list of ``day``; False if it is there already. Lists must come in the order of their days."""
        days = self.days()
        if day in days:
            return False
        if days and day < days[-1]:
            raise ValueError(f"the list of {day} comes after that of {days[-1]}")
        with_list(self.table(), lines, day).write.mode("overwrite").parquet(f"{self.root}/list-{day}")
        return True
