"""The state gap ranking kept current as deliveries come in, at the cost of the states they touch.

Each delivery's lines are summed by state and month. Only the saved sums of these states are read
and written again; the others keep their row of the ranking, and their sums stay where they are.
"""

from __future__ import annotations

import datetime
import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.operators.aggregate import with_mean
from climgap.operators.join import state_period_sums
from climgap.operators.rank import position_checked
from climgap.plans.common import readings_for, save_and_reload, saved, stations_for, with_year_month
from climgap.plans.ranking import ranking_columns, state_extremes
from climgap.session import new_run_dir, path_exists, write_marker

SUMS = ["state", "year", "month", "s", "w"]
# Named, so that a state such as 01 is not read back from its folder as a number.
SUMS_SCHEMA = "year int, month int, s decimal(38,0), w bigint, state string"


@dataclass
class CurrentRanking:
    """A ranking under ``root`` to which deliveries are added, each exactly once.

    A delivery counts from the moment its marker is written; what a stopped run leaves is never
    read. All deliveries must be joined to the same station list.
    """

    spark: SparkSession
    root: str

    def deliveries(self) -> dict[str, str]:
        """Name and folder of every delivery added, in order."""
        if not path_exists(self.spark, f"{self.root}/added"):
            return {}
        entries = sorted(r.value.split("\t", 2) for r in self.spark.read.text(f"{self.root}/added/*.done").collect())
        return {name: folder for _, folder, name in entries}

    def states(self) -> DataFrame | None:
        """One row per state seen: its extremes, the folder of its sums, and the delivery that last touched it."""
        folders = list(self.deliveries().values())
        return self.spark.read.parquet(f"{folders[-1]}/states") if folders else None

    def _sums_of(self, known: DataFrame, states: list[str]) -> list[DataFrame]:
        folders: dict[str, list[str]] = {}
        for r in known.where(F.col("state").isin(states)).select("state", "sums_in").collect():
            folders.setdefault(r.sums_in, []).append(r.state)
        return [self.spark.read.schema(SUMS_SCHEMA).parquet(folder).where(F.col("state").isin(own)).select(SUMS)
                for folder, own in folders.items()]

    def add(self, readings: DataFrame, stations: DataFrame, name: str) -> bool:
        """Add the readings of one delivery; False if one of this name was added before."""
        done = self.deliveries()
        if name in done:
            return False
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        fresh = save_and_reload(self.spark, state_period_sums(with_year_month(readings), stations, ["year", "month"]).select(SUMS),
                                f"{folder}/fresh")
        touched = [r.state for r in fresh.select("state").distinct().collect()]  # short codes, one per state
        known = self.states()
        parts = [fresh, *(self._sums_of(known, touched) if known is not None else [])]
        sums = functools.reduce(DataFrame.unionByName, parts).groupBy("state", "year", "month").agg(
            F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("w").alias("w"))
        sums.repartition("state").write.partitionBy("state").parquet(f"{folder}/sums")
        sums = self.spark.read.schema(SUMS_SCHEMA).parquet(f"{folder}/sums")
        # A state without any weight has no extremes yet, but its sums count later.
        states = sums.select("state").distinct().join(state_extremes(with_mean(sums)), "state", "left").withColumns(
            {"sums_in": F.lit(f"{folder}/sums"), "changed_by": F.lit(name)})
        if known is not None:
            states = states.unionByName(known.where(~F.col("state").isin(touched)))
        states.write.parquet(f"{folder}/states")
        write_marker(self.spark, f"{self.root}/added/{len(done):06d}.done", f"{len(done):06d}\t{folder}\t{name}")
        return True

    def ranking(self) -> DataFrame:
        """The ranking over all deliveries, with ``changed_by``: the last one that held lines of the state."""
        states = self.states()
        if states is None:
            raise FileNotFoundError(f"nothing was added under {self.root}")
        ranked = position_checked(states.where(F.col("gap").isNotNull()), ["gap", "state"], saved=True)
        return ranking_columns(ranked).join(states.select("state", "changed_by"), "state")


def ranking_from_deliveries(spark: SparkSession, folder: str, days: int = 5, root: str | None = None) -> DataFrame:
    """The state gap ranking from the archive and the deliveries of the last ``days`` landing days, added one by one.

    ``changed_by`` is the last landing day (UTC) that brought lines of the state, or ``archive``.
    """
    current = CurrentRanking(spark, root or new_run_dir(spark, "current_ranking"))
    stations = stations_for(spark, folder)
    readings = saved(spark, readings_for(spark, folder, keep=("landed_at",)).withColumn(
        "landed_on", F.to_date("landed_at")), "landed_readings")
    last: list[datetime.date] = sorted(r.landed_on for r in readings.select("landed_on").distinct().orderBy(
        F.desc("landed_on")).limit(days).collect())
    before = readings.where(F.col("landed_on") < last[0]) if last else readings
    current.add(before, stations, "archive")
    for day in last:
        current.add(readings.where(F.col("landed_on") == day), stations, str(day))
    return current.ranking()
