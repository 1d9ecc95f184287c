"""Loading yearly files one at a time: exactly-once ingest and a merged monthly means table.

Both keep their own bookkeeping next to the data, in the shared work folder:

* :class:`FileIngest` writes each file's typed rows to a fresh folder and only
  then records the file as ingested, with the folder holding it. A file is
  either recorded (and wholly present) or not; a stopped run leaves at most
  an unrecorded folder, which later runs never read. Files already recorded
  are skipped.
* :class:`MonthlyMeansTable` keeps exact sums per (state, year, month), so a
  new file's sums are simply added. Each merge writes a new version holding
  the sums and the list of files merged so far, and marks it committed last;
  merging a listed file again is a no-op.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.functions.means import TEMP_TYPE, half_up_mean
from climgap.operators.join import state_period_sums
from climgap.plans.common import as_double, readings_for, save_typed, stations_for, with_year_month
from climgap.session import is_complete, list_children, new_run_dir, path_exists, write_marker
from climgap.sources.tables import reading_lines

READING_TABLE_SCHEMA = ("line_id long, file_name string, station_id string, wban string, obs_date date, "
                        f"temp {TEMP_TYPE}, n_obs int")
READING_TABLE_COLUMNS = [field.split()[0] for field in READING_TABLE_SCHEMA.split(", ")]


def _safe(name: str) -> str:
    """A file name as part of a path; the digest keeps names apart that differ in other characters."""
    plain = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{plain}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


@dataclass
class FileIngest:
    """A typed readings table loaded file by file, each file exactly once."""

    spark: SparkSession
    root: str

    def _log(self) -> str:
        return f"{self.root}/ingested"

    def ingested(self) -> dict[str, str]:
        """File name to the folder holding its rows, for every recorded file."""
        if not path_exists(self.spark, self._log()):
            return {}
        entries = self.spark.read.text(f"{self._log()}/*.done").collect()
        return dict(line.value.split("\t", 1) for line in entries)

    def ingest(self, lines: DataFrame, file_name: str) -> bool:
        """Load one file's lines (full temperature field) unless it is already recorded."""
        if file_name in self.ingested():
            return False
        one = lines.where(F.col("file_name") == file_name)
        data = f"{self.root}/data/{_safe(file_name)}-{uuid.uuid4().hex}"
        save_typed(self.spark, one, data, "full")
        write_marker(self.spark, f"{self._log()}/{_safe(file_name)}.done", f"{file_name}\t{data}")
        return True

    def ingest_all(self, lines: DataFrame) -> list[str]:
        """Ingest every file named in ``lines`` that is not recorded yet; returns the files loaded."""
        names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
        return [n for n in names if self.ingest(lines, n)]

    def table(self) -> DataFrame:
        """The readings of all recorded files; each file's malformed lines stay beside its rows (``quarantined``)."""
        folders = sorted(self.ingested().values())
        if not folders:
            raise FileNotFoundError(f"nothing ingested under {self.root}")
        # A file without a single reading has no rows folder.
        paths = [p for f in folders if path_exists(self.spark, p := f"{f}/typed/part=data")]
        if not paths:
            return self.spark.createDataFrame([], READING_TABLE_SCHEMA)
        return self.spark.read.parquet(*paths).select(*READING_TABLE_COLUMNS)


@dataclass
class MonthlyMeansTable:
    """Monthly means per state kept current by merging one yearly file at a time."""

    spark: SparkSession
    root: str

    def _versions(self) -> list[int]:
        names = list_children(self.spark, self.root)
        done = []
        for n in names:
            if n.startswith("v=") and path_exists(self.spark, f"{self.root}/{n}/_COMMITTED"):
                done.append(int(n[2:]))
        return sorted(done)

    def current(self) -> str | None:
        versions = self._versions()
        return f"{self.root}/v={versions[-1]:06d}" if versions else None

    def merged_files(self) -> set[str]:
        cur = self.current()
        if cur is None:
            return set()
        return {r[0] for r in self.spark.read.parquet(f"{cur}/files").collect()}

    def merge(self, readings: DataFrame, stations: DataFrame, file_name: str) -> bool:
        """Add the sums of one file's readings; False when the file was merged before."""
        if file_name in self.merged_files():
            return False
        fresh = state_period_sums(with_year_month(readings), stations, ["year", "month"]).select(
            "state", "year", "month", "s", "w"
        )
        cur = self.current()
        if cur is not None:
            fresh = self.spark.read.parquet(f"{cur}/sums").select("state", "year", "month", "s", "w").unionByName(fresh)
        # Keys the file does not touch keep their sums; touched keys get old plus new.
        sums = fresh.groupBy("state", "year", "month").agg(
            F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("w").alias("w")
        ).withColumn("mean_temp", half_up_mean("s", "w"))
        versions = self._versions()
        nxt = f"{self.root}/v={(versions[-1] + 1 if versions else 1):06d}"
        n = 0
        while path_exists(self.spark, nxt):
            # A folder left by a stopped merge is never reused.
            n += 1
            nxt = f"{self.root}/v={(versions[-1] if versions else 0) + 1 + n:06d}"
        sums.write.parquet(f"{nxt}/sums")
        files = sorted(self.merged_files() | {file_name})
        self.spark.createDataFrame([(f,) for f in files], "file_name string").write.parquet(f"{nxt}/files")
        if not (is_complete(self.spark, f"{nxt}/sums") and is_complete(self.spark, f"{nxt}/files")):
            raise RuntimeError(f"merge into {nxt} did not commit")
        write_marker(self.spark, f"{nxt}/_COMMITTED")
        return True

    def means(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise FileNotFoundError(f"no merged version under {self.root}")
        return self.spark.read.parquet(f"{cur}/sums").select("state", "year", "month", "mean_temp")


def merge_files_in_order(spark: SparkSession, table: MonthlyMeansTable, readings: DataFrame,
                         stations: DataFrame) -> DataFrame:
    """Merge every yearly file of ``readings`` in file-name order and return the means."""
    names = [r[0] for r in readings.select("file_name").distinct().orderBy("file_name").collect()]
    for name in names:
        table.merge(readings.where(F.col("file_name") == name), stations, name)
    return table.means().select("state", "year", "month", *as_double("mean_temp"))


def incremental_monthly_means_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Monthly means built by merging the yearly files of ``folder`` one at a time."""
    table = MonthlyMeansTable(spark, root or new_run_dir(spark, "monthly_means_table"))
    return merge_files_in_order(spark, table, readings_for(spark, folder), stations_for(spark, folder))


def exactly_once_file_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The typed readings table after loading every yearly file of ``folder`` exactly once."""
    ingest = FileIngest(spark, root or new_run_dir(spark, "readings_table"))
    ingest.ingest_all(reading_lines(spark, folder))
    return ingest.table().select(*READING_TABLE_COLUMNS[:5], *as_double("temp"), "n_obs")
