"""The four-stage batch job and the jobs that resume, restart or extend it.

Stage 1 joins parsed readings to the kept stations and saves the joined rows
as text. Stage 2 reloads them and saves the weighted monthly means. Stage 3
reloads those and saves each state's extremes. Stage 4 reloads the extremes
and saves them as one file ordered by gap. Each stage reads only the saved
text of the one before, so a run can resume from any completed stage.

A stage counts as complete when Spark committed its folder (the ``_SUCCESS``
marker) after the stage before it. Stages 1, 2 and 4 replace old output; stage 3 never overwrites a
complete folder. What a stopped run left of stage 3 is discarded and written
again when that run is resumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.functions.calendar import month_name
from climgap.functions.ordering import delivery_key
from climgap.functions.text import utc_midnight_micros
from climgap.operators.aggregate import extremes, weighted_sums, with_mean
from climgap.operators.join import attach_stations, state_period_sums
from climgap.operators.rank import global_position, position_checked
from climgap.plans.common import (
    as_double, readings_for, save_and_reload, save_typed, saved, stations_for, typed_readings, with_year_month,
    write_ordered_text,
)
from climgap.plans.ranking import monthly_means, ranked_extremes, state_extremes
from climgap.session import (
    changed_at, file_state, is_complete, list_children, new_run_dir, path_exists, remove_own, write_marker,
)
from climgap.sources import stage_text as st
from climgap.sources.stations import parse_station_list, select_stations
from climgap.sources.tables import joined_lines
from climgap.sources.text_files import reading_text, station_text

JOINED_COLUMNS = ["obs_date", "temp", "n_obs", "state", "station_id"]


# ---------------------------------------------------------------- stage bodies


def joined_rows(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stage 1 rows: one per matching reading and station line (``obs_date, temp, n_obs, state, station_id``)."""
    r = readings.select("station_id", "obs_date", "temp", "n_obs")
    return attach_stations(r, stations.select("station_id", "state")).select(*JOINED_COLUMNS)


def saved_join_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted sums over saved join rows, whose counts carry two decimals.

    Both the temperature and the count are taken in hundredths, so ``s / w``
    is still the mean in hundredths and the rounding stays exact.
    """
    scaled = rows.withColumn("n_h", (F.col("n_obs") * 100).cast("decimal(20,0)"))
    return weighted_sums(scaled, keys, "temp", "n_h")


def means_from_saved_join(rows: DataFrame) -> DataFrame:
    """Stage 2 body: ``state, year, month, mean_temp`` from typed saved join rows."""
    return with_mean(saved_join_sums(with_year_month(rows), ["state", "year", "month"])).select(
        "state", "year", "month", "mean_temp"
    )


def write_text(lines: DataFrame, path: str, mode: str) -> None:
    lines.write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)


# ---------------------------------------------------------------- the four-stage run


@dataclass
class StageRun:
    """Folders of one four-stage run under ``root`` and which of them are complete."""

    spark: SparkSession
    root: str

    def folder(self, stage: str) -> str:
        return f"{self.root}/{stage}"

    def outputs(self, stage: str) -> list[str]:
        """All folders of a stage, the latest one last."""
        names = [n for n in list_children(self.spark, self.root) if n == stage or n.startswith(f"{stage}-retry-")]
        return [f"{self.root}/{n}" for n in sorted(names)]

    def completed(self, stage: str, before: str) -> str | None:
        """The output of ``stage``, if it was committed after the file ``before`` that it depends on."""
        path = (self.outputs(stage) or [self.folder(stage)])[-1]
        done, since = changed_at(self.spark, f"{path}/_SUCCESS"), changed_at(self.spark, before)
        return path if done is not None and since is not None and done >= since else None

    def record_input(self, folder: str) -> None:
        """Note which files of ``folder`` this run reads."""
        write_marker(self.spark, f"{self.root}/input", file_state(self.spark, folder, ("station_lines", "reading_lines")))

    def made_from(self, folder: str) -> bool:
        """Whether the outputs so far come from the files that ``folder`` holds now."""
        if not path_exists(self.spark, f"{self.root}/input"):
            return False
        noted = "\n".join(r.value for r in self.spark.read.text(f"{self.root}/input").collect())
        return noted == file_state(self.spark, folder, ("station_lines", "reading_lines"))

    def fresh_folder(self, stage: str, redo: bool = False) -> str:
        """A new folder for ``stage``, or with ``redo`` the latest one if it was left incomplete."""
        found = self.outputs(stage)
        if found and redo and not is_complete(self.spark, found[-1]):
            return found[-1]
        return f"{self.root}/{stage}-retry-{len(found):04d}" if found else self.folder(stage)


def stage_join(spark: SparkSession, folder: str, out: str, quarantine: str | None = None) -> None:
    """Stage 1: parse both raw sources, quarantine bad reading lines, save joined rows as text.

    With ``quarantine`` the readings are parsed once into typed rows and
    quarantined lines under that folder.
    """
    readings = typed_readings(spark, folder, quarantine) if quarantine else readings_for(spark, folder)
    rows = joined_rows(readings, stations_for(spark, folder))
    write_text(st.joined_text(rows), out, "overwrite")


def join_text_files(spark: SparkSession, stations: str, *paths: str) -> None:
    """Stage 1 on plain text: a station list, one or more yearly files, and last the output folder.

    Malformed reading lines are kept in a folder beside the output, whose name ends in ``-quarantine``.
    """
    *readings, out = paths
    if not readings:
        raise ValueError("give a station list, at least one yearly file and an output folder")
    quarantine = f"{out.rstrip('/')}-quarantine"
    typed = save_typed(spark, reading_text(spark, readings), quarantine)
    kept = select_stations(parse_station_list(station_text(spark, stations)), "US")
    write_text(st.joined_text(joined_rows(typed, kept)), out, "overwrite")
    remove_own(spark, f"{quarantine}/typed/part=data")


def stage_means(spark: SparkSession, joined_text_path: str, out: str, quarantine: str | None = None) -> None:
    """Stage 2: reload joined text, save monthly means as text; with ``quarantine``, keep malformed lines there.

    The text is then parsed once into both kinds of rows, and the well-formed ones, which this call saved
    itself, are removed after use.
    """
    rows = st.read_joined_text(read_text(spark, joined_text_path))
    good = F.col("obs_date").isNotNull()
    if quarantine:
        rows.select(*JOINED_COLUMNS, F.when(~good, F.col("value")).alias("line"), good.alias("good")).write.mode(
            "overwrite").partitionBy("good").parquet(quarantine)
        if path_exists(spark, f"{quarantine}/good=true"):
            rows = spark.read.parquet(f"{quarantine}/good=true")
    write_text(st.means_text(means_from_saved_join(rows.where(good))), out, "overwrite")
    if quarantine:
        remove_own(spark, f"{quarantine}/good=true")


def stage_extremes(spark: SparkSession, means_text_path: str, out: str, redo: bool = False) -> None:
    """Stage 3: reload monthly means, save each state's extremes; refuses an existing folder.

    ``redo`` replaces the folder: for output that a stopped run did not complete.
    """
    means = st.read_means_text(read_text(spark, means_text_path))
    write_text(st.extremes_text(state_extremes(means)), out, "overwrite" if redo else "errorifexists")


def stage_sort(spark: SparkSession, extremes_text_path: str, out: str) -> DataFrame:
    """Stage 4: reload extremes and save them as one file in ascending gap (ties by state)."""
    ext = st.read_extremes_text(read_text(spark, extremes_text_path))
    write_ordered_text(ext.select(F.col("line").alias("value"), "gap", "state"), ["gap", "state"], out)
    return ext


def run_all_stages(spark: SparkSession, folder: str, root: str | None = None, resume: bool = False) -> DataFrame:
    """Run the four stages from the raw sources and return the ranking.

    Stages 1, 2 and 4 replace older output under ``root``; stage 3 refuses an
    existing folder. With ``resume``, committed outputs that were made from the
    same input files are reused; a stage whose output is missing or partial is
    run again, and so is every stage after it. Partial output is discarded; a
    complete stage 3 that no longer fits stays, and a new folder beside it is
    used. Any failing stage raises, so the run reports success only when every
    stage succeeded.
    """
    run = StageRun(spark, root or new_run_dir(spark, "four_stages"))
    # Only folders of a run that noted its input here may hold output that a stop cut short.
    continued = resume and path_exists(spark, f"{run.root}/input")
    redo = not (resume and run.made_from(folder))
    if redo:
        run.record_input(folder)
    joined = None if redo else run.completed("joined", f"{run.root}/input")
    if joined is None:
        joined, redo = run.folder("joined"), True
        stage_join(spark, folder, joined, quarantine=run.folder("quarantine_readings"))
    means = None if redo else run.completed("means", f"{joined}/_SUCCESS")
    if means is None:
        means, redo = run.folder("means"), True
        stage_means(spark, joined, means, quarantine=run.folder("quarantine_joined"))
    ext_path = None if redo else run.completed("extremes", f"{means}/_SUCCESS")
    if ext_path is None:
        ext_path, redo = run.fresh_folder("extremes", continued) if resume else run.folder("extremes"), True
        stage_extremes(spark, means, ext_path, redo=continued)
    if redo or run.completed("ranking", f"{ext_path}/_SUCCESS") is None:
        stage_sort(spark, ext_path, run.folder("ranking"))
    for path in (joined, means, ext_path, run.folder("ranking")):
        if not is_complete(spark, path):
            raise RuntimeError(f"stage output {path} was not committed")
    ext = st.read_extremes_text(read_text(spark, ext_path))
    return ranked_extremes(ext.drop("line"))


def resume_from_saved_join(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stages 2 to 4 from a saved join output, without the raw files."""
    run = StageRun(spark, root or new_run_dir(spark, "resume_from_saved_join"))
    lines = joined_lines(spark, folder)
    st.malformed_saved_join(lines).write.mode("overwrite").parquet(run.folder("quarantine_joined"))
    means = means_from_saved_join(st.parse_saved_join(lines))
    write_text(st.means_text(means), run.folder("means"), "overwrite")
    ext_path = run.fresh_folder("extremes")
    stage_extremes(spark, run.folder("means"), ext_path)
    ext = stage_sort(spark, ext_path, run.folder("ranking"))
    return ranked_extremes(ext.drop("line"))


# ---------------------------------------------------------------- single stages as queries


def station_join_stage(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage 1 as a query: saves the joined text and returns the joined rows."""
    out = out or new_run_dir(spark, "station_join_stage")
    rows = save_and_reload(spark, joined_rows(typed_readings(spark, folder, out), stations_for(spark, folder)),
                           f"{out}/rows")
    write_text(st.joined_text(rows), f"{out}/joined", "overwrite")
    return rows.select("obs_date", *as_double("temp"), "n_obs", "state", "station_id")


def monthly_mean_stage(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage 2 over a saved join output: saves the means text and returns the means."""
    out = out or new_run_dir(spark, "monthly_mean_stage")
    lines = joined_lines(spark, folder)
    st.malformed_saved_join(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    means = save_and_reload(spark, means_from_saved_join(st.parse_saved_join(lines)), f"{out}/table")
    write_text(st.means_text(means), f"{out}/means", "overwrite")
    return means.select("state", "year", "month", month_name("month").alias("month_name"),
                        *as_double("mean_temp"))


def state_extremes_stage(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage 3 over the stage-2 text of a saved join output."""
    out = out or new_run_dir(spark, "state_extremes_stage")
    lines = joined_lines(spark, folder)
    means = means_from_saved_join(st.parse_saved_join(lines))
    write_text(st.means_text(means), f"{out}/means", "overwrite")
    stage_extremes(spark, f"{out}/means", f"{out}/extremes")
    ext = st.read_extremes_text(read_text(spark, f"{out}/extremes"))
    return ranked_extremes(ext.drop("line")).drop("position")


def gap_sort_stage(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stage 4 over the stage-3 text of a saved join output: the ordered report lines, numbered."""
    out = out or new_run_dir(spark, "gap_sort_stage")
    means = means_from_saved_join(st.parse_saved_join(joined_lines(spark, folder)))
    write_text(st.means_text(means), f"{out}/means", "overwrite")
    stage_extremes(spark, f"{out}/means", f"{out}/extremes")
    ext = stage_sort(spark, f"{out}/extremes", f"{out}/ranking")
    numbered = position_checked(ext, ["gap", "state"], "line_no")
    return numbered.select("line_no", "line")


def repair_saved_join(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Saved join lines that no stage can read, each with its repaired text where decimal commas were the fault.

    The repaired lines are saved as text that stage 2 reads like any joined output, so the years in
    them are not lost. Lines that are broken otherwise have no repaired text.
    """
    out = out or new_run_dir(spark, "repair_saved_join")
    rows = save_and_reload(spark, st.repaired_saved_join(joined_lines(spark, folder)), f"{out}/lines")
    write_text(rows.where("repaired is not null").select(F.col("repaired").alias("value")), f"{out}/joined", "overwrite")
    return rows


# ---------------------------------------------------------------- jobs built on the stages


def combined_sums(spark: SparkSession, folder: str, readings: DataFrame | None = None) -> DataFrame:
    """Monthly sums over fresh joined rows plus the well-formed saved join rows, in one scale."""
    readings = readings if readings is not None else readings_for(spark, folder)
    fresh = state_period_sums(with_year_month(readings), stations_for(spark, folder), ["year", "month"])
    # Saved counts carry two decimals, so bring the fresh sums to hundredths of a count as well.
    fresh = fresh.select("state", "year", "month", (F.col("s") * 100).alias("s"), (F.col("w") * 100).alias("w"))
    saved = saved_join_sums(with_year_month(st.parse_saved_join(joined_lines(spark, folder))),
                            ["state", "year", "month"]).select("state", "year", "month", "s", "w")
    return fresh.unionByName(saved).groupBy("state", "year", "month").agg(
        F.sum("s").cast("decimal(38,0)").alias("s"), F.sum("w").alias("w")
    )


def combined_years_ranking(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ranking over the saved join output of earlier years plus a fresh join of the new yearly files."""
    out = out or new_run_dir(spark, "combined_years_ranking")
    readings = typed_readings(spark, folder, f"{out}/readings")
    st.malformed_saved_join(joined_lines(spark, folder)).write.mode("overwrite").parquet(f"{out}/quarantine_joined")
    means = with_mean(combined_sums(spark, folder, readings)).select("state", "year", "month", "mean_temp")
    return ranked_extremes(state_extremes(means))


def ranking_change_between_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's position and gap in the saved earlier years against the new yearly files."""
    earlier = ranked_extremes(state_extremes(means_from_saved_join(st.parse_saved_join(joined_lines(spark, folder)))))
    later = ranked_extremes(state_extremes(monthly_means(readings_for(spark, folder), stations_for(spark, folder))))
    e = earlier.select("state", F.col("position").alias("earlier_position"), F.col("gap").alias("earlier_gap"))
    lt = later.select("state", F.col("position").alias("later_position"), F.col("gap").alias("later_gap"))
    j = e.join(lt, "state", "full_outer")
    return j.select(
        "state", "earlier_position", "earlier_gap", "later_position", "later_gap",
        (F.col("later_position") - F.col("earlier_position")).cast("int").alias("position_change"),
    )


def deduplicated_state_gap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking after keeping the latest delivery per station series and day and one listing per (id, state)."""
    r = readings_for(spark, folder, "full", keep=("landed_at",))
    key = delivery_key("landed_at", "line_id")
    latest = r.groupBy("station_id", "wban", "obs_date").agg(
        F.max_by("temp", key).alias("temp"), F.max_by("n_obs", key).alias("n_obs")
    ).select("station_id", "obs_date", "temp", "n_obs")
    stations = stations_for(spark, folder).select("station_id", "state").distinct()
    return ranked_extremes(state_extremes(monthly_means(latest, stations)))


def station_gap_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stations ranked by the gap between their coldest and warmest year-month (full temperatures)."""
    r = with_year_month(readings_for(spark, folder, "full"))
    means = with_mean(weighted_sums(r, ["station_id", "year", "month"]))
    ext = extremes(means, ["station_id"], ["year", "month"])
    ranked = global_position(ext, ["gap", "station_id"])
    return ranked.select(
        "station_id", "low_year", "low_month", *as_double("low_temp"), "high_year", "high_month",
        *as_double("high_temp", "gap"), "position",
    )


def means_text_round_trip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Monthly means written in the stage-two text layout and read back."""
    out = out or new_run_dir(spark, "means_text_round_trip")
    means = monthly_means(readings_for(spark, folder), stations_for(spark, folder))
    write_text(st.means_text(means), f"{out}/means", "overwrite")
    back = st.read_means_text(read_text(spark, f"{out}/means"))
    return back.select("state", "year", "month", *as_double("mean_temp"))


def on_time_daily_state_means(spark: SparkSession, folder: str, limit_days: int = 7,
                              out: str | None = None) -> DataFrame:
    """Daily state means over readings that landed within ``limit_days``; late joined rows saved aside."""
    out = out or new_run_dir(spark, "on_time_daily_state_means")
    r = saved(spark, readings_for(spark, folder, keep=("landed_at",)), "readings")
    deadline = utc_midnight_micros(F.date_add("obs_date", 1 + limit_days))
    late = F.unix_micros("landed_at") >= deadline
    stations = stations_for(spark, folder)
    late_rows = attach_stations(r.where(late).select("station_id", "obs_date", "temp", "n_obs", "landed_at"),
                                stations.select("station_id", "state"))
    late_rows.write.mode("overwrite").parquet(f"{out}/late_rows")
    flagged = r.withColumns({
        "is_late": late.cast("int"),
        "temp": F.when(~late, F.col("temp")),
        "n_obs": F.when(~late, F.col("n_obs")),
    })
    sums = state_period_sums(flagged, stations, ["obs_date"], {"late_rows": F.col("is_late")})
    on_time = sums.withColumn("n_rows", F.col("n_rows") - F.col("late_rows")).where(F.col("n_rows") > 0)
    return with_mean(on_time).select("state", "obs_date", "n_rows", "late_rows", *as_double("mean_temp"))
