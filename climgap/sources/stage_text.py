"""The text layouts saved between the four stages, written and read back.

* joined rows: ``yyyyMMdd,temp,count<TAB>state,station_id``, numbers with two
  decimals (``20090314,41.20,24.00\tKS,001234``);
* monthly means: ``STATEyyyy_MONTH<TAB>mean``, two decimals, ``NaN`` for no mean;
* extremes: ``STATE<TAB>LOWMONTH,low,HIGHMONTH,high,gap``, numbers in their
  shortest decimal form with at least one decimal (``42.5``, ``90.0``).

Writers return a one-column ``value`` DataFrame ready for ``write.text``;
readers take ``line_id, file_name, line`` rows and return typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgap.functions.calendar import month_name, month_number
from climgap.functions.means import MEAN_TYPE, TEMP_TYPE
from climgap.functions.text import col, field, parse_compact_date, parse_decimal
from climgap.operators.project import with_columns_once

SAVED_JOIN_FIELDS = 5


def two_places(c: str | Column) -> Column:
    """A number as text with exactly two decimals (``41.20``, ``-5.50``)."""
    return col(c).cast(MEAN_TYPE).cast("string")


def shortest_decimal(c: str | Column) -> Column:
    """A two-place number in its shortest form keeping one decimal (``42.5``, ``90.0``, ``47.55``)."""
    return F.regexp_replace(two_places(c), "0$", "")


# ---------------------------------------------------------------- writers


def joined_text(joined: DataFrame) -> DataFrame:
    """Joined rows (``obs_date, temp, n_obs, state, station_id``) as stage-one lines."""
    return joined.select(
        F.concat(
            F.date_format("obs_date", "yyyyMMdd"), F.lit(","), two_places("temp"), F.lit(","),
            two_places("n_obs"), F.lit("\t"), F.col("state"), F.lit(","), F.col("station_id"),
        ).alias("value")
    )


def means_text(means: DataFrame) -> DataFrame:
    """Monthly means (``state, year, month, mean_temp``) as stage-two lines."""
    return means.select(
        F.concat(
            F.col("state"), F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("_"), month_name("month"),
            F.lit("\t"), F.coalesce(two_places("mean_temp"), F.lit("NaN")),
        ).alias("value")
    )


def extremes_line(state: Column, low_month: Column, low: Column, high_month: Column, high: Column,
                  gap: Column) -> Column:
    """One stage-three line from month numbers and two-place values."""
    return F.concat(
        state, F.lit("\t"), month_name(low_month), F.lit(","), shortest_decimal(low), F.lit(","),
        month_name(high_month), F.lit(","), shortest_decimal(high), F.lit(","), shortest_decimal(gap),
    )


def extremes_text(ext: DataFrame, *keep: str) -> DataFrame:
    """Extremes (``state, low_month, low_temp, high_month, high_temp, gap``) as stage-three lines.

    ``keep`` names columns to carry beside ``value``, such as a sort key.
    """
    return ext.select(
        extremes_line(F.col("state"), F.col("low_month"), F.col("low_temp"), F.col("high_month"),
                      F.col("high_temp"), F.col("gap")).alias("value"),
        *keep,
    )


def pooled_report_text(report: DataFrame, *keep: str) -> DataFrame:
    """Pooled report rows (``state, highest, lowest, gap``) as tab-separated lines."""
    return report.select(
        F.concat_ws("\t", "state", "highest", "lowest", two_places("gap")).alias("value"), *keep
    )


# ---------------------------------------------------------------- readers


def classify_saved_join(lines: DataFrame) -> DataFrame:
    """Saved join lines with ``kind`` (``data`` or ``malformed``) and parsed fields.

    White-space runs become commas and the line is split on commas, trailing
    empty fields dropped. A well-formed line has exactly five fields: a real
    ``yyyyMMdd`` date, temperature and count as decimal numbers, state and id.
    Lines written with decimal commas or cut off give other field counts.
    """
    fields = F.split(F.regexp_replace(F.regexp_replace("line", r"\s+", ","), r",+\z", ""), ",")
    with_fields = with_columns_once(lines, {"_f": fields})
    f = F.col("_f")
    parsed = with_columns_once(
        with_fields,
        {
            "obs_date": parse_compact_date(field(f, 0)),
            "temp": parse_decimal(field(f, 1), TEMP_TYPE),
            "n_obs": parse_decimal(field(f, 2), "decimal(12,2)"),
            "state": field(f, 3),
            "station_id": field(f, 4),
            "_n": F.size(f),
        },
    )
    ok = (
        (F.col("_n") == SAVED_JOIN_FIELDS)
        & F.col("obs_date").isNotNull()
        & F.col("temp").isNotNull()
        & F.col("n_obs").isNotNull()
    )
    return parsed.withColumn("kind", F.when(ok, F.lit("data")).otherwise(F.lit("malformed"))).drop("_f", "_n")


def parse_saved_join(lines: DataFrame) -> DataFrame:
    """Well-formed saved join rows: ``line_id, file_name, obs_date, temp, n_obs, state, station_id``."""
    c = classify_saved_join(lines)
    return c.where(F.col("kind") == "data").select(
        "line_id", "file_name", "obs_date", "temp", "n_obs", "state", "station_id"
    )


def read_joined_text(lines: DataFrame) -> DataFrame:
    """Rows of the first stage's own text (``value``), with ``obs_date`` null where a line is malformed.

    The line is cut at the first tab and at the last comma, so a state keeps its spaces.
    """
    left, right = F.split(F.substring_index("value", "\t", 1), ","), F.substring_index("value", ",", -1)
    cut = with_columns_once(lines, {"_f": left, "station_id": right})
    f, state_at = F.col("_f"), F.locate("\t", F.col("value"))
    state = F.substring(F.col("value"), state_at + 1, F.length("value") - state_at - F.length("station_id") - 1)
    rows = with_columns_once(cut, {
        "obs_date": parse_compact_date(field(f, 0)), "temp": parse_decimal(field(f, 1), TEMP_TYPE),
        "n_obs": parse_decimal(field(f, 2), "decimal(12,2)"), "state": state})
    # Without a tab, or without a comma behind it, there is no state.
    good = (F.size(f) == 3) & (state_at > 0) & (F.length("value") > state_at + F.length("station_id")) & F.col(
        "temp").isNotNull() & F.col("n_obs").isNotNull()
    return rows.withColumn("obs_date", F.when(good, F.col("obs_date"))).drop("_f")


def repaired_saved_join(lines: DataFrame) -> DataFrame:
    """Saved join lines that are not well-formed: ``line_id, file_name, line, repaired``.

    A writer with decimal commas puts one into the temperature and one into the count: the second and the
    fourth comma of the line. ``repaired`` has points there; it is null if the line is not well-formed then.
    """
    pointed = F.regexp_replace("line", r"(?s)\A([^,]*,[^,]*),([^,]*,[^,]*),", "$1.$2.")
    again = malformed_saved_join(lines).select("line_id", "file_name", F.col("line").alias("_old"), pointed.alias("line"))
    return classify_saved_join(again).select(
        "line_id", "file_name", F.col("_old").alias("line"),
        F.when((F.col("kind") == "data") & (F.col("line") != F.col("_old")), F.col("line")).alias("repaired"))


def malformed_saved_join(lines: DataFrame) -> DataFrame:
    """Quarantine of saved join lines that are not well-formed."""
    c = classify_saved_join(lines)
    return c.where(F.col("kind") == "malformed").select("line_id", "file_name", "line")


def read_means_text(lines: DataFrame) -> DataFrame:
    """Stage-two lines back to ``state, year, month, mean_temp``; ``NaN`` reads as NULL.

    The state is everything before the four-digit year, so states of any
    length survive.
    """
    pattern = r"^(?s)(.*)([0-9]{4})_([A-Z]+)\t([^\t]*)$"
    v = F.col("value")
    mean_text = F.regexp_extract(v, pattern, 4)
    return lines.where(v.rlike(pattern)).select(
        F.regexp_extract(v, pattern, 1).alias("state"),
        F.regexp_extract(v, pattern, 2).cast("int").alias("year"),
        month_number(F.regexp_extract(v, pattern, 3)).alias("month"),
        F.when(mean_text != "NaN", parse_decimal(mean_text, MEAN_TYPE)).alias("mean_temp"),
    )


def read_extremes_text(lines: DataFrame) -> DataFrame:
    """Stage-three lines back to ``state, low_month, low_temp, high_month, high_temp, gap, line``."""
    pattern = r"^(?s)(.*)\t([A-Z]+),([^,\t]+),([A-Z]+),([^,\t]+),([^,\t]+)$"
    v = F.col("value")
    return lines.where(v.rlike(pattern)).select(
        F.regexp_extract(v, pattern, 1).alias("state"),
        month_number(F.regexp_extract(v, pattern, 2)).alias("low_month"),
        parse_decimal(F.regexp_extract(v, pattern, 3), MEAN_TYPE).alias("low_temp"),
        month_number(F.regexp_extract(v, pattern, 4)).alias("high_month"),
        parse_decimal(F.regexp_extract(v, pattern, 5), MEAN_TYPE).alias("high_temp"),
        parse_decimal(F.regexp_extract(v, pattern, 6), MEAN_TYPE).alias("gap"),
        v.alias("line"),
    )
