"""Exact observation-weighted means.

A mean is ``sum(temp * n_obs) / sum(n_obs)`` rounded half-up (away from zero)
to two places. Temperatures are carried in hundredths, as the saved join text
writes them, so both sums are exact integers and the rounding is done in
integer arithmetic. Dividing first and rounding the quotient afterwards would
round twice and can miss the half-way point once a group's weight runs into
the billions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climgap.functions.text import col

# Column types shared by every parser and aggregate.
TEMP_TYPE = "decimal(10,2)"
MEAN_TYPE = "decimal(18,2)"


def temp_hundredths(temp: str | Column) -> Column:
    """A two-place temperature as a whole number of hundredths."""
    return (col(temp) * 100).cast("decimal(20,0)")


def weighted_sum(temp: str | Column, n_obs: str | Column) -> Column:
    """Aggregate: sum of temp * n_obs, in hundredths, exact."""
    return F.sum(temp_hundredths(temp) * col(n_obs).cast("decimal(20,0)")).cast("decimal(38,0)")


def weight_sum(n_obs: str | Column) -> Column:
    """Aggregate: total number of observations."""
    return F.sum(col(n_obs).cast("bigint"))


def half_up_mean(s: str, w: str) -> Column:
    """Mean from the named columns ``s`` (hundredths) and ``w`` (weight).

    NULL when the weight is 0; otherwise ``s / w`` rounded half away from zero
    to two places, as a two-place decimal.
    """
    expr = (
        f"CASE WHEN `{w}` <> 0 THEN CAST("
        f"((2 * abs(`{s}`) + abs(`{w}`)) div (2 * abs(`{w}`)))"
        f" * (CASE WHEN (`{s}` < 0) <> (`{w}` < 0) THEN -1 ELSE 1 END)"
        f" AS DECIMAL(20,0)) / 100 END"
    )
    return F.expr(expr).cast(MEAN_TYPE)
