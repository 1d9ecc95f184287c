"""Evaluating expensive column expressions once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their definitions into the condition. For cheap columns
that is a win; for line parsing (splits, regular expressions, date checks)
it evaluates the same parse once in the filter and again in the projection,
several times over when the condition tests many parsed fields.

:func:`with_columns_once` computes the columns inside a generator over a
one-element array. A filter on generator output cannot be pushed below the
generator, so each parse runs once per row, still inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated exactly once per row."""
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select("*", F.inline(packed))
