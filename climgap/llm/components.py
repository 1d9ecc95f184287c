"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every linked node; the component is its smallest node.

    In turns, every node links its larger neighbours, and then its smaller ones, to the
    smallest node it knows. Each turn at least halves long chains, and a node with many
    neighbours passes on one small row for each. The work ends when each node has one link
    only, to a node that links to no smaller one.
    """
    spark = links.sparkSession
    run = new_run_dir(spark, "components")
    now = save_and_reload(spark, links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        "hi > lo").distinct(), f"{run}/0")
    turn = 0
    while not _settled(now):
        turn += 1
        both = now.unionByName(now.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("m"))
        wide = now.join(least.withColumnRenamed("hi", "lo"), "lo").select("hi", F.col("m").alias("lo")).distinct()
        least = wide.groupBy("hi").agg(F.min("lo").alias("m"))
        small = wide.join(least, "hi")
        now = save_and_reload(spark, small.select("hi", F.col("m").alias("lo")).unionByName(
            small.where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))).distinct(), f"{run}/{turn}")
    return now.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        now.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def _settled(links: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other link."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("lo").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.max("up").alias("up"), F.count(F.lit(1)).alias("n")).where("up = 1 and n > 1").isEmpty()
