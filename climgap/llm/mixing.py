"""Choose documents so that domains, languages and sources get the token shares asked for.

The shares form a tree with a level for each column. A token budget flows from the root
to the leaves: children share their parent's budget by weight. A child that has too few
tokens takes all it has, and its siblings share what it leaves. Only what a whole branch
cannot fill goes to the branches beside it. Each leaf then takes whole epochs of its
documents and a prefix of one more, each epoch in its own seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgap.llm.words import words_of
from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

# Documents of a leaf that are put in order together.
DOCS_A_RUN = 1_000


def node_of(levels: Sequence[str]) -> Column:
    """A text that names a node of the tree by its values, nulls included."""
    return F.to_json(F.struct(*levels)) if levels else F.lit("{}")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    known = [x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))]
    return F.coalesce(F.create_map(*known)[F.col(level)], F.lit(1.0)) if known else F.lit(1.0)


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]],
                 share: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` to a table with a row of ``levels`` and ``tokens`` for each leaf.

    ``share`` of all tokens is given out. Values without a weight weigh 1. A leaf may take
    its tokens ``max_epochs`` times.
    """
    out = leaves.withColumn("_room", F.col("tokens").cast("double") * max_epochs)
    top = out.groupBy().agg((F.coalesce(F.sum("tokens"), F.lit(0)) * F.lit(float(share))).alias("_given"))
    out = out.crossJoin(F.broadcast(top))  # one row
    for depth, level in enumerate(levels):
        parent, child = list(levels[:depth]), list(levels[:depth + 1])
        nodes = out.groupBy(node_of(child).alias("_node"), node_of(parent).alias("_parent")).agg(
            F.sum("_room").alias("_cap"), F.first("_given").alias("_had"), F.first(_weight(level, weights.get(level, {}))).alias("_w"))
        order = Window.partitionBy("_parent").orderBy(F.col("_cap") / F.col("_w"), "_node")
        earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        left = F.col("_had") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
        full = nodes.withColumn("_full", F.col("_cap") * F.sum("_w").over(later) <= left * F.col("_w"))
        group = Window.partitionBy("_parent")
        rest = F.col("_had") - F.sum(F.when(F.col("_full"), F.col("_cap")).otherwise(0.0)).over(group)
        open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("_w"))).over(group)
        given = full.select("_node", F.when(F.col("_full"), F.col("_cap")).otherwise(
            rest * F.col("_w") / open_weight).alias("_given"))
        out = out.drop("_given").withColumn("_node", node_of(child)).join(given, "_node").drop("_node")
    return out.withColumn("budget", F.least("_given", "_room")).drop("_given", "_room")


def mix(docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], share: float = 1.0,
        max_epochs: int = 1, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How often each chosen document is taken: ``key``, ``levels``, ``n_tokens`` and ``copies``.

    Tokens are words. A leaf never exceeds its budget: its last epoch ends before the first
    document that would. Documents taken zero times are left out. Null values of a level
    form a branch of their own; texts that are null or empty count no tokens.
    """
    if share < 0 or max_epochs < 1 or any(w <= 0 for level in weights.values() for w in level.values()):
        raise ValueError("shares must not be negative, weights must be positive, and there is at least one epoch")
    spark = docs.sparkSession
    run = new_run_dir(spark, "mix")
    sized = save_and_reload(spark, docs.select(key, *levels, F.size(words_of(text)).cast("long").alias("n_tokens"))
                            .withColumn("_leaf", node_of(levels)), f"{run}/sizes")
    leaves = sized.groupBy("_leaf", *levels).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    budgets = leaf_budgets(leaves, levels, weights, share, max_epochs).select(
        "_leaf", (F.ceil(F.col("docs") / DOCS_A_RUN)).alias("_runs"),
        # The small addition keeps a leaf that gets all its tokens from losing its last document to rounding.
        F.coalesce(F.least(F.floor((F.col("budget") + 1e-3) / F.nullif("tokens", F.lit(0))), F.lit(max_epochs)),
                   F.lit(1)).alias("_whole"), "tokens", "budget")
    budgets = budgets.withColumn("_rest", F.when((F.col("_whole") < max_epochs) & (F.col("tokens") > 0), F.floor(
        F.col("budget") + 1e-3 - F.col("_whole") * F.col("tokens"))).otherwise(-1))
    budgets = save_and_reload(spark, budgets.drop("tokens", "budget"), f"{run}/budgets")

    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_whole", key), 11) / float(1 << 53)
    placed = sized.join(budgets, "_leaf").withColumn("_place", place).withColumn(
        "_run", F.floor(F.col("_place") * F.col("_runs")))
    runs = placed.groupBy("_leaf", "_run").agg(F.sum("n_tokens").alias("_tokens"))
    starts = runs.select("_leaf", "_run", (F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy("_run"))
                                           - F.col("_tokens")).alias("_start"))
    within = Window.partitionBy("_leaf", "_run").orderBy("_place", key, "n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("_start") + F.sum("n_tokens").over(within)
    return placed.join(starts, ["_leaf", "_run"]).withColumn(
        "copies", (F.col("_whole") + (reached <= F.col("_rest")).cast("long")).cast("int")
    ).where("copies > 0").select(key, *levels, "n_tokens", "copies")
