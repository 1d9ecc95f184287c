"""A manifest of a table as a tree of hashes: one root vouches for all rows, and each row has a proof.

Every row is hashed to a leaf. The leaves of a group stand in the order of their keys, and each
run of ``WIDTH`` neighbours is hashed to their parent until one node remains, the root of the
group. The roots of all groups form the last tree in the same way.

A level is one equijoin of its nodes with themselves: each node sends its hash to the computed
places of its siblings, and the first node of each run, now knowing them all, gives the parent.
Levels are saved, so that a lost executor costs a part of one level. Proofs are put together
from the root down, so each level is joined only with the smaller one above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgap.operators.rank import global_position
from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

WIDTH = 8
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def hash_of(*parts: str | Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_of(columns: Sequence[str | Column]) -> Column:
    """The hash of a row: each value with its length in bytes before it, or ``-`` for a null."""
    def sized(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return hash_of(*map(sized, columns))


def siblings_of(place: Column, width: int) -> Column:
    """The places of a node's siblings in a full run of nodes, as an array."""
    if width == 2:
        return F.array(place.bitwiseXOR(F.lit(1).cast("long")))
    slot = place % width
    return F.transform(F.sequence(F.lit(1), F.lit(width - 1)), lambda k: place - slot + (slot + k) % width)


def _steps(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes (``tree, place, size, hash``) with the joined hashes of the siblings to their ``left`` and ``right``."""
    sent = nodes.where("size > 1").select("tree", F.explode(siblings_of(F.col("place"), width)).alias("place"),
                                          F.struct(F.col("place").alias("at"), "hash").alias("sibling"))
    met = sent.groupBy("tree", "place").agg(F.array_sort(F.collect_list("sibling")).alias("siblings"))

    def side(before: bool) -> Column:
        own = F.filter("siblings", lambda s: (s["at"] < F.col("place")) == F.lit(before))
        return F.coalesce(F.array_join(F.transform(own, lambda s: s["hash"]), ""), F.lit(""))

    # Places behind the end of a tree get hashes too; no node stands there to take them.
    return nodes.join(met, ["tree", "place"], "left").select(
        *nodes.columns, F.struct(side(True).alias("left"), side(False).alias("right")).alias("step"))


def _levels(nodes: DataFrame, largest: int, width: int, out: str) -> list[DataFrame]:
    """All levels of the trees, from the leaves to the level where the largest one is a single node."""
    levels = []
    while True:
        levels.append(save_and_reload(nodes.sparkSession, _steps(nodes, width), f"{out}/level{len(levels)}"))
        if largest <= 1:
            return levels
        largest = -(-largest // width)
        nodes = levels[-1].where((F.col("size") > 1) & (F.col("place") % width == 0)).select(
            "tree", F.floor(F.col("place") / width).alias("place"), F.ceil(F.col("size") / width).alias("size"),
            hash_of("hash", "step.right").alias("hash"))


def _proofs(levels: list[DataFrame], roots: DataFrame, width: int) -> DataFrame:
    """The lowest level with ``proof``, all steps up to the top, and what ``roots`` says of each tree.

    ``roots`` has the steps above each tree as ``proof``; trees reach their root on different levels.
    """
    above = None
    for level in reversed(levels):
        own = F.when(F.col("size") > 1, F.array("step")).otherwise(F.slice(F.array("step"), 1, 0))
        found = level.where("size = 1").join(roots, "tree")
        if above is not None:
            parent = above.withColumnRenamed("place", "_parent")
            found = found.unionByName(level.where("size > 1").withColumn("_parent", F.floor(F.col("place") / width)).join(
                parent, ["tree", "_parent"]).drop("_parent"))
        lowest = found.withColumn("proof", F.concat(own, "proof"))
        above = lowest.select("tree", "place", *[c for c in roots.columns if c != "tree"])
    return lowest


def fold(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: hash_of(step["left"], node, step["right"]))


def proof_hash(proof: str) -> Column:
    """One hash over all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def manifest(docs: DataFrame, group: str = "lang", key: str = "doc_id", columns: Sequence[str] = COLUMNS,
             also: Sequence[str] = (), width: int = WIDTH) -> DataFrame:
    """``key, leaf, subroot, root, proof`` of every row, and the columns named in ``also``.

    ``subroot`` is the root of the row's group, ``root`` that of the whole table. ``proof`` has a step for
    each level: the joined hashes of the siblings to the ``left`` and to the ``right``. Groups are ordered by
    name, null first. Rows with one key are ordered by their hash, so repeated rows may trade places but not
    change the root. A null key comes first. An empty table has no rows and no root.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "manifest")
    hashed = save_and_reload(spark, docs.select(
        F.col(group).alias("_group"), F.col(key).alias("_key"), leaf_of(columns).alias("hash"),
        F.struct(F.lit(0).alias("_"), *also).alias("_also")), f"{out}/leaves")
    ordered = save_and_reload(spark, global_position(hashed, ["_group", "_key", "hash"]), f"{out}/ordered")
    # A tree is known by the position of its first leaf, which orders the trees like the names of their groups.
    trees = save_and_reload(spark, ordered.groupBy("_group").agg(
        F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")), f"{out}/trees")
    largest = trees.agg(F.max("size"), F.count(F.lit(1))).first()
    leaves = ordered.join(trees.withColumnRenamed("_group", "_of"), F.col("_group").eqNullSafe(F.col("_of"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "size", "hash", "_key", "_also")
    levels = _levels(leaves, largest[0] or 0, width, f"{out}/groups")

    tops = levels[0].where("size = 1").select("tree", "hash")
    for level in levels[1:]:
        tops = tops.unionByName(level.where("size = 1").select("tree", "hash"))
    tops = save_and_reload(spark, global_position(tops, ["tree"]), f"{out}/tops")
    upper = _levels(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("position") - 1).alias("place"),
                                F.lit(largest[1]).cast("long").alias("size"), "hash", F.col("tree").alias("_tree")),
                    largest[1], width, f"{out}/root")
    steps = upper[0].schema["step"].dataType.simpleString()
    root = upper[-1].where("size = 1").select("tree", F.col("hash").alias("root"), F.array().cast(f"array<{steps}>").alias("proof"))
    roots = _proofs(upper, root, width).select(
        F.col("_tree").alias("tree"), "proof", F.col("hash").alias("subroot"), "root")
    return _proofs(levels, roots, width).select(
        F.col("_key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", "proof", *[F.col(f"_also.{c}").alias(c) for c in also])
