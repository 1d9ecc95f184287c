"""Compare the vocabularies of text sources: how far they lie apart, and which terms mark each one.

Terms are counted once for each language and source. All comparisons then depend on pairs of
counts only, and few different ones occur: terms with equal counts make up a cell, a difference
is worked out once for each cell, and a cell weighs as much as it has terms. Only the cells
that reach the top ranks are opened again for their terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Added to each count, so that a rare term is no sharp difference.
SMOOTHING = 5
SCALE = 1_000_000_000
# Different terms that a task counts before it passes them on.
HELD_TERMS = 300_000

# Terms are runs of letters A-Z and of all characters beyond ASCII; other bytes become spaces.
_TERM_BYTES = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256)).lower()


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and documents with it, for each language and source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = list(n)
            yield pa.record_batch({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()), "n": pa.array([n[t] for t in terms], pa.int64()),
                "docs": pa.array([docs[t] for t in terms], pa.int64())})
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = text.translate(_TERM_BYTES).split()
            n, docs = counts[lang, source]
            n.update(terms)
            docs.update(set(terms))
        if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
            yield from flush()
    yield from flush()


def share(count: str | Column, total: str, terms: str) -> Column:
    """The smoothed share of a count in billionths, from 1 up, in whole numbers throughout."""
    count = F.col(count) if isinstance(count, str) else count
    whole = (F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)"))
    parts = (F.col(total) + SMOOTHING * F.col(terms)).cast("decimal(20,0)")
    return F.lit(1).cast("long") + F.call_function("div", whole, parts)


def term_counts(docs: DataFrame, least: int, lang: str, source: str, text: str) -> DataFrame:
    """``lang, source, term, n, total, first``: terms in at least ``least`` documents of their language.

    ``total`` is the count over all sources; ``first`` is 1 in one row of each term of a language, else 0.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"))],
                       F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    counts = rows.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long").groupBy(
        "lang", "source", F.col("term").cast("string").alias("term")).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    return counts.withColumns({"total": F.sum("n").over(of_term), "docs": F.sum("docs").over(of_term),
                               "first": F.when(F.row_number().over(of_term.orderBy("source")) == 1, 1).otherwise(0)}).where(
        F.col("docs") >= least).drop("docs")


def _gap(a: Column | str, b: Column | str) -> Column:
    """The difference of two shares of one term: count ``a`` in the group, ``b`` in the other."""
    return F.abs(share(a, "n_group", "terms") - share(b, "n_other", "terms"))


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """The summed difference of every two sources of a language.

    Only terms that both sources hold are looked at together. Those of one source or none are counted by
    cells of that source alone; where both hold a term, the cell takes back what was counted for each.
    """
    here, there = groups.select("lang", "source", "n_group", "terms"), groups.select("lang", F.col("source").alias("item"), F.col("n_group").alias("n_other"))
    pairs = here.join(there, "lang").where("source < item")
    zero = F.lit(0).cast("long")
    cells = counts.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("times"))
    both = counts.select("lang", "term", "source", F.col("n").alias("a")).join(
        counts.select("lang", "term", F.col("source").alias("item"), F.col("n").alias("b")), ["lang", "term"]).where(
        "source < item").groupBy("lang", "source", "item", "a", "b").agg(F.count(F.lit(1)).alias("times"))
    none = _gap(zero, zero)
    parts = [
        pairs.where("terms > 0").select("lang", "source", "item", (F.col("terms") * none).alias("value")),
        pairs.join(cells, ["lang", "source"]).select("lang", "source", "item", (F.col("times") * (_gap("n", zero) - none)).alias("value")),
        pairs.join(cells.withColumnRenamed("source", "item"), ["lang", "item"]).select(
            "lang", "source", "item", (F.col("times") * (_gap(zero, "n") - none)).alias("value")),
        pairs.join(both, ["lang", "source", "item"]).select("lang", "source", "item", (F.col("times") * (
            _gap("a", "b") - _gap("a", zero) - _gap(zero, "b") + none)).alias("value")),
        pairs.select("lang", "source", "item", zero.alias("value")),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return found.unionByName(found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))


def _marks(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms whose share in a source lies furthest above that in its language, up to rank ``top``."""
    group = ["lang", "source"]
    cells = counts.groupBy(*group, "n", "total").agg(F.count(F.lit(1)).alias("times")).join(groups, group)
    more = (share("n", "n_group", "terms") - share("total", "n_lang", "terms")).alias("value")
    cells = cells.select(*group, "n", "total", "times", more).where("value > 0")
    values = cells.groupBy(*group, "value").agg(F.sum("times").alias("times"))
    falling = Window.partitionBy(*group).orderBy(F.desc("value"))
    before = F.coalesce(F.sum("times").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Each value has a term at least, so no more than ``top`` values can matter.
    reached = values.withColumn("_nth", F.row_number().over(falling)).where(F.col("_nth") <= top).withColumn(
        "_before", before).where(F.col("_before") < top).select(*group, "value")
    open_cells = cells.join(reached, [*group, "value"]).select(*group, "n", "total", "value")
    return counts.join(open_cells, [*group, "n", "total"]).select(*group, F.col("term").alias("item"), "value")


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, lang: str = "lang",
               source: str = "source", text: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source differs from the others of its language.

    In part ``pair``, ``item`` is another source and ``value`` the summed difference of all terms' shares, in
    billionths. In part ``term``, ``item`` is a term that the source uses more than its language does, and
    ``value`` by how much; only ranks up to ``top`` are given. Equal values are ranked by item in byte order.

    Null languages, sources and texts count as empty ones. Repeated rows count each time. A language whose
    terms are all too rare has pairs with value 0 and no terms; an empty table gives no rows.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "divergence")
    counts = save_and_reload(spark, term_counts(docs, least, lang, source, text), f"{out}/counts")
    seen = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"))]).distinct()
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("n_group"), F.sum("first").alias("_terms"))
    of_lang = Window.partitionBy("lang")
    groups = save_and_reload(spark, seen.join(sizes, ["lang", "source"], "left").fillna(0, ["n_group", "_terms"]).withColumns(
        {"n_lang": F.sum("n_group").over(of_lang), "terms": F.sum("_terms").over(of_lang)}).drop("_terms"), f"{out}/groups")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(_pairs(counts, groups), "pair").unionByName(ranked(_marks(counts, groups, top), "term").where(F.col("rank") <= top))
