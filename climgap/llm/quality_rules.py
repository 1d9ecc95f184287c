"""Reject poor texts by a cascade of rules, the most useful for its cost first.

On a sample, each rule is timed and its rejections are counted. The rules are then tried
in order of rejections per second, and a text that one rule rejects skips the others.
The order changes the cost only: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgap.llm.words import words_of
from climgap.operators.project import with_columns_once
from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

# Texts that the rules are timed on.
SAMPLE_ROWS = 2_000
LEAST_WORDS = 50


def _count(text: Column, pattern: str) -> Column:
    return (F.size(F.split(text, pattern)) - 1).cast("long")


def text_rules() -> dict[str, Column]:
    """For each rule, whether it rejects a text, given ``_text`` and its statistics."""
    text, words = F.col("_text"), F.col("n_words")
    return {
        "letters": _count(text, r"\p{L}+") < 0.4 * words,
        "exclamations": _count(text, "!") > 0.5 * words,
        "long words": _count(text, r"[^\x20\x09-\x0D]{40,}") > 0.1 * words,
        "bullets": _count(text, r"(?:\A|\n)[\x20\t]*[-*•]") > 0.9 * F.size(F.split(text, "\n")),
        "symbols": F.col("n_symbols") > 0.3 * words,
        "word length": ~(F.col("word_chars") / words).between(2, 25),
        "repeated lines": F.col("n_dup_lines") > 0.5 * F.size(F.split(text, "\n")),
    }


def cascade_order(sample: DataFrame, rules: Mapping[str, Column]) -> list[str]:
    """The names of the rules by rejections per second over a saved sample."""
    gain = {}
    for name, rejects in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        gain[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: (-gain[name], name))


def first_rejection(rules: Mapping[str, Column], order: Sequence[str]) -> Column:
    """The first rule of the order that rejects the text, or null; later rules are not computed."""
    out = F.lit(None).cast("string")
    for name in reversed(order):
        out = F.when(rules[name], F.lit(name)).otherwise(out)
    return out


def repeated_words(df: DataFrame, words: str, name: str, size: int = 3) -> DataFrame:
    """Add how many words lie in a run of ``size`` words that the text holds twice or more.

    Runs are compared by 64-bit hashes. Only texts that hold an equal pair go on: their hashes
    are sorted with their places, so that equal runs meet, and the places of those, in order,
    each add the words that the one before has not covered.
    """
    w = F.col(words)
    runs = F.when(F.size(w) > size, F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(
        *[F.get(w, i + k) for k in range(size)])))
    df = with_columns_once(df, {"_runs": runs})
    placed = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = with_columns_once(df, {"_placed": F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed)})
    met = F.filter("_placed", lambda x, i: (x["h"] == F.get("_placed", i - 1)["h"]) | (x["h"] == F.get("_placed", i + 1)["h"]))
    covered = F.aggregate(F.sort_array(met["i"]), F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(size), i - a["last"])).alias("n"), i.alias("last")), lambda a: a["n"])
    return with_columns_once(df, {name: F.coalesce(covered, F.lit(0)).cast("long")}).drop("_runs", "_placed")


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of every text, with ``_key`` and ``_text``."""
    df = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    df = with_columns_once(df, {"_words": words_of("_text"), "_lines": F.filter(
        F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))})
    df = with_columns_once(df, {
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": _count(F.col("_text"), r"[#*$%&|<>]"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}).drop("_lines")
    return repeated_words(df, "_words", "n_repeat_words").drop("_words")


def judged(docs: DataFrame, key: str = "doc_id", text: str = "text", rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics and verdict of every text: ``base_failed``, ``failed_rule`` and ``kept``.

    ``base_failed`` marks texts under ``LEAST_WORDS`` words or with more than half of their
    words in repeated runs. The others go through the cascade, whose order is found on ``rows``
    of them. Null and empty texts fail. Of several rules that reject a text, ``failed_rule`` is
    the first one tried, which may differ between runs.
    """
    spark, rules = docs.sparkSession, text_rules()
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    few = docs.select(key, text).where(F.pmod(F.xxhash64(text), F.lit(16)) == 0).limit(rows)
    sample = save_and_reload(spark, text_statistics(few, key, text).where(~failed), new_run_dir(spark, "rule-sample"))
    found = with_columns_once(text_statistics(docs, key, text).withColumn("base_failed", failed), {
        "failed_rule": F.when(~F.col("base_failed"), first_rejection(rules, cascade_order(sample, rules)))})
    return found.select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")
