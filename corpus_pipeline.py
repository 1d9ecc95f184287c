"""Turn a table of documents into shards of training text.

Each stage takes the session, the documents that the stage before has kept, and the folder
of the other tables. Between stages the documents are written as Parquet and read again, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climgap.llm import queries
from climgap.llm.decontamination import without_benchmark
from climgap.llm.mixing import mix
from climgap.llm.near_duplicates import without_near_duplicates
from climgap.llm.quality_model import good_documents, grade_model, ratings_of
from climgap.llm.sharding import shard_documents
from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model grades as good."""
    return good_documents(docs, grade_model(docs, ratings_of(queries.table(spark, sf_dir, "labels"))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return without_benchmark(docs, queries.table(spark, sf_dir, "benchmark"))


def choose_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that meet the token shares, each once."""
    chosen = mix(queries.with_domain(docs), queries.MIX_LEVELS, queries.MIX_WEIGHTS, queries.MIX_SHARE)
    chosen = chosen.select(F.col("doc_id").alias("_chosen"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_chosen"]), "left_semi")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_documents(docs, queries.N_SHARDS)


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("mixing", choose_mix),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, out = queries.table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = save_and_reload(spark, stage(spark, docs, sf_dir), f"{out}/{i}")
    return docs
