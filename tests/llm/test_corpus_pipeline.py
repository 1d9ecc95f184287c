"""The stages of the corpus pipeline on texts made up for the test, with columns whose names the stages use themselves."""

import random

import corpus_pipeline
import pytest

from climgap.llm import sharding
from climgap.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _dropped long, _chosen string, key long, id string"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark):
    """200 good texts, of which some are copied or hold a benchmark item, and 60 poor ones; all but a few are labelled."""
    path, item = new_run_dir(spark, "corpus"), prose("item", 30)
    texts = [prose(i) for i in range(200)] + ["$$$ ### buy now %%% " * 20 + str(i) for i in range(60)]
    texts[20] = texts[120] = texts[10]
    texts[30] = texts[11] + " more"
    texts[40] = prose("a", 40) + " " + item.upper() + " " + prose("b", 40)
    rows = [(i, t, "en" if i % 3 else "de", f"src{i % 4}", len(t), 1, "x", 2, "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 200), 0) for i in range(len(texts)) if i % 10]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_each_stage_drops_only_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    poor = corpus_pipeline.drop_poor(spark, docs, folder)
    assert ids(poor) == list(range(200)) and poor.columns == docs.columns
    single = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert set(range(200)) - set(ids(single)) == {20, 120, 30} and single.columns == docs.columns
    clean = corpus_pipeline.drop_benchmark(spark, docs, folder)
    assert set(range(260)) - set(ids(clean)) == {40} and clean.columns == docs.columns
    mixed = corpus_pipeline.choose_mix(spark, docs, folder)
    assert set(ids(mixed)) <= set(range(260)) and mixed.count() > 100 and mixed.columns == docs.columns


def test_the_whole_pipeline_keeps_good_documents_once(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    kept = sorted(r.doc_id for r in got)
    assert len(set(kept)) == len(kept) > 100 and set(kept) <= set(range(200)) - {20, 120, 30, 40}
    for shard in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_written_shards_hold_all_rows(spark, folder):
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "shards")
    sharding.write_shards(docs, 4, out)
    back = spark.read.parquet(out)
    assert sorted(map(tuple, back.select(*docs.columns).collect())) == sorted(map(tuple, docs.collect()))
    placed = {r.doc_id: r.shard for r in sharding.shard_documents(docs, 4).collect()}
    assert {r.doc_id: r.shard for r in back.collect()} == placed
