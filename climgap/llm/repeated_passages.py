"""Remove passages that an earlier document, or an earlier part of the same one, holds word for word.

Every text is cut into blocks of 10 words that do not overlap. Any passage of 20 words holds
such a whole block, so wherever two texts share one, some run of 10 words of each equals a block
of the other. All runs of all texts are looked up among the blocks; only the passages of 20
words around a hit are then compared themselves. Overlapping passages add up to the longest
exact repeats, and all of their places but the first are removed.

Hashes travel in packed arrays, a row for each bucket of hash values and batch of texts, with
the texts' keys beside them. The number of buckets follows the total length of the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climgap.llm.words import mixed, sequence_hashes, word_hashes
from climgap.operators.rank import global_position
from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

PASSAGE = 20
BLOCK = PASSAGE // 2
# Bytes of text whose hashes make up one bucket.
BUCKET_BYTES = 16_000_000

# Runs are looked up by 31 bits of their hash beside the bucket. As buckets do not grow, chance
# hits stay at about one in 10,000 runs; they only cost a comparison.
_RUN_BITS = np.uint64((1 << 32) - 2)


def _runs(words: list[bytes]) -> np.ndarray:
    """A hash for each run of ``BLOCK`` words with, in its last bit, whether the run is a block."""
    runs = sequence_hashes(word_hashes(words), BLOCK)
    blocks = np.zeros(len(runs), np.uint64)
    blocks[::BLOCK] = 1
    return runs & ~np.uint64(1) | blocks


def _pack(ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, buckets: int, **more: np.ndarray) -> dict[str, list]:
    """A row for each bucket, with the keys that have hashes there, their number for each key, and the hashes."""
    bucket = ((hashes >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows: dict[str, list] = {k: [] for k in ("bucket", "ids", "sizes", "hashes", *more)}
    for b in np.flatnonzero(np.diff(edges)):
        own = order[edges[b]:edges[b + 1]]
        counts = np.bincount(owner[own], minlength=len(ids))
        there = np.flatnonzero(counts)
        rows["bucket"].append(b)
        rows["ids"].append(ids[there].tobytes())
        rows["sizes"].append(counts[there].astype(np.uint32).tobytes())
        rows["hashes"].append(hashes[own])
        for name, values in more.items():
            rows[name].append(values[own].tobytes())
    return rows


def _squeezed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, which halves what joins have to move."""
    squeeze = zstandard.ZstdCompressor().compress
    for batch in batches:
        yield pa.record_batch({"id": batch["id"], "text": pa.array(
            [squeeze(t or b"") for t in batch["text"].to_pylist()], pa.binary())})


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    """The words of compressed texts."""
    restore = zstandard.ZstdDecompressor().decompress
    return (restore(t).split() for t in texts.to_pylist())


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _packed_by(groups: np.ndarray, **columns: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The different groups, and each column with the values of a group packed into one."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    return found, {name: pa.array([v.tobytes() for v in np.split(values[order], starts[1:])] if len(found) else [], pa.binary())
                   for name, values in columns.items()}


def _by_text(table: pa.Table) -> pa.Table:
    """What all buckets have found for a share of the texts, a row for each text."""
    ids, columns = _packed_by(_joined(table, "ids", np.int64), found=_joined(table, "found", np.uint32))
    return pa.table({"id": pa.array(ids, pa.int64()), **columns})


def _found_by_text(rows: DataFrame, find: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]], buckets: int) -> DataFrame:
    """``id`` and ``found``: what ``find`` gives for each text over all buckets.

    A bucket sends one row to each share of the texts, not one to each text, so that the rows
    do not grow with the texts times the buckets.
    """
    def in_bucket(table: pa.Table) -> pa.Table:
        ids, found = find(table)
        shares, columns = _packed_by(mixed(ids.astype(np.uint64)) % np.uint64(buckets), ids=ids, found=found.astype(np.uint32))
        return pa.table({"share": pa.array(shares.astype(np.int32)), **columns})

    return rows.groupBy("bucket").applyInArrow(in_bucket, "share int, ids binary, found binary").groupBy(
        "share").applyInArrow(_by_text, "id long, found binary")


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 4_000) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _hits(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a bucket that equal a block elsewhere, with their texts."""
    runs = _joined(table, "hashes", np.uint32).astype(np.uint64)
    owners = np.repeat(_joined(table, "ids", np.int64), _joined(table, "sizes", np.uint32))
    is_block, runs = (runs & np.uint64(1)).astype(bool), runs & _RUN_BITS
    blocks, counts = np.unique(runs[is_block], return_counts=True)
    if not len(blocks):
        return owners[:0], runs[:0]
    at = np.minimum(np.searchsorted(blocks, runs), len(blocks) - 1)
    hit = (blocks[at] == runs) & (~is_block | (counts[at] > 1))
    return owners[hit], runs[hit]


def _later(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The starts of a bucket's passages that begin earlier elsewhere, with their texts."""
    hashes, starts = _joined(table, "hashes", np.uint64), _joined(table, "starts", np.uint32)
    owners = np.repeat(_joined(table, "ids", np.int64), _joined(table, "sizes", np.uint32))
    order = np.lexsort((starts, owners, hashes))
    same = hashes[order[1:]] == hashes[order[:-1]]
    # A repeated row starts at the same place of the same key and does not remove itself.
    first = np.maximum.accumulate(np.where(np.append(False, same), 0, np.arange(len(order))))
    moved = (owners[order] != owners[order[first]]) | (starts[order] != starts[order[first]])
    return owners[order[moved]], starts[order[moved]]


def repeated_starts(texts: DataFrame, buckets: int) -> DataFrame:
    """``id`` and ``found``, packed places of the passages of a text (``id``, binary ``text``) that begin earlier elsewhere."""
    def runs_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs = [_runs((t or b"").split()) for t in batch["text"].to_pylist()]
            rows = _pack(batch["id"].to_numpy(), np.array([len(r) for r in runs]), np.concatenate(runs), buckets)
            rows["hashes"] = [h.astype(np.uint32).tobytes() for h in rows["hashes"]]
            yield pa.record_batch({"bucket": pa.array(rows.pop("bucket"), pa.int32()), **{
                k: pa.array(v, pa.binary()) for k, v in rows.items()}})

    def passages_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            places, hashes = [], []
            for words, hits in zip(_words(batch["text"]), batch["found"].to_pylist()):
                known = word_hashes(words)
                hit = np.isin((sequence_hashes(known, BLOCK) & _RUN_BITS).astype(np.uint32), np.frombuffer(hits, np.uint32))
                near = np.convolve(hit, np.ones(PASSAGE - BLOCK + 1, int))[PASSAGE - BLOCK:][:max(0, len(known) - PASSAGE + 1)]
                places.append(np.flatnonzero(near).astype(np.uint32))
                hashes.append(sequence_hashes(known, PASSAGE)[places[-1]])
            rows = _pack(batch["id"].to_numpy(), np.array([len(p) for p in places]), np.concatenate(hashes), buckets,
                         starts=np.concatenate(places))
            rows["hashes"] = [h.tobytes() for h in rows["hashes"]]
            yield pa.record_batch({"bucket": pa.array(rows.pop("bucket"), pa.int32()), **{
                k: pa.array(v, pa.binary()) for k, v in rows.items()}})

    texts = texts.where("id is not null and text is not null")
    runs = texts.mapInArrow(runs_of, "bucket int, ids binary, sizes binary, hashes binary")
    hits = _found_by_text(runs, _hits, buckets)
    passages = texts.mapInArrow(_squeezed, "id long, text binary").join(hits, "id").mapInArrow(
        passages_of, "bucket int, ids binary, sizes binary, hashes binary, starts binary")
    return _found_by_text(passages, _later, buckets)


def _keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        out = []
        for words, starts in zip(_words(batch["text"]), batch["found"].to_pylist()):
            if starts:
                edges = np.zeros(len(words) + 1, int)
                at = np.frombuffer(starts, np.uint32)
                at = at[at + PASSAGE <= len(words)]
                np.add.at(edges, at, 1)
                np.add.at(edges, at + PASSAGE, -1)
                kept = [w for w, covered in zip(words, np.cumsum(edges)) if not covered]
            else:
                kept = words
            out.append((len(words), len(words) - len(kept), b" ".join(kept)))
        n, removed, kept = zip(*out)
        yield pa.record_batch({"id": batch["id"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(
            removed, pa.int64()), "text": pa.array(kept, pa.binary())})


def _numbered(docs: DataFrame, key: str, text: str, out: str) -> tuple[DataFrame, DataFrame | None, int]:
    """The texts with a number for each document, the key of each number, and the size of all texts.

    Whole-number keys serve as they are, and need no table, unless some key has several texts. Otherwise
    documents are numbered in the order of their keys, and of a checksum of their texts for equal keys.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    mark = F.xxhash64("text")
    keys = rows.select("key", mark.alias("mark"), F.octet_length("text").alias("size")).groupBy("key").agg(
        F.min("mark").alias("a"), F.max("mark").alias("b"), F.sum("size").alias("size"))
    several = F.coalesce(F.max(F.col("key").isNotNull() & (F.col("a") != F.col("b"))), F.lit(False))
    size, mixed_keys = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), several).first()
    if not mixed_keys and docs.schema[key].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint"):
        return rows.select(F.col("key").cast("long").alias("id"), "text"), None, size
    documents = save_and_reload(rows.sparkSession, rows.where("key is not null").select(
        "key", mark.alias("mark")).distinct(), f"{out}/documents")
    numbers = save_and_reload(rows.sparkSession, global_position(documents, ["key", "mark"], "id"), f"{out}/numbers")
    texts = rows.withColumn("mark", mark).join(numbers, ["key", "mark"], "left").select("id", "text")
    return save_and_reload(rows.sparkSession, texts, f"{out}/texts"), numbers.select("id", "key"), size


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_words, n_removed, text`` of every document; ``text`` has the kept words joined by single spaces.

    A word is removed if it lies in a passage of 20 words that also begins in a document with a
    smaller key, or earlier in its own. All passages are judged on the texts as they were given.
    Null texts have no words. Rows with the same key and text count as one document. Rows with the same
    key and other texts are documents of their own, in an order that follows from their texts. Rows
    without a key are neither changed nor compared.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "repeats")
    texts, keys, size = _numbered(docs, key, text, out)
    starts = save_and_reload(spark, repeated_starts(texts, size // BUCKET_BYTES + 1), f"{out}/starts")
    kept = texts.mapInArrow(_squeezed, "id long, text binary").join(starts, "id", "left").mapInArrow(
        _keep, "id long, n_words long, n_removed long, text binary")
    kept = kept.withColumn("key", F.col("id")) if keys is None else kept.join(keys, "id", "left")
    return kept.select(F.col("key").alias(key), "n_words", "n_removed", F.col("text").cast("string").alias("text"))
