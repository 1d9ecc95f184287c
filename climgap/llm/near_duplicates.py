"""Link documents whose sets of five-word sequences are 75 % equal or more.

Each different set gets a signature of 64 symbols of 16 bits: the smallest value of its
sequences under 64 hash functions. Two sets agree in each symbol with a chance equal to their
similarity, so similar sets differ in at most ``FARTHEST`` symbols (one pair in 100,000 at
exactly 75 % differs in more). Signatures are cut into 16 chunks of 4. With 31 differences,
one chunk has one at most; so every choice of three symbols of a chunk is a key, and all
pairs of signatures within the distance share a key.

A key may be held by thousands of near copies. These are not paired with each other. First
each set is compared with one centre among those that share its keys, which joins most of a
group; for keys with many sets, sums over all of them tell the centre, so no task holds them. Then groups that share a key but are not yet joined are gathered, and their sets are
compared in blocks, which give fewer links than they have sets. Links are always confirmed
on the full sets.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgap.llm.components import components
from climgap.llm.words import mixed, sequence_hashes, whole_number, word_hashes
from climgap.plans.common import save_and_reload
from climgap.session import new_run_dir

WORDS = 5
SYMBOLS, CHUNKS, CHUNK_ERRORS = 64, 16, 1
FARTHEST = CHUNKS * (CHUNK_ERRORS + 1) - 1
# One bit of each symbol is compared before the sets are; similar sets differ in more with a chance of one in 100,000.
FARTHEST_BITS = 22
# About how many sets are compared with each other in one task: two blocks of half as many.
BLOCK = 2_048

_FACTORS = mixed(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mixed(np.arange(1001, SYMBOLS + 1001, dtype=np.uint64))


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of the different word sequences of a text, A-Z lower-cased; short texts are one sequence."""
    words = (text or b"").lower().split()
    return np.unique(sequence_hashes(word_hashes(words), min(WORDS, len(words)))) if words else np.empty(0, np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The 64 symbols of a set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max)
    for i in range(0, len(hashes), 4096):
        np.minimum(least, (hashes[i:i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return (mixed(least) >> np.uint64(48)).astype(np.uint16)


def keys_of(signatures: np.ndarray) -> np.ndarray:
    """A row of keys for each row of symbols: every choice of a chunk's symbols without the allowed errors."""
    chunks = signatures.reshape(len(signatures), CHUNKS, -1).astype(np.uint64)
    size = chunks.shape[2]
    out = []
    for choice, places in enumerate(combinations(range(size), size - CHUNK_ERRORS)):
        key = np.broadcast_to(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(size) + np.uint64(choice), chunks.shape[:2])
        for place in places:
            key = key << np.uint64(16) | chunks[:, :, place]
        out.append(key)
    return np.concatenate(out, axis=1).view(np.int64)


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t) for t in batch["text"].to_pylist()]
        signs = [signature(s) if len(s) else None for s in sets]
        yield pa.record_batch({
            "id": batch["id"], "n": pa.array([len(s) for s in sets], pa.int64()),
            "same": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
            "sign": pa.array([None if s is None else s.tobytes() for s in signs], pa.binary()),
            "bits": pa.array([None if s is None else int(np.packbits(s & 1).view(np.int64)[0]) for s in signs], pa.int64())})


def _spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each key of a signature; other columns are repeated."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            keys = keys_of(np.frombuffer(b"".join(part["sign"].to_pylist()), np.uint16).reshape(-1, SYMBOLS))
            row = np.repeat(np.arange(part.num_rows), keys.shape[1])
            rest = {c: part[c].take(pa.array(row)) for c in part.schema.names if c != "sign"}
            yield pa.record_batch({"key": pa.array(keys.ravel()), **rest})


def _groups(batches: Iterable[pa.RecordBatch], names: list[str], by: int = 1) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows with equal first ``by`` columns and two rows or more."""
    held = [np.empty(0, np.int64)] * len(names)
    for batch in (*batches, None):
        if batch is not None:
            held = [np.concatenate([h, batch[c].to_numpy(zero_copy_only=False)]) for h, c in zip(held, names)]
        n = len(held[0])
        if not n:
            continue
        change = np.flatnonzero(np.any([h[1:] != h[:-1] for h in held[:by]], axis=0)) + 1
        edges = np.concatenate([[0], change, [n]] if batch is None else [[0], change])
        for i in np.flatnonzero(np.diff(edges) > 1):
            yield [h[edges[i]:edges[i + 1]] for h in held]
        held = [h[edges[-1]:] for h in held]


def _batches(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Gather many short columns into Arrow batches."""
    held, size = [], 0
    for columns in rows:
        held.append(columns)
        size += len(columns[0])
        if size > 50_000:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*held)], names)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits 64-bit numbers differ."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def _centres(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set that has another within reach under one key: a centre to compare it with, and their distance.

    The centre is the set closest to what most of the group agree on. It is itself compared with its nearest.
    """
    def find():
        for _, ids, bits in _groups(batches, ["key", "id", "bits"]):
            if len(ids) == 2:
                far = _apart(bits, bits[::-1])
                if far[0] <= FARTHEST_BITS and ids[0] != ids[1]:
                    yield ids, ids[::-1], far
                continue
            ones = np.unpackbits(np.ascontiguousarray(bits).view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0) * 2 > len(bits)
            off = _apart(bits, np.packbits(ones).view(np.int64))
            centre = np.lexsort((ids, off))[0]
            far = _apart(bits, bits[centre])
            other = ids != ids[centre]
            if not other.any():
                continue
            near = np.flatnonzero(other)[np.argmin(far[other])]
            to = np.full(len(ids), ids[centre])
            to[~other], far[~other] = ids[near], far[near]
            reach = far <= FARTHEST_BITS
            for i in np.flatnonzero(~reach):  # not near the centre, but perhaps near another
                if not reach[i]:
                    near = (_apart(bits, bits[i]) <= FARTHEST_BITS) & (ids != ids[i])
                    reach |= near
                    reach[i] = near.any()
            yield ids[reach], to[reach], far[reach]

    return _batches(find(), ["id", "to", "far"])


def _centres_of_hot(rows: DataFrame) -> DataFrame:
    """The same for keys with many sets, whose rows stay spread: every set is compared with its key's centre."""
    places = range(SYMBOLS)
    sums = rows.groupBy("key").agg(F.count(F.lit(1)).alias("c"), *[
        F.sum(F.shiftright("bits", i).bitwiseAND(F.lit(1))).alias(f"b{i}") for i in places])
    common = functools.reduce(Column.bitwiseOR, [F.when(F.col(f"b{i}") * 2 > F.col("c"), F.shiftleft(
        F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")) for i in places])

    def apart(other: str) -> Column:
        return F.bit_count(F.col("bits").bitwiseXOR(F.col(other))).cast("long")

    centres = rows.join(sums.select("key", common.alias("common")), "key").groupBy("key").agg(
        F.min(F.struct(apart("common").alias("off"), "id", "bits")).alias("centre")).select(
        "key", F.col("centre.id").alias("to"), F.col("centre.bits").alias("middle"))
    # A centre would rather be compared with that of another key than with itself.
    return rows.join(centres, "key").select("id", "to", F.when(F.col("id") == F.col("to"), SYMBOLS).otherwise(
        apart("middle")).alias("far"))


def _open_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Under each key, links between the joined groups that hold sets which may be similar to each other's."""
    def find():
        for _, _, bits, joined, n in _groups(batches, ["key", "block", "bits", "joined", "n"], 2):
            groups, at, sizes = np.unique(joined, return_inverse=True, return_counts=True)
            met = np.zeros(len(groups), bool)
            for i in np.flatnonzero(at != np.argmax(sizes)):
                fits = _may_match(bits, joined, n, i)
                if fits.any():
                    met[at[fits]] = met[at[i]] = True
            if met.any():
                # The largest group is the same under most keys, so that most links are alike and few stay.
                linked = groups[met][np.argsort(-sizes[met], kind="stable")]
                yield np.full(len(linked) - 1, linked[0]), linked[1:]

    return _batches(find(), ["a", "b"])


def _may_match(bits: np.ndarray, joined: np.ndarray, n: np.ndarray, i: int) -> np.ndarray:
    """Which sets are in another group than set ``i`` and near enough to it in signature and size."""
    return (joined != joined[i]) & (4 * np.minimum(n, n[i]) >= 3 * np.maximum(n, n[i])) & (_apart(bits, bits[i]) <= FARTHEST_BITS)


def _links_between(table: pa.Table) -> pa.Table:
    """Links that join sets of different groups, confirmed on the full sets; groups once joined are not linked again."""
    ids, bits, joined, n = (table[c].to_numpy() for c in ("id", "bits", "joined", "n"))
    joined = joined.copy()
    sets = table["set"].combine_chunks()
    _, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    starts = np.cumsum(n) - n
    _, at, sizes = np.unique(joined, return_inverse=True, return_counts=True)
    held, out = np.zeros(codes.max() + 1, bool), [(ids[:0], ids[:0])]
    for i in np.flatnonzero(at != np.argmax(sizes)):
        fits = _may_match(bits, joined, n, i)
        if fits.any():
            own = codes[starts[i]:starts[i] + n[i]]
            held[own] = True
            common = np.add.reduceat(held[codes], starts, dtype=np.int64)
            held[own] = False
            linked = np.flatnonzero(fits & (100 * common >= 75 * (n + n[i] - common)))
            linked = linked[np.unique(joined[linked], return_index=True)[1]]
            out.append((np.full(len(linked), ids[i]), ids[linked]))
            joined[np.isin(joined, joined[linked])] = joined[i]
    a, b = map(np.concatenate, zip(*out))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _in_blocks(rows: DataFrame, counts: DataFrame, by: str) -> DataFrame:
    """Deal the rows of each ``by`` into blocks so that every two blocks meet in one task; ``counts`` has ``c``, their number."""
    own = F.pmod(F.xxhash64("id"), F.col("_blocks"))
    other = F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)
    return rows.join(counts.select(by, F.ceil(F.col("c") / (BLOCK // 2)).alias("_blocks")), by).withColumn(
        "block", F.explode(F.transform(other, lambda i: F.least(i, own) * (1 << 20) + F.greatest(i, own)))).drop("_blocks")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    one = pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
    both = one.join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= 75 * (F.size("x") + F.size("y") - common)).select("a", "b")


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            yield pa.record_batch({"id": part["id"], "set": pa.array(
                [shingles(t).view(np.int64) for t in part["text"].to_pylist()], pa.list_(pa.int64()))})


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_shingles, component_id, kept`` of every document.

    ``component_id`` is the smallest key that can be reached over links, and ``kept`` is true for the
    document with that key. Texts that are null or have no words link with nothing. Rows with one key
    count as one document with all their texts. A row without a key is linked with nothing, and kept.
    Keys are whole numbers; others are refused with an error.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "near-duplicates")
    texts = docs.select(whole_number(docs, key).alias("id"), F.col(text).cast("binary").alias("text"))
    seen = save_and_reload(spark, texts.mapInArrow(
        _describe, "id long, n long, same binary, sign binary, bits long"), f"{run}/signatures")
    # Equal sets are one class, which its smallest document stands for.
    classes = save_and_reload(spark, seen.where("id is not null and n > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.first("sign").alias("sign"), F.first("bits").alias("bits"), F.first("n").alias("n")),
        f"{run}/classes")

    keyed = classes.select("id", "bits", "sign").mapInArrow(_spread, "key long, id long, bits long")
    hot = save_and_reload(spark, keyed.groupBy("key").count().where(F.col("count") > BLOCK).select("key"), f"{run}/hot-keys")
    hot_rows = save_and_reload(spark, keyed.join(hot, "key"), f"{run}/hot-rows")
    centres = keyed.join(hot, "key", "left_anti").repartition("key").sortWithinPartitions("key").mapInArrow(
        _centres, "id long, to long, far long").unionByName(_centres_of_hot(hot_rows))
    active = save_and_reload(spark, centres.groupBy("id").agg(F.min(F.struct("far", "to")).alias("best")).select(
        "id", F.col("best.to").alias("to")), f"{run}/active")
    sets = save_and_reload(spark, texts.join(active.select("id"), "id").mapInArrow(
        _full_sets, "id long, set array<long>").dropDuplicates(["id"]), f"{run}/sets")
    found = save_and_reload(spark, _similar(active.select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias(
        "b")).where("a < b").distinct(), sets), f"{run}/first-links")
    joined = save_and_reload(spark, components(found), f"{run}/first-components")

    # Groups that share a key and are not joined yet, gathered so that each full set is sent to few tasks.
    left = active.select("id").join(classes, "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "id", "bits", "sign", F.coalesce("component", "id").alias("joined"), "n")
    rows = left.mapInArrow(_spread, "key long, id long, bits long, joined long, n long")
    shared = rows.groupBy("key").agg(F.min("joined").alias("x"), F.max("joined").alias("y"), F.count(
        F.lit(1)).alias("c")).where("x < y")
    meeting = _in_blocks(rows, shared, "key").select("key", "block", "id", "bits", "joined", "n").repartition(
        "key", "block").sortWithinPartitions("key", "block").mapInArrow(_open_links, "a long, b long")
    places = save_and_reload(spark, left.drop("sign").join(components(meeting).select(
        F.col("node").alias("joined"), F.col("component").alias("place")), "joined"), f"{run}/places")
    more = _in_blocks(places, places.groupBy("place").agg(F.count(F.lit(1)).alias("c")), "place").join(
        sets, "id").groupBy("place", "block").applyInArrow(_links_between, "a long, b long")
    links = save_and_reload(spark, found.unionByName(more), f"{run}/links")

    whole = components(links)
    groups = classes.select("same", "id").join(whole.withColumnRenamed("node", "id"), "id", "left").select(
        "same", F.coalesce("component", "id").alias("component"))
    out = seen.join(groups, "same", "left").select(F.col("id"), F.col("n").alias("n_shingles"), F.coalesce(
        "component", "id").alias("component_id"))
    return out.select(F.col("id").alias(key), "n_shingles", "component_id", F.coalesce(
        F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with all its columns; documents without a key stay."""
    dropped = near_duplicates(docs, key, text).where("not kept").select(F.col(key).alias("_dropped")).distinct()
    return docs.join(dropped, docs[key].cast("long") == dropped["_dropped"], "left_anti")
