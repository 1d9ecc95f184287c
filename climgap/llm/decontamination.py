"""Find benchmark items in documents, allowing for small edits.

An item with an error budget of ``k`` edits is cut into ``k + 1`` pieces. Wherever the item
occurs with at most ``k`` edits, one piece is untouched. So all pieces are looked up at
once in one pass over the text, and only the places around a hit are verified, with the
edit distance computed a column at a time in the bits of one number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
# Documents are not dropped for holding an item shorter than this.
SHORTEST_PROOF = 20
# Characters of benchmark items that are sent to the tasks at a time.
BLOCK_CHARS = 8_000_000

Item = tuple[object, str]


def plain(text: str | None) -> str:
    """Lower case, with one space for every run of white space."""
    return " ".join(text.lower().split()) if isinstance(text, str) else ""


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part first ends."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    more, less, now = every, 0, len(item)
    best = (now, 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & more) + more) ^ more) | same
        up, down = less | (every & ~(across | more)), more & across
        now += bool(up & top) - bool(down & top)
        if now < best[0]:
            best = (now, end)
        up, down = up << 1 & every, down << 1 & every
        stay = same | less
        more, less = down | (every & ~(stay | up)), up & stay
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word runs on over the start or the end of a part of a text."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


class ItemFinder:
    """Looks up a set of items in texts."""

    def __init__(self, items: Sequence[Item], error_share: float):
        self.items = [(key, item, int(len(item) * error_share)) for key, item in items]
        where: dict[str, list[tuple[int, int]]] = {}
        for i, (_, item, errors) in enumerate(self.items):
            for at, piece in pieces(item, errors):
                where.setdefault(piece, []).append((i, at + len(piece)))
        self.lookup = ahocorasick.Automaton()
        for piece, places in where.items():
            self.lookup.add_word(piece, places)
        self.lookup.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[object, int, int]]:
        """Key, distance and end of the best match of each item that occurs in a plain text."""
        best: dict[int, tuple[int, int]] = {}
        tried: dict[int, int] = {}
        for last, places in self.lookup.iter(text) if self.items else ():
            for i, after in places:
                start = last + 1 - after
                _, item, errors = self.items[i]
                if best.get(i, (1,))[0] == 0:
                    continue
                if not errors:
                    if stands_alone(text, start, start + len(item)):
                        best[i] = (0, start + len(item))
                elif start >= 0 and text.startswith(item, start):
                    best[i] = (0, start + len(item))
                elif tried.get(i) != start:
                    tried[i] = start
                    first = max(0, start - errors)
                    distance, end = nearest(item, text[first:start + len(item) + errors])
                    if distance <= errors:
                        best[i] = min(best.get(i, (errors + 1, 0)), (distance, first + end))
        for i, (distance, end) in best.items():
            yield self.items[i][0], distance, end


def item_blocks(benchmark: DataFrame, key: str, text: str, block_chars: int, shortest: int = 1) -> Iterator[list[Item]]:
    """The items of ``shortest`` characters or more in blocks of about ``block_chars``, each read when it is wanted."""
    items = benchmark.select(F.col(key).alias("key"), F.col(text).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = total // block_chars + 1
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == block).collect()
        yield [(r["key"], t) for r in rows if len(t := plain(r["text"])) >= shortest]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
                      key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """A row for each item that occurs in a document: ``key, item_key, distance, end``.

    An item may differ in ``error_share`` of its characters; case and white space do not
    count. ``distance`` is the number of edits of the best match and ``end`` the place after
    it in the text written with single spaces. Items too short for any edit are found only as
    whole words. Null and empty texts match nothing.
    Large benchmarks are taken in blocks, each with a pass over the documents.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()
    found = None
    for items in item_blocks(benchmark, item_key, item_text, block_chars):
        def search(frames: Iterable[pd.DataFrame], items=items):
            finder = ItemFinder(items, error_share)
            for frame in frames:
                out = [(k, *m) for k, value in zip(frame["key"], frame["text"]) for m in finder.matches(plain(value))]
                if out:
                    yield pd.DataFrame(out, columns=["key", "item", "distance", "end"])

        part = texts.mapInPandas(search, f"key {kinds[0]}, item {kinds[1]}, distance int, end long")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"key": key, "item": item_key})


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, text: str = "text",
                      item_text: str = "text", block_chars: int = BLOCK_CHARS, shortest: int = SHORTEST_PROOF) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Items under ``shortest`` characters drop no document: an answer such as "yes" stands in many texts
    that have nothing to do with the benchmark. :func:`benchmark_matches` lists them all the same.
    """
    def without(items: Sequence[Item]) -> Column:
        @F.pandas_udf("boolean")
        def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = ItemFinder(items, error_share)
            for series in texts:
                yield pd.Series([next(finder.matches(plain(t)), None) is None for t in series], dtype=bool)

        return clean(F.col(text))

    for items in item_blocks(benchmark, item_text, item_text, block_chars, shortest):
        docs = docs.where(without(items))
    return docs
