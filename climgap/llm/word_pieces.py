"""Encode texts as word pieces of a sentencepiece vocabulary that was built by merging, and decode them.

A text starts as single characters. All neighbouring pairs that form a piece of the vocabulary
stand on an agenda; the one with the best score is merged first, the leftmost among equals, and
the merged symbol forms new pairs with its neighbours. Characters that are no piece are written
as bytes. Hardly any vocabulary has pieces that reach from one word into the next. No merge then
does either, so each different word is worked out once and remembered.

The sentencepiece library checks the results: for each slice of an Arrow batch it encodes the
words that were new there, and it decodes all ids. Each row says whether both agree.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how pieces write a space
# Ways to cut a text where no piece of a vocabulary reaches over; the first that holds for all pieces is taken.
PARTS = tuple(re.compile(pattern, re.DOTALL) for pattern in (
    rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:[^\w{SPACE}]|[\d_¹²³])+)|{SPACE}+",  # letters apart from other signs
    f"{SPACE}*[^{SPACE}]+|{SPACE}+",  # before spaces
    ".+"))
# Longer words are rare and not remembered; the memory is emptied when it holds this many words.
LONGEST_KNOWN, MOST_KNOWN = 40, 1_000_000
# Characters of text that are encoded at a time, in whole texts.
SLICE_CHARS = 2_000_000

codecs.register_error("each byte", lambda e: ("�", e.start + 1))


class MergeVocabulary(dict):
    """The pieces of a model; as a dictionary, the ids of every word seen so far."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        plain = [i for i in ids if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [i for i in ids if self.library.is_byte(i)]
        if len(self.byte_ids) != 256 or any(map(self.library.is_unused, ids)):
            raise ValueError("the vocabulary must have a piece for every byte and no unused pieces")
        # A character of no piece can't merge with a word behind it, so the library can encode words that start within a text.
        used = set("".join(self.ids))
        self.mark = next(c for c in map(chr, range(10, 0x10000)) if c not in used and self.library.normalize(c).endswith(c))
        self.marked = len(self.library.encode(self.mark))
        self.new: dict[str, tuple[int, ...]] = {}
        self.differing: set[str] = set()
        self.parts = next(p for p in PARTS if all(p.fullmatch(piece) and p.findall(piece) == [piece] for piece in self.ids))
        self.bytes_of = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([byte])
        unknown = [i for i in ids if self.library.is_unknown(i)]
        for i in unknown:
            self.bytes_of[i] = self.library.decode([i]).encode()
        # Most models put a space before each text, which decoding takes away again.
        self.adds_space = self.library.normalize("a").startswith(SPACE)
        self.other_spaces = {self.byte_ids[32], *unknown}

    def __missing__(self, word: str) -> tuple[int, ...]:
        pieces = self.merged(word)
        try:
            ids = tuple(map(self.ids.__getitem__, pieces))
        except KeyError:
            ids = tuple(i for piece in pieces for i in (
                (self.ids[piece],) if piece in self.ids else map(self.byte_ids.__getitem__, piece.encode())))
        self.new[word] = ids
        if len(word) <= LONGEST_KNOWN:
            if len(self) >= MOST_KNOWN:
                self.clear()
            self[word] = ids
        return ids

    def merged(self, word: str) -> list[str]:
        """The symbols of a word after all merges."""
        symbols, end, scores = list(word), len(word), self.scores
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(-scores[pair], i, i + 1, pair) for i, pair in enumerate(map(add, word, word[1:])) if pair in scores]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            # A pair is out of date once one of its symbols has been merged with another.
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            following, previous = after[right], before[left]
            after[left], after[right] = following, -1
            if following < end:
                before[following] = left
                if (longer := pair + symbols[following]) in scores:
                    heappush(agenda, (-scores[longer], left, following, longer))
            if previous >= 0 and (longer := symbols[previous] + pair) in scores:
                heappush(agenda, (-scores[longer], previous, left, longer))
        return [s for s in symbols if s]

    def words(self, text: str) -> list[str]:
        return self.parts.findall(self.library.normalize(text))

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, self.words(text))))

    def check(self) -> None:
        """Let the library encode all words since the last check, and note those that it encodes otherwise."""
        theirs = self.library.encode([self.mark + word for word in self.new], num_threads=1)
        self.differing.update(w for (w, ids), other in zip(self.new.items(), theirs) if list(ids) != other[self.marked:])
        self.new.clear()

    def agrees(self, text: str) -> bool:
        return not self.differing or self.differing.isdisjoint(self.words(text))

    def decode(self, ids: list[int]) -> str:
        data = b"".join(map(self.bytes_of.__getitem__, ids))
        if self.adds_space and data[:1] == b" " and next(i for i in ids if self.bytes_of[i]) not in self.other_spaces:
            data = data[1:]
        return data.decode("utf-8", "each byte")


@lru_cache(maxsize=1)
def vocabulary_of(model: bytes) -> MergeVocabulary:
    """The vocabulary of a model, which a worker keeps for its next tasks."""
    return MergeVocabulary(model)


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``SLICE_CHARS`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= SLICE_CHARS:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def with_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids, decoded, as_library`` of every document.

    ``ids`` are the pieces of the text, without marks for its begin and end; ``decoded`` is the text
    that they give back, and ``as_library`` tells whether the sentencepiece library gives the same ids
    for each word and the same text. Null texts count as empty and have no ids. Repeated rows are each encoded; other columns
    are not read. Bytes that are not UTF-8 count as one replacement character each. The model file is
    read where this function is called and its content, well under a megabyte or two, goes with the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = vocabulary_of(model)
        for batch in batches:
            texts = [(t or b"").decode("utf-8", "each byte") for t in batch["text"].to_pylist()]
            for start, stop in _slices(texts):
                part = texts[start:stop]
                ids = list(map(vocabulary.encode, part))
                decoded = list(map(vocabulary.decode, ids))
                vocabulary.check()
                same = [vocabulary.agrees(t) and own == other for t, own, other in zip(
                    part, decoded, vocabulary.library.decode(ids, num_threads=1))]
                edges = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                flat = np.fromiter(chain.from_iterable(ids), np.int32, edges[-1])
                yield pa.record_batch({
                    "key": batch["key"].slice(start, stop - start), "ids": pa.ListArray.from_arrays(edges, flat),
                    "decoded": pa.array(decoded, pa.string()), "as_library": pa.array(same)})

    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, decoded string, as_library boolean").withColumnRenamed("key", key)
