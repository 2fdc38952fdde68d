"""Packing documents into sequences as they come, with a fixed number of open windows.

Each partition of the table keeps a few open windows. A document goes to the one that it fills best.
If it fits none, the fullest one is topped up with the document's first tokens and goes out, and the
rest is placed in the same way. So a sequence that goes out is full, and at most one cut is made for it.

What the windows hold when a partition ends is laid end to end. Full sequences go out, and the
rest is cut into chunks whose lengths are different powers of two. In the end, the chunks of all
partitions are merged: in order of falling length they fill sequences without another cut. Only the
last sequence may stay short; it is split into ones of power-of-two lengths, which need no padding.

A null or empty text is one end token. Repeated rows are packed once each. A longer document fills
several sequences. An empty table gives an empty result. Memory holds the open windows, one batch of
texts and the pieces made from it. Only the counts of the chunks by length reach Spark's driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.packing import text_tokenizer
from tenantflow.llm.texts import slices, stored

MAX_TOKENS = 2048
OPEN_WINDOWS = 32
PIECES = (
    "doc bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, chunk bigint"
)
#: Document, start, token ids and number of tokens of the whole document.
Piece = tuple[int | None, int, np.ndarray, int]


class OpenWindows:
    """A fixed number of windows, each a list of pieces; ``out`` holds those that are full."""

    def __init__(self, most: int, capacity: int):
        self.most, self.capacity = most, capacity
        self.windows: list[list[Piece]] = [[] for _ in range(most)]
        #: Free tokens and number of each window in use, in order; the others are unused.
        self.free: list[tuple[int, int]] = []
        self.unused = list(range(most))
        self.out: list[list[Piece]] = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            left = len(ids) - start
            if left >= self.capacity:
                self.out.append([(doc, start, ids[start : start + self.capacity], len(ids))])
                start += self.capacity
                continue
            at = bisect_left(self.free, (left, -1))
            if at < len(self.free):
                free, window = self.free.pop(at)
            elif self.unused:
                free, window = self.capacity, self.unused.pop()
            else:  # fits none: top up the fullest
                free, window = self.free.pop(0)
            taken = min(free, left)
            # A copy, so that a window doesn't hold on to all ids of a long document.
            self.windows[window].append((doc, start, ids[start : start + taken].copy(), len(ids)))
            start += taken
            if taken < free:
                insort(self.free, (free - taken, window))
            else:
                self.out.append(self.windows[window])
                self.windows[window] = []
                self.unused.append(window)

    def rest(self) -> Iterator[tuple[int, list[Piece]]]:
        """Lengths and pieces of what is left: full sequences, then chunks by falling powers of two."""
        pieces = [piece for _, window in self.free for piece in self.windows[window]]
        left = sum(len(p[2]) for p in pieces)
        pieces.reverse()
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            chunk, room = [], size
            while room:
                doc, start, ids, total = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                chunk.append((doc, start, ids, total))
                room -= len(ids)
            yield size, chunk
            left -= size


def placed_pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = MAX_TOKENS, open_windows: int = OPEN_WINDOWS, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its place, for ``merge_leftovers``.

    ``token_ids`` is binary: unsigned little-endian 32-bit integers. Each document ends with
    ``end_id`` and has ``doc_tokens`` in all. ``chunk`` is the length of the chunk that is left over.
    ``capacity`` is a power of two.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, windows = text_tokenizer(tokenizer), OpenWindows(open_windows, capacity)
        names, kinds = zip(*(x.split() for x in PIECES.split(", ")), strict=True)
        types = [pa.binary() if k == "binary" else pa.int64() for k in kinds]
        number = TaskContext.get().partitionId() << 32

        def rows(sequences: list[tuple[int | None, list[Piece]]]) -> pa.RecordBatch:
            nonlocal number
            made = []
            for chunk, pieces in sequences:
                offset = 0
                for doc, start, ids, total in pieces:
                    made.append((doc, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset, chunk))
                    offset += len(ids)
                number += 1
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)], names)

        for batch in batches:
            done = 0
            for part in slices(batch.column(1)):
                for doc, value in zip(batch.column(0).slice(done, len(part)).to_pylist(), part.to_pylist(), strict=True):
                    windows.add(doc, np.append(encode(value or ""), end_id))
                done += len(part)
                if windows.out:
                    yield rows([(None, pieces) for pieces in windows.out])
                    windows.out = []
        left = [(None if size == capacity else size, pieces) for size, pieces in windows.rest()]
        if left:
            yield rows(left)

    return docs.select(F.col(id).cast("bigint"), F.col(text)).mapInArrow(pack, PIECES).withColumnRenamed("doc", id)


def merge_leftovers(pieces: DataFrame, capacity: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with their final ``sequence_id`` and ``offset``, and without ``chunk``.

    A chunk starts at a multiple of its own length if all longer ones come first. So none crosses
    the end of a sequence, nor one of the power-of-two parts that the last sequence is split into.
    """
    pieces = stored(pieces, "placed-pieces")
    chunks = pieces.where("chunk IS NOT NULL AND offset = 0").select("sequence_id", "chunk")
    counts = dict(chunks.groupBy("chunk").count().collect())  # a row for each power of two
    before, total = {}, 0
    for size in sorted(counts, reverse=True):
        before[size], total = total, total + size * counts[size]
    first = F.lit(0).cast("bigint")
    for size, place in before.items():
        first = F.when(F.col("chunk") == size, F.lit(place).cast("bigint")).otherwise(first)
    # A partition leaves at most one chunk of each length, so these windows stay small.
    nth = F.row_number().over(Window.partitionBy("chunk").orderBy("sequence_id")) - 1
    position = chunks.select("sequence_id", (first + nth * F.col("chunk")).alias("position"))
    # Ends of the sequences that the last one is split into.
    starts, last = [], total - total % capacity
    for bit in reversed(range(capacity.bit_length())):
        if total % capacity >> bit & 1:
            starts.append(last)
            last += 1 << bit
    begin = F.col("position") - F.col("position") % capacity
    for start in starts:
        begin = F.when(F.col("position") >= start, F.lit(start).cast("bigint")).otherwise(begin)
    merged = position.select("sequence_id", (-1 - begin).alias("merged"), (F.col("position") - begin).alias("shift"))
    moved = pieces.where("chunk IS NOT NULL").join(merged, "sequence_id")
    moved = moved.withColumn("sequence_id", F.col("merged")).withColumn("offset", F.col("offset") + F.col("shift"))
    return pieces.where("chunk IS NULL").drop("chunk").unionByName(moved.drop("chunk", "merged", "shift"))
