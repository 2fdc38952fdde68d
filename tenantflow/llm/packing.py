"""Packing tokenised documents into sequences of bounded length.

Best-two-fit: a sequence is filled with the longest pieces that still fit; then its shortest piece
gives way to two unpacked pieces if they fill the gap more tightly. The plan needs only how many
pieces there are of each length, which is bounded by the sequence length, so the driver makes it for
any number of documents. Pieces then find their places by their rank among those of equal length,
which follows from counts by task: the token ids themselves are not shuffled.

A null or empty text is one piece that holds just the end token. Repeated rows are packed once
each. Longer documents are cut into full sequences after a first piece with the rest.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from tenantflow.llm.byte_bpe import PATTERN
from tenantflow.llm.texts import slices, small, stored
from tenantflow.llm.token_counts import byte_letters

MAX_TOKENS = 2048
#: Tasks whose counts of pieces by length, some 16 kB each, may be sent to all tasks.
BROADCAST_TASKS = 10_000


class TextTokenizer:
    """Token ids as ``tokenizers`` gives them for a byte-level BPE file with the usual split pattern.

    tiktoken does the merging, several times as fast, with the same vocabulary. It knows no added
    tokens, so texts in which one is written go to ``tokenizers``.
    """

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.added = [t["content"] for t in spec["added_tokens"]]
        to_byte = {letter: byte for byte, letter in byte_letters().items()}
        ranks = {bytes(map(to_byte.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in self.added}
        self.fast = tiktoken.Encoding("file", pat_str=PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def whole(self) -> Tokenizer:
        """Read only where a text needs it, as it takes more memory than the rest."""
        return Tokenizer.from_file(self.path)

    def __call__(self, text: str) -> np.ndarray:
        if any(a in text for a in self.added):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
        try:
            return self.fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # white space too long for its pattern engine
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)


@cache
def text_tokenizer(path: str) -> TextTokenizer:
    return TextTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text", max_tokens: int = MAX_TOKENS, end_id: int = 0) -> DataFrame:
    """The documents' pieces: the columns ``keep``, ``piece``, ``start``, ``length``, ``token_ids``.

    ``token_ids`` is binary: unsigned little-endian 32-bit integers, ``end_id`` after each document.
    """

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,token_ids:binary>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encode, counts, rows = text_tokenizer(tokenizer), [0], []
        for value in (t for part in slices(texts) for t in part.to_pylist()):
            ids = np.append(encode(value or ""), end_id).astype("<u4")
            cuts = range(len(ids) % max_tokens, len(ids), max_tokens)
            starts = [*([0] if len(ids) % max_tokens else []), *cuts]
            for k, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                rows.append((k, start, stop - start, ids[start:stop].tobytes()))
            counts.append(len(rows))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        made = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["piece", "start", "length", "token_ids"])
        return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), made)

    return docs.select(*keep, F.explode(pieces(F.col(text))).alias("made")).select(*keep, "made.*")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Contents of the sequences: lengths, longest first, and how many sequences are filled so."""
    left = Counter({n: c for n, c in counts.items() if c})
    present = sum(1 << n for n in left)

    def longest(gap: int, taken: Counter) -> int:
        """The greatest length of at most ``gap`` of which a piece is left, or 0."""
        mask = present & ((2 << gap) - 1)
        while mask:
            n = mask.bit_length() - 1
            if left[n] > taken[n]:
                return n
            mask ^= 1 << n
        return 0

    plan = []
    while present:
        taken: Counter = Counter()
        gap = capacity
        while gap and (n := longest(gap, taken)):
            taken[n] += 1
            gap -= n
        if gap and taken:
            least = min(taken)
            room, best = gap + least, (least, 0, 0)
            for first in range(room // 2, room):
                if left[first] > taken[first] and first + (room - first) > best[0]:
                    second = longest(min(first, room - first), taken + Counter([first]))
                    best = max(best, (first + second, first, second)) if second else best
                    if best[0] == room:
                        break
            if best[1]:
                taken = taken - Counter([least]) + Counter(best[1:])
        times = min(left[n] // k for n, k in taken.items())
        for n, k in taken.items():
            left[n] -= k * times
            if not left[n]:
                present ^= 1 << n
        plan.append((sorted(taken.elements(), reverse=True), times))
    return plan


def place_finder(plan: list[tuple[list[int], int]]):
    """Function of (lengths, ranks from 0 among those of equal length): the sequences and the offsets."""
    rows, used, first = [], Counter(), 0
    for contents, times in plan:
        offset = 0
        for n, k in sorted(Counter(contents).items(), reverse=True):
            rows.append((n, used[n], k, first, offset))
            used[n] += k * times
            offset += n * k
        first += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    keys = (table[0] << 44) + table[1]

    def place(n: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, begin, times, sequence, offset = table[:, np.searchsorted(keys, (n << 44) + rank, side="right") - 1]
        nth, slot = np.divmod(rank - begin, times)
        return sequence + nth, offset + slot * n

    return place


def nth_of_length(lengths: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """How many pieces of the same length came before each one in its task."""
    seen: Counter = Counter()
    for batch in lengths:
        ranks = []
        for n in batch.to_pylist():
            ranks.append(seen[n])
            seen[n] += 1
        yield pa.array(ranks, pa.int64())


def pack_pieces(pieces: DataFrame, capacity: int = MAX_TOKENS, length: str = "length") -> DataFrame:
    """All rows and columns of ``pieces`` with their ``sequence_id`` and ``offset`` there."""
    placed = pieces.withColumn("_nth", F.arrow_udf(nth_of_length, "bigint")(length)).withColumn("_task", F.spark_partition_id())
    placed = stored(placed, "pieces")
    counts = placed.groupBy(length, "_task").count()
    totals = {n: c for n, c in counts.groupBy(length).agg(F.sum("count")).collect()}  # at most ``capacity`` rows
    place = place_finder(plan_sequences(totals, capacity))
    before = F.sum("count").over(Window.partitionBy(length).orderBy("_task")) - F.col("count")
    before = counts.select("_task", F.struct(length, before.alias("before")).alias("entry"))
    before = before.groupBy("_task").agg(F.map_from_entries(F.collect_list("entry")).alias("_before"))
    ranked = placed.join(small(before, "pieces-before", BROADCAST_TASKS), "_task")
    rank = F.col("_before")[F.col(length)] + F.col("_nth")
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, ranks = batch.columns
            at = place(batch.column(length).to_numpy(), ranks.to_numpy())
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, at)], schema.names)

    # Not a column function: Spark would keep each row, with the whole map of its task, until its result is there.
    return ranked.select(*pieces.columns, rank.alias("_rank")).mapInArrow(with_places, schema)
