"""Byte-level BPE encoding and decoding by a file of ranks.

Each match of the split pattern is encoded on its own. Its bytes are the leaves of a segment tree
whose nodes hold the smallest pair rank below them, leftmost first; a merge changes the leaves of
the merged pair and its live neighbours, so a match of n bytes takes O(n log n) steps, however
long it is.

Null texts have no tokens. White space, invalid surrogates and texts of any length are encoded as
they are; decoding the ids gives back the same bytes.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import functions as F

from tenantflow.llm.texts import slices

#: The split pattern that belongs to the rank files. ``\\s`` is spelled out: the Unicode property.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
_NONE = np.int64(1 << 62)


class Vocabulary:
    """A rank file, its tokens' bytes, and the pairs of tokens that join into a token."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.width = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[token[:k]] * self.width + ranks[token[k:]]: rank
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        }
        self.keys = np.array(sorted(pairs), np.int64)
        self.made = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.of_bytes = self.ranks(self.bytes[:, None], self.bytes[None, :])
        spelled = [b""] * self.width
        for token, rank in ranks.items():
            spelled[rank] = token
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_at = np.cumsum([0, *map(len, spelled)])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Of each pair: the id of the token that it joins into, or ``_NONE``."""
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.made[at], _NONE)


def take_runs(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[offsets[i]:offsets[i + 1]]`` for each i of ``index``, and their offsets."""
    lengths = np.diff(offsets)[index]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(offsets[index] - ends[:-1], lengths)], ends


def merge_matches(matches: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all matches in a row, and each match's offsets.

    In each match the leftmost pair of the lowest rank merges first. Matches of like length are
    merged side by side, each in a segment tree of its own.
    """
    raw = matches.cast(pa.binary())
    data = np.frombuffer(b"".join([*raw.to_pylist(), b"\0"]), np.uint8)
    lengths = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    sizes = np.maximum(2, 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64))
    ids, counts, order = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for size in np.unique(sizes).tolist():
        chosen = np.flatnonzero(sizes == size)
        at = np.minimum(starts[chosen, None] + np.arange(size), len(data) - 1)
        symbols = _merge(data[at], lengths[chosen], size, vocabulary)
        ids.append(symbols[symbols >= 0])
        counts.append((symbols >= 0).sum(1))
        order.append(chosen)
    place = np.argsort(np.concatenate(order))
    return take_runs(np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(counts))]), place)


def _merge(data: np.ndarray, lengths: np.ndarray, size: int, vocabulary: Vocabulary) -> np.ndarray:
    """Symbols by byte position, -1 where a symbol began that has been merged away."""
    count, places = len(lengths), np.arange(size)
    # One column more than there are bytes: the place after the last symbol, and before the first.
    symbols = np.full((count, size + 1), -1, np.int64)
    symbols[:, :size] = np.where(places < lengths[:, None], vocabulary.bytes[data], -1)
    after = np.tile(np.minimum(np.arange(1, size + 2), size), (count, 1))
    before = np.tile(np.concatenate([[size], places]), (count, 1))
    tree = np.full((count, 2 * size), _NONE)
    # A leaf holds rank * size + position, so the smallest value below a node is also the leftmost.
    rank = vocabulary.of_bytes[data[:, :-1], data[:, 1:]]
    paired = (rank < _NONE) & (places[1:] < lengths[:, None])
    tree[:, size:-1] = np.where(paired, rank * size + places[:-1], _NONE)
    level = size
    while level > 1:
        level >>= 1
        tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
    live = np.flatnonzero(tree[:, 1] < _NONE)
    while len(live):
        merged, at = np.divmod(tree[live, 1], size)
        gone, left = after[live, at], before[live, at]
        right = after[live, gone]
        symbols[live, at], symbols[live, gone] = merged, -1
        after[live, at], before[live, right] = right, at
        first, second = symbols[live, left], symbols[live, right]
        own = np.where(second >= 0, vocabulary.ranks(merged, second), _NONE)
        prior = np.where(first >= 0, vocabulary.ranks(first, merged), _NONE)
        rows = np.concatenate([live, live, live])
        node = np.concatenate([gone, at, np.where(left < size, left, gone)]) + size
        tree[rows, node] = np.concatenate([np.full(len(live), _NONE), np.where(own < _NONE, own * size + at, _NONE), np.where(prior < _NONE, prior * size + left, _NONE)])
        while node[0] > 1:
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        live = live[tree[live, 1] < _NONE]
    return symbols[:, :size]


#: Between two words: no match of the split pattern goes on after such a place.
_CUT = r"(?<=\P{White_Space}) (?=\P{White_Space})"
#: Characters of a text that are split at a time, about.
SPLIT_CHARS = 1 << 20
#: Bytes of the longest matches whose ids are kept for later batches, and how many are kept at most.
KEPT_BYTES = 32
KEPT_MATCHES = 500_000


class Codec:
    """Encodes and decodes batches of texts. Matches that an earlier batch had aren't merged again."""

    def __init__(self, path: str):
        self.vocabulary, self.split, self.cut = Vocabulary(path), regex.compile(PATTERN), regex.compile(_CUT)
        #: Matches of earlier batches, their ids in a row, and each one's offsets.
        self.kept = pa.array([], pa.string()), np.empty(0, np.int64), np.zeros(1, np.int64)

    def matches(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The matches of all texts in a row, and each text's offsets."""
        found, counts = [], []
        for text in texts.to_pylist():
            counts.append(0)
            stop = 0
            while text and stop < len(text):
                start, cut = stop, self.cut.search(text, stop + SPLIT_CHARS) if len(text) - stop > SPLIT_CHARS else None
                stop = cut.start() if cut else len(text)
                found.append(pa.array(self.split.findall(text, start, stop), pa.string()))
                counts[-1] += len(found[-1])
        matches = pa.chunked_array(found, pa.string()).dictionary_encode().combine_chunks()
        return matches, np.cumsum([0, *counts])

    def merged(self, matches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all of these distinct matches in a row, and each match's offsets."""
        kept, ids, offsets = self.kept
        place = pc.index_in(matches, kept)
        new = matches.filter(place.is_null())
        new_ids, new_offsets = merge_matches(new, self.vocabulary)
        ids, offsets = np.concatenate([ids, new_ids]), np.concatenate([offsets, offsets[-1] + new_offsets[1:]])
        missing = place.is_null().to_numpy(zero_copy_only=False)
        place = pc.fill_null(place, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        place[missing] = len(kept) + np.arange(len(new))
        every = pa.concat_arrays([kept, new])
        # Beyond the limit only this batch's are kept.
        keep = np.arange(len(every)) if len(every) <= KEPT_MATCHES else place[:KEPT_MATCHES]
        keep = keep[pc.binary_length(every).to_numpy()[keep] <= KEPT_BYTES]
        self.kept = every.take(pa.array(keep)), *take_runs(ids, offsets, keep)
        return take_runs(ids, offsets, place)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's offsets. Null texts have none."""
        matches, ends = self.matches(texts)
        if not len(matches):
            return np.empty(0, np.int64), ends
        ids, offsets = take_runs(*self.merged(matches.dictionary), matches.indices.to_numpy())
        return ids, offsets[ends]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all texts in a row, and each text's offsets."""
        data, ends = take_runs(self.vocabulary.spelled, self.vocabulary.spelled_at, ids)
        return data, ends[offsets]


@cache
def codec(path: str) -> Codec:
    return Codec(path)


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    scaled = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, scaled, pa.py_buffer(np.ascontiguousarray(values))])


def coder(path: str):
    """Column function: a text's ``ids``, and the bytes that they decode to as ``decoded``.

    The ids are binary: unsigned little-endian 32-bit integers.
    """

    @F.arrow_udf("struct<ids:binary,decoded:binary>")
    def code(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts, 6 << 20):
            ids, offsets = codec(path).encode(part)
            decoded = _binary(*codec(path).decode(ids, offsets))
            out.append(pa.StructArray.from_arrays([_binary(ids.astype("<u4"), offsets), decoded], ["ids", "decoded"]))
        return pa.concat_arrays(out)

    return code
