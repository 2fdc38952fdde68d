"""Token counts of texts under a lower-casing word BPE, without building the tokens.

A batch's distinct pre-tokens are held as one ragged array of symbols. In each round every
pre-token merges all occurrences of its own lowest-rank pair at once, leftmost first; the symbols
that are left at the end are its tokens.

A null or empty text has no tokens. Special tokens written in a text count as one token each, which
is the tokenizer's default. Texts of any length are counted whole.
"""

from __future__ import annotations

import json
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantflow.llm.texts import slices

_NO_RANK = np.int64(1 << 62)


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies spell each byte.

    A visible character's byte is the character of that code; the other bytes, in order, are the
    characters from code 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class PairCounter:
    """Counts the symbols that pre-tokens merge into."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str):
        width = len(vocab)
        # Symbols by byte: in a row for any place, and in one for the end of a pre-token.
        spelled = byte_letters()
        self.letters = np.array([[vocab.get(spelled[b] + end, -1) for b in range(256)] for end in ("", word_end)], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        keys = np.array([vocab[a] * width + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.width, self.keys, self.rank, self.made = width, keys[order], order, made
        self.of_letters = np.stack([self.ranks(self.letters[0][:, None], row[None, :]) for row in self.letters])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], _NO_RANK)

    def __call__(self, pretokens: list[str]) -> np.ndarray:
        """The number of tokens of each (non-empty) pre-token."""
        raw = [t.encode("utf-8", "replace") for t in pretokens]
        lengths = np.array([len(r) for r in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        owner, last = np.repeat(np.arange(len(lengths)), lengths), np.zeros(len(data), np.int64)
        last[np.cumsum(lengths) - 1] = 1
        symbols = self.letters[last, data]
        rank = np.where(last[:-1] == 0, self.of_letters[last[1:], data[:-1], data[1:]], _NO_RANK)
        done = np.zeros(len(lengths), np.int64)
        while len(symbols):
            rank = np.append(rank, _NO_RANK)
            least = np.full(len(lengths), _NO_RANK)
            np.minimum.at(least, owner, rank)
            merges = (rank == least[owner]) & (rank < _NO_RANK)
            # In a run of overlapping pairs (a a a), only every other one merges.
            place = np.arange(len(merges))
            run = place - np.maximum.accumulate(np.where(merges, -1, place))
            merges &= run % 2 == 1
            symbols[merges] = self.made[rank[merges]]
            keep = np.ones(len(symbols), bool)
            keep[1:] = ~merges[:-1]
            live = least[owner] < _NO_RANK
            done += np.bincount(owner[~live], minlength=len(done))
            owner, symbols = owner[keep & live], symbols[keep & live]
            rank = np.where(owner[:-1] == owner[1:], self.ranks(symbols[:-1], symbols[1:]), _NO_RANK)
        return done


class TextCounter:
    """Counts the tokens of texts from their distinct white-space-separated chunks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.pretokens = regex.compile(split.replace(r"[^\s", r"[^\p{White_Space}"))
        self.count = PairCounter(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]))

    def count_chunks(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each chunk; no chunk holds an ASCII space."""
        counts, owner, parts = np.zeros(len(chunks), np.int64), [], []
        for i, chunk in enumerate(chunks):
            if "<" in chunk and (found := len(self.special.findall(chunk))):
                counts[i] = found
                own = self.special.split(chunk)
                parts += own
                owner += [i] * len(own)
            else:
                parts.append(chunk)
                owner.append(i)
        # One call for all parts, which spaces keep apart, unless a part holds white space itself.
        plain = self.normalizer.normalize_str(" ".join(parts)).split(" ") if parts else []
        if len(plain) != len(parts):
            plain = [self.normalizer.normalize_str(p) for p in parts]
        found = [self.pretokens.findall(p) for p in plain]
        owner = np.repeat(np.array(owner, np.int64), [len(f) for f in found])
        if len(owner):
            np.add.at(counts, owner, self.count(list(chain.from_iterable(found))))
        return counts

    def __call__(self, texts: pa.Array) -> np.ndarray:
        chunks = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        known = chunks.flatten().dictionary_encode()
        counts = self.count_chunks(known.dictionary.to_pylist())[known.indices.to_numpy()]
        ends = np.cumsum(pc.list_value_length(chunks).to_numpy(zero_copy_only=False))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])])


@cache
def text_counter(path: str) -> TextCounter:
    return TextCounter(path)


def token_counter(path: str):
    """Column function: the number of tokens of a text under the tokenizer file at ``path``."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        parts = [text_counter(path)(part) for part in slices(texts, 8 << 20)]
        return pa.array(np.concatenate([np.empty(0, np.int64), *parts]))

    return count
