"""Exact Jaccard join of documents by their sets of word n-grams.

Documents with equal sets form a class, and one document stands for it. Others can only be similar
if their sets differ in few n-grams. So the hash space is cut into more segments than there may be
differences: some segments then hold the same n-grams in both. Each document leaves out its most
frequent segments, all but one of those that similar sets must have in common. Documents with one of
the others in common are candidates and meet in a cluster, whatever frequent passages they share.

In a cluster, each document's similar ones are found by T-occurrence search with DivideSkip: its
longest inverted lists are set aside, the short ones are merged with a heap, and documents that
occur often enough there are looked up in the long lists by binary search. Documents already
connected need no search among themselves. A large cluster is dealt into chunks, and each pair of
chunks is searched on its own.

Texts that are null or without words have empty sets and are linked with nothing. Rows without an
id stand alone, unless their set equals another's. Repeated rows get the same result each. An id's
rows should hold one text; if not, each row is judged by its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.graph import components
from tenantflow.llm.texts import hash_words, mix, shingles, slices, small, split_words, stored

#: n-grams of the documents that are searched together, about.
CHUNK_GRAMS = 2_000_000
#: A set is cut into one more segment for every so many differences allowed.
SPARE = 4
#: DivideSkip's weight of a merge step against a binary search.
MERGE_WEIGHT = 0.01


@dataclass(frozen=True)
class Similarity:
    """Sets are similar if ``100 * intersection >= percent * union``; ``words`` make an n-gram."""

    words: int = 5
    percent: int = 80

    def size_classes(self, largest: int) -> tuple[np.ndarray, np.ndarray]:
        """First sizes of the classes, and the most n-grams in which two similar sets may differ.

        A set is similar only to sets of its own class and of the ones beside it. The bound holds
        for pairs whose larger set is in the class.
        """
        starts = [1]
        while starts[-1] <= largest:
            starts.append(starts[-1] * 100 // self.percent + 1)
        starts.append(starts[-1] * 100 // self.percent + 1)
        first = np.array(starts, np.int64)
        return first[:-1], 2 * (first[1:] - 1) * (100 - self.percent) // (100 + self.percent)

    def linked(self, shared: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (size + sizes - shared)


def gram_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams in order, and how many it has."""
    tokens, lengths = split_words(texts, lower=True)
    found, counts = shingles(hash_words(tokens), lengths, words)
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(texts))


def segment_keys(found: np.ndarray, counts: np.ndarray, like: Similarity) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of each text's segments, and how many of them any similar set has as well.

    Each text has two entries: its segments under the cut of its size class, and of the next.
    """
    firsts, differences = like.size_classes(int(counts.max(initial=1)))
    owner, made = np.repeat(np.arange(len(counts)), counts), []
    for step in (0, 1):
        kind = np.searchsorted(firsts, counts, side="right") - 1 + step
        allowed = np.where(counts > 0, differences[np.minimum(kind, len(differences) - 1)], 0)
        # Each difference spoils one segment at most, so similar sets agree in the spare ones.
        spare = np.where(counts > 0, 1 + np.where(allowed > 0, -(-allowed // SPARE) + 1, 0), 0)
        parts = allowed + spare
        start = np.cumsum(parts) - parts
        at = start[owner] + (mix(found + np.uint64(1)) % parts[owner].astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(int(parts.sum()), np.uint64), np.zeros(int(parts.sum()), bool)
        np.add.at(sums, at, mix(found))
        filled[at] = True
        text = np.repeat(np.arange(len(counts)), parts)
        place = np.arange(len(text)) - start[text]
        keys = mix(sums + mix((kind[text].astype(np.uint64) << np.uint64(32)) + place.astype(np.uint64)))
        # Empty segments are left out, unless they may be all that two similar sets agree in.
        empty = parts - np.bincount(text[filled], minlength=len(counts))
        keep = filled | (empty >= spare)[text]
        made.append((keys[keep], 2 * text[keep] + step, np.maximum(spare - empty, 1)))
    keys, entry, needed = zip(*made, strict=True)
    keys, entry = np.concatenate(keys), np.concatenate(entry)
    order = np.argsort(entry, kind="stable")
    ends = np.cumsum(np.bincount(entry, minlength=2 * len(counts)))
    return np.split(keys[order].view(np.int64), ends[:-1]), np.stack(needed, axis=1).ravel()


def set_digests(like: Similarity):
    """Column function: the size and a 128-bit digest of a text's set."""

    @F.arrow_udf("struct<n:bigint,high:bigint,low:bigint>")
    def digest(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            found, counts = gram_sets(part.to_pylist(), like.words)
            ends = np.cumsum(counts)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found + np.uint64(k)))]) for k in (1, 2)]
            columns = [counts, *((s[ends] - s[ends - counts]).view(np.int64) for s in sums)]
            out.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "high", "low"]))
        return pa.concat_arrays(out)

    return digest


def set_segments(like: Similarity):
    """Column function: for both cuts of a text's set, its keys and how many of them similar sets share."""

    @F.arrow_udf("array<struct<needed:int,keys:array<bigint>>>")
    def segments(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            keys, needed = segment_keys(*gram_sets(part.to_pylist(), like.words), like)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(np.concatenate(keys)))
            cuts = pa.StructArray.from_arrays([pa.array(needed, pa.int32()), lists], ["needed", "keys"])
            out.append(pa.ListArray.from_arrays(pa.array(np.arange(0, len(cuts) + 1, 2), pa.int32()), cuts))
        return pa.concat_arrays(out)

    return segments


class Cluster:
    """The sets of some documents, their inverted lists, and the components found so far."""

    def __init__(self, found: np.ndarray, counts: np.ndarray, like: Similarity):
        self.like, self.sizes, self.size = like, counts, len(counts)
        _, gram = np.unique(found, return_inverse=True)
        self.grams = np.split(gram, np.cumsum(counts)[:-1])
        owner = np.repeat(np.arange(self.size), counts)
        #: Entries of all inverted lists in order: list * size + document.
        self.entries = np.sort(gram * self.size + owner)
        self.starts = np.searchsorted(self.entries, np.arange(gram.max(initial=-1) + 2) * self.size)
        self.component = np.arange(self.size)

    def search(self, one: int) -> np.ndarray:
        """All documents similar to ``one`` that aren't connected with it yet."""
        size, lists = int(self.sizes[one]), self.grams[one]
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        needed = -(-size * self.like.percent // 100)
        long = min(needed - 1, int(needed / (MERGE_WEIGHT * np.log2(lengths.max() + 1) + 1)))
        short, long_lists = lists[: len(lists) - long], lists[len(lists) - long :]
        open_ = (self.component != self.component[one]) & (self.sizes * 100 >= size * self.like.percent) & (size * 100 >= self.sizes * self.like.percent)
        runs = (self.entries[self.starts[x] : self.starts[x + 1]] - x * self.size for x in short.tolist())
        merged = merge(*(r[open_[r]].tolist() for r in runs))
        times = [(doc, sum(1 for _ in run)) for doc, run in groupby(merged)]
        often = np.array([t for t in times if t[1] >= needed - long], np.int64).reshape(-1, 2)
        if not len(often):
            return often[:, 0]
        wanted = long_lists[:, None] * self.size + often[:, 0]
        at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        shared = often[:, 1] + (self.entries[at] == wanted).sum(axis=0)
        return often[self.like.linked(shared, size, self.sizes[often[:, 0]]), 0]

    def connect(self) -> np.ndarray:
        """The component of each document, named by its first member.

        Once all documents not yet searched from are connected, no link is left to find.
        """
        waiting = np.ones(self.size, bool)
        while True:
            largest = np.argmax(np.bincount(self.component[waiting], minlength=self.size))
            others = np.flatnonzero(waiting & (self.component != largest))
            if not len(others):
                return self.component
            one = others[0]
            waiting[one] = False
            joined = np.unique(self.component[np.append(self.search(one), one)])
            self.component[np.isin(self.component, joined)] = joined[0]


def link_clusters(like: Similarity):
    """For ``mapInArrow`` over rows of cluster, doc and text, in order of cluster."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in groupby(rows, key=itemgetter("cluster")):
            ids, parts, texts, held = [], [], [], 0
            for row in members:
                ids.append(row["doc"])
                texts.append(row["text"])
                held += len(row["text"])
                if held > 2 << 20:
                    parts.append(gram_sets(texts, like.words))
                    texts, held = [], 0
            parts.append(gram_sets(texts, like.words))
            found, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
            names = np.array(ids, np.int64)
            component = Cluster(found, counts, like).connect()
            apart = component != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(names[apart]), pa.array(names[component[apart]])], ["a", "b"])

    return link


def candidates(texts: DataFrame, like: Similarity) -> DataFrame:
    """Pairs ``a, b`` that connect every two documents whose sets may be similar.

    Similar sets have several segments in common, so each may leave out all but one of them. It
    leaves out those that most documents have, and its other segments decide whom it meets.
    """
    cuts = texts.select("doc", F.crc32("text").alias("version"), F.posexplode(set_segments(like)("text")).alias("cut", "s"))
    keyed = cuts.select("doc", (2 * F.col("version") + F.col("cut")).alias("version"), "s.needed", F.explode("s.keys").alias("key"))
    # Counted where they meet: all segments are made and shuffled once, and only shared ones again.
    shared = keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    commonest = Window.partitionBy("doc", "version").orderBy(F.desc("n"), F.desc("key"))
    ranked = shared.withColumn("rank", F.row_number().over(commonest))
    used = stored(ranked.where("rank >= needed").select("doc", "key"), "segments")
    firsts = used.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return used.join(firsts, "key").where("doc <> first").select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct()


def join_similar(docs: DataFrame, like: Similarity = Similarity(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """``<id>, n_shingles, component_id`` for every row: the smallest id reachable by links."""
    texts = docs.select(F.col(id).alias("doc"), F.col(text).alias("text"))
    sets = stored(texts.select("doc", set_digests(like)("text").alias("set")).select("doc", "set.*"), "gram-sets")
    classes = stored(sets.where("n > 0").groupBy("high", "low").agg(F.min("doc").alias("first"), F.first("n").alias("n")), "gram-classes")
    # Only the first document of each class is searched.
    copies = sets.join(classes.select("high", "low", "first"), ["high", "low"]).where("doc <> first").select("doc")
    copies = copies.distinct().join(classes.select(F.col("first").alias("doc")), "doc", "left_anti")
    single = texts.where("doc IS NOT NULL AND text IS NOT NULL").join(small(copies, "gram-copies"), "doc", "left_anti")
    clusters = components(candidates(single, like))

    members = clusters.join(classes.select(F.col("first").alias("node"), "n"), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / CHUNK_GRAMS).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("node"), F.col("chunks"))
    met = members.join(sizes, "component").select(
        "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    )
    tasks = met.select("node", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("cluster"))
    texts = texts.where("text IS NOT NULL").join(small(tasks.withColumnRenamed("node", "doc"), "clusters"), "doc")
    links = texts.repartition("cluster").sortWithinPartitions("cluster", "doc").mapInArrow(link_clusters(like), "a bigint, b bigint")
    found = components(links).select(F.col("node").alias("first"), "component")

    named = classes.select("high", "low", "first").join(found, "first", "left")
    named = named.select("high", "low", F.coalesce("component", "first").alias("component"))
    return sets.select("doc", "n", "high", "low").join(named, ["high", "low"], "left").select(
        F.col("doc").alias(id),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id"),
    )
