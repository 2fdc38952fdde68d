"""Near-duplicate passages between documents, found by compact windows.

A document is seen as the sequence of its word n-grams. For each of two hash functions, a Cartesian
tree over the hashes cuts it into compact windows: all passages that lie in a window and hold its
smallest n-gram share that min-hash. The roots of two windows some way apart make a key, so that
short phrases make none, and every verbatim passage holds one. Documents with the same key are
compared with the first of them. A document meets the one that it shares most keys with, then three
others, then twelve, and so on, but only for keys outside the passages found so far. Each turn reads
only the texts that still share keys.

Where the first document ends before a passage does, documents that go on with the same n-gram
are compared with the first of their own, until none is left. A few such documents are all compared
with each other, which settles them at once. Each passage is reported in
documents after the first that has it. Of exact copies of a text only the first is searched; the others
have one passage, the whole text.

Texts that are null or shorter than a passage have none. Repetition within one document doesn't
count, nor do rows without an id. Rows that share an id are one document. Documents of any length
are searched whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.texts import BROADCAST_ROWS, forget, hash_words, mix, shingles, slices, small, split_words, stored

WORD = r"[^\x20\x09-\x0D]+"
WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 50
#: N-grams of the shortest passage.
MIN_GRAMS = MIN_WORDS - WORDS + 1
#: Hash functions, and n-grams of the narrowest compact windows whose roots make keys.
FUNCTIONS = 2
WIDTH = 15
#: Documents that go on alike and are all compared with each other, at most.
FEW = 16
#: Documents that are compared with the same first document in one task.
COMPARED_TOGETHER = 200
#: Tasks that compare documents in one turn.
MOST_TASKS = 2000
WINDOWS = "array<struct<key:bigint,at:int,start:int,stop:int>>"
#: A passage found, or a place where the first document ends before a passage may do.
COMPARED = (
    "doc bigint, first bigint, start_word bigint, n_words bigint, similarity double, "
    "key bigint, at int, start int, stop int"
)


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = split_words(texts, lower=True)
    return shingles(hash_words(words), counts, WORDS)


def compact_windows(hashes: np.ndarray, width: int) -> tuple[list[int], list[int], list[int]]:
    """Start, place of the smallest hash, and stop of all compact windows of at least ``width``.

    Zeros in ``hashes`` end texts, and the first and last are zeros; no window crosses one. Only a
    hash that is the smallest of ``width`` in a row roots a window so wide, and so do the hashes
    that bound it. The Cartesian tree is built over those alone.
    """
    place = np.uint64(0xFFFFFFFF)
    least, size = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
    if len(least) < width:
        return [], [], []
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    roots = least[np.append(True, least[1:] != least[:-1])]
    starts, places, stops = [], [], []
    open_: list[tuple[int, int, int]] = []  # value, place and start of windows not yet ended
    for value, at in zip(roots.tolist(), (roots & place).tolist(), strict=True):
        start = open_[-1][1] + 1 if open_ else at
        while open_ and open_[-1][0] > value:
            _, root, start = open_.pop()
            if at - start >= width:
                starts.append(start)
                places.append(root)
                stops.append(at)
        open_.append((value, at, start))
        if value < 1 << 32:  # the end of a text
            open_ = open_[-1:]
    return starts, places, stops


def text_windows(texts: pa.Array) -> pa.Array:
    """Each text's keys: the roots of two compact windows, and where a passage with both may lie.

    ``at`` is the place of the first root, and ``start`` and ``stop`` bound the shortest passages.
    """
    out = []
    for part in slices(texts):
        grams, counts = text_grams(part.to_pylist())
        firsts = np.cumsum(counts + 1) - counts  # of each text, after the zero in front of it
        grams = np.append(np.insert(grams, firsts - np.arange(1, len(counts) + 1), 0), np.uint64(0))
        made = []
        for function in range(FUNCTIONS):
            hashes = np.where(grams, mix(grams + np.uint64(function + 1)) | np.uint64(1 << 32), np.uint64(0))
            roots = np.sort(np.array(compact_windows(hashes, WIDTH)[1], np.int64))
            met = np.searchsorted(roots, roots + MIN_GRAMS - 2 * WIDTH)
            one, other = roots[met < len(roots)], roots[met[met < len(roots)]]
            made.append((one, other))
        one, other = map(np.concatenate, zip(*made, strict=True))
        text = np.searchsorted(firsts, one, side="right") - 1
        inside = np.flatnonzero(other < firsts[text] + counts[text])
        order = inside[np.argsort(text[inside], kind="stable")]
        one, other, text = one[order], other[order], text[order]
        key, first = mix(mix(grams[one]) + grams[other]), firsts[text]
        places = (one - first, np.maximum(other - first - MIN_GRAMS + 1, 0), one - first + MIN_GRAMS)
        columns = [pa.array(key.view(np.int64)), *(pa.array(x.astype(np.int32)) for x in places)]
        offsets = np.cumsum([0, *np.bincount(text, minlength=len(part))])
        out.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(columns, ["key", "at", "start", "stop"])))
    return pa.concat_arrays(out)


def runs(places: np.ndarray, gap: int) -> list[np.ndarray]:
    """The places in order, cut where they are more than ``gap`` apart."""
    return np.split(places, np.flatnonzero(np.diff(places) > gap) + 1) if len(places) else []


def longest_alike(places: np.ndarray, there: np.ndarray) -> tuple[int, int]:
    """First and last of the shared n-grams around the longest stretch that is similar enough.

    ``places`` and ``there`` tell where they are in the two texts. With c n-grams in common, m here
    and t there, c >= SIMILARITY * (m + t - c) is a sum over the stretch, so sums from the start do.
    """
    n = np.arange(len(places))
    height = (1 + SIMILARITY) * n - SIMILARITY * (places + there)
    # From i to j: c = n[j] - n[i] + 1, m = places[j] - places[i] + 1, and t likewise.
    best = np.maximum.accumulate(height[::-1])[::-1]
    last = np.searchsorted(-best, -(height - 1 + SIMILARITY) + 1e-6, side="right") - 1
    length = np.where(last >= n, places[last] - places, -1)
    first = int(np.argmax(length))
    return first, int(last[first])


@dataclass(frozen=True)
class Leader:
    """The n-grams of a group's first document, also in order of value, with the place of each."""

    grams: np.ndarray
    ordered: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray) -> Leader:
        places = np.argsort(grams, kind="stable")
        return cls(grams, grams[places], places)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each n-gram is in the document, and its first place there."""
        if not len(self.grams):
            return np.zeros(len(grams), bool), np.zeros(len(grams), np.int64)
        at = np.minimum(np.searchsorted(self.ordered, grams), len(self.ordered) - 1)
        return self.ordered[at] == grams, self.places[at]


def likeness(mine: np.ndarray, leader: Leader) -> float:
    """Similarity of some n-grams with the stretch of the first document that holds most of them."""
    mine = np.unique(mine)
    low, high = (np.searchsorted(leader.ordered, mine, side=side) for side in ("left", "right"))
    times = high - low
    found = leader.places[np.repeat(high - np.cumsum(times), times) + np.arange(times.sum())]
    there = max(runs(np.sort(found), 2 * WORDS), key=len)
    theirs = np.unique(leader.grams[there[0] : there[-1] + 1])
    common = len(np.intersect1d(mine, theirs, assume_unique=True))
    return common / (len(mine) + len(theirs) - common)


def passages(own: np.ndarray, leader: Leader, shared: np.ndarray, there: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """First word, number of words and similarity of the passages that a text shares with ``leader``.

    ``shared`` and ``there`` are the places of common n-grams in the two.
    """
    cuts = np.flatnonzero(np.diff(shared) > 2 * WORDS) + 1
    waiting = list(zip(np.split(shared, cuts), np.split(there, cuts), strict=True))
    while waiting:
        run, there = waiting.pop()
        n_words = int(run[-1] - run[0]) + WORDS if len(run) else 0
        if n_words < MIN_WORDS:
            continue
        similarity = likeness(own[run[0] : run[-1] + 1], leader)
        if similarity >= SIMILARITY or len(run) == run[-1] - run[0] + 1:
            yield int(run[0]), n_words, similarity
            continue
        # Its longest similar part and what is left beside it, or else its verbatim pieces.
        first, last = longest_alike(run, there)
        gaps = np.diff(run)
        cuts = [first, last + 1]
        if run[last] - run[first] + WORDS < MIN_WORDS:
            cuts = np.flatnonzero(gaps > 1) + 1
        elif last - first + 1 == len(run):
            # Repeated n-grams made it look similar: cut at the widest gap, next to the middle.
            cuts = [int(np.argmax(gaps - np.abs(np.arange(len(gaps)) / len(gaps) - 0.5))) + 1]
        waiting += zip(np.split(run, cuts), np.split(there, cuts), strict=True)


def continuations(own: np.ndarray, known: np.ndarray, first: int, windows: tuple[np.ndarray, ...], found: list[tuple]) -> tuple[np.ndarray, ...]:
    """Keys, places, starts and stops where a text goes on after what ``first`` shares with it.

    ``known`` tells which of the text's n-grams ``first`` has. A passage that it holds in part has the
    n-gram next to that part, before or after it. The one a few words on serves where that n-gram was
    edited. Passages found need no other document.
    """
    settled = np.zeros(len(own), bool)
    for start, n_words, _ in found:
        settled[start : start + n_words - WORDS + 1] = True
    at, start, stop = windows
    inside = at < stop
    inside[inside] = ~settled[at[inside]]
    at, start, stop = at[inside], start[inside], stop[inside]
    ends = np.concatenate([[-1], np.flatnonzero(~known), [len(own)]])
    after = np.searchsorted(ends, at, side="right")
    before, after = ends[after - 1], ends[after]
    place = np.concatenate([before, before - WORDS, after, after + WORDS])
    start, stop = np.tile(start, 4), np.tile(stop, 4)
    fits = np.flatnonzero((start <= place) & (place < stop))
    fits = fits[np.argsort(place[fits], kind="stable")]
    place, start, stop = place[fits], start[fits], stop[fits]
    new = np.flatnonzero(np.diff(place, prepend=-1))
    if len(new):
        place, start, stop = place[new], np.minimum.reduceat(start, new), np.maximum.reduceat(stop, new)
    keys = mix(own[place] + mix(np.array([first], np.int64).view(np.uint64))).view(np.int64)
    return keys, place, start, stop


def compare_texts(own: np.ndarray, leader: Leader, first: int, windows: pa.StructArray) -> tuple[list[tuple], tuple[np.ndarray, ...]]:
    """The passages that a text shares with its group's first document, and where it goes on."""
    at, start, stop = (np.minimum(x.to_numpy(zero_copy_only=False), len(own)) for x in windows.flatten()[:3])
    known, there = leader.find(own)
    shared = np.flatnonzero(known)
    found = list(passages(own, leader, shared, there[shared]))
    return found, continuations(own, known, first, (at, start, stop), found)


def compared_rows(docs: list[int], firsts: list[int], found: list[list[tuple]], left: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """The results of ``compare_texts`` for some documents as one batch: passages, then continuations."""
    names, kinds = zip(*(x.split() for x in COMPARED.split(", ")), strict=True)
    types = [{"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}[k] for k in kinds]
    held = [p for own in found for p in own] or [()] * 3
    held = list(zip(*held, strict=True)) if held[0] else held
    places = [np.concatenate(x) for x in zip(*left, strict=True)]
    n_found, n_left = len(held[0]), len(places[0])
    owners = np.concatenate([np.repeat(np.arange(len(docs)), [len(x) for x in found]), np.repeat(np.arange(len(docs)), [len(x[0]) for x in left])])
    columns = [pa.array(np.array(x, np.int64)[owners]) for x in (docs, firsts)]
    columns += [pa.concat_arrays([pa.array(x, t), pa.nulls(n_left, t)]) for x, t in zip(held, types[2:5], strict=True)]
    columns += [pa.concat_arrays([pa.nulls(n_found, t), pa.array(x).cast(t)]) for x, t in zip(places, types[5:], strict=True)]
    return pa.RecordBatch.from_arrays(columns, names)


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each group's first document with the others, which follow it."""
    group, leader = None, None
    for batch in batches:
        docs, firsts, parts = (batch.column(c).to_pylist() for c in ("doc", "first", "part"))
        windows, row = batch.column("windows"), 0
        for texts in slices(batch.column("text")):
            grams, counts = text_grams(texts.to_pylist())
            results = []
            for own in np.split(grams, np.cumsum(counts)[:-1]):
                if group != (firsts[row], parts[row]):
                    group, leader = (firsts[row], parts[row]), None
                if not windows[row].is_valid:
                    leader = Leader.of(own.copy())
                elif leader is not None:
                    goes_on = windows[row].values.filter(windows[row].values.field("goes_on"))
                    results.append((docs[row], firsts[row], *compare_texts(own, leader, firsts[row], goes_on)))
                row += 1
            if results:
                yield compared_rows(*map(list, zip(*results, strict=True)))


def shared_windows(windows: DataFrame) -> DataFrame:
    """The windows whose key an earlier document has as well, with the first document that has it."""
    first = F.min("doc").over(Window.partitionBy("key")).alias("first")
    return windows.select("doc", first, "at", "start", "stop", F.lit(True).alias("goes_on")).where("first < doc")


def continued_windows(windows: DataFrame) -> DataFrame:
    """The same for keys of ``continuations``, but with all earlier documents of a key that few have.

    Nothing goes on from these, as each of the documents meets all others.
    """
    by_key = Window.partitionBy("key")
    earlier = F.collect_set("doc").over(by_key.orderBy("doc").rowsBetween(1 - FEW, -1))
    many = F.count("*").over(by_key) > FEW
    firsts = F.when(many, F.array(F.min("doc").over(by_key))).otherwise(earlier)
    met = windows.select("doc", firsts.alias("firsts"), "at", "start", "stop", many.alias("goes_on"))
    return met.select("doc", F.explode("firsts").alias("first"), "at", "start", "stop", "goes_on").where("first < doc")


def compare_with_first(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    # Spark would merge tasks by their bytes, but comparing takes far longer than reading.
    tasks = min(pairs.count() // COMPARED_TOGETHER + 1, MOST_TASKS)
    parts = pairs.groupBy("first").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("parts"))
    dealt = pairs.join(parts, "first").withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")))
    leaders = parts.select(F.col("first").alias("doc"), "first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"))
    wanted = dealt.select("doc", "first", "part", "windows").unionByName(leaders, allowMissingColumns=True)
    return (
        texts.join(wanted, "doc")
        .repartition(tasks, "first", "part")
        .sortWithinPartitions("first", "part", F.col("windows").isNotNull())
        .mapInArrow(compare, COMPARED)
    )


def exact_copies(texts: DataFrame) -> DataFrame:
    """``doc, digest, first, n_words`` of the texts that an earlier document has as well."""
    firsts = small(texts.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last"), "copied-texts")
    n_words = F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n_words")
    return texts.join(firsts, "digest").where("doc <> first").select("doc", "digest", "first", n_words)


def unsettled(pairs: DataFrame, passed: DataFrame) -> DataFrame:
    """The pairs with those of their windows whose roots don't both lie in a passage found."""
    spans = passed.groupBy("doc").agg(F.collect_list(F.struct("start_word", F.expr(f"start_word + n_words - {WORDS - 1}").alias("end"))).alias("spans"))
    inside = f"exists(spans, s -> s.start_word <= w.at AND w.start + {MIN_GRAMS} <= s.end)"
    left = F.expr(f"filter(windows, w -> NOT coalesce({inside}, false))").alias("windows")
    return pairs.join(spans, "doc", "left").select("doc", "first", left).where(F.size("windows") > 0)


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``<id>, first_<id>, start_word, n_words, similarity`` of passages that an earlier document has.

    Words are counted from 0 in the text split at ASCII white space.
    """
    texts = docs.select(F.col(id).cast("bigint").alias("doc"), F.col(text).alias("text")).where("doc IS NOT NULL AND text IS NOT NULL")
    texts = texts.withColumn("digest", F.md5("text"))
    copies = small(exact_copies(texts), "exact-copies")
    found = copies.where(F.col("n_words") >= MIN_WORDS).select("doc", "first", F.lit(0).cast("bigint").alias("start_word"), "n_words", F.lit(1.0).alias("similarity"))
    texts = texts.join(copies.select("doc", "digest"), ["doc", "digest"], "left_anti").drop("digest")
    windows = texts.select("doc", F.explode(F.arrow_udf(text_windows, WINDOWS)("text")).alias("w")).select("doc", "w.*")
    waiting, most, turns = None, 1, 0
    while True:
        turns += 1
        met = (shared_windows if turns == 1 else continued_windows)(windows).withColumn("since", F.lit(turns))
        if waiting is not None:
            met = met.union(waiting.select("doc", "first", F.inline("windows")))
        met = met.repartition("doc").groupBy("doc", "first").agg(F.collect_set(F.struct("at", "start", "stop", "goes_on", "since")).alias("windows"))
        # Those that share most come first, as they often settle what is shared with others.
        turn = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc(F.size("windows")), "first"))
        pairs = stored(met.withColumn("turn", turn), "passage-pairs")
        n_pairs = pairs.count()
        if not n_pairs:
            return found.distinct().select(F.col("doc").alias(id), F.col("first").alias(f"first_{id}"), "start_word", "n_words", "similarity")
        # Later turns compare only documents of these pairs, so they need no other texts.
        involved = pairs.select("doc").union(pairs.select("first"))
        involved = F.broadcast(involved) if 2 * n_pairs <= BROADCAST_ROWS else involved
        before, texts = texts, stored(texts.join(involved, "doc", "left_semi"), "compared-texts")
        if turns > 1:
            forget(before)
        compared = stored(compare_with_first(texts, pairs.where(F.col("turn") <= most).drop("turn")), "passages")
        passed = compared.where("key IS NULL").select("doc", "first", "start_word", "n_words", "similarity")
        found = found.union(passed)
        windows = compared.where("key IS NOT NULL").select("doc", "key", "at", "start", "stop")
        waiting = unsettled(pairs.where(F.col("turn") > most).drop("turn"), passed)
        most *= 4


def without_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words of the listed spans, each a struct of start_word and n_words."""
    out = []
    for text, gone in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        if text and gone:
            words = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
            drop = np.zeros(len(words) - 1, bool)
            for span in gone:
                drop[span["start_word"] : span["start_word"] + span["n_words"]] = True
            text = "".join([text[: words[0]], *(text[words[i] : words[i + 1]] for i in np.flatnonzero(~drop).tolist())])
        out.append(text)
    return pa.array(out, pa.string())
