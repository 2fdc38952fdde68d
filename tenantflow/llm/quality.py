"""Quality rules: word statistics of each text, and lines that many documents of a host share.

Every text's lines are normalised and hashed. A line found in more than ``max_docs`` distinct texts
of its host, besides those that would have such a short line by chance, counts as page furniture and
is removed; a document that keeps less than ``min_left`` of its words is rejected. Copies, exact or
edited, count as one text, so a document isn't rejected for having been copied.

Null or empty texts have no words and fail the base rules. Null hosts form one host. Repeated rows
are judged alike. An empty table gives an empty result. Results come in
one new struct column, so no column of the input is in the way.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.texts import hash_words, mix, shingles, slices, small, split_words, stored

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MAX_DOCS = 10
#: Chance that a text of a host has a certain line of one word; it falls by as much with every word.
LINE_CHANCE = 0.1
MIN_LEFT = 0.5
#: Part of an edited copy's words that frequent lines hold, or of its n-grams that are frequent. With one
#: word in sixteen edited, five n-grams in six are left.
COPIED = 0.8
KNOWN_GRAMS = 0.65
#: Words of the n-grams that tell edited copies, and how many a text is known by.
GRAM_WORDS = 3
GRAMS = 64

STATS = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,digest:bigint,lines:array<bigint>,line_words:array<bigint>,grams:array<bigint>>"
)
_ASCII_SPACE = " \t\n\v\f\r"


def line_key(line: str) -> int:
    """Hash of a line without case, digits' values, and the amount of white space."""
    words = re.sub(r"\d", "0", line.lower()).encode("utf-8", "surrogatepass").split()
    return xxhash.xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


def sampled_grams(hashes: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    """The smallest hashes of each text's n-grams: texts that share most n-grams share most of them."""
    found, counts = shingles(hashes, counts, GRAM_WORDS)
    parts = np.split(found, np.cumsum(counts)[:-1])
    return [np.unique(p if len(p) <= 4 * GRAMS else np.partition(p, 4 * GRAMS)[: 4 * GRAMS])[:GRAMS].view(np.int64).tolist() for p in parts]


def repeated_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[int]]]:
    """Of each text: its words, their code points, the words inside repeated windows, and some n-grams."""
    words, counts = split_words(texts)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    covered = np.zeros(len(words) + 1, np.int64)
    n, hashes = len(words) - REPEAT_WINDOW + 1, hash_words(words)
    if n > 0:
        window = owner[:n].astype(np.uint64)
        for k in range(REPEAT_WINDOW):
            window = mix(window + hashes[k : k + n] + np.uint64(k + 1))
        at = np.flatnonzero(owner[:n] == owner[REPEAT_WINDOW - 1 :])
        _, kind, times = np.unique(window[at], return_inverse=True, return_counts=True)
        at = at[times[kind] > 1]
        np.add.at(covered, at, 1)
        np.add.at(covered, at + REPEAT_WINDOW, -1)
    inside = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    chars = np.array([0 if t is None else len(t) - sum(map(t.count, _ASCII_SPACE)) for t in texts], np.int64)
    return counts, chars, inside[ends] - inside[ends - counts], sampled_grams(hashes, counts)


def text_stats(texts: pa.Array) -> pa.Array:
    rows = []
    for part in (x.to_pylist() for x in slices(texts)):
        *statistics, grams = repeated_words(part)
        for text, n, chars, repeats, own in zip(part, *map(np.ndarray.tolist, statistics), grams, strict=True):
            text = text or ""
            lines = [x for x in text.split("\n") if x.strip(_ASCII_SPACE)]
            keys: dict[int, int] = {}
            for line in lines:
                key = line_key(line)
                keys[key] = keys.get(key, 0) + len(line.encode("utf-8", "surrogatepass").split())
            digest = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)
            rows.append((n, chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeats, digest, list(keys), list(keys.values()), own))
    names = [x.split(":")[0] for x in STATS[len("struct<") : -1].split(",")]
    kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())] * 3
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def without_lines(texts: pa.Array, keys: pa.Array) -> pa.Array:
    """The texts without the lines whose keys are listed."""
    out = []
    for text, drop in zip(texts.to_pylist(), keys.to_pylist(), strict=True):
        if text and drop:
            gone = set(drop)
            text = "\n".join(x for x in text.split("\n") if not x.strip(_ASCII_SPACE) or line_key(x) not in gone)
        out.append(text)
    return pa.array(out, pa.string())


def base_failed(stats: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (stats.n_words < 20) | (100 * stats.n_repeat_words > 30 * stats.n_words)


def common_lines(rated: DataFrame, max_docs: int = MAX_DOCS, line_chance: float = LINE_CHANCE) -> DataFrame:
    """``host, line`` of every line above the limits, over all distinct texts.

    A text is taken for an edited copy if frequent lines hold nearly all of it, or if they hold much
    and most of its n-grams are frequent among such texts: an edited line keeps most of its n-grams,
    while the own part of a page has none. Copies are told by the middle one of their frequent lines in
    order of frequency: edits move it little, and lines that other texts have too come last. So they
    count as a few texts, however many there are.
    """
    columns = [F.col(f"stats.{c}") for c in ("n_words", "lines", "line_words")]
    texts = rated.groupBy("host", "stats.digest").agg(F.first(F.struct(*columns)).alias("of"))
    lines = texts.select("host", "digest", "of.n_words", F.explode(F.arrays_zip("of.lines", "of.line_words")).alias("x"))
    lines = lines.select("host", "digest", "n_words", F.col("x.lines").alias("line"), F.col("x.line_words").alias("words"))
    frequent = lines.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > max_docs)
    held = (
        lines.join(frequent.withColumnRenamed("host", "of_host").withColumnRenamed("line", "of_line"), F.expr("line = of_line AND host <=> of_host"))
        .groupBy("host", "digest")
        .agg(F.first("n_words").alias("n_words"), F.sum("words").alias("gone"), F.array_sort(F.collect_list(F.struct("docs", "line", "words"))).alias("lines"))
    )
    held = stored(held.withColumn("share", F.col("gone") / F.col("n_words")), "frequent-lines")
    much = held.where(F.col("share") > 1 - COPIED).select(F.col("host").alias("of_host"), F.col("digest").alias("of_digest"))
    known = rated.join(small(much, "texts-with-frequent-lines"), F.expr("stats.digest = of_digest AND host <=> of_host"))
    known = known.groupBy("host", "stats.digest").agg(F.first("stats.grams").alias("grams"))
    grams = known.select("host", "digest", F.posexplode("grams").alias("nth", "gram"))
    often = grams.groupBy("host", "gram").agg((F.count("*") > max_docs).alias("often")).withColumnsRenamed({"host": "of_host", "gram": "of_gram"})
    # The last quarter of a text's n-grams only counts for others, which may have smaller ones.
    edited = grams.where(F.col("nth") < GRAMS * 3 // 4).join(often, F.expr("gram = of_gram AND host <=> of_host")).groupBy("host", "digest")
    edited = edited.agg(F.avg(F.col("often").cast("int")).alias("known")).where(F.col("known") > KNOWN_GRAMS).select(F.col("host").alias("of_host"), F.col("digest").alias("of_digest"))
    held = held.join(edited, F.expr("digest = of_digest AND host <=> of_host"), "left")
    copied = (F.col("share") > COPIED) | F.col("of_digest").isNotNull()
    middle = F.element_at("lines", F.expr("int((size(lines) + 1) / 2)")).line
    held = held.select("host", copied.alias("copied"), F.when(copied, middle).otherwise(F.col("digest")).alias("kind"), "lines")
    # All texts, less the copies, and with one for each kind of them.
    copies = held.where("copied").groupBy("host").agg((F.count("*") - F.countDistinct("kind")).alias("n"))
    sizes = texts.groupBy("host").agg(F.count("*").alias("n")).union(copies.select("host", -F.col("n")))
    sizes = sizes.groupBy("host").agg(F.sum("n").alias("host_docs"))
    docs = held.select("host", "copied", "kind", F.inline("lines").alias("docs", "line", "words")).drop("docs").distinct().groupBy("host", "line").agg(F.count("*").alias("docs"), F.min("words").alias("words"))
    return (
        docs.where(F.col("docs") > max_docs)
        .join(sizes.withColumnRenamed("host", "of_host"), F.expr("host <=> of_host"))
        .where(F.col("docs") > max_docs + F.pow(F.lit(line_chance), F.col("words")) * F.col("host_docs"))
        .select("host", "line")
    )


def rate_documents(
    docs: DataFrame,
    text: str = "text",
    host: str = "source",
    max_docs: int = MAX_DOCS,
    line_chance: float = LINE_CHANCE,
    min_left: float = MIN_LEFT,
    result: str = "quality",
    keep: list[str] | None = None,
) -> DataFrame:
    """All rows of ``docs`` with a struct ``result`` and the columns ``keep`` (all by default).

    It holds the word statistics, ``base_failed``, ``common`` (keys of the lines to remove, for
    ``without_lines``) and ``kept``.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)])
    rated = docs.select(columns.alias("row"), F.col(host).alias("host"), F.arrow_udf(text_stats, STATS)(F.col(text)).alias("stats"))
    rated = stored(rated.withColumn("row_id", F.monotonically_increasing_id()), "text-stats")
    found = (
        rated.select("row_id", "host", F.explode(F.arrays_zip("stats.lines", "stats.line_words")).alias("x"))
        .join(
            common_lines(rated, max_docs, line_chance).select(F.col("host").alias("of_host"), "line"),
            F.expr("x.lines = line AND host <=> of_host"),
        )
        .groupBy("row_id")
        .agg(F.collect_list("line").alias("common"), F.sum("x.line_words").alias("gone"))
    )
    left = F.col("stats.n_words") - F.coalesce("gone", F.lit(0))
    failed = base_failed(F.col("stats"))
    return rated.join(found, "row_id", "left").select(
        "row.*",
        F.struct(
            *[F.col(f"stats.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"),
            F.col("common"),
            (~failed & (left >= min_left * F.col("stats.n_words"))).alias("kept"),
        ).alias(result),
    )
