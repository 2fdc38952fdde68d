"""Language identification by letter n-grams in one Bloom filter that serves all languages.

The filter is bit-sliced: each slot holds a bit per language, so and-ing the few slots of an n-gram
gives all languages that contain it. The bits are counted for each language over a text; less the
share that the filter finds by accident, they decide.

It learns from labelled texts: each language's most frequent n-grams, over a sample of about
``sample_docs`` distinct ones. Each language has an equal part in it, or all its texts if they are
fewer, so that rare languages are learned from tables of any size. The filter's size is a parameter, and all texts are judged whole. A text
that is null or has no letter is ``und`` with score 0, as is any text if there is nothing to learn
from. Equal counts go to the language whose name comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.llm.texts import mix, slices

GRAM = 4
SLOTS = 1 << 20
PROBES = 3
GRAMS_PER_LANGUAGE = 30_000
SAMPLE_DOCS = 20_000
#: Sampled texts of a language, about, if there are so many languages that its part would be smaller.
LEAST_DOCS = 100
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """By code point: the lower-case letter, or a space for what is no letter."""
    return np.fromiter((ord(c.lower()[0]) if c.isalpha() else 32 for c in map(chr, range(0x110000))), np.uint32, 0x110000)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, the text of each, and which texts have letters."""
    values = [t or "" for t in texts.to_pylist()]
    codes = letters()[np.frombuffer("".join(f" {v} " for v in values).encode("utf-32-le", "replace"), np.uint32)]
    owner = np.repeat(np.arange(len(values)), [len(v) + 2 for v in values])
    lettered = np.bincount(owner[codes != 32], minlength=len(values)) > 0
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32) | (owner[1:] != owner[:-1])
    codes, owner = codes[keep].astype(np.uint64), owner[keep]
    n = max(0, len(codes) - GRAM + 1)
    hashed = np.zeros(n, np.uint64)
    for k in range(GRAM):
        hashed = hashed * np.uint64(0x100000001B3) + codes[k : k + n]
    inside = owner[:n] == owner[len(owner) - n :]
    return mix(hashed[inside]), owner[:n][inside], lettered


def slots(hashed: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(PROBES):
        yield ((hashed >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64)


def gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Languages' n-grams and how often they occur, once for each slice of texts."""
    for batch in batches:
        names = batch.column("lang").dictionary_encode()
        done = 0
        for part in slices(batch.column("text")):
            kinds = names.indices.slice(done, len(part)).to_numpy(zero_copy_only=False)
            done += len(part)
            hashed, owner, _ = grams(part)
            for kind in np.unique(kinds):
                found, times = np.unique(hashed[kinds[owner] == kind], return_counts=True)
                name = pa.array([names.dictionary[int(kind)].as_py()] * len(found), pa.string())
                yield pa.RecordBatch.from_arrays([name, pa.array(found.view(np.int64)), pa.array(times)], ["lang", "gram", "times"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS) -> tuple[list[str], np.ndarray]:
    """The languages in order, and the filter: a row of 64-bit words of language bits per slot."""
    known = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(text).alias("digest")).where("text IS NOT NULL AND lang IS NOT NULL")
    # One row a language, as in the filter.
    sizes = known.select("lang", "digest").distinct().groupBy("lang").count().collect()
    part = max(LEAST_DOCS, sample_docs // max(1, len(sizes)))
    limits = labelled.sparkSession.createDataFrame([(r["lang"], int(min(1.0, part / r["count"]) * (1 << 30))) for r in sizes], "lang string, below bigint")
    sample = known.join(F.broadcast(limits), "lang").where(F.pmod("digest", F.lit(1 << 30)) < F.col("below"))
    sample = sample.dropDuplicates(["lang", "digest"]).select("text", "lang")
    counted = sample.mapInArrow(gram_counts, "lang string, gram bigint, times bigint").groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    frequent = counted.withColumn("nth", nth).where(F.col("nth") <= GRAMS_PER_LANGUAGE).select("lang", "gram").toArrow()
    # At most GRAMS_PER_LANGUAGE rows a language come here, however many texts there are.
    names = sorted(set(frequent.column("lang").to_pylist()))
    bits = np.zeros((SLOTS, max(1, -(-len(names) // 64))), np.uint64)
    kinds = np.array([names.index(x) for x in frequent.column("lang").to_pylist()], np.int64)
    for slot in slots(frequent.column("gram").to_numpy().view(np.uint64)):
        np.bitwise_or.at(bits, (slot, kinds // 64), np.uint64(1) << (kinds % 64).astype(np.uint64))
    return names, bits


def judge(texts: pa.Array, names: list[str], bits: np.ndarray, chance: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Each text's language, and the share of its n-grams that the language accounts for."""
    hashed, owner, lettered = grams(texts)
    total = np.bincount(owner, minlength=len(texts))
    shares = np.zeros((max(1, len(names)), len(texts)))
    found = None
    for slot in slots(hashed):
        found = bits[slot] if found is None else found & bits[slot]
    for k in range(len(names)):
        hits = (found[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)
        shares[k] = (np.bincount(owner, hits, len(texts)) / np.maximum(total, 1) - chance[k]) / (1 - chance[k])
    best = np.argmax(shares, axis=0)
    known = lettered & (len(names) > 0)
    score = np.where(known, np.clip(shares[best, np.arange(len(texts))], 0, 1), 0.0)
    return [names[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), known.tolist(), strict=True)], score


def language_of(text: Column, names: list[str], bits: np.ndarray) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each text."""
    fill = np.array([np.mean((bits[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)) for k in range(len(names))])
    chance = fill**PROBES
    shared = SparkSession.active().sparkContext.broadcast(bits)  # SLOTS rows, whatever the input

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        kinds, scores = [], [np.empty(0)]
        for part in slices(texts):
            kind, score = judge(part, names, shared.value, chance)
            kinds += kind
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return predict(text)
