"""Shared steps over Arrow batches of texts: bounded slices, words, and word-shingle hashes.

Words are runs of anything but ASCII white space (``[^\\x20\\x09-\\x0D]+``), which is what
``bytes.split()`` yields. Hashes are 64 bits wide and equal on every machine and in every run.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.session import prepare, scratch_path

#: Bytes of text that one step turns into numpy arrays at a time (one longer text still goes whole).
SLICE_BYTES = 1 << 19


#: Whether executors delete a query's shuffle files as soon as it has ended.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: its lineage ends there.

    Its shuffle files go once it is written, as nothing reads them again.
    """
    spark: SparkSession = prepare(df.sparkSession)
    path, before = scratch_path(spark, label), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def forget(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` wrote in this run, once nothing reads it any more."""
    files = df.inputFiles()
    if files:
        jvm, session = df.sparkSession._jvm, df.sparkSession._jsparkSession
        folder = jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
        folder.getFileSystem(session.sessionState().newHadoopConf()).delete(folder, True)


#: Rows of a few numbers each that may be sent to all tasks.
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, label: str, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, stored, and sent to all tasks of a join if it turns out small; else Spark shuffles both sides."""
    df = stored(df, label)
    return F.broadcast(df) if df.count() <= rows else df


def release_memory() -> None:
    """Give freed memory back to the system: Python workers live on while other tasks need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in parts of about ``limit`` bytes."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // limit)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(texts)], strict=True):
        yield texts.slice(start, stop - start)
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all of them."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def split_words(texts: list[str | None], lower: bool = False) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in one list, and how many each text has."""
    words: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            raw = text.encode("utf-8", "surrogatepass")
            own = (raw.lower() if lower else raw).split()
            counts[i] = len(own)
            words += own
    return words, counts


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word window, text after text, and how many each text has.

    A text with words, but fewer than ``size``, has one window of all its words.
    """
    if not len(hashes):
        return np.empty(0, np.uint64), np.zeros(len(counts), np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    rolled, left = np.zeros(len(hashes), np.uint64), counts[owner] - place
    for k in range(size):
        n = max(0, len(hashes) - k)
        inside = left[:n] > k
        rolled[:n] = np.where(inside, mix(rolled[:n] + hashes[k:] + np.uint64(k + 1)), rolled[:n])
    keep = (left >= size) | (place == 0)
    return rolled[keep], np.bincount(owner[keep], minlength=len(counts))
