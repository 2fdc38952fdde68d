"""Periodic runs: stretches of a text whose words repeat at a fixed distance, several times over.

A run of period q holds the same words q apart, for at least ``MIN_PERIODS`` periods and
``MIN_WORDS`` words, and no word beside it goes on with that. Short periods are found by comparing
all words with those a few places on. For longer ones the texts' word n-grams are hashed at several
scales, each with n-grams at least as long as its periods. In a run, the smallest hash of a window
comes back one period later and not before. So neighbouring equal minimizers tell the period, and
from there the run is extended in both directions, word by word.

Null, empty and short texts have no runs. Repeated rows get the same result each. An empty table
gives an empty result. Texts of any length are searched whole, and other columns stay untouched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.texts import hash_words, mix, slices, split_words

MIN_WORDS = 6
MIN_PERIODS = 4
#: Periods up to this are found by comparing all words with those so many places on.
SHORT_PERIOD = 8
RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def equal_stretches(words: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the stretches of words that equal the word ``lag`` places on."""
    same = np.zeros(max(len(words) - lag, 0) + 2, np.int8)
    same[1:-1] = words[: max(len(words) - lag, 0)] == words[lag:]
    edges = np.diff(same)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def first_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """The places of the smallest hash in all windows of ``width``, the first one if several are."""
    place = np.uint64(0xFFFFFFFF)
    least, size = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    return (least[np.append(True, least[1:] != least[:-1])] & place).astype(np.int64)


def seeds(words: np.ndarray, longest: int) -> Iterator[tuple[int, int]]:
    """Place and lag of equal minimizers that are next to each other, for each scale's own periods."""
    grams, scale = words, 1
    while MIN_PERIODS * (scale // 2 + 1) <= longest:
        if scale > SHORT_PERIOD and len(grams) > scale // 2:
            places = first_minima(grams, scale // 2 + 1)
            places = places[np.lexsort((places, grams[places]))]
            lags = np.diff(places)
            fits = (grams[places[1:]] == grams[places[:-1]]) & (lags > scale // 2) & (lags <= scale)
            found = np.stack([lags[fits], places[:-1][fits]])
            yield from ((at, lag) for lag, at in found[:, np.lexsort(found[::-1])].T.tolist())
        if len(grams) <= scale:
            return
        grams, scale = mix(mix(grams[:-scale]) + grams[scale:]), 2 * scale


def same_words(one: np.ndarray, other: np.ndarray) -> int:
    """How many words the two have in common at their starts."""
    done, step, most = 0, 64, min(len(one), len(other))
    while done < most:
        differ = one[done : min(done + step, most)] != other[done : min(done + step, most)]
        if differ.any():
            return done + int(np.argmax(differ))
        done, step = done + step, 2 * step
    return most


def word_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, stop and period of all runs, a row each, in order of start and period.

    ``words`` holds the hashes of texts of at most ``longest`` words, with a value that occurs only
    once between any two texts, so that no run crosses from one to the next.
    """
    found: dict[tuple[int, int], int] = {}

    def keep(start: int, stop: int, lag: int) -> None:
        if stop - start >= max(MIN_WORDS, MIN_PERIODS * lag):
            # The same stretch is also found at multiples of its period.
            found[start, stop] = min(lag, found.get((start, stop), lag))

    for lag in range(1, min(SHORT_PERIOD, longest // MIN_PERIODS) + 1):
        starts, stops = equal_stretches(words, lag)
        long = stops - starts >= max(MIN_WORDS, MIN_PERIODS * lag) - lag
        for start, stop in zip(starts[long].tolist(), stops[long].tolist(), strict=True):
            keep(start, stop + lag, lag)
    done = (0, 0)  # lag and end of the last stretch, in which further seeds tell nothing new
    for at, lag in seeds(words, longest):
        if done[0] != lag or at >= done[1]:
            stop = at + same_words(words[at:], words[at + lag :])
            start = at - same_words(words[:at][::-1], words[: at + lag][::-1])
            done = (lag, stop)
            keep(start, stop + lag, lag)
    runs = np.array([(start, stop, period) for (start, stop), period in found.items()], np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: pa.Array) -> pa.Array:
    """The runs of each text, and the text with only the first period of each, joined by spaces."""
    counts, runs, collapsed = [0], [np.empty((0, 3), np.int64)], []
    for part in slices(texts):
        words, lengths = split_words(part.to_pylist())
        ends = np.cumsum(lengths)
        between = mix(np.arange(1, len(lengths) + 1, dtype=np.uint64))
        found = word_runs(np.insert(hash_words(words), ends, between), int(lengths.max(initial=0)))
        firsts = ends - lengths + np.arange(len(lengths))
        text = np.searchsorted(firsts, found[:, 0], side="right") - 1
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, found[:, 0] + found[:, 2] - text, 1)
        np.add.at(dropped, found[:, 1] - text, -1)
        kept = np.cumsum(dropped)[:-1] == 0
        for start, stop in zip((ends - lengths).tolist(), ends.tolist(), strict=True):
            own = words[start:stop]
            collapsed.append(b" ".join(own if kept[start:stop].all() else [own[i] for i in np.flatnonzero(kept[start:stop]).tolist()]))
        counts += np.bincount(text, minlength=len(lengths)).tolist()
        runs.append(np.stack([found[:, 0] - firsts[text], found[:, 1] - found[:, 0], found[:, 2]], axis=1))
    columns = [pa.array(c) for c in np.concatenate(runs).T]
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
    return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``<id>, runs, collapsed`` for every row.

    ``runs`` lists start (in words, from 0), length and period by start, then period. ``collapsed``
    is the text without the words of runs after their first period, and with single spaces.
    """
    return docs.select(F.col(id), F.arrow_udf(text_runs, RUNS)(F.col(text)).alias("found")).select(id, "found.*")


def run_summaries(found: DataFrame, id: str = "doc_id") -> DataFrame:
    """Each text's number of runs, its longest run, and digests of all runs and of what is left."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("shorter"), r.start.alias("start"), r.period.alias("period"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id,
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("-1000 * longest.shorter div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
