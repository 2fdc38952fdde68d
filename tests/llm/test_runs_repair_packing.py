"""Periodic runs, conversation repair and online packing against brute force, and on odd rows."""

import hashlib
import itertools
import os
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantflow.llm import online_packing, periodic, repair

#: Made-up texts: null, empty, one word, one very long word, odd white space, and repetitions.
TEXTS = [None, "", "one", "x" * 50_000, " a\t\tb \n a b\x0ba b a b ", "é " * 9, "a a a a a", "a " * 6, "a b c " * 3_000 + "d", "a b c d"]
CLASHING = ["runs", "collapsed", "found", "doc", "start", "length", "chunk", "turns", "span", "audit"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t) for i, t in enumerate([*TEXTS, TEXTS[4]])] + [(None, "a b " * 8), (4, TEXTS[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return docs.select("*", *[F.lit("mine").alias(c) for c in CLASHING])


def brute_runs(words):
    """All runs, from every lag on its own."""
    out = []
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)]
        at = 0
        for equal, group in itertools.groupby(same):
            n = len(list(group))
            own = words[at : at + n + q]
            shorter = any(all(own[k] == own[k + d] for k in range(len(own) - d)) for d in range(1, q))
            if equal and n + q >= max(6, 4 * q) and not shorter:
                out.append((at, n + q, q))
            at += n
    return sorted(out, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_all_runs_are_found():
    rng, texts = np.random.default_rng(1), []
    for case in range(1500):
        n = int(rng.integers(0, 160))
        words = rng.integers(0, 1 + case % 4, n)
        if case % 2 and n > 20:  # a made-up repetition somewhere in the text
            start, period = int(rng.integers(0, n - 10)), int(rng.integers(1, 40))
            part = rng.integers(0, 2 if case % 4 == 1 else 50, period)
            stop = int(rng.integers(start, n))
            words[start:stop] = np.resize(part, stop - start)
        texts.append(" ".join(map(str, words.tolist())))
    for text, found in zip(texts, periodic.text_runs(pa.array(texts)).to_pylist(), strict=True):
        runs = brute_runs(text.split())
        assert [tuple(r.values()) for r in found["runs"]] == runs
        assert found["collapsed"] == collapse(text.split(), runs)


def test_runs_of_long_periods():
    words = [str(i) for i in range(3000)]
    text = " ".join([*words[:100], *words[500:1700] * 4, *words[500:900], *words[:50]])
    found = periodic.text_runs(pa.array([text]))[0].as_py()
    assert found["runs"] == [{"start": 100, "length": 5200, "period": 1200}]
    assert found["collapsed"] == " ".join([*words[:100], *words[500:1700], *words[:50]])


def test_run_summaries_of_odd_rows(odd_docs):
    found = periodic.run_summaries(periodic.periodic_runs(odd_docs)).collect()
    assert len(found) == odd_docs.count()
    texts = {i: t for i, t in odd_docs.select("doc_id", "text").collect()}
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = [(0, 9000, 3)] if r.doc_id == 8 else brute_runs(words)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        best = min(((-n, s, q) for s, n, q in runs), default=None)
        longest = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
        assert (r.n_runs, r.start, r.length, r.period, r.exponent_milli) == (len(runs), *longest)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(collapse(words, runs).encode()).hexdigest()


def brute_repair(turns):
    """Least cost and first edits of turns given as (must go, role's first letter, truncated)."""

    @cache
    def best(at, last, inserted):
        due, found = "a" if last == "u" else "u", []
        if at == len(turns) and last in ("", "a"):
            found.append((0, ""))
        if inserted < 3:
            found.append((5, "I", best(at, due, inserted + 1)))
        if at < len(turns):
            gone, letter, truncated = turns[at]
            found.append((2, "D", best(at + 1, last, 0)))
            if not gone:
                if letter == due or (letter, last) == ("s", ""):
                    found.append((5 * truncated, "K", best(at + 1, letter, 0)))
                found.append((1 + 5 * truncated, "R", best(at + 1, due, 0)))
        return min(((f[0] + f[2][0], f[1] + f[2][1]) if len(f) == 3 else f for f in found), default=(10**9, ""))

    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_first():
    kinds = [(True, "", False), *((False, letter, cut) for letter in ("s", "u", "a", "") for cut in (False, True))]
    rng = np.random.default_rng(2)
    cases = [list(c) for n in range(4) for c in itertools.product(kinds, repeat=n)]
    cases += [[kinds[k] for k in rng.integers(0, len(kinds), rng.integers(4, 30))] for _ in range(1000)]
    for case in cases:
        symbols = [repair.GONE if gone else repair.SYMBOL[letter, 5 * cut] for gone, letter, cut in case]
        assert repair.block_tables().cheapest_edits(symbols) == brute_repair(tuple(case))


def test_conversation_repair_of_odd_rows(spark):
    # Made-up conversations: faults of each kind, null turns and texts, a long one, and one in order.
    rows = [
        (1, 3, "user", "hi."), (1, 3, "user", "hi."), (1, 5, "assistant", "yes"), (1, 6, "assistant", "so."), (1, None, "system", "be kind."),
        (2, 1, None, None), (3, None, "tool", "x!"), (None, 1, "user", "lost."),
        *[(4, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"{i}.") for i in range(3001)],
        (5, 1, "user", "a?"), (5, 2, "assistant", "b! \n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").select("*", *[F.lit(0).alias(c) for c in CLASHING])
    found = {r.conv_id: r for r in repair.repair_conversations(turns).withColumn("digest", repair.repaired_digest()).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    faults = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert tuple(found[1][c] for c in faults) == (1, 0, 1, 1, 2, 4, "KKDDK")
    assert tuple(found[2][c] for c in faults) == (0, 1, 0, 0, 0, 2, "D")
    assert tuple(found[3][c] for c in faults) == (0, 0, 0, 0, 0, 2, "D")
    assert (found[4].cost, found[4].audit) == (2, "K" * 3000 + "D")
    assert len(found[4].repaired) == 3000
    assert [tuple(t) for t in found[5].repaired] == [("user", "a?"), ("assistant", "b! \n")]
    assert found[5].digest == hashlib.sha256(b"user:a?\nassistant:b! \n").hexdigest()
    assert repair.repair_conversations(turns.limit(0)).count() == 0


def test_online_packing_leaves_no_padding(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).repartition(3)
    pieces = online_packing.placed_pieces(docs, path, capacity=64, open_windows=2)
    rows = online_packing.merge_leftovers(pieces, capacity=64).collect()
    ids, ends = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id])
        assert r.length == len(r.token_ids) / 4
        ids[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        ends[r.sequence_id].append((r.offset, r.length))
    texts = dict(docs.select("doc_id", "text").collect())
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    lengths = Counter()
    for own in ends.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        lengths[sum(n for _, n in own)] += 1
    short = [n for n in lengths.elements() if n < 64]
    assert max(lengths) == 64
    assert all(n & (n - 1) == 0 for n in short)
    assert len(short) == len(set(short)) == (sum(map(len, ids.values())) % 64).bit_count()


def test_windows_cut_only_to_fill_a_sequence():
    rng = np.random.default_rng(3)
    lengths = rng.lognormal(5, 1, 3000).astype(int) + 1
    windows = online_packing.OpenWindows(16, 2048)
    for i, n in enumerate(lengths.tolist()):
        windows.add(i, np.arange(n))
    assert all(sum(len(p[2]) for p in w) == 2048 for w in windows.out)
    pieces = sum(map(len, windows.out)) + sum(map(len, windows.windows))
    assert pieces - len(lengths) <= len(windows.out)


def test_online_packing_of_an_empty_table(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert online_packing.merge_leftovers(online_packing.placed_pieces(odd_docs.limit(0), path)).count() == 0
    assert periodic.periodic_runs(odd_docs.limit(0)).count() == 0
