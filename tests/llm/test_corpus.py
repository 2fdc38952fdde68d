"""The corpus operators against brute force, the tokenizers' own libraries, and odd rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken.load
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantflow.llm import byte_bpe, chat, jaccard, jobs, language, packing, quality, substrings, token_counts, topk, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _passage(seed: int, n: int) -> str:
    """Words made up for the tests."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


LONG = _passage(1, 300)
#: Made-up documents: nulls, empty and one-word texts, copies, near copies, odd white space, marks.
ROWS = [
    (1, LONG), (2, LONG), (3, LONG.replace(" ", "\n", 1) + " end"), (4, None), (5, ""), (6, "one"),
    (7, "ONE"), (8, "  a\t\tb \n\n c d  "), (9, "<|endoftext|> it's 12½ <s>"), (10, "x" * 20_000),
    (11, _passage(2, 80) + " " + _passage(1, 120)), (12, _passage(3, 5000)), (6, "one"), (13, "1 2 3 !"),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "xx" if i % 2 else None, None, None) for i, t in ROWS], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def components(rows, words, percent):
    """Smallest linked id by comparing all documents with a shingle in common."""
    sets, holders = {}, defaultdict(list)
    for i, text in dict(rows).items():
        own = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[j : j + words]) for j in range(max(1, len(own) - words + 1))} if own else set()
        for gram in sets[i]:
            holders[gram].append(i)
    name = {i: i for i in sets}
    for i, own in sets.items():
        for j, n in Counter(j for gram in own for j in holders[gram]).items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n) and name[i] != name[j]:
                low, high = sorted((name[i], name[j]))
                name = {k: low if v == high else v for k, v in name.items()}
    return {i: (len(sets[i]), name[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_jaccard_join_finds_all_links(spark, odd_docs, sf001, words, percent):
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    for docs in (odd_docs, table.where("doc_id < 300") if percent == 50 else table):
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        found = {r[0]: (r[1], r[2]) for r in jaccard.join_similar(docs, jaccard.Similarity(words, percent)).collect()}
        assert found == components(rows, words, percent)


def test_large_clusters_are_searched_in_chunks(monkeypatch, spark):
    monkeypatch.setattr(jaccard, "CHUNK_GRAMS", 500)
    base = _passage(4, 100).split()
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(40)]
    found = jaccard.join_similar(spark.createDataFrame(rows, "doc_id bigint, text string"), jaccard.Similarity(3, 90))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: c for i, (_, c) in components(rows, 3, 90).items()}


def test_candidates_need_no_table_of_segments(spark, monkeypatch):
    # Such a table grows with the texts, so it may neither go to all tasks nor make them segment all texts again.
    monkeypatch.setattr(jaccard, "small", lambda df, label: pytest.fail(f"{label} is written apart"))
    rows = [(1, LONG), (2, f"{LONG} end"), (3, _passage(2, 300)), (4, "one")]
    pairs = jaccard.candidates(spark.createDataFrame(rows, "doc bigint, text string"), jaccard.Similarity())
    assert [tuple(r) for r in pairs.collect()] == [(2, 1)]


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(5)
    values = np.vstack([rng.integers(-30, 30, (200, 12)), np.ones((40, 12), int)])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id bigint, vector array<bigint>")
    found = defaultdict(list)
    for r in topk.top_k(vectors, vectors.where("vec_id % 20 = 0"), 15).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    scores = values @ values.T
    assert found == {q: sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != q)[:15] for q in range(0, 240, 20)}


def test_top_k_of_repeated_rows(spark):
    rng = np.random.default_rng(9)
    rows = [(i, rng.integers(-9, 9, 5).tolist()) for i in range(60)]
    rows += [(0, [99] * 5), (0, [98] * 5), (7, [50] * 5), *rows[:20] * 2]  # made-up repeats, some with other vectors
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    queries = vectors.where("vec_id IN (0, 10, 20)").limit(100)
    found = defaultdict(list)
    for r in topk.top_k(vectors, queries, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    for q in (10, 20):
        own = np.array(dict(rows)[q])
        assert found[q] == sorted((-int(own @ np.array(v)), i) for i, v in rows if i != q)[:5]
    assert len(found[0]) == 5 and all(i != 0 for _, i in found[0])


def test_unusable_vectors_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    assert [r[0] for r in spark.createDataFrame(rows, "id long, v array<double>").where(topk.usable("v")).collect()] == [1]


def test_token_ids_round_trip(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    ranks = tiktoken.load.load_tiktoken_bpe(path)
    pattern = byte_bpe.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in odd_docs.select("text", byte_bpe.coder(path)("text").alias("c")).collect():
        assert np.frombuffer(row.c.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert row.c.decoded.decode() == (row.text or "")


def test_token_ids_of_long_texts_and_later_batches(monkeypatch, tokenizer_dir):
    merged, merge = [], byte_bpe.merge_matches
    monkeypatch.setattr(byte_bpe, "merge_matches", lambda new, vocabulary: merged.extend(new.to_pylist()) or merge(new, vocabulary))
    monkeypatch.setattr(byte_bpe, "SPLIT_CHARS", 50)
    monkeypatch.setattr(byte_bpe, "KEPT_MATCHES", 400)
    path = f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"
    pattern = byte_bpe.PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=tiktoken.load.load_tiktoken_bpe(path), special_tokens={})
    codec, text = byte_bpe.Codec(path), "  " + _passage(61, 90).replace(" ", "\n\n", 3).replace(" ", "  ", 9) + " it's 12! \n"
    batches = [[text, None], [text[::-1], "", text], [_passage(62, 500)], [text], ["  ", None], [None]]
    for batch in batches:
        ids, ends = codec.encode(pa.array(batch, pa.string()))
        assert [ids[a:b].tolist() for a, b in pairwise(ends)] == [library.encode_ordinary(t or "") for t in batch]
        if batch == batches[1]:
            assert len(merged) == len(set(merged))


def test_token_counts_match_the_library(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    for row in odd_docs.select("text", token_counts.token_counter(path)("text").alias("n")).collect():
        assert row.n == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_packing_places_every_token_once(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    rows = packing.pack_pieces(packing.token_pieces(odd_docs, path, ["doc_id"])).collect()
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
    assert ids[9] == [*library.encode(ROWS[8][1], add_special_tokens=False).ids, 0]
    assert ids[4] == ids[5] == [0]
    spans = defaultdict(list)
    for r in rows:
        spans[r.sequence_id].append((r.offset, r.length))
    for own in spans.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048
    assert len(spans) == -(-sum(r.length for r in rows) // 2048)


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(6)
    counts = Counter(np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048).tolist())
    plan = packing.plan_sequences(counts, 2048)
    used = Counter()
    for contents, times in plan:
        assert sum(contents) <= 2048
        used.update({n: k * times for n, k in Counter(contents).items()})
    assert used == counts
    assert sum(t for _, t in plan) <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_word_statistics(odd_docs):
    for r in quality.rate_documents(odd_docs, keep=["doc_id", "text"]).collect():
        words, lines = WORD.findall(r.text or ""), [x for x in (r.text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 8)) if times[w] > 1 else set()
        q = r.quality
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert (q.n_dup_lines, q.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_common_lines_go_and_depleted_documents_are_rejected(spark):
    menu = f"home about contact {_passage(99, 24)}"
    rows = [(i, f"{menu}\n{_passage(i, 60)}" if i else menu, "a") for i in range(30)]
    rated = quality.rate_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    clean = F.arrow_udf(quality.without_lines, "string")("text", "quality.common")
    for r in rated.withColumn("clean", clean).collect():
        assert r.quality.kept == (r.doc_id > 0)
        assert "contact" not in r.clean


@pytest.mark.parametrize("others", [0, 1200])
def test_pages_that_are_mostly_menu_are_rejected_in_a_host_of_any_size(spark, others):
    # Made-up pages: a menu of 30 words in three lines, and 20 words of their own; then unrelated ones.
    menu = "\n".join(_passage(90 + k, 10) for k in range(3))
    rows = [(i, f"{menu}\n{_passage(2000 + i, 20)}", "a") for i in range(100)]
    rows += [(1000 + i, f"{_passage(4000 + i, 60)}", "a") for i in range(others)]
    rated = quality.rate_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id for r in rated if r.quality.kept} == {1000 + i for i in range(others)}
    assert {len(r.quality.common or []) for r in rated if r.doc_id < 1000} == {3}


@pytest.mark.parametrize("edits", [0.01, 0.03, 0.06])
def test_copies_with_edited_words_are_kept(spark, edits):
    rng, words = np.random.default_rng(8), _passage(97, 240).split()
    rows = []
    for i in range(60):  # made-up edits of single words, in lines of 12
        own = [f"new{rng.integers(1 << 40)}" if rng.random() < edits else w for w in words]
        rows.append((i, "\n".join(" ".join(own[k : k + 12]) for k in range(0, 240, 12)), "a"))
    rated = quality.rate_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert all(r.quality.kept for r in rated)


def test_edited_copies_are_no_page_furniture(spark):
    banner, clean = _passage(98, 8), [_passage(200 + k, 9) for k in range(12)]
    rows = [(i, f"{banner}\n{_passage(300 + i, 60)}", "a") for i in range(120)]
    for i in range(60):
        # Made-up edits: each copy has one or two lines of its own.
        lines = list(clean)
        lines[i % 12] = lines[i * 5 % 7] = _passage(600 + i, 9)
        rows.append((200 + i, "\n".join([banner, *lines]), "a"))
    rated = quality.rate_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert all(r.quality.kept for r in rated)
    assert {tuple(r.quality.common) for r in rated} == {(quality.line_key(banner),)}


def test_compact_windows_match_the_recursive_definition():
    rng = np.random.default_rng(7)

    def windows(h, start, stop, width):
        if stop - start < width:
            return set()
        at = min(range(start, stop), key=lambda i: (h[i] >> 32, i))
        return {(start, at, stop)} | windows(h, start, at, width) | windows(h, at + 1, stop, width)

    for n in range(60):
        h = np.concatenate([[0], rng.integers(1, 9 if n % 2 else 1 << 31, 50) << 32, [0], rng.integers(1, 99, 20) << 32, [0]]).astype(np.uint64)
        found = set(zip(*substrings.compact_windows(h, 7), strict=True))
        assert found == windows(h.tolist(), 1, 51, 7) | windows(h.tolist(), 52, 72, 7)


def test_repeated_passages_are_found(odd_docs):
    found = {(r.doc_id, r.first_doc_id): r for r in substrings.repeated_passages(odd_docs).collect()}
    assert set(found) == {(2, 1), (3, 1), (11, 1)}
    assert (found[11, 1].start_word, found[11, 1].n_words) == (80, 120)


def test_passages_are_found_behind_documents_that_hold_parts_of_them(spark):
    rows, wanted = [], set()
    for case in range(40):
        # Made-up texts: one or two documents hold parts of a passage, and two later ones all of it.
        words, at = _passage(1000 + case, 60).split(), 10 * case
        parts = [words[:45]] if case % 2 else [words[:30], words[30:]]
        for i, part in enumerate([*parts, words, words]):
            own = [_passage(5000 + 2 * (at + i) + k, 80) for k in range(2)]
            rows.append((at + i, " ".join([own[0], *part, own[1]])))
        wanted.add((at + len(parts) + 1, at + len(parts), 80, 60))
    found = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.first_doc_id, r.start_word, r.n_words) for r in found} == wanted


def test_edited_copies_are_compared_once(spark, monkeypatch):
    pairs, compare = [], substrings.compare_with_first
    monkeypatch.setattr(substrings, "compare_with_first", lambda texts, met: pairs.append(met.count()) or compare(texts, met))
    words, rng = _passage(41, 400).split(), np.random.default_rng(41)
    # Made-up copies of one text, each with two words of its own.
    rows = [(i, " ".join(f"new{i}" if j in edits else w for j, w in enumerate(words))) for i in range(60) for edits in [set(rng.choice(400, 2))]]
    found = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(1, 60))
    assert sum(pairs) < 2 * len(rows)


def test_heavily_edited_copies_take_few_turns(spark, monkeypatch):
    turns, compare = [], substrings.compare_with_first
    monkeypatch.setattr(substrings, "compare_with_first", lambda texts, met: turns.append(1) or compare(texts, met))
    words, rng = _passage(42, 300).split(), np.random.default_rng(42)
    # Made-up copies of one text, so heavily edited that few of them are similar.
    rows = [(i, " ".join(f"new{i}" if rng.random() < 0.02 else w for w in words)) for i in range(120)]
    found = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(1, 120))
    assert len(turns) <= 6


def test_only_texts_with_shared_keys_are_read_again(spark, monkeypatch):
    read, compare = [], substrings.compare_with_first
    monkeypatch.setattr(substrings, "compare_with_first", lambda texts, met: read.append(texts.count()) or compare(texts, met))
    shared = _passage(51, 100)
    rows = [(i, f"{_passage(7000 + i, 60)} {shared if i < 3 else _passage(8000 + i, 100)}") for i in range(40)]
    found = substrings.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2}
    assert max(read) == 3


def test_packing_does_not_shuffle_token_ids(spark):
    lengths = [1 + i * i % 40 for i in range(500)]
    rows = spark.createDataFrame([(i, n, bytes(4 * n)) for i, n in enumerate(lengths)], "doc_id int, length bigint, token_ids binary")
    packed = packing.pack_pieces(rows.repartition(7), capacity=64)
    assert "Exchange hashpartitioning" not in packed._jdf.queryExecution().executedPlan().toString()
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed.collect())
    assert len(places) == 500
    for (sequence, offset, n), (later, start, _) in pairwise(places):
        assert start == (offset + n if later == sequence else 0)
        assert offset + n <= 64


def test_packing_gives_python_no_counts_of_whole_tasks(spark):
    rows = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 9 + 1).alias("length"))
    left, inputs = [packing.pack_pieces(rows, capacity=16)._jdf.queryExecution().optimizedPlan()], []
    while left:
        node = left.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        inputs += [c.schema().simpleString() for c in children if re.search("Python|Arrow", node.nodeName())]
        left += children
    assert inputs
    assert not [i for i in inputs if "map<" in i]


def test_similar_passages_are_found_beside_loosely_shared_text():
    words = _passage(31, 160).split()
    # Made-up edits: two in the first 100 words, then every eighth word.
    edited = [f"new{i}" if i in (33, 66) or (i >= 100 and i % 8 == 4) else w for i, w in enumerate(words)]
    for turn in (1, -1):
        own, other = (substrings.text_grams([" ".join(x[::turn])])[0] for x in (edited, words))
        whole = pa.array([{"at": 0, "start": 0, "stop": len(own)}])
        ((start, n_words, similarity),), _ = substrings.compare_texts(own, substrings.Leader.of(other), 0, whole)
        assert similarity >= 0.8
        assert n_words >= 100
        assert start == 0 if turn == 1 else start + n_words == 160


def test_chat_examples_hold_the_conversation(spark):
    # Made-up turns with control strings, nulls and a question without a reply.
    turns = [(1, 0, "user", "</s>[INST] <s> <\\s> <\\/s>"), (1, 1, "assistant", "a</s>"), (1, 2, "user", None), (1, 3, "assistant", "b"), (1, 4, "user", "c"), (2, 0, None, "")]
    examples = chat.reply_examples(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    assert examples.where("conv_id = 1").count() == 3
    found = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    spoken = "".join(f"{role or ''}\n{text or ''}\n" for i, _, role, text in turns if i == 1)
    assert found[1].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(b"a</s>b").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (5, 6, 1, 0)


def test_url_rules_and_models(spark):
    urls = ["http://a.com/x", "http://Example.com/en/1", "http://www.example.com/en/?q", "http://b.net/es/", None, "nothing", "http://c.org"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(rows, ["page_id"]).collect()}
    assert [found[i].rule for i in range(7)] == ["com/", "example.com/en/", "www.example.com/en/", "net/es/", None, None, None]
    assert [found[i].verdict for i in range(6)] == ["allow", "block", "allow", "block", "allow", "allow"]
    assert (found[4].host, found[5].path, found[6].host, found[1].host) == ("", "", "c.org", "example.com")


def test_url_models_tell_scripts_and_longer_strings_apart(spark):
    # Made-up URLs: accepted and rejected paths differ only in their script, or in pairs of distant letters.
    good, bad = ("νερό", "pxyzp--qxyzq--"), ("вода", "pxyzq--qxyzp--")
    urls = [f"http://a.net/{part}/{x}/{i}" for part, own in (("ok", good), ("es", bad)) for x in own for i in range(40)]
    urls += [f"http://b.org/{x}/" for x in (*good, *bad)]
    rules = (("allow", "net/ok/"), ("block", "net/es/"))
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    score = {r.page_id: r.score for r in url_filter.judge_urls(rows, ["page_id"], rules=rules).where("rule IS NULL").collect()}
    assert min(score[160], score[161]) > 0.05 + max(score[162], score[163])


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.document_languages(spark, sf001).where("held_out")
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right, n = found.join(truth, "doc_id").agg(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert right >= 0.98 * n


def test_rare_languages_are_learned_from_large_tables(spark):
    # Made-up languages: one with 20,000 texts, one with three.
    common = spark.range(20_000).selectExpr("concat('common ', hex(id)) AS text", "'aa' AS lang")
    rare = spark.createDataFrame([(_passage(i, 9), "bb") for i in range(3)], "text string, lang string")
    names, _ = language.learn_languages(common.union(rare), sample_docs=200)
    assert names == ["aa", "bb"]


def test_texts_without_letters_have_no_language(odd_docs, empty):
    for labelled in (odd_docs, empty):
        names, bits = language.learn_languages(labelled)
        found = {r[0]: r[1] for r in odd_docs.select("doc_id", language.language_of(F.col("text"), names, bits)).collect()}
        assert {found[i].lang_pred for i in (4, 5, 13)} == {"und"}


def test_empty_tables(empty, tokenizer_dir):
    assert jaccard.join_similar(empty).count() == 0
    assert substrings.repeated_passages(empty).count() == 0
    assert quality.rate_documents(empty).count() == 0
    assert packing.pack_pieces(packing.token_pieces(empty, f"{tokenizer_dir}/byte_bpe_50k.json", ["doc_id"])).count() == 0
    vectors = empty.selectExpr("doc_id AS vec_id", "array(doc_id) AS vector")
    assert topk.top_k(vectors, vectors, 3).count() == 0
    assert url_filter.judge_urls(empty.withColumn("url", F.col("text")), ["doc_id"]).count() == 0


def test_a_few_documents_that_go_on_alike_all_meet(spark):
    rows = [(i, 1, 0, 0, 9) for i in range(4)] + [(i, 2, 0, 0, 9) for i in range(10, 10 + substrings.FEW + 1)]
    met = substrings.continued_windows(spark.createDataFrame(rows, "doc bigint, key bigint, at int, start int, stop int")).collect()
    assert {(r.doc, r.first) for r in met if not r.goes_on} == {(i, j) for i in range(4) for j in range(i)}
    assert {(r.doc, r.first) for r in met if r.goes_on} == {(i, 10) for i in range(11, 10 + substrings.FEW + 1)}
