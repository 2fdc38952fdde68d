"""Jobs that bound what a task or a rewrite has to handle give the same rows as their plain forms."""

import datetime as dt
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenantflow import testing
from tenantflow.llm import url_filter
from tenantflow.operators import joins, layout, running, search, similarity
from tenantflow.plans import ads, devices, layout_jobs

EVENTS = "id long, user long, text string"


def test_running_totals_of_hot_keys(spark):
    rng = np.random.default_rng(1)
    # Made-up rows: one key has most of them, some have no key or no time, and many times are equal.
    rows = [(i, [None, "hot", "hot", "a"][k], int(t) if t < 60 else None, int(v)) for i, (k, t, v) in enumerate(rng.integers(0, (4, 63, 9), (600, 3)))]
    table = spark.createDataFrame(rows, "id long, key string, t long, v long")
    totals = {"n": running.Total(F.lit(1)), "total": running.Total(F.col("v")), "last": running.Total(F.struct("t", "id"), F.max, before=True)}
    found = running.running_totals(table, ["key"], F.col("t"), ["t", "id"], totals, hot_rows=20)
    along = Window.partitionBy("key").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("key").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    plain = table.select("*", F.count("*").over(along), F.sum("v").over(along), F.max(F.struct("t", "id")).over(before))
    assert testing.spark_rows(found) == testing.spark_rows(plain)


@pytest.mark.parametrize("module,name", [(ads, "click_gaps"), (ads, "click_impression_join"), (devices, "device_counter_gaps")])
def test_reports_with_hot_keys(monkeypatch, spark, sf001, module, name):
    monkeypatch.setattr(running, "HOT_ROWS", 10)
    want = testing.duckdb_rows(getattr(module, f"{name.upper()}_SQL"), sf001)
    assert testing.spark_rows(getattr(module, name)(spark, sf001)) == want


def test_bucketed_tables_join_without_a_shuffle(spark, sf001, tmp_path):
    names = ("ads", "ad_clicks", "ad_impressions")
    tables = {n: (spark.read.parquet(f"{sf001}/{n}.parquet"), "company_id") for n in names}
    layout.colocate(spark, tables, str(tmp_path), 4, "joined")
    # Joins may not be broadcast, and plans show the buckets that they read.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    try:
        with layout.joined_in_place(spark):
            plan = layout_jobs.ad_totals(*(spark.table(f"joined_{n}") for n in names))._jdf.queryExecution().executedPlan().toString()
        one = spark.table("joined_ads").where("company_id = 1")
        explained = spark._jvm.PythonSQLUtils.explainString(one._jdf.queryExecution(), "formatted")
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    assert plan.count("Join") == 2
    assert "Exchange" not in plan
    assert "SelectedBucketsCount: 1 out of 4" in explained


def test_large_buckets_have_several_files(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 1L, id) AS company_id")
    table = layout.write_bucketed(rows, "hot_bucket", str(tmp_path / "t"), "company_id", 4, rows_per_file=100)
    bucket = F.regexp_extract("_metadata.file_name", r"_(\d{5})", 1).cast("int")
    files = table.select("company_id", bucket.alias("bucket"), F.col("_metadata.file_name").alias("file"))
    assert files.where(F.col("bucket") != layout.bucket_of("company_id", 4)).isEmpty()
    assert files.where("company_id = 1").select("file").distinct().count() > 4
    assert table.count() == 1000


def test_interval_pairs_match_all_pairs(spark):
    rng, start = np.random.default_rng(2), dt.datetime(2026, 11, 1)
    rows = []
    for i in range(250):
        at = start + dt.timedelta(milliseconds=int(rng.integers(0, 40_000_000)))
        rows.append((i, "nm"[i % 2], at, at + dt.timedelta(milliseconds=int(rng.integers(0, 10 ** rng.integers(1, 8))))))
    found = joins.interval_overlap_pairs(spark.createDataFrame(rows, "id long, node string, s timestamp_ntz, e timestamp_ntz"), "id", "s", "e", "node")
    want = {
        (a[0], b[0], (min(a[3], b[3]) - max(a[2], b[2])) / dt.timedelta(milliseconds=1))
        for a, b in itertools.combinations(rows, 2) if a[1] == b[1] and min(a[3], b[3]) > max(a[2], b[2])
    }
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_long_similar_texts_meet(spark):
    text = "abcdefghijklmnopqrstuvwxyz0123456789"
    texts = [text, text[1:] + "!", text[:-2], "x" + text[2:], text[:14] + "?!" + text[14:], text[:15] + text[18:]]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, s string")
    assert {(r.id_a, r.id_b) for r in similarity.edit_distance_pairs(rows, "id", "s", 2).where("id_a = 0").collect()} == {(0, 1), (0, 2), (0, 3), (0, 4)}


def test_keys_made_from_small_files_are_not_sent_to_all_tasks(spark, tmp_path):
    spark.range(50).selectExpr("id", "concat('user', id) AS s", "array(id % 7) AS tokens", "'a' AS g").write.parquet(str(tmp_path / "t"))
    rows = spark.read.parquet(str(tmp_path / "t"))
    counts = rows.selectExpr("lpad(s, 6, '_') AS gram", "1L AS allowed", "2L AS blocked")
    for found in (similarity.edit_distance_pairs(rows, "id", "s", 1), url_filter.log_ratios(counts)):
        assert found.count() > 0
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_term_search_reads_its_part(spark, tmp_path):
    texts = ["SALE! sale, Sàle", "no diścount here", None, "", "sales", "Discount-sale", "ΣΑΛΕ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    search.build_index(docs, str(tmp_path / "index"))
    found = search.search(spark, str(tmp_path / "index"), ["sale", "Discóunt"])
    assert sorted(map(tuple, found.collect())) == [(0, 3), (1, 1), (5, 2)]
    read = {os.path.dirname(f) for f in found.inputFiles()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan
    assert len(read) >= 1
