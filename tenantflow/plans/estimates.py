"""Approximate dashboard answers from mergeable sketches: distinct visitors over any span,
latency quantiles, frequent URL paths and top tenants.

Sketches are built per small group (site and hour) with partial aggregation and stored; a
query over any span merges the stored states instead of rescanning raw rows, and memory per
group is fixed however many rows or distinct values it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow import session
from tenantflow.functions import expr as X
from tenantflow.functions import times
from tenantflow.operators import sketches
from tenantflow.sources.tables import read_table


def hourly_visitor_sketches(requests: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One HyperLogLog sketch of addresses per site and hour."""
    return requests.groupBy(
        "site_id", F.date_trunc("hour", "ingest_time").alias("hour")
    ).agg(sketches.hll_sketch("ip_address", rsd).alias("visitors_sketch"))


def visitors_over_span(sketch_table: DataFrame, start, end) -> DataFrame:
    """Distinct visitors per site over [start, end) of whole hours, from stored sketches."""
    span = sketch_table.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    merged = span.groupBy("site_id").agg(sketches.hll_merge("visitors_sketch").alias("s"))
    return merged.select("site_id", sketches.hll_estimate("s").alias("visitors"))


def visitor_sketch_rollup(
    spark: SparkSession,
    tables_dir: str,
    start: dt.datetime = dt.datetime(2026, 11, 1),
    end: dt.datetime = dt.datetime(2026, 12, 1),
) -> DataFrame:
    """Write the hourly visitor sketch table, then answer distinct visitors per site over
    [start, end) by merging it."""
    requests = read_table(spark, tables_dir, "http_requests")
    path = session.scratch_path(spark, "visitor_sketches")
    hourly_visitor_sketches(requests).write.parquet(path)
    return visitors_over_span(spark.read.parquet(path), times.utc(start), times.utc(end))


def latency_quantiles(spark: SparkSession, tables_dir: str, k: int = 1000) -> DataFrame:
    """Per site: p50, p95 and p99 latency from a KLL sketch, and the mean of latencies
    between the 5th and 95th percentiles.

    The first pass builds one sketch per site; the second joins the per-site bounds (one
    row per site, broadcast when small) back to the rows and averages inside them.
    """
    r = read_table(spark, tables_dir, "http_requests").where(F.col("response_time_msec").isNotNull())
    sk = r.groupBy("site_id").agg(sketches.kll_sketch("response_time_msec", k).alias("s"))
    bounds = sk.select(
        "site_id",
        *[
            sketches.kll_quantile("s", q).cast("double").alias(name)
            for q, name in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95"), (0.99, "p99")]
        ],
    )
    bounds_path = session.scratch_path(spark, "latency_bounds")
    bounds.write.parquet(bounds_path)
    bounds = spark.read.parquet(bounds_path)
    lat = F.col("response_time_msec")
    inner = r.join((bounds.select("site_id", "p05", "p95")), "site_id").where(
        (lat >= F.col("p05")) & (lat <= F.col("p95"))
    )
    trimmed = inner.groupBy("site_id").agg(F.avg(lat).alias("trimmed_mean"))
    return bounds.join(trimmed, "site_id", "left").select("site_id", "p50", "p95", "p99", "trimmed_mean")


def top_urls_approx(spark: SparkSession, tables_dir: str, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Per site, the k most requested URL paths (without query string) from mergeable
    frequent-item state kept per site and hour."""
    r = read_table(spark, tables_dir, "http_requests").withColumn("path", X.url_strip_query("url"))
    hourly = r.groupBy("site_id", F.date_trunc("hour", "ingest_time").alias("hour")).agg(
        sketches.top_k_state(F.col("path"), tracked).alias("state")
    )
    merged = hourly.groupBy("site_id").agg(sketches.top_k_combine("state").alias("state"))
    top = merged.select("site_id", F.explode(sketches.top_k_estimate("state", k)).alias("t"))
    return top.select("site_id", F.col("t.item").alias("path"), F.col("t.count").cast("bigint").alias("est_count"))


def top_tenants_approx(spark: SparkSession, tables_dir: str, k: int = 20, tracked: int = 10000) -> DataFrame:
    """The k companies with most impressions, from frequent-item state: each task keeps a
    bounded summary, and summaries merge instead of exact per-company counts."""
    imps = read_table(spark, tables_dir, "ad_impressions")
    state = imps.agg(sketches.top_k_state(F.col("company_id"), tracked).alias("state"))
    top = state.select(F.explode(sketches.top_k_estimate("state", k)).alias("t"))
    return top.select(
        F.col("t.item").cast("bigint").alias("company_id"), F.col("t.count").cast("bigint").alias("est_count")
    )
