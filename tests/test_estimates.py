"""Sketch answers stay within their stated error bounds of the exact answers."""

from pyspark.sql import functions as F

from tenantflow.functions import expr as X
from tenantflow.plans import dashboard, estimates
from tenantflow.sources.tables import read_table


def _within(est, exact, rel, small_abs=2, small=100):
    if exact < small:
        return abs(est - exact) <= small_abs
    return abs(est - exact) <= rel * exact


def test_distinct_visitors_approx(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in dashboard.distinct_visitors_exact(spark, sf001).collect()}
    approx = {(r[0], r[1]): r[2] for r in dashboard.distinct_visitors_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(_within(approx[k], exact[k], 0.03) for k in exact)


def test_visitor_sketch_rollup(spark, sf001):
    r = read_table(spark, sf001, "http_requests").where(
        (F.col("ingest_time") >= F.lit("2026-11-01").cast("timestamp"))
        & (F.col("ingest_time") < F.lit("2026-12-01").cast("timestamp"))
    )
    exact = {row[0]: row[1] for row in r.groupBy("site_id").agg(F.count_distinct("ip_address")).collect()}
    got = {row[0]: row[1] for row in estimates.visitor_sketch_rollup(spark, sf001).collect()}
    assert exact.keys() == got.keys()
    assert all(_within(got[s], exact[s], 0.03) for s in exact)


def test_latency_quantiles_rank_error(spark, sf001):
    r = read_table(spark, sf001, "http_requests").where(F.col("response_time_msec").isNotNull())
    values = {}
    for site, lat in r.select("site_id", "response_time_msec").collect():
        values.setdefault(site, []).append(lat)
    for row in estimates.latency_quantiles(spark, sf001).collect():
        xs = sorted(values[row["site_id"]])
        n = len(xs)
        for q, name in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo = sum(1 for x in xs if x < row[name])
            hi = sum(1 for x in xs if x <= row[name])
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
        p05, p95 = xs[int(0.05 * (n - 1))], xs[int(0.95 * (n - 1))]
        inner = [x for x in xs if p05 <= x <= p95]
        exact = sum(inner) / len(inner)
        assert abs(row["trimmed_mean"] - exact) <= 0.02 * exact


def test_top_urls_approx(spark, sf001):
    r = read_table(spark, sf001, "http_requests").withColumn("path", X.url_strip_query("url"))
    counts = {(a, b): c for a, b, c in r.groupBy("site_id", "path").count().collect()}
    rows = {}
    for site, _, c in [(k[0], k[1], v) for k, v in counts.items()]:
        rows[site] = rows.get(site, 0) + c
    got = {(r[0], r[1]): r[2] for r in estimates.top_urls_approx(spark, sf001).collect()}
    for (site, path), c in counts.items():
        if c > rows[site] / 10:
            assert (site, path) in got
    for (site, path), est in got.items():
        assert abs(est - counts[(site, path)]) <= rows[site] / 10


def test_top_tenants_approx(spark, sf001):
    imps = read_table(spark, sf001, "ad_impressions")
    exact = {r[0]: r[1] for r in imps.groupBy("company_id").count().collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in estimates.top_tenants_approx(spark, sf001).collect()}
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for c, n in exact.items():
        if n >= kth + 0.01 * total:
            assert c in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.01 * total
