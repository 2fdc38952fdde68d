"""Real-time dashboard jobs over the web request log (``http_requests``).

The log is the largest table. Every job here reads only the columns it needs, puts its time
filter on the raw column so the Parquet scan can skip row groups, and aggregates partially
before the shuffle, so at most one row per group and task crosses the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.functions import expr as X
from tenantflow.functions import times
from tenantflow.operators import rollup, sketches
from tenantflow.sources.tables import read_table

DEFAULT_AS_OF = times.utc("2026-12-01 00:00:00")
DEFAULT_PERIOD = dt.timedelta(days=7)


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "http_requests")


# ---------------------------------------------------------------------------
# Minute dashboard computed from raw rows
# ---------------------------------------------------------------------------

REQUEST_MINUTE_DASHBOARD_SQL = """
SELECT site_id,
       date_trunc('minute', ingest_time) AS minute_start,
       count(*) AS request_count,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS success_count,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299)
         AS error_count,
       CAST(trunc(sum(response_time_msec) / count(*)) AS BIGINT) AS average_response_time_msec
FROM http_requests
WHERE ingest_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND date_trunc('minute', ingest_time) > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1, 2
"""


def request_minute_dashboard(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    period: dt.timedelta = DEFAULT_PERIOD,
) -> DataFrame:
    """Per site and minute over a trailing period: requests, successes, errors and the
    integer mean latency, from the raw log."""
    raw = requests(spark, tables_dir).select(
        "site_id", "ingest_time", "status_code", "response_time_msec"
    )
    recent = rollup.trailing_window(raw, times.utc(as_of), period)
    return rollup.rollup_by_minute(recent).select(
        "site_id", "minute_start", "request_count", "success_count", "error_count",
        "average_response_time_msec",
    )


# ---------------------------------------------------------------------------
# Breakdown panels
# ---------------------------------------------------------------------------

REQUEST_COUNTRY_DASHBOARD_SQL = """
SELECT CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS day,
       trim(request_country) AS country,
       count(*) AS request_count,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299)
         AS error_count,
       100.0 * count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299)
         / count(*) AS error_pct
FROM http_requests
WHERE site_id = 1
GROUP BY 1, 2
"""


def request_country_dashboard(spark: SparkSession, tables_dir: str, site_id: int = 1) -> DataFrame:
    """One site's requests per UTC day and country (trimmed, case kept) with error share."""
    r = requests(spark, tables_dir).where(F.col("site_id") == site_id)
    err = ~X.is_success("status_code")
    out = r.groupBy(
        F.to_date("ingest_time").alias("day"),
        F.trim(F.col("request_country")).alias("country"),
    ).agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum(F.when(err, 1).otherwise(0)).cast("bigint").alias("error_count"),
    )
    return out.withColumn(
        "error_pct", (F.col("error_count") * 100.0 / F.col("request_count")).cast("double")
    )


STATUS_CLASS_FUNCTION_SQL = """
SELECT site_id,
       CASE WHEN status_code BETWEEN 200 AND 299 THEN 'success'
            WHEN status_code BETWEEN 300 AND 399 THEN 'redirect'
            WHEN status_code BETWEEN 400 AND 499 THEN 'client_error'
            WHEN status_code BETWEEN 500 AND 599 THEN 'server_error'
            ELSE 'other' END AS status_class,
       count(*) AS requests
FROM http_requests GROUP BY 1, 2
"""


def status_class_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per site and status class, using the shared ``status_class`` expression."""
    r = requests(spark, tables_dir)
    return r.groupBy("site_id", X.status_class("status_code").alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests")
    )


STATUS_CROSSTAB_SQL = """
SELECT site_id,
       count(*) FILTER (WHERE status_code // 100 = 1) AS c1xx,
       count(*) FILTER (WHERE status_code // 100 = 2) AS c2xx,
       count(*) FILTER (WHERE status_code // 100 = 3) AS c3xx,
       count(*) FILTER (WHERE status_code // 100 = 4) AS c4xx,
       count(*) FILTER (WHERE status_code // 100 = 5) AS c5xx,
       count(*) FILTER (WHERE status_code IS NULL) AS cunknown
FROM http_requests GROUP BY 1
"""

STATUS_CLASSES = ["c1xx", "c2xx", "c3xx", "c4xx", "c5xx", "cunknown"]


def status_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per site with one column per status class (code div 100; NULL is unknown).

    The pivot values are fixed, so Spark needs no extra pass to discover them.
    """
    r = requests(spark, tables_dir)
    cls = F.when(
        F.col("status_code").isNull(), F.lit("cunknown")
    ).otherwise(F.concat(F.lit("c"), F.expr("status_code div 100").cast("string"), F.lit("xx")))
    classed = r.select("site_id", cls.alias("status_group"))
    out = classed.groupBy("site_id").pivot("status_group", STATUS_CLASSES).agg(F.count(F.lit(1)))
    return out.select(
        "site_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in STATUS_CLASSES]
    )


TOP_SITES_BY_REQUESTS_SQL = """
SELECT site_id, count(*) AS request_count
FROM http_requests GROUP BY 1 ORDER BY request_count DESC, site_id LIMIT 10
"""


def top_sites_by_requests(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n sites with most requests, ties by site id (a top-k, not a full sort)."""
    r = requests(spark, tables_dir)
    counts = r.groupBy("site_id").agg(F.count(F.lit(1)).alias("request_count"))
    return counts.orderBy(F.desc("request_count"), F.asc("site_id")).limit(n)


LATEST_REQUESTS_SQL = """
SELECT site_id, ingest_time, url, status_code
FROM http_requests
ORDER BY ingest_time DESC NULLS LAST, site_id, url, received_at DESC
LIMIT 5
"""


def latest_requests(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n most recent requests, newest first, with a deterministic tie-break."""
    r = requests(spark, tables_dir)
    ordered = r.orderBy(
        F.desc_nulls_last("ingest_time"), F.asc("site_id"), F.asc("url"), F.desc("received_at")
    ).limit(n)
    return ordered.select("site_id", "ingest_time", "url", "status_code")


DISTINCT_VISITORS_EXACT_SQL = """
SELECT site_id, CAST(ingest_time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT ip_address) AS visitors
FROM http_requests GROUP BY 1, 2
"""


def distinct_visitors_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct non-NULL addresses per site and UTC day."""
    r = requests(spark, tables_dir)
    return r.groupBy("site_id", F.to_date("ingest_time").alias("day")).agg(
        F.count_distinct("ip_address").alias("visitors")
    )


def distinct_visitors_approx(
    spark: SparkSession, tables_dir: str, rsd: float = 0.005
) -> DataFrame:
    """Distinct addresses per site and day estimated with a HyperLogLog sketch sized for
    relative standard error ``rsd``; each group holds one fixed-size sketch, so memory does
    not grow with the number of visitors."""
    r = requests(spark, tables_dir)
    sketch = sketches.hll_sketch("ip_address", rsd)
    out = r.groupBy("site_id", F.to_date("ingest_time").alias("day")).agg(sketch.alias("s"))
    return out.select("site_id", "day", sketches.hll_estimate("s").alias("visitors"))


def sample_requests(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) rows.

    Rows are ranked by a seeded hash of their content and the n smallest kept; a top-n needs no
    full sort, and the choice does not depend on where or how the rows are stored.
    """
    r = requests(spark, tables_dir)
    key = F.xxhash64(F.lit(seed), *r.columns)
    return r.orderBy(key, *r.columns).limit(n).select("site_id", "ingest_time", "url")


SIZE_PRETTY_SQL = """
SELECT site_id, bytes,
  CASE WHEN bytes < 10240 THEN bytes || ' bytes'
       WHEN round(bytes / 1024) < 10240 THEN CAST(round(bytes / 1024) AS BIGINT) || ' kB'
       WHEN round(round(bytes / 1024) / 1024) < 10240
         THEN CAST(round(round(bytes / 1024) / 1024) AS BIGINT) || ' MB'
       WHEN round(round(round(bytes / 1024) / 1024) / 1024) < 10240
         THEN CAST(round(round(round(bytes / 1024) / 1024) / 1024) AS BIGINT) || ' GB'
       ELSE CAST(round(round(round(round(bytes / 1024) / 1024) / 1024) / 1024) AS BIGINT) || ' TB'
  END AS size_text
FROM (SELECT site_id, CAST(sum(octet_length(encode(url))) AS BIGINT) AS bytes
      FROM http_requests GROUP BY 1)
"""


def size_pretty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTF-8 bytes of URLs per site, and the same as human-readable text."""
    r = requests(spark, tables_dir)
    sizes = r.groupBy("site_id").agg(
        F.sum(F.octet_length("url")).cast("bigint").alias("bytes")
    )
    return sizes.withColumn("size_text", X.size_pretty("bytes"))


URL_PATH_HIERARCHY_SQL = """
WITH p AS (
  SELECT site_id,
         list_filter(string_split(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?[^/?]*([^?]*)', 1), '/'),
                     lambda x: x <> '') AS segs
  FROM http_requests
), e AS (
  SELECT site_id, segs, unnest(range(0, len(segs) + 1)) AS depth FROM p
)
SELECT site_id, array_to_string(segs[1:depth], '/') AS prefix, CAST(depth AS INTEGER) AS depth,
       count(*) AS requests
FROM e GROUP BY 1, 2, 3
"""


def url_path_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for every prefix of the URL path hierarchy (root ''), subtree totals.

    Each row is counted once per prefix of its own path; the partial aggregation folds the
    prefixes per task before the shuffle, so the fan-out is bounded by path depth.
    """
    r = requests(spark, tables_dir).select("site_id", "url")
    segs = F.filter(
        F.split(F.regexp_extract("url", X._URL_PATH, 1), "/"), lambda s: s != ""
    )
    with_depths = r.select(
        "site_id", segs.alias("segs"),
        F.explode(F.sequence(F.lit(0), F.size(segs))).alias("depth"),
    )
    prefix = F.array_join(F.slice("segs", 1, F.col("depth")), "/")
    prefix = F.when(F.col("depth") == 0, F.lit("")).otherwise(prefix)
    return with_depths.groupBy(
        "site_id", prefix.alias("prefix"), F.col("depth").cast("int").alias("depth")
    ).agg(F.count(F.lit(1)).alias("requests"))


# ---------------------------------------------------------------------------
# Rollups served and re-aggregated
# ---------------------------------------------------------------------------


def minute_rollup_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute rollup of every row, with the latency sum kept for exact merging."""
    raw = requests(spark, tables_dir).select(
        "site_id", "ingest_time", "status_code", "response_time_msec"
    )
    return rollup.rollup_by_minute(raw)


REQUEST_ROLLUP_REGRAIN_SQL = """
SELECT site_id, bucket_start, request_count, success_count, error_count, response_time_sum,
       CAST(trunc(response_time_sum / request_count) AS BIGINT) AS average_response_time_msec
FROM (
  SELECT site_id,
         to_timestamp(epoch(ingest_time) - (CAST(floor(epoch(ingest_time)) AS BIGINT) % 300)
                      - (epoch(ingest_time) - floor(epoch(ingest_time)))) AS bucket_start,
         count(*) AS request_count,
         count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS success_count,
         count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299)
           AS error_count,
         CAST(sum(response_time_msec) AS BIGINT) AS response_time_sum
  FROM http_requests GROUP BY 1, 2
)
"""


def request_rollup_regrain(spark: SparkSession, tables_dir: str, grain_minutes: int = 5) -> DataFrame:
    """Stored minute rollups merged to 5, 15 or 60 minute buckets from 00:00 UTC."""
    minutes = minute_rollup_all(spark, tables_dir)
    return rollup.regrain(minutes, grain_minutes).select(
        "site_id", "bucket_start", "request_count", "success_count", "error_count",
        "response_time_sum", "average_response_time_msec",
    )
