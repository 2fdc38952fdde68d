"""Layout, retention and storage jobs over the tenant and request tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow import session
from tenantflow.functions import times
from tenantflow.operators import layout
from tenantflow.sources import catalog
from tenantflow.sources.tables import read_table

ORIGIN = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)
# Default retention cutoff: inside a period, so the straddling period shows.
DEFAULT_CUTOFF = dt.datetime(2026, 11, 15, 12, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _suffix(path: str) -> str:
    return path.rsplit("-", 1)[-1]


def colocate_ad_tables(spark: SparkSession, tables_dir: str, buckets: int = 32) -> DataFrame:
    """Bucket the five ad tables by company id with one bucket count."""
    tables = {
        "companies": (_t(spark, tables_dir, "companies"), "id"),
        "campaigns": (_t(spark, tables_dir, "campaigns"), "company_id"),
        "ads": (_t(spark, tables_dir, "ads"), "company_id"),
        "ad_clicks": (_t(spark, tables_dir, "ad_clicks"), "company_id"),
        "ad_impressions": (_t(spark, tables_dir, "ad_impressions"), "company_id"),
    }
    root = session.scratch_path(spark, "colocated")
    return layout.colocate(spark, tables, root, buckets, f"colocated_{_suffix(root)}")


COLOCATED_AD_REPORT_SQL = """
SELECT a.company_id, a.id AS ad_id, coalesce(c.n, 0) AS clicks, coalesce(i.n, 0) AS impressions
FROM ads a
LEFT JOIN (SELECT company_id, ad_id, count(*) AS n FROM ad_clicks GROUP BY ALL) c ON c.company_id = a.company_id AND c.ad_id = a.id
LEFT JOIN (SELECT company_id, ad_id, count(*) AS n FROM ad_impressions GROUP BY ALL) i ON i.company_id = a.company_id AND i.ad_id = a.id
"""


def ad_totals(ads: DataFrame, clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Clicks and impressions of every ad. Tables bucketed by ``company_id`` need no shuffle."""
    found = ads.select("company_id", F.col("id").alias("ad_id"))
    for name, rows in (("clicks", clicks), ("impressions", impressions)):
        counts = rows.groupBy("company_id", "ad_id").agg(F.count("*").alias(name))
        found = found.join(counts, ["company_id", "ad_id"], "left")
    return found.fillna(0, ["clicks", "impressions"])


def colocated_ad_report(spark: SparkSession, tables_dir: str, buckets: int = 32) -> DataFrame:
    """Clicks and impressions of every ad, joined bucket by bucket where the tables are stored."""
    root = session.scratch_path(spark, "colocated_report")
    names = ("ads", "ad_clicks", "ad_impressions")
    layout.colocate(spark, {n: (_t(spark, tables_dir, n), "company_id") for n in names}, root, buckets, f"report_{_suffix(root)}")
    with layout.joined_in_place(spark):
        return session.written(ad_totals(*(spark.table(f"report_{_suffix(root)}_{n}") for n in names)), "ad_report")


def publish_reference_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the network table unbucketed as one small file, for broadcast joins."""
    path = session.scratch_path(spark, "geo_networks_reference")
    _t(spark, tables_dir, "geo_networks").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def isolate_hot_tenant(spark: SparkSession, tables_dir: str, company_id: int = 1) -> DataFrame:
    """Impressions written with the hot tenant in its own storage group."""
    imps = _t(spark, tables_dir, "ad_impressions")
    out = layout.isolate_tenant(imps, "company_id", company_id, session.scratch_path(spark, "isolated"))
    return out.select("id", "company_id", "ad_id", "seen_at", "storage_group")


def split_by_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks split into one folder per tenant, and united to one table again; rows per tenant."""
    clicks = _t(spark, tables_dir, "ad_clicks")
    path = session.scratch_path(spark, "clicks_by_tenant")
    counts = layout.split_by_tenant(clicks, "company_id", path)
    layout.union_tenants(spark, path, clicks.schema).write.parquet(session.scratch_path(spark, "clicks_united"))
    return counts


def with_period(requests: DataFrame, period=DAY, origin=ORIGIN) -> DataFrame:
    return requests.withColumn("period_start", times.period_start(F.col("ingest_time"), origin, period))


def request_time_partitions(spark: SparkSession, tables_dir: str, period=DAY) -> DataFrame:
    """The request log laid out by fixed periods, each period bucketed by site."""
    requests = with_period(_t(spark, tables_dir, "http_requests"), period)
    root = session.scratch_path(spark, "requests_by_period")
    table = layout.write_bucketed(
        requests, f"requests_by_period_{_suffix(root)}", root, "site_id", 8, partition_by=["period_start"]
    )
    return table.select(
        "site_id", "ingest_time", "received_at", "url", "request_country", "ip_address",
        "status_code", "response_time_msec", F.col("period_start").cast("timestamp"),
    )


REQUEST_TIME_PARTITIONS_SQL = """
SELECT *, time_bucket(INTERVAL 1 DAY, ingest_time, TIMESTAMPTZ '2026-11-01 00:00:00+00') AS period_start
FROM http_requests
"""


def time_partition_report(spark: SparkSession, tables_dir: str, period=DAY) -> DataFrame:
    """Bounds and row count of every period from the first to the last, gaps shown as 0."""
    requests = with_period(_t(spark, tables_dir, "http_requests"), period)
    counts = requests.groupBy("period_start").agg(F.count(F.lit(1)).alias("row_count"))
    span = counts.where(F.col("period_start").isNotNull()).agg(
        F.min("period_start").alias("lo"), F.max("period_start").alias("hi")
    )
    step = F.expr(f"make_dt_interval(0, 0, 0, {int(period.total_seconds())})")
    periods = span.select(F.explode(F.sequence("lo", "hi", step)).alias("period_start"))
    out = periods.join(counts, "period_start", "left")
    return out.select(
        F.col("period_start").alias("from_value"),
        times.period_end(F.col("period_start"), period).alias("to_value"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
    )


TIME_PARTITION_REPORT_SQL = """
WITH c AS (
  SELECT time_bucket(INTERVAL 1 DAY, ingest_time, TIMESTAMPTZ '2026-11-01 00:00:00+00') AS p, count(*) AS n
  FROM http_requests GROUP BY 1
), s AS (SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS p FROM c)
SELECT s.p AS from_value, s.p + INTERVAL 1 DAY AS to_value, coalesce(c.n, 0) AS row_count
FROM s LEFT JOIN c ON c.p = s.p
"""


def _period_folders(spark: SparkSession, path: str) -> list[tuple[str, dt.datetime]]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("period_start="):
            text = jvm.java.net.URLDecoder.decode(name.split("=", 1)[1], "UTF-8")
            if text != "__HIVE_DEFAULT_PARTITION__":
                out.append((st.getPath().toString(), times.utc(text)))
    return out


def expire_partitions(
    spark: SparkSession, tables_dir: str, period=DAY, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Lay the log out by period, then drop whole periods whose upper bound is at or before
    ``cutoff``; a period holding the cutoff stays whole. Only folders this job wrote are
    removed."""
    requests = with_period(_t(spark, tables_dir, "http_requests"), period)
    path = session.scratch_path(spark, "requests_expiring")
    requests.hint("rebalance", "period_start").write.partitionBy("period_start").parquet(path)
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    cutoff = times.utc(cutoff)
    for folder, start in _period_folders(spark, path):
        end = start + period
        if end <= cutoff:
            fp = jvm.org.apache.hadoop.fs.Path(folder)
            fp.getFileSystem(hconf).delete(fp, True)
    return spark.read.schema(requests.schema).parquet(path).select("site_id", "ingest_time", "url", "status_code")


EXPIRE_PARTITIONS_SQL = """
SELECT site_id, ingest_time, url, status_code FROM http_requests
WHERE ingest_time IS NULL
   OR time_bucket(INTERVAL 1 DAY, ingest_time, TIMESTAMPTZ '2026-11-01 00:00:00+00') + INTERVAL 1 DAY
      > TIMESTAMPTZ '2026-11-15 12:00:00+00'
"""


def archive_partitions(
    spark: SparkSession, tables_dir: str, period=DAY, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Rewrite periods ending at or before ``cutoff`` sorted and zstd-compressed, through a
    dynamic partition overwrite that leaves newer periods untouched."""
    requests = with_period(_t(spark, tables_dir, "http_requests"), period)
    path = session.scratch_path(spark, "requests_archive")
    requests.hint("rebalance", "period_start").write.partitionBy("period_start").parquet(path)
    cutoff = times.utc(cutoff)
    table = spark.read.schema(requests.schema).parquet(path)
    old = table.where(
        times.period_end(F.col("period_start").cast("timestamp"), period) <= F.lit(cutoff)
    )
    staged = session.scratch_path(spark, "requests_archive_staged")
    old.write.parquet(staged)
    (
        spark.read.schema(requests.schema).parquet(staged)
        .hint("rebalance", "period_start")
        .sortWithinPartitions("period_start", "site_id", "ingest_time")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("period_start")
        .parquet(path)
    )
    back = spark.read.schema(requests.schema).parquet(path)
    start = F.col("period_start").cast("timestamp")
    return back.groupBy(start.alias("from_value")).agg(F.count(F.lit(1)).alias("row_count")).select(
        "from_value",
        (times.period_end(F.col("from_value"), period) <= F.lit(cutoff)).alias("archived"),
        "row_count",
    )


ARCHIVE_PARTITIONS_SQL = """
SELECT p AS from_value, p + INTERVAL 1 DAY <= TIMESTAMPTZ '2026-11-15 12:00:00+00' AS archived,
       count(*) AS row_count
FROM (SELECT time_bucket(INTERVAL 1 DAY, ingest_time, TIMESTAMPTZ '2026-11-01 00:00:00+00') AS p
      FROM http_requests) GROUP BY 1
"""


def convert_columnar(
    spark: SparkSession, tables_dir: str, codecs: tuple[str, ...] = ("uncompressed", "snappy", "zstd")
) -> DataFrame:
    """Rewrite the request log with each codec and report rows, files, bytes and the size
    ratio against the uncompressed rewrite."""
    requests = _t(spark, tables_dir, "http_requests")
    rows = []
    for codec in codecs:
        path = session.scratch_path(spark, f"requests_{codec}")
        requests.write.option("compression", codec).parquet(path)
        s = layout.folder_sizes(spark.read.parquet(path)).first()
        rows.append((codec, s["rows"], s["files"], s["bytes"]))
    base = rows[0][3] or 1
    return spark.createDataFrame(
        [(c, r, f, b, float(base) / b if b else None) for c, r, f, b in rows],
        "codec string, row_count long, files long, bytes long, ratio double",
    )


def table_size_report(
    spark: SparkSession,
    tables_dir: str,
    names: tuple[str, ...] = ("http_requests", "ad_impressions", "ad_clicks", "payment_events"),
) -> DataFrame:
    """Rows, files and bytes of each stored table, from file metadata."""
    out = None
    for name in names:
        part = layout.folder_sizes(_t(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def bucket_skew_report(spark: SparkSession, tables_dir: str, buckets: int = 8, threshold: float = 0.5) -> DataFrame:
    """Rows, tenants and share per bucket of impressions bucketed by company id."""
    return layout.skew_report(_t(spark, tables_dir, "ad_impressions"), "company_id", buckets, threshold)


def locate_keys(spark: SparkSession, tables_dir: str, buckets: int = 8) -> DataFrame:
    """Bucket of every distinct company id of the clicks table once bucketed, from the
    bucket number in each file's name, checked against the key's hash."""
    clicks = _t(spark, tables_dir, "ad_clicks")
    root = session.scratch_path(spark, "clicks_bucketed")
    table = layout.write_bucketed(clicks, f"clicks_bucketed_{_suffix(root)}", root, "company_id", buckets)
    file_bucket = F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})", 1).cast("int")
    located = table.select("company_id", file_bucket.alias("bucket")).distinct()
    return located.withColumn("hash_bucket", layout.bucket_of("company_id", buckets)).select(
        "company_id", "bucket", (F.col("bucket") == F.col("hash_bucket")).alias("consistent")
    )


def advise_distribution_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the columns of the request, click and payment tables as distribution keys."""
    out = None
    for name in ("http_requests", "ad_clicks", "payment_events"):
        part = layout.key_candidates(_t(spark, tables_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def redistribute_table(
    spark: SparkSession, tables_dir: str, key: str | None = "user_id", buckets: int = 8
) -> DataFrame:
    """Rewrite payment events bucketed by a new key (or unbucketed with ``key=None``) to a
    new location and repoint the table name."""
    events = _t(spark, tables_dir, "payment_events")
    root = session.scratch_path(spark, "payment_events_redistributed")
    name = f"payment_events_{_suffix(root)}"
    if key is None:
        return catalog.rewrite(spark, name, events, root)
    return layout.write_bucketed(events, name, root, key, buckets)


def compact_table(clicks: DataFrame, rows_per_file: int = 1000) -> DataFrame:
    """Merge the many small files behind ``clicks`` into files of at most
    ``rows_per_file`` rows."""
    spark = clicks.sparkSession
    return layout.compact(clicks, session.scratch_path(spark, "clicks_compacted"), rows_per_file)
