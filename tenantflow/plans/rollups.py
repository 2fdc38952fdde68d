"""Stored minute rollups of the request log: incremental maintenance, serving, late-row
repair and retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow import session
from tenantflow.functions import times
from tenantflow.operators import rollup
from tenantflow.sources.tables import read_table

ROLLUP_COLUMNS = [
    "site_id", "minute_start", "request_count", "success_count", "error_count",
    "average_response_time_msec",
]


def hourly_run_times(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Every whole hour from ``first`` to ``last`` inclusive (UTC)."""
    out, t = [], times.utc(first)
    while t <= times.utc(last):
        out.append(t)
        t += dt.timedelta(hours=1)
    return out


DEFAULT_RUNS = (dt.datetime(2026, 11, 1, 1), dt.datetime(2026, 12, 4, 0))

REQUEST_ROLLUP_INCREMENTAL_SQL = """
WITH r AS (
  SELECT *, date_trunc('minute', ingest_time) AS minute_start,
         date_trunc('hour', ingest_time) + INTERVAL 1 HOUR AS run_time
  FROM http_requests
  WHERE ingest_time < TIMESTAMPTZ '2026-12-04 00:00:00+00'
)
SELECT site_id, minute_start, count(*) AS request_count,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS success_count,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS error_count,
       CAST(sum(response_time_msec) AS BIGINT) AS response_time_sum,
       CAST(trunc(sum(response_time_msec) / count(*)) AS BIGINT) AS average_response_time_msec,
       CASE WHEN min(run_time) <= TIMESTAMPTZ '2026-11-01 01:00:00+00'
            THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' ELSE min(run_time) - INTERVAL 1 HOUR END AS run_mark
FROM r WHERE received_at <= greatest(run_time, TIMESTAMPTZ '2026-11-01 01:00:00+00')
GROUP BY 1, 2
"""


def request_rollup_incremental(
    spark: SparkSession,
    tables_dir: str,
    run_times: list[dt.datetime] | None = None,
    runs_per_call: int = 24 * 7,
) -> DataFrame:
    """Keep a minute rollup current from a high-water mark, one call per week of hourly
    runs (as a scheduler catching up would), and return the rollup table."""
    runs = run_times or hourly_run_times(*DEFAULT_RUNS)
    requests = read_table(spark, tables_dir, "http_requests")
    root = session.scratch_path(spark, "request_rollup")
    for i in range(0, len(runs), runs_per_call):
        rollup.rollup_runs(spark, requests, f"{root}/minutes", f"{root}/mark", runs[i : i + runs_per_call])
    stored = spark.read.schema(rollup.STORED).parquet(f"{root}/minutes")
    return stored.select(
        "site_id", "minute_start", "request_count", "success_count", "error_count",
        "response_time_sum", "average_response_time_msec", "run_mark",
    )


REQUEST_ROLLUP_SERVE_SQL = """
SELECT site_id, date_trunc('minute', ingest_time) AS minute_start, count(*) AS request_count,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS success_count,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS error_count,
       CAST(trunc(sum(response_time_msec) / count(*)) AS BIGINT) AS average_response_time_msec
FROM http_requests
WHERE received_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND date_trunc('minute', ingest_time) < TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND date_trunc('minute', ingest_time) > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1, 2
"""


def serve_dashboard(rollup_table: DataFrame, as_of: dt.datetime, period: dt.timedelta) -> DataFrame:
    """The dashboard for a trailing period, read from the stored rollup (a filtered scan)."""
    return rollup_table.where(F.col("minute_start") > F.lit(times.utc(as_of) - period)).select(
        *ROLLUP_COLUMNS
    )


def request_rollup_serve(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2026, 12, 1),
    period: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Build the rollup with one run at ``as_of`` and serve the trailing period from it."""
    requests = read_table(spark, tables_dir, "http_requests")
    root = session.scratch_path(spark, "request_rollup_serve")
    rollup.rollup_runs(spark, requests, f"{root}/minutes", f"{root}/mark", [times.utc(as_of)])
    return serve_dashboard(spark.read.schema(rollup.STORED).parquet(f"{root}/minutes"), as_of, period)


def late_flag(lateness: dt.timedelta):
    """True when a request arrived more than ``lateness`` after the end of its minute."""
    end = F.date_trunc("minute", "ingest_time") + F.expr("INTERVAL 1 MINUTE")
    return F.col("received_at") > end + F.lit(lateness)


REQUEST_LATE_REPAIR_SQL = """
SELECT site_id, date_trunc('minute', ingest_time) AS minute_start,
       count(*) FILTER (WHERE received_at > date_trunc('minute', ingest_time) + INTERVAL 11 MINUTE) AS late_rows,
       count(*) AS request_count,
       count(*) FILTER (WHERE status_code BETWEEN 200 AND 299) AS success_count,
       count(*) FILTER (WHERE status_code IS NULL OR status_code NOT BETWEEN 200 AND 299) AS error_count,
       CAST(trunc(sum(response_time_msec) / count(*)) AS BIGINT) AS average_response_time_msec
FROM http_requests GROUP BY 1, 2
HAVING count(*) FILTER (WHERE received_at > date_trunc('minute', ingest_time) + INTERVAL 11 MINUTE) > 0
"""


def late_repairs(requests: DataFrame, lateness: dt.timedelta) -> DataFrame:
    """Per minute touched by a late row: the late count and the minute recomputed from all
    of its rows - one aggregation over the log."""
    flagged = requests.withColumn("__late", late_flag(lateness))
    agg = flagged.groupBy("site_id", F.date_trunc("minute", "ingest_time").alias("minute_start")).agg(
        F.sum(F.col("__late").cast("bigint")).alias("late_rows"), *rollup.measures()
    )
    return rollup.with_mean(agg.where(F.col("late_rows") > 0))


def request_late_repair(
    spark: SparkSession, tables_dir: str, lateness: dt.timedelta = dt.timedelta(minutes=10)
) -> DataFrame:
    """Report requests that arrived after their minute closed, and repair those minutes in
    the rollup built from on-time rows: the late rows go to a side table, and the repaired
    minutes replace the stored ones in a new version of the rollup."""
    requests = read_table(spark, tables_dir, "http_requests")
    root = session.scratch_path(spark, "late_repair")
    requests.where(late_flag(lateness)).write.parquet(f"{root}/late_rows")
    repairs = late_repairs(requests, lateness)
    repairs.write.parquet(f"{root}/repairs")
    repairs = spark.read.parquet(f"{root}/repairs")
    on_time = rollup.rollup_by_minute(requests.where(~late_flag(lateness)))
    rollup.apply_repairs(on_time, repairs.drop("late_rows")).write.parquet(f"{root}/rollup")
    return repairs.select(
        "site_id", "minute_start", "late_rows", "request_count", "success_count", "error_count",
        "average_response_time_msec",
    )


REQUEST_EXPIRE_RAW_SQL = """
SELECT * FROM http_requests
WHERE ingest_time IS NULL OR ingest_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 DAY
"""


def expire_rows(df: DataFrame, time_col: str, cutoff) -> DataFrame:
    """Rows at or after ``cutoff`` (or with no time); older rows expire."""
    t = F.col(time_col)
    return df.where(t.isNull() | (t >= cutoff))


def request_expire_raw(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 12, 1)
) -> DataFrame:
    """Retention: rewrite the raw log keeping one day before ``as_of``, and the minute
    rollup keeping one month, each to a new location."""
    as_of = times.utc(as_of)
    requests = read_table(spark, tables_dir, "http_requests")
    root = session.scratch_path(spark, "retention")
    expire_rows(requests, "ingest_time", F.lit(as_of - dt.timedelta(days=1))).write.parquet(f"{root}/raw")
    month_ago = F.add_months(F.lit(as_of), -1)
    minutes = rollup.rollup_by_minute(requests)
    expire_rows(minutes, "minute_start", month_ago).write.parquet(f"{root}/minutes")
    return spark.read.parquet(f"{root}/raw")
