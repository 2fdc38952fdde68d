"""Workload analytics over a server statement log (``statement_log``).

The same reports a database operator reads from live activity views - per-tenant load,
normalised statement statistics, long-running and blocked sessions, log search and CPU
alerts - computed as batch jobs over any log table of this shape.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow import session
from tenantflow.functions import times
from tenantflow.operators import joins
from tenantflow.sources.tables import read_table


def statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "statement_log")


TENANT_STATS_SQL = """
WITH s AS (
  SELECT tenant_id,
         query_start >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 60 SECOND AS cur,
         rows_read, cpu_ms
  FROM statement_log
  WHERE tenant_id IS NOT NULL
    AND query_start >= TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 120 SECOND
    AND query_start < TIMESTAMP '2026-12-01 00:00:00'
)
SELECT tenant_id,
       count(*) FILTER (WHERE cur) AS queries_current,
       count(*) FILTER (WHERE NOT cur) AS queries_previous,
       CAST(coalesce(sum(rows_read) FILTER (WHERE cur), 0) AS BIGINT) AS rows_read_current,
       CAST(coalesce(sum(rows_read) FILTER (WHERE NOT cur), 0) AS BIGINT) AS rows_read_previous,
       coalesce(sum(cpu_ms) FILTER (WHERE cur), 0) AS cpu_ms_current,
       coalesce(sum(cpu_ms) FILTER (WHERE NOT cur), 0) AS cpu_ms_previous
FROM s GROUP BY 1
ORDER BY queries_current DESC, queries_previous DESC, tenant_id LIMIT 100
"""


def tenant_stats(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.datetime = dt.datetime(2026, 12, 1),
    period: dt.timedelta = dt.timedelta(seconds=60),
    top: int = 100,
) -> DataFrame:
    """Queries, rows read and CPU per tenant in the current and the previous period
    (by statement start), single-tenant statements only, top ``top`` by current queries."""
    log = statements(spark, tables_dir)
    start = F.col("query_start")
    s = log.where(
        F.col("tenant_id").isNotNull()
        & (start >= times.ntz_lit(as_of - 2 * period))
        & (start < times.ntz_lit(as_of))
    ).withColumn("cur", start >= times.ntz_lit(as_of - period))
    cur, prev = F.col("cur"), ~F.col("cur")

    def when_sum(cond, col, kind):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast(kind)

    out = s.groupBy("tenant_id").agg(
        F.sum(cur.cast("bigint")).alias("queries_current"),
        F.sum(prev.cast("bigint")).alias("queries_previous"),
        when_sum(cur, "rows_read", "bigint").alias("rows_read_current"),
        when_sum(prev, "rows_read", "bigint").alias("rows_read_previous"),
        when_sum(cur, "cpu_ms", "double").alias("cpu_ms_current"),
        when_sum(prev, "cpu_ms", "double").alias("cpu_ms_previous"),
    )
    return out.orderBy(
        F.desc("queries_current"), F.desc("queries_previous"), F.asc("tenant_id")
    ).limit(top)


# Patterns of the statement normaliser: quoted literals (with doubled quotes inside),
# standalone numbers, and runs of white space.
QUOTED_LITERAL = r"(?:'[^']*+')++"
STANDALONE_NUMBER = r"\b\d+(?:\.\d+)?\b"

STATEMENT_STATS_SQL = r"""
SELECT trim(regexp_replace(regexp_replace(regexp_replace(query_text,
          '''(?:[^'']|'''')*''', '?', 'g'),
          '\b\d+(?:\.\d+)?\b', '?', 'g'),
          '\s+', ' ', 'g')) AS query,
       executor, tenant_id, count(*) AS calls, sum(duration_ms) AS total_ms
FROM statement_log GROUP BY 1, 2, 3
"""


def normalize_statement(text):
    """Statement text with literals replaced by '?' and white space collapsed; case kept."""
    out = F.regexp_replace(text, QUOTED_LITERAL, "?")
    out = F.regexp_replace(out, STANDALONE_NUMBER, "?")
    return F.trim(F.regexp_replace(out, r"\s+", " "))


def statement_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls and total time per normalised statement, executor and tenant."""
    log = statements(spark, tables_dir)
    return log.groupBy(
        normalize_statement(F.col("query_text")).alias("query"), "executor", "tenant_id"
    ).agg(F.count(F.lit(1)).alias("calls"), F.sum("duration_ms").alias("total_ms"))


ACTIVITY_REPORT_SQL = """
SELECT state, wait_event, count(*) AS sessions,
       count(*) FILTER (WHERE state = 'active'
                        AND TIMESTAMP '2026-11-15 12:00:00' - query_start > INTERVAL 5 MINUTE)
         AS long_running
FROM statement_log
WHERE query_start <= TIMESTAMP '2026-11-15 12:00:00' AND TIMESTAMP '2026-11-15 12:00:00' < logged_at
GROUP BY 1, 2
"""


def activity_report(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2026, 11, 15, 12)
) -> DataFrame:
    """Statements running at ``as_of`` per state and wait event, with the count of active
    ones older than five minutes."""
    log = statements(spark, tables_dir)
    at = times.ntz_lit(as_of)
    running = log.where((F.col("query_start") <= at) & (at < F.col("logged_at")))
    long_ = (F.col("state") == "active") & (F.col("query_start") < times.ntz_lit(as_of - dt.timedelta(minutes=5)))
    return running.groupBy("state", "wait_event").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(long_, F.lit(False)).cast("bigint")).alias("long_running"),
    )


BLOCKING_REPORT_SQL = """
SELECT node_name, pid AS blocked_pid, blocked_by_pid AS blocking_pid, count(*) AS waits,
       max(duration_ms) AS longest_wait_ms
FROM statement_log WHERE blocked_by_pid IS NOT NULL GROUP BY 1, 2, 3
"""


def blocking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked and blocking session pairs per node with wait count and longest wait."""
    log = statements(spark, tables_dir).where(F.col("blocked_by_pid").isNotNull())
    return log.groupBy(
        "node_name", F.col("pid").alias("blocked_pid"), F.col("blocked_by_pid").alias("blocking_pid")
    ).agg(F.count(F.lit(1)).alias("waits"), F.max("duration_ms").alias("longest_wait_ms"))


LOG_SEARCH_SQL = """
SELECT log_id, logged_at, node_name, level, query_text FROM statement_log
WHERE logged_at > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 1 DAY
  AND logged_at <= TIMESTAMP '2026-12-01 00:00:00'
  AND level IN ('ERROR', 'WARNING', 'AUDIT')
  AND regexp_matches(query_text, '(?i)delete')
ORDER BY logged_at DESC, log_id DESC
"""


def log_search(
    spark: SparkSession,
    tables_dir: str,
    node: str | None = None,
    levels: tuple[str, ...] = ("ERROR", "WARNING", "AUDIT"),
    as_of: dt.datetime = dt.datetime(2026, 12, 1),
    age: dt.timedelta = dt.timedelta(days=1),
    pattern: str = "(?i)delete",
) -> DataFrame:
    """Log lines by node, level, age and pattern, newest first."""
    log = statements(spark, tables_dir)
    cond = (
        (F.col("logged_at") > times.ntz_lit(as_of - age))
        & (F.col("logged_at") <= times.ntz_lit(as_of))
        & F.col("level").isin(list(levels))
        & F.col("query_text").rlike(pattern)
    )
    if node is not None:
        cond = cond & (F.col("node_name") == node)
    return log.where(cond).select(
        "log_id", "logged_at", "node_name", "level", "query_text"
    ).orderBy(F.desc("logged_at"), F.desc("log_id"))


METRIC_ALERTS_SQL = """
SELECT node_name, period_start, mean_cpu,
       CASE WHEN mean_cpu > 95 THEN 'critical' WHEN mean_cpu > 85 THEN 'error' ELSE 'warning' END
         AS severity
FROM (
  SELECT node_name, time_bucket(INTERVAL 5 MINUTE, logged_at) AS period_start,
         avg(node_cpu_pct) AS mean_cpu
  FROM statement_log GROUP BY 1, 2
) WHERE mean_cpu > 75
"""


def metric_alerts(
    spark: SparkSession, tables_dir: str, period: dt.timedelta = dt.timedelta(minutes=5)
) -> DataFrame:
    """Periods in which a node's mean CPU passes 75 (warning), 85 (error) or 95 (critical)."""
    log = statements(spark, tables_dir)
    start = times.period_start(F.col("logged_at"), dt.datetime(2026, 1, 1), period, ntz=True)
    means = log.groupBy("node_name", start.alias("period_start")).agg(
        F.avg("node_cpu_pct").alias("mean_cpu")
    )
    sev = (
        F.when(F.col("mean_cpu") > 95, "critical")
        .when(F.col("mean_cpu") > 85, "error")
        .otherwise("warning")
    )
    return means.where(F.col("mean_cpu") > 75).withColumn("severity", sev)


OVERLAPPING_STATEMENTS_SQL = """
WITH v AS (SELECT log_id, node_name, query_start AS s, logged_at AS e FROM statement_log
           WHERE query_start IS NOT NULL AND logged_at IS NOT NULL AND logged_at > query_start)
SELECT a.log_id AS log_a, b.log_id AS log_b,
       epoch_us(least(a.e, b.e)) / 1000.0 - epoch_us(greatest(a.s, b.s)) / 1000.0 AS overlap_ms
FROM v a JOIN v b ON a.node_name = b.node_name AND a.log_id < b.log_id AND a.s < b.e AND b.s < a.e
"""


def overlapping_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of statements on one node whose run intervals [start, end) overlap."""
    log = statements(spark, tables_dir)
    pairs = joins.interval_overlap_pairs(log, "log_id", "query_start", "logged_at", "node_name")
    return pairs.select(
        F.col("id_a").alias("log_a"), F.col("id_b").alias("log_b"), "overlap_ms"
    )


STATEMENT_ID_PARTITIONS_SQL = """
SELECT log_id - log_id % 10000 AS id_range_start, CAST(logged_at AS DATE) AS day, count(*) AS row_count
FROM statement_log GROUP BY 1, 2
"""


def statement_id_partitions(spark: SparkSession, tables_dir: str, width: int = 10000) -> DataFrame:
    """Write the log partitioned by ranges of log id and by day, then count each partition
    from the written table (partition values come from the folder names)."""
    log = statements(spark, tables_dir)
    laid = log.withColumn(
        "id_range_start", F.col("log_id") - F.pmod(F.col("log_id"), F.lit(width))
    ).withColumn("day", F.to_date("logged_at"))
    path = session.scratch_path(spark, "statement_log_by_id")
    laid.repartition("id_range_start", "day").write.partitionBy("id_range_start", "day").parquet(path)
    back = spark.read.schema(laid.schema).parquet(path)
    return back.groupBy("id_range_start", "day").agg(F.count(F.lit(1)).alias("row_count"))
