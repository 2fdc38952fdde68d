"""Alerts for the operators of the sites behind the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.session import written
from tenantflow.sources.tables import read_table

#: Hours before an hour that tell what to expect of it.
WEEK = 168

SITE_TRAFFIC_ALERTS_SQL = """
WITH counts AS (
  SELECT site_id, date_trunc('hour', ingest_time) AS hour, count(*) AS n
  FROM http_requests WHERE ingest_time IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT site_id, unnest(generate_series(min(hour), (SELECT max(hour) FROM counts), INTERVAL 1 HOUR)) AS hour
  FROM counts GROUP BY site_id
), filled AS (
  SELECT h.site_id, h.hour, coalesce(c.n, 0) AS n
  FROM hours h LEFT JOIN counts c ON h.site_id IS NOT DISTINCT FROM c.site_id AND h.hour = c.hour
), judged AS (
  SELECT *, count(*) OVER week AS hours, sum(n) OVER week AS total, sum(n * n) OVER week AS squares
  FROM filled WINDOW week AS (PARTITION BY site_id ORDER BY hour ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)
)
SELECT site_id, hour, n AS request_count, total / 168 AS expected, sqrt(168 * squares - total * total) / 168 AS deviation,
       CASE WHEN 168 * n > total THEN 'spike' ELSE 'drop' END AS direction
FROM judged
WHERE hours = 168 AND (168 * n - total) * (168 * n - total) > 9 * (168 * squares - total * total)
"""


def hourly_counts(requests: DataFrame) -> DataFrame:
    """``site_id, hour, n`` without gaps, from a site's first request to the latest hour of all sites.

    Hours are numbered from 1970. The log is reduced to a row per site and hour before its shuffle.
    """
    hour = F.floor(F.unix_seconds("ingest_time") / 3600)
    counted = requests.where("ingest_time IS NOT NULL").groupBy("site_id", hour.alias("hour")).agg(F.count("*").alias("n"))
    counted = written(counted, "hourly-requests")
    latest = counted.agg(F.max("hour")).first()[0]
    following = F.lead("hour").over(Window.partitionBy("site_id").orderBy("hour"))
    until = F.coalesce(following - 1, F.lit(latest).cast("bigint"))
    filled = counted.select("site_id", F.col("hour").alias("busy"), "n", until.alias("until"))
    filled = filled.select("site_id", "busy", "n", F.explode(F.sequence("busy", "until")).alias("hour"))
    return filled.select("site_id", "hour", F.when(F.col("hour") == F.col("busy"), F.col("n")).otherwise(0).alias("n"))


def unusual_hours(hours: DataFrame) -> DataFrame:
    """Hours that differ from the mean of the week before by more than three standard deviations.

    Both sides of the comparison are whole numbers, so a difference of exactly three isn't reported.
    """
    week = Window.partitionBy("site_id").orderBy("hour").rowsBetween(-WEEK, -1)
    n = F.col("n").cast("decimal(18,0)")
    judged = hours.select(
        "site_id", "hour", "n",
        F.count("*").over(week).alias("hours"),
        F.sum("n").over(week).alias("total"),
        F.sum(n * n).over(week).alias("squares"),
    )
    total = F.col("total").cast("decimal(18,0)")
    apart = (F.col("n") * WEEK - F.col("total")).cast("decimal(18,0)")
    spread = F.col("squares") * WEEK - total * total
    return judged.where((F.col("hours") == WEEK) & (apart * apart > spread * 9)).select(
        "site_id",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.col("n").alias("request_count"),
        (F.col("total") / WEEK).alias("expected"),
        (F.sqrt(spread.cast("double")) / WEEK).alias("deviation"),
        F.when(apart > 0, "spike").otherwise("drop").alias("direction"),
    )


def site_traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours when a site's traffic breaks from its own past week, silent hours included."""
    return unusual_hours(hourly_counts(read_table(spark, tables_dir, "http_requests")))
