"""Reports over the telemetry messages that devices send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.operators.running import Total, running_totals
from tenantflow.sources.tables import read_table

DEVICE_DEDUP_LATEST_SQL = """
WITH copies AS (
  SELECT device_id, event_time, counter, row_number() OVER (
    PARTITION BY hub.message_id, CASE WHEN hub.message_id IS NULL THEN row(device_id, event_time, counter) END
    ORDER BY event_time DESC NULLS LAST, counter DESC NULLS LAST, device_id DESC NULLS LAST) AS nth
  FROM device_messages
)
SELECT device_id, max(event_time) AS event_time,
       first(counter ORDER BY event_time DESC NULLS LAST, counter DESC NULLS LAST) AS last_counter,
       count(*) AS message_count
FROM copies WHERE nth = 1 GROUP BY device_id
"""


def latest_states(messages: DataFrame) -> DataFrame:
    """Each device's latest message and how many it sent, however often they were delivered.

    A message is known by its id, or else by device, time and counter. Both steps are aggregates
    that combine before their shuffle, so a busy device reduces to a row per task.
    """
    message = F.col("hub.message_id")
    unnamed = F.when(message.isNull(), F.struct("device_id", "event_time", "counter"))
    once = messages.groupBy(message.alias("id"), unnamed.alias("unnamed")).agg(
        F.max(F.struct("event_time", "counter", "device_id")).alias("m")
    )
    latest = once.groupBy("m.device_id").agg(
        F.max(F.struct("m.event_time", "m.counter")).alias("last"), F.count(F.lit(1)).alias("message_count")
    )
    return latest.select("device_id", "last.event_time", F.col("last.counter").alias("last_counter"), "message_count")


def device_dedup_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest state of every device, with redelivered messages counted once."""
    return latest_states(read_table(spark, tables_dir, "device_messages"))


DEVICE_COUNTER_GAPS_SQL = """
WITH numbered AS (
  SELECT device_id, counter, min(event_time) AS first_seen, max(event_time) AS last_seen
  FROM device_messages WHERE counter >= 1 GROUP BY ALL
), neighbours AS (
  SELECT *, lag(counter, 1, 0) OVER w AS before, lag(last_seen) OVER w AS seen_before
  FROM numbered WINDOW w AS (PARTITION BY device_id ORDER BY counter)
)
SELECT device_id, before + 1 AS first_missing, counter - 1 AS last_missing, counter - before - 1 AS missing_count,
       seen_before, first_seen AS seen_after
FROM neighbours WHERE counter > before + 1
"""


def counter_gaps(messages: DataFrame) -> DataFrame:
    """Runs of numbers that no message of a device carries, and when their neighbours were seen.

    Redelivered messages are combined before the shuffle. A device with very many messages is
    searched by several tasks, each for a range of its numbers.
    """
    numbered = messages.where(F.col("counter") >= 1).groupBy("device_id", "counter").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    previous = Total(F.struct("counter", "last_seen"), F.max, before=True)
    found = running_totals(numbered, ["device_id"], F.col("counter"), ["counter"], {"previous": previous})
    before = F.coalesce("previous.counter", F.lit(0))
    return found.where(F.col("counter") > before + 1).select(
        "device_id",
        (before + 1).alias("first_missing"),
        (F.col("counter") - 1).alias("last_missing"),
        (F.col("counter") - before - 1).alias("missing_count"),
        F.col("previous.last_seen").alias("seen_before"),
        F.col("first_seen").alias("seen_after"),
    )


def device_counter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of the telemetry: every run of message numbers missing from a device."""
    return counter_gaps(read_table(spark, tables_dir, "device_messages"))
