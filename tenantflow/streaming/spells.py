"""The spells during which devices kept reporting, from their messages read as a stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow.sources.tables import SCHEMAS

SPELLS = "device_id string, started_at timestamp, ended_at timestamp, messages bigint"


def online_spells(messages: DataFrame, lateness: dt.timedelta, silence: dt.timedelta) -> DataFrame:
    """Runs of a device's messages, each less than ``silence`` after the one before.

    Messages processed more than ``lateness`` after their time, or before it, don't count, which
    depends on the row alone. With messages in order of processing, the watermark never passes one
    that counts, so a spell is emitted once, when no message can prolong it any more.
    """
    delay = F.col("processed_at") - F.col("event_time")
    counted = messages.where((F.col("event_time") <= F.col("processed_at")) & (delay <= F.lit(lateness)))
    # Rows at the watermark itself count as late, hence the second more.
    counted = counted.select("device_id", "event_time", "counter").withWatermark("event_time", f"{int(lateness.total_seconds()) + 1} seconds")
    once = counted.dropDuplicates(["device_id", "event_time", "counter"])
    # A session window takes in a row at its very end, so it is a microsecond shorter than the silence.
    spell = F.session_window("event_time", f"{silence // dt.timedelta(microseconds=1) - 1} microseconds")
    found = once.groupBy("device_id", spell).agg(
        F.min("event_time").alias("started_at"), F.max("event_time").alias("ended_at"), F.count("*").alias("messages")
    )
    return found.select("device_id", "started_at", "ended_at", "messages")


def run_device_spells(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    lateness: dt.timedelta = dt.timedelta(days=1),
    silence: dt.timedelta = dt.timedelta(hours=6),
    files_per_batch: int = 1,
    close_at_end: bool = True,
) -> DataFrame:
    """Append the closed spells of the messages in ``source_dir`` to ``out_dir``, and return all of them.

    Each micro-batch writes the folder of its id, so a batch repeated after a stop emits nothing twice.
    At the end of the input (``close_at_end``), the spells still open are computed from the messages
    after each device's last closed spell.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    schema = SCHEMAS["device_messages"]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        online_spells(stream, lateness, silence)
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    written = spark.read.schema(f"{SPELLS}, batch string").parquet(out_dir)
    if close_at_end:
        closed = written.where("batch <> 'final'").groupBy("device_id").agg(F.max("ended_at").alias("closed"))
        messages = spark.read.schema(schema).parquet(source_dir).join(closed, "device_id", "left")
        still_open = messages.where("closed IS NULL OR event_time > closed")
        online_spells(still_open, lateness, silence).write.mode("overwrite").parquet(f"{out_dir}/batch=final")
        written = spark.read.schema(f"{SPELLS}, batch string").parquet(out_dir)
    return written.drop("batch")
