"""Per-site time rollups of the request log, and their exact re-aggregation.

A rollup row keeps the request count, the success and error counts and the latency sum, so
rollups merge exactly at any coarser grain; the integer mean is derived from sum and count
and is never averaged again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantflow.functions import expr as X

ROLLUP_MEASURES = [
    "request_count",
    "success_count",
    "error_count",
    "response_time_sum",
    "average_response_time_msec",
]


def measures() -> list[Column]:
    """Aggregate expressions of one rollup row over raw request rows."""
    ok = X.is_success("status_code")
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("success_count"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("error_count"),
        F.sum(F.col("response_time_msec").cast("bigint")).alias("response_time_sum"),
    ]


def with_mean(df: DataFrame) -> DataFrame:
    """Add average_response_time_msec = response_time_sum div request_count."""
    return df.withColumn(
        "average_response_time_msec",
        X.truncated_mean(F.col("response_time_sum"), F.col("request_count")),
    )


def rollup_by_minute(requests: DataFrame, time_col: str = "ingest_time") -> DataFrame:
    """One row per site_id and minute_start with the rollup measures.

    The aggregation is partial on the map side, so only one row per site and minute per
    task crosses the shuffle; keys are fine-grained, so a hot site spreads over its minutes.
    """
    minute = F.date_trunc("minute", F.col(time_col)).alias("minute_start")
    out = requests.groupBy("site_id", minute).agg(*measures())
    return with_mean(out)


def regrain(rollup: DataFrame, minutes: int, time_col: str = "minute_start") -> DataFrame:
    """Merge stored minute rollups into buckets of ``minutes`` aligned to 00:00 UTC.

    Counts and sums add up exactly; the mean is recomputed from the merged sum and count.
    """
    if minutes <= 0 or (24 * 60) % minutes != 0:
        raise ValueError("grain must divide a day into whole buckets")
    secs = F.unix_seconds(F.col(time_col))
    bucket = F.timestamp_seconds(secs - F.pmod(secs, F.lit(minutes * 60))).alias("bucket_start")
    out = rollup.groupBy("site_id", bucket).agg(
        F.sum("request_count").cast("bigint").alias("request_count"),
        F.sum("success_count").cast("bigint").alias("success_count"),
        F.sum("error_count").cast("bigint").alias("error_count"),
        F.sum("response_time_sum").cast("bigint").alias("response_time_sum"),
    )
    return with_mean(out)


def trailing_window(
    requests: DataFrame, as_of: dt.datetime, period: dt.timedelta, time_col: str = "ingest_time"
) -> DataFrame:
    """Rows at or before ``as_of`` whose minute starts strictly after ``as_of - period``.

    Adds a plain range predicate on the raw column as well, so the Parquet scan can skip
    row groups outside the period.
    """
    cutoff = as_of - period
    first_minute = cutoff.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    t = F.col(time_col)
    return requests.where(
        (t <= F.lit(as_of))
        & (t >= F.lit(first_minute))
        & (F.date_trunc("minute", t) > F.lit(cutoff))
    )


# ---------------------------------------------------------------------------
# Incremental rollup with a stored high-water mark
# ---------------------------------------------------------------------------

#: What the runs store.
STORED = (
    "site_id int, minute_start timestamp, run_mark timestamp, request_count bigint, success_count bigint, "
    "error_count bigint, response_time_sum bigint, average_response_time_msec bigint, run_id string"
)

# The mark before any run: earlier than all data.
INITIAL_MARK = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def read_mark(spark, mark_path: str) -> dt.datetime:
    """The stored mark (first minute not yet rolled up), or ``INITIAL_MARK``.

    Marks only move forward, so the greatest is the current one.
    """
    try:
        row = spark.read.schema("mark timestamp").parquet(f"{mark_path}/*").agg(F.max("mark").alias("mark")).first()
    except AnalysisException as exc:  # no mark written yet
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return INITIAL_MARK
    return row["mark"].astimezone(dt.timezone.utc) if row["mark"] else INITIAL_MARK


def write_mark(spark, mark_path: str, mark: dt.datetime) -> None:
    """Store the mark as a one-row table in a folder of its own; a crash leaves the one before in force."""
    row = spark.createDataFrame([(mark,)], "mark timestamp").coalesce(1)
    row.write.mode("overwrite").parquet(f"{mark_path}/{run_id(mark)}")


def run_id(mark: dt.datetime) -> str:
    return mark.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M")


def rollup_runs(
    spark,
    requests: DataFrame,
    rollup_path: str,
    mark_path: str,
    run_times: list[dt.datetime],
) -> dt.datetime:
    """Run the minute rollup at each of ``run_times`` (ascending), continuing from the
    stored mark, and return the new mark.

    Run i sees rows received by r_i and rolls up the closed minutes in
    [mark_{i-1}, floor_minute(r_i)); rows that arrive after their minute was rolled up are
    never added. All runs of one call are computed in a single pass over the requests: a
    table of the minutes of each run, bounded by the time span and not the rows, is joined to
    them. Each run's output is one partition named by its starting mark, overwritten on a
    rerun; the mark is written only after the data, so a crash between the two repeats the
    same partitions.
    """
    start = read_mark(spark, mark_path)
    runs, lo = [], start
    for r in run_times:
        end = r.astimezone(dt.timezone.utc).replace(second=0, microsecond=0)
        if end > lo:
            runs.append((lo, end, r.astimezone(dt.timezone.utc), run_id(lo)))
            lo = end
    if not runs:
        return start
    runs_df = spark.createDataFrame(runs, "run_mark timestamp, run_end timestamp, run_time timestamp, run_id string")
    t = F.col("ingest_time")
    window = requests.where((t >= F.lit(start)) & (t < F.lit(lo))).withColumn(
        "minute_start", F.date_trunc("minute", t)
    )
    # The runs follow each other without a gap, so a minute of no later run is one of the first.
    first_mark, _, first_time, first_id = runs[0]
    last_minute = F.col("run_end") - F.expr("INTERVAL 1 MINUTE")
    later = runs_df.where(F.col("run_id") != first_id).select(
        F.explode(F.sequence("run_mark", last_minute, F.expr("INTERVAL 1 MINUTE"))).alias("minute_start"),
        "run_mark", "run_time", "run_id",
    )
    counted = (
        window.join(later, "minute_start", "left")
        .withColumn("run_mark", F.coalesce("run_mark", F.lit(first_mark)))
        .withColumn("run_id", F.coalesce("run_id", F.lit(first_id)))
        .where(F.col("received_at") <= F.coalesce("run_time", F.lit(first_time)))
    )
    out = with_mean(
        counted.groupBy("site_id", "minute_start", "run_mark", "run_id").agg(*measures())
    )
    (
        out.hint("rebalance", "run_id")  # a long run is written by several tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(rollup_path)
    )
    write_mark(spark, mark_path, lo)
    return lo


def apply_repairs(rollup: DataFrame, repairs: DataFrame, keys=("site_id", "minute_start")) -> DataFrame:
    """Replace the rollup rows of the repaired minutes by their recomputed rows."""
    keys = list(keys)
    kept = rollup.join(repairs.select(*keys), keys, "left_anti")
    return kept.unionByName(repairs.select(*rollup.columns))
