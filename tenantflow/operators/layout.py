"""Table layout jobs: bucket by tenant, partition by time or id range, isolate a hot
tenant, and report sizes, skew and key suitability.

Bucketing co-locates equal keys: tables bucketed on the same key type with the same bucket
count join on that key without a shuffle, and a filter on the key reads one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def bucket_of(col: str, buckets: int):
    """The bucket Spark's ``bucketBy`` puts a key in: pmod(murmur3 hash, buckets)."""
    return F.expr(f"pmod(hash({col}), {int(buckets)})")


#: Rows of a bucket that one task writes.
ROWS_PER_FILE = 5_000_000


def write_bucketed(
    df: DataFrame, name: str, path: str, key: str, buckets: int, partition_by: Sequence[str] = (), rows_per_file: int | None = None
) -> DataFrame:
    """Write ``df`` as catalog table ``name`` at ``path``, bucketed and sorted by ``key``.

    A bucket (of each partition value) is one file. One with more than ``rows_per_file`` rows is
    dealt to several tasks, so that a hot key doesn't hold up the others.
    """
    bucket = bucket_of(key, buckets)
    sizes = dict(df.groupBy(bucket).count().collect())  # a row for each bucket
    files = [math.ceil(sizes.get(b, 1) / (rows_per_file or ROWS_PER_FILE)) for b in range(buckets)]
    hashed = [f.name for f in df.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    part = F.pmod(F.xxhash64(*hashed), F.element_at(F.array(*map(F.lit, files)), bucket + 1))
    writer = df.repartition(sum(files), *partition_by, bucket, part).write.mode("overwrite").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


@contextmanager
def joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Let tables bucketed by a tenant's key join on more columns than that without a shuffle.

    Rows with equal keys are in one bucket anyway. Spark would otherwise shuffle both sides by all
    columns of the join. Applies to queries that run inside the block.
    """
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def colocate(
    spark: SparkSession, tables: dict[str, tuple[DataFrame, str]], root: str, buckets: int, prefix: str
) -> DataFrame:
    """Bucket every table by its tenant column with one bucket count.

    ``tables`` maps a name to (rows, tenant column). Tables whose tenant columns differ in
    type are refused: equal keys of different types hash to different buckets.
    """
    types = {n: df.schema[c].dataType for n, (df, c) in tables.items()}
    if len({t.simpleString() for t in types.values()}) != 1:
        raise ValueError(f"tenant columns differ in type: {types}")
    out = []
    for name, (df, col) in tables.items():
        written = write_bucketed(df, f"{prefix}_{name}", f"{root}/{name}", col, buckets)
        out.append((name, written.count(), buckets))
    return spark.createDataFrame(out, "table_name string, row_count long, buckets int")


def isolate_tenant(df: DataFrame, column: str, tenant, path: str) -> DataFrame:
    """Write ``df`` partitioned by ``storage_group``: the tenant's id as text for its rows,
    'shared' for all others."""
    group = F.when(F.col(column) == F.lit(tenant), F.lit(str(tenant))).otherwise(F.lit("shared"))
    grouped = df.withColumn("storage_group", group)
    grouped.hint("rebalance", "storage_group").write.partitionBy("storage_group").parquet(path)
    return df.sparkSession.read.schema(grouped.schema).parquet(path)


#: Tasks move their own files into place. Else the driver moves all of them, one after another.
COMMIT_IN_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def together_by_tenant(df: DataFrame, column: str, rows_per_file: int | None = None) -> DataFrame:
    """The rows with each tenant's in one task, or in one for every ``rows_per_file`` of them.

    The number of tasks is fixed: Spark would merge them by their bytes, but each file takes time as well.
    """
    files = F.ceil(F.count(F.lit(1)) / (rows_per_file or ROWS_PER_FILE)).alias("_files")
    large = F.broadcast(df.groupBy(column).agg(files).where("_files > 1"))
    hashed = [f.name for f in df.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
    part = F.pmod(F.xxhash64(*hashed), F.coalesce("_files", F.lit(1)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.join(large, column, "left").repartition(tasks, column, part).select(df.columns)


def split_by_tenant(df: DataFrame, column: str, path: str) -> DataFrame:
    """One folder (table) per non-NULL tenant under ``path``; returns rows per tenant read
    from the written folders."""
    together = together_by_tenant(df.where(F.col(column).isNotNull()), column)
    together.write.options(**COMMIT_IN_TASKS).partitionBy(column).parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))


def union_tenants(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The tenants' tables under ``path`` as one again; columns a table lacks come back NULL."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def folder_sizes(df: DataFrame) -> DataFrame:
    """Rows, files and bytes of the files behind ``df`` (from the file metadata column)."""
    per_file = df.select(
        F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b")
    ).groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.first("b").alias("bytes"))
    return per_file.agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def skew_report(df: DataFrame, key: str, buckets: int, threshold: float = 0.5) -> DataFrame:
    """Rows, distinct keys and share of rows per bucket (empty buckets included), flagging
    buckets outside mean * (1 +/- threshold)."""
    spark = df.sparkSession
    per = df.groupBy(bucket_of(key, buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys")
    )
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    j = all_buckets.join(per, "bucket", "left").select(
        "bucket", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("keys", F.lit(0)).alias("keys")
    )
    total = F.sum("rows").over(Window.partitionBy())
    mean = total / buckets
    return j.select(
        "bucket", "rows", "keys",
        F.try_divide("rows", total).alias("share"),
        ((F.col("rows") > mean * (1 + threshold)) | (F.col("rows") < mean * (1 - threshold))).alias("flagged"),
    )


NUMERIC_FLOATS = (T.FloatType, T.DoubleType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def key_candidates(df: DataFrame, table_name: str) -> DataFrame:
    """Score every column of ``df`` as a distribution key: distinct non-NULL values, share
    of the most common value and of NULLs; suitable when over 1000 values and no value
    above 20%. Time and floating-point columns are never suitable.

    One pass: the table is unpivoted to (column, value) and counted per value with partial
    aggregation, so a hot value is reduced before the shuffle.
    """
    cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])
    long_ = df.select(F.inline(pairs))
    per_value = long_.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = per_value.groupBy("c").agg(
        F.count(F.when(F.col("v").isNotNull(), 1)).alias("distinct_values"),
        F.max(F.when(F.col("v").isNotNull(), F.col("n"))).alias("top"),
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("nulls"),
    )
    excluded = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_FLOATS + TIME_TYPES)]
    top_share = F.coalesce(F.col("top"), F.lit(0)) / F.col("rows")
    null_share = F.coalesce(F.col("nulls"), F.lit(0)) / F.col("rows")
    suitable = (F.col("distinct_values") > 1000) & (top_share <= 0.2) & ~F.col("c").isin(excluded or [""])
    return per_col.select(
        F.lit(table_name).alias("table_name"), F.col("c").alias("column_name"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
        top_share.cast("double").alias("top_share"), null_share.cast("double").alias("null_share"),
        suitable.alias("suitable"),
    )


def compact(df: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    """Rewrite ``df``, a table read from files, into ceil(rows / rows_per_file) files of at most
    ``rows_per_file`` rows each.

    Rows are numbered without a gap (their place in their scan task, after the rows of the tasks
    before it), and each run of ``rows_per_file`` numbers becomes one file.
    """
    placed = df.withColumn("_id", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_id", 33))
    tasks = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("n"))
    before = tasks.select("_task", (F.sum("n").over(Window.orderBy("_task")) - F.col("n")).alias("_before"))
    number = F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1)
    files = max(1, math.ceil(df.count() / rows_per_file))
    numbered = placed.join(before, "_task").withColumn("_file", F.floor(number / rows_per_file).cast("int"))
    numbered.repartitionById(files, "_file").select(df.columns).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
