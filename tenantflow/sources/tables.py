"""Declared schemas of the project's tables and a reader that enforces them.

Every table is read with its schema stated up front (no inference), so a job sees the same
column types whatever writer produced the files. ``ts`` columns are UTC instants
(``timestamp``); entity and payment times carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenantflow import session

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()
_MONEY = T.DecimalType(20, 10)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LATLON = _schema(("lon", _D), ("lat", _D))

HUB = _schema(
    ("message_id", _S),
    ("correlation_id", _S),
    ("connection_device_id", _S),
    ("connection_device_generation_id", _S),
    ("enqueued_time", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "companies": _schema(
        ("id", _L), ("name", _S), ("image_url", _S), ("created_at", _NTZ), ("updated_at", _NTZ)
    ),
    "campaigns": _schema(
        ("id", _L), ("company_id", _L), ("name", _S), ("cost_model", _S), ("state", _S),
        ("monthly_budget", _L), ("blocked_site_urls", T.ArrayType(_S)),
        ("created_at", _NTZ), ("updated_at", _NTZ),
    ),
    "ads": _schema(
        ("id", _L), ("company_id", _L), ("campaign_id", _L), ("name", _S), ("image_url", _S),
        ("target_url", _S), ("impressions_count", _L), ("clicks_count", _L),
        ("created_at", _NTZ), ("updated_at", _NTZ),
    ),
    "ad_clicks": _schema(
        ("id", _L), ("company_id", _L), ("ad_id", _L), ("clicked_at", _NTZ), ("site_url", _S),
        ("cost_per_click_usd", _MONEY), ("user_ip", _S), ("user_data", _S),
    ),
    "ad_impressions": _schema(
        ("id", _L), ("company_id", _L), ("ad_id", _L), ("seen_at", _NTZ), ("site_url", _S),
        ("cost_per_impression_usd", _MONEY), ("user_ip", _S), ("user_data", _S),
    ),
    "geo_networks": _schema(("addrs", _S), ("latlon", LATLON)),
    "http_requests": _schema(
        ("site_id", _I), ("ingest_time", _TS), ("received_at", _TS), ("url", _S),
        ("request_country", _S), ("ip_address", _S), ("status_code", _I),
        ("response_time_msec", _I),
    ),
    "payment_users": _schema(("user_id", _L), ("url", _S), ("login", _S), ("avatar_url", _S)),
    "payment_events": _schema(
        ("event_id", _L), ("event_type", _S), ("user_id", _L), ("merchant_id", _L),
        ("event_details", _S), ("created_at", _NTZ),
    ),
    "payment_merchants": _schema(("merchant_id", _L), ("name", _S), ("url", _S)),
    "event_types": _schema(("event_type_id", _L), ("event_type", _S)),
    "payment_event_lines": _schema(
        ("line_no", _L), ("event_id", _S), ("event_type", _S), ("user_id", _S),
        ("merchant_id", _S), ("event_details", _S), ("created_at", _S),
    ),
    "device_messages": _schema(
        ("device_id", _S), ("event_time", _TS), ("counter", _L), ("enqueued_at", _TS),
        ("partition_id", _I), ("hub", HUB), ("processed_at", _TS),
    ),
    "statement_log": _schema(
        ("log_id", _L), ("logged_at", _NTZ), ("node_name", _S), ("pid", _I), ("tenant_id", _L),
        ("executor", _S), ("query_text", _S), ("state", _S), ("wait_event", _S),
        ("query_start", _NTZ), ("duration_ms", _D), ("cpu_ms", _D), ("rows_read", _L),
        ("blocked_by_pid", _I), ("level", _S), ("node_cpu_pct", _D),
    ),
    "documents": _schema(
        ("doc_id", _L), ("text", _S), ("lang", _S), ("source", _S), ("n_chars", _L)
    ),
    "embeddings": _schema(("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table from ``tables_dir`` with its declared schema."""
    session.prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
