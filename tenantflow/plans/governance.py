"""Constraints, row policies and table mutations over the tenant tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow import session
from tenantflow.functions import times
from tenantflow.operators import mutate, policy, quality
from tenantflow.sources import catalog
from tenantflow.sources import catalog
from tenantflow.sources.tables import SCHEMAS, read_table, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------------------
# Constraint checks
# ---------------------------------------------------------------------------

CHECK_UNIQUE_KEY_SQL = """
SELECT company_id, id, count(*) AS dup_rows, (company_id IS NULL OR id IS NULL) AS has_null
FROM ad_clicks GROUP BY 1, 2
HAVING count(*) > 1 OR company_id IS NULL OR id IS NULL
"""


def check_unique_key(
    spark: SparkSession,
    tables_dir: str,
    table: str = "ad_clicks",
    keys: tuple[str, ...] = ("company_id", "id"),
    mode: str = "primary",
) -> DataFrame:
    """Key values of ``table`` held by more than one row (primary mode: NULL keys too)."""
    return quality.duplicate_keys(_t(spark, tables_dir, table), keys, mode).select(
        *keys, "dup_rows", "has_null"
    )


CHECK_FOREIGN_KEY_SQL = """
SELECT 'ad_clicks' AS child_table, company_id, ad_id AS ref_id, count(*) AS orphan_rows
FROM ad_clicks c WHERE company_id IS NOT NULL AND ad_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ads a WHERE a.company_id = c.company_id AND a.id = c.ad_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'ad_impressions', company_id, ad_id, count(*)
FROM ad_impressions c WHERE company_id IS NOT NULL AND ad_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ads a WHERE a.company_id = c.company_id AND a.id = c.ad_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'ads', company_id, campaign_id, count(*)
FROM ads c WHERE company_id IS NOT NULL AND campaign_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM campaigns p WHERE p.company_id = c.company_id AND p.id = c.campaign_id)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'campaigns', company_id, company_id, count(*)
FROM campaigns c WHERE company_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM companies p WHERE p.id = c.company_id)
GROUP BY 1, 2, 3
"""


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan keys of the ad tables: clicks and impressions to ads, ads to campaigns,
    campaigns to companies. One row per child table and orphan key."""
    def t(name: str) -> DataFrame:
        return _t(spark, tables_dir, name)

    checks = [
        ("ad_clicks", t("ad_clicks"), ["company_id", "ad_id"], t("ads"), ["company_id", "id"]),
        ("ad_impressions", t("ad_impressions"), ["company_id", "ad_id"], t("ads"), ["company_id", "id"]),
        ("ads", t("ads"), ["company_id", "campaign_id"], t("campaigns"), ["company_id", "id"]),
        ("campaigns", t("campaigns"), ["company_id"], t("companies"), ["id"]),
    ]
    out = None
    for name, child, ccols, parent, pcols in checks:
        orphans = quality.orphan_keys(child, ccols, parent, pcols)
        ref = F.col(ccols[-1])
        part = orphans.select(
            F.lit(name).alias("child_table"), F.col("company_id"), ref.alias("ref_id"), "orphan_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


CHECK_ROW_RULES_SQL = """
SELECT site_id, ingest_time, url, failed FROM (
  SELECT site_id, ingest_time, url,
         list_filter([
           CASE WHEN site_id IS NULL THEN 'site_id_not_null' END,
           CASE WHEN ingest_time IS NULL THEN 'ingest_time_not_null' END,
           CASE WHEN NOT coalesce(status_code BETWEEN 100 AND 599, true) THEN 'status_range' END,
           CASE WHEN NOT coalesce(response_time_msec >= 0, true) THEN 'latency_nonneg' END,
           CASE WHEN NOT coalesce(received_at >= ingest_time, true) THEN 'received_after_ingest' END
         ], lambda x: x IS NOT NULL) AS failed
  FROM http_requests
) WHERE len(failed) > 0
"""


def request_rules() -> list[tuple[str, Column]]:
    """The request log's row rules, in reporting order."""
    return [
        ("site_id_not_null", F.col("site_id").isNotNull()),
        ("ingest_time_not_null", F.col("ingest_time").isNotNull()),
        ("status_range", F.col("status_code").between(100, 599)),
        ("latency_nonneg", F.col("response_time_msec") >= 0),
        ("received_after_ingest", F.col("received_at") >= F.col("ingest_time")),
    ]


def check_row_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows failing NOT NULL or row rules, with the failed rule names, in one pass."""
    r = _t(spark, tables_dir, "http_requests")
    bad = quality.check_rows(r, request_rules(), not_null=("site_id_not_null", "ingest_time_not_null"))
    return bad.select("site_id", "ingest_time", "url", "failed")


def budget_rule() -> list[tuple[str, Column]]:
    """Campaign budgets are NULL or at least 1000."""
    return [("budget_min", F.col("monthly_budget").isNull() | (F.col("monthly_budget") >= 1000))]


def check_deferred(existing: DataFrame, batch: DataFrame, target_path: str) -> DataFrame:
    """A rule added as NOT VALID: check only the incoming batch and write it only if all of
    it passes (old failing rows stay); later validate the whole table.

    Returns one row per failing row with ``phase`` 'new' (the batch check) or 'validate'.
    """
    rules = budget_rule()
    new_fail = quality.check_rows(batch, rules)
    new_fail = new_fail.select("id", "monthly_budget", F.lit("new").alias("phase"))
    spark = batch.sparkSession
    table = existing
    if new_fail.isEmpty():
        existing.unionByName(batch).write.parquet(target_path)
        table = spark.read.parquet(target_path)
    later = quality.check_rows(table, rules).select("id", "monthly_budget", F.lit("validate").alias("phase"))
    return new_fail.unionByName(later)


# ---------------------------------------------------------------------------
# Mutations
# ---------------------------------------------------------------------------

UPDATE_WHERE_SQL = """
SELECT id, company_id, state,
       CASE WHEN state = 'running' THEN monthly_budget * 2 ELSE monthly_budget END AS monthly_budget
FROM campaigns
"""


def update_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double the budget of running campaigns; other rows and NULL budgets unchanged."""
    c = _t(spark, tables_dir, "campaigns")
    out = mutate.update_where(
        c, F.col("state") == "running", {"monthly_budget": F.col("monthly_budget") * 2}
    )
    return out.select("id", "company_id", "state", "monthly_budget")


DELETE_WHERE_SQL = """
SELECT site_id, ingest_time, url, status_code FROM http_requests
WHERE NOT coalesce(status_code >= 500, false)
"""


def delete_where(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete server-error requests by rewriting the table, partitioned by site, to a new
    location: a site whose rows all go leaves no stale folder behind."""
    r = _t(spark, tables_dir, "http_requests")
    kept = mutate.delete_where(r, F.col("status_code") >= 500)
    path = session.scratch_path(spark, "http_requests_deleted")
    kept.write.partitionBy("site_id").parquet(path)
    return spark.read.schema(kept.schema).parquet(path).select(
        F.col("site_id").cast("int").alias("site_id"), "ingest_time", "url", "status_code"
    )


ADD_COLUMN_SQL = "SELECT id, company_id, 'active' AS status FROM ads"


def add_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add ``status`` with default 'active' to the ads table: no row is rewritten, and loads appended
    later without the column get the default as well."""
    root = session.scratch_path(spark, "ads_with_status")
    name = f"ads_{root.rsplit('-', 1)[-1]}"
    catalog.attach(spark, name, SCHEMAS["ads"], table_path(tables_dir, "ads"), root)
    catalog.add_column(spark, name, "status", "string", "'active'")
    return spark.table(name).select("id", "company_id", "status")


ALTER_COLUMN_SQL = """
SELECT id, company_id, CAST(impressions_count AS DOUBLE) AS impressions_count,
       clicks_count AS click_count FROM ads
"""


def alter_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename clicks_count to click_count and retype impressions_count to double, writing
    the rewritten table to a new location; the distribution key may not be retyped."""
    ads = _t(spark, tables_dir, "ads")
    out = mutate.alter_column(
        ads,
        renames={"clicks_count": "click_count"},
        retypes={"impressions_count": "double"},
        distribution_key="company_id",
    )
    path = session.scratch_path(spark, "ads_altered")
    out.write.parquet(path)
    return spark.read.parquet(path).select("id", "company_id", "impressions_count", "click_count")


def stamp_changes(
    old: DataFrame, new: DataFrame, user: str, at: dt.datetime
) -> DataFrame:
    """Campaign rows changed between ``old`` and ``new`` stamped with ``user`` and ``at``."""
    out = mutate.stamp_changes(old, new, "id", user, times.ntz_lit(at))
    return out.select("id", "updated_at", "updated_by")


def backfill_tenant_key(impressions: DataFrame, ads: DataFrame, orphans_path: str) -> DataFrame:
    """Give impressions the company_id of their ad; rows whose ad is missing keep NULL and
    are also written to ``orphans_path``."""
    filled, orphans = mutate.backfill_key(impressions, ads, "ad_id", "id", "company_id")
    orphans.write.mode("append").parquet(orphans_path)
    return filled.select("id", "ad_id", "company_id")


# ---------------------------------------------------------------------------
# Row policies
# ---------------------------------------------------------------------------


def tenant_row_policy(
    spark: SparkSession, tables_dir: str, context: Mapping[str, object] | None = None
) -> DataFrame:
    """The campaigns of the tenant set in the job context; fails when none is set."""
    context = {"tenant_id": 1} if context is None else context
    return policy.tenant_rows(_t(spark, tables_dir, "campaigns"), context)


TENANT_ROW_POLICY_SQL = "SELECT * FROM campaigns WHERE company_id = 1"


def role_row_policy(
    spark: SparkSession, tables_dir: str, roles: Iterable[str] = ("tenant_1", "auditor")
) -> DataFrame:
    """Campaigns visible to a set of roles: policies OR-ed; admin sees all."""
    c = _t(spark, tables_dir, "campaigns")
    return policy.visible_to_roles(c, roles).select("id", "company_id", "name", "state")


ROLE_ROW_POLICY_SQL = """
SELECT id, company_id, name, state FROM campaigns WHERE company_id = 1 OR state = 'archived'
"""


def policy_write_check(batch: DataFrame, tenant: object, target: DataFrame, target_path: str) -> DataFrame:
    """Reject a write batch with any row that is outside the writer's tenant, or would replace a
    row of ``target`` that is: return the failing rows with a reason and write nothing; otherwise
    write the batch."""
    bad = policy.write_violations(batch, tenant, target).select("id", "company_id", "reason")
    if bad.isEmpty():
        batch.write.mode("append").parquet(target_path)
    return bad


TENANT_CAMPAIGN_SNAPSHOT_SQL = """
SELECT id, company_id, name, state, monthly_budget FROM campaigns
WHERE company_id = 1 AND state = 'running'
"""


def tenant_campaign_snapshot(
    spark: SparkSession, tables_dir: str, company_id: int = 1, like_only: bool = False
) -> DataFrame:
    """Store a tenant's running campaigns as a new table (``CREATE TABLE AS``), or with
    ``like_only`` an empty table of the same columns (``LIKE``)."""
    c = _t(spark, tables_dir, "campaigns").where(
        (F.col("company_id") == company_id) & (F.col("state") == "running")
    )
    if like_only:
        c = c.limit(0)
    path = session.scratch_path(spark, "campaign_snapshot")
    name = f"campaign_snapshot_{path.rsplit('-', 1)[-1]}"
    table = catalog.rewrite(spark, name, c, path)
    return table.select("id", "company_id", "name", "state", "monthly_budget")
