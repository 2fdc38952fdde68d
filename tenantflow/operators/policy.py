"""Row policies for multi-tenant jobs.

A policy is a predicate bound from an explicit context (the tenant id, the roles) into the
query as literals, so Spark pushes it to the scan like any filter. These policies filter
data inside trusted jobs; they are not a security boundary, since anyone who can read the
files bypasses them.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingTenantError(RuntimeError):
    """Raised when a tenant-scoped job runs without a tenant in its context."""


def tenant_predicate(context: Mapping[str, object], column: str = "company_id") -> Column:
    """``column = context['tenant_id']``; a missing setting is an error, and rows with a
    NULL tenant never match."""
    tenant = context.get("tenant_id")
    if tenant is None:
        raise MissingTenantError("no tenant is set in the job context")
    return F.col(column) == F.lit(tenant)


def tenant_rows(df: DataFrame, context: Mapping[str, object], column: str = "company_id") -> DataFrame:
    """Only the rows of the tenant set in ``context``."""
    return df.where(tenant_predicate(context, column))


def role_policies(tenant_column: str = "company_id") -> dict[str, object]:
    """Policies by role: 'admin' sees all rows, 'tenant_<c>' the rows of tenant c, 'auditor'
    archived rows. A policy is a Column, or a function of the role name giving one."""

    def tenant_policy(role: str) -> Column:
        return F.col(tenant_column) == F.lit(int(role.split("_", 1)[1]))

    return {
        "admin": F.lit(True),
        "tenant_": tenant_policy,
        "auditor": F.col("state") == F.lit("archived"),
    }


def visible_to_roles(df: DataFrame, roles: Iterable[str], policies: Mapping[str, object] | None = None) -> DataFrame:
    """Rows passing at least one policy that applies to any of ``roles`` (policies combine
    with OR); when no policy applies, no rows."""
    policies = policies or role_policies()
    preds = []
    for role in roles:
        if role in policies and not callable(policies[role]):
            preds.append(policies[role])
            continue
        for prefix, policy in policies.items():
            if prefix.endswith("_") and role.startswith(prefix) and callable(policy):
                preds.append(policy(role))
    if not preds:
        return df.limit(0)
    cond = preds[0]
    for p in preds[1:]:
        cond = cond | p
    return df.where(F.coalesce(cond, F.lit(False)))


def write_violations(
    batch: DataFrame, tenant: object, target: DataFrame, column: str = "company_id", key: str = "id"
) -> DataFrame:
    """Batch rows a writer in ``tenant`` may not write: another tenant's, a NULL tenant's, or
    those that would replace a row of ``target`` outside the tenant."""
    foreign = target.where(~F.col(column).eqNullSafe(F.lit(tenant))).select(key).distinct()
    reason = (
        F.when(F.col(column).isNull(), "null_tenant")
        .when(F.col(column) != F.lit(tenant), "other_tenant")
        .when(F.col("_foreign"), "other_tenant")
    )
    checked = batch.join(foreign.withColumn("_foreign", F.lit(True)), key, "left").withColumn("reason", reason)
    return checked.where(F.col("reason").isNotNull()).select(*batch.columns, "reason")


class PolicyViolation(RuntimeError):
    """Raised when a write batch holds rows the writer's policy does not allow."""
