"""Constraint checks as validation jobs: each returns the offending rows or keys.

Parquet enforces no constraint, so keys, references and row rules are checked by Spark over
whole tables. Each check aggregates before it compares, so only one row per distinct key
crosses a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], mode: str = "primary") -> DataFrame:
    """Key values held by two or more rows, with ``dup_rows`` and ``has_null``.

    ``unique`` mode ignores keys with a NULL part (NULLs never collide). ``primary`` mode
    also reports every key with a NULL part, whatever its count.
    """
    if mode not in ("primary", "unique"):
        raise ValueError("mode is 'primary' or 'unique'")
    keys = list(keys)
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("dup_rows")).withColumn("has_null", has_null)
    if mode == "unique":
        return counted.where(~F.col("has_null") & (F.col("dup_rows") > 1))
    return counted.where(F.col("has_null") | (F.col("dup_rows") > 1))


def orphan_keys(
    child: DataFrame, child_cols: Sequence[str], parent: DataFrame, parent_cols: Sequence[str]
) -> DataFrame:
    """Distinct child keys with no parent row, with ``orphan_rows``; keys with a NULL part
    pass. The child is reduced to its distinct keys before the anti join."""
    child_cols, parent_cols = list(child_cols), list(parent_cols)
    complete = F.lit(True)
    for c in child_cols:
        complete = complete & F.col(c).isNotNull()
    counted = child.where(complete).groupBy(*child_cols).agg(F.count(F.lit(1)).alias("orphan_rows"))
    p = parent.select(*[F.col(pc).alias(cc) for pc, cc in zip(parent_cols, child_cols)]).distinct()
    return counted.join(p, child_cols, "left_anti")


def failed_rules(rules: Sequence[tuple[str, Column]], not_null: Sequence[str] = ()) -> Column:
    """Names of the rules a row fails, in rule order.

    ``rules`` are (name, predicate); a predicate that is NULL passes, except for the names in
    ``not_null``, whose predicate is a NOT NULL test that cannot be NULL.
    """
    flags = []
    for name, pred in rules:
        fails = ~pred if name in not_null else ~F.coalesce(pred, F.lit(True))
        flags.append(F.when(fails, F.lit(name)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def check_rows(df: DataFrame, rules: Sequence[tuple[str, Column]], not_null: Sequence[str] = ()) -> DataFrame:
    """Rows failing at least one rule, with the array ``failed`` of rule names."""
    return df.withColumn("failed", failed_rules(rules, not_null)).where(F.size("failed") > 0)
