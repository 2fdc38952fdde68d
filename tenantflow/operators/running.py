"""Running totals within keys, also where a key holds a large part of all rows.

A window sorts all rows of a key in one task. Here, the rows of a key with more than ``HOT_ROWS`` are
cut into ranges of their position (a time or a number), each a window partition of its own. The
ranges' totals are summed up per key, and one row that carries the total of all earlier ranges goes
in front of each range. Other keys are left whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.session import written

#: Rows of a key that one task may sort.
HOT_ROWS = 1_000_000
#: Most keys that are sent to all tasks; more are joined by a shuffle.
BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class Total:
    """A total of ``value`` over a key's rows up to each row, or up to the one before it."""

    value: Column
    combine: Callable[[Column], Column] = F.sum
    before: bool = False


def hot_keys(rows: DataFrame, keys: list[str], hot_rows: int) -> DataFrame:
    """Keys with more rows than that: where they begin and end, and how many ranges they need."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"))
    return sizes.where(F.col("n") > hot_rows).select(
        F.struct(*keys).alias("hot"), "first", "last", F.ceil(F.col("n") / hot_rows).alias("ranges")
    )


def running_totals(
    rows: DataFrame, keys: list[str], position: Column, order: list[str], totals: dict[str, Total], hot_rows: int | None = None
) -> DataFrame:
    """``rows`` with a column for each of ``totals``, within equal ``keys`` (nulls are equal).

    ``position`` is a whole number that never falls along ``order``. Rows that are equal in
    ``order`` are taken in any order. Totals may be sums, greatest or smallest values.
    """
    hot_rows = hot_rows or HOT_ROWS
    names = [f"key{i}" for i in range(len(keys))]
    values = {f"value{i}": t.value for i, t in enumerate(totals.values())}
    ranks = {f"order{i}": F.col(c) for i, c in enumerate(order)}
    named = {n: F.col(k) for n, k in zip(names, keys, strict=True)} | values | ranks
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    rows = rows.select(row, position.cast("bigint").alias("at"), *[c.alias(n) for n, c in named.items()])

    hot = written(hot_keys(rows, names, hot_rows), "hot-keys")
    count = hot.count()
    rows = rows.withColumn("part", F.lit(0).cast("bigint")) if not count else _in_ranges(rows, names, hot, count)
    events = rows.withColumn("carried", F.lit(False))
    if count:
        sums = [t.combine(F.col(v)).alias(v) for v, t in zip(values, totals.values(), strict=True)]
        ends = rows.where("part > 0").groupBy(*names, "part").agg(*sums)
        earlier = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        carried = ends.select(*names, "part", *[t.combine(F.col(v)).over(earlier).alias(v) for v, t in zip(values, totals.values(), strict=True)])
        events = events.unionByName(carried.withColumn("carried", F.lit(True)), allowMissingColumns=True)

    along = Window.partitionBy(*names, "part").orderBy(F.desc("carried"), *ranks)
    frames = {before: along.rowsBetween(Window.unboundedPreceding, -1 if before else 0) for before in (False, True)}
    found = [t.combine(F.col(v)).over(frames[t.before]).alias(n) for v, (n, t) in zip(values, totals.items(), strict=True)]
    return events.select("carried", "row", *found).where("NOT carried").select("row.*", *totals)


def _in_ranges(rows: DataFrame, names: list[str], hot: DataFrame, count: int) -> DataFrame:
    """The rows with the number of their range, from 1, or 0 if their key is whole."""
    hot = F.broadcast(hot) if count <= BROADCAST_KEYS else hot
    same = [F.col(n).eqNullSafe(F.col(f"hot.{n}")) for n in names]
    span = F.col("last") - F.col("first") + 1
    part = 1 + F.floor((F.col("at") - F.col("first")) / span * F.col("ranges"))
    # Rows without a position come first.
    return rows.join(hot, same, "left").withColumn("part", F.when(F.col("ranges").isNull(), 0).otherwise(F.coalesce(part, F.lit(1)))).drop(*hot.columns)
