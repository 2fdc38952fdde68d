"""Mergeable sketches: distinct counts (HyperLogLog), quantiles (KLL) and frequent items.

Sketch states are fixed-size binary values. They are built per group with partial
aggregation, stored in ordinary tables, and merged over any span later, so a dashboard over a
long period never rescans raw rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def hll_lg_k(rsd: float) -> int:
    """Register-count exponent whose standard error (about 1.04 / sqrt(2^k)) is at most rsd."""
    k = math.ceil(math.log2((1.04 / rsd) ** 2))
    if k > 21:
        raise ValueError(f"a relative error of {rsd} needs more registers than a sketch can have")
    return max(4, k)


def hll_sketch(col: str | Column, rsd: float = 0.005) -> Column:
    """Aggregate: HyperLogLog sketch of the non-NULL values of ``col``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.hll_sketch_agg(c, hll_lg_k(rsd))


def hll_merge(sketch: str | Column, rsd: float = 0.005) -> Column:
    """Aggregate: union of stored HyperLogLog sketches."""
    c = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_union_agg(c, True)


def hll_estimate(sketch: str | Column) -> Column:
    c = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.hll_sketch_estimate(c)


def kll_sketch(col: str | Column, k: int = 1000) -> Column:
    """Aggregate: KLL quantile sketch of a bigint column; rank error shrinks as k grows
    (about 0.5% of rows at k=1000)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.kll_sketch_agg_bigint(c.cast("bigint"), k)


def kll_merge(sketch: str | Column) -> Column:
    c = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.kll_merge_agg_bigint(c)


def kll_quantile(sketch: str | Column, q: float) -> Column:
    c = F.col(sketch) if isinstance(sketch, str) else sketch
    return F.kll_sketch_get_quantile_bigint(c, F.lit(q))


def top_k_state(col: str | Column, tracked: int = 10000) -> Column:
    """Aggregate: mergeable frequent-item state tracking up to ``tracked`` items."""
    c = F.col(col) if isinstance(col, str) else col
    return F.expr(f"approx_top_k_accumulate({c._jc.toString()}, {int(tracked)})")


def top_k_combine(state: str) -> Column:
    """Aggregate: merge stored frequent-item states."""
    return F.expr(f"approx_top_k_combine({state})")


def top_k_estimate(state: str, k: int) -> Column:
    """The k most frequent items of a state with estimated counts: array<struct<item, count>>."""
    return F.expr(f"approx_top_k_estimate({state}, {int(k)})")
