"""Run user code beside each tenant's rows.

Rows are hash-partitioned by the tenant key and sorted within partitions, then handed to the
user function as a stream of Arrow-backed pandas batches, one tenant after another. The user
function sees every row of its tenant, in batches, so even a tenant holding a third of all
rows never has to fit in memory at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def apply_per_tenant(
    df: DataFrame,
    key: str,
    fn: Callable[[object, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Call ``fn(tenant, batches)`` once per tenant with an iterator over that tenant's rows
    (pandas batches); ``fn`` yields result frames matching ``schema``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = df.repartition(n, key).sortWithinPartitions(key)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = _split_by_key(batches, key)
        head = next(parts, None)
        while head is not None:
            tenant, first = head
            following: dict[str, tuple | None] = {"next": None}

            def tenant_parts(first=first, tenant=tenant, following=following):
                yield first
                for t, p in parts:
                    if t != tenant and not (pd.isna(t) and pd.isna(tenant)):
                        following["next"] = (t, p)
                        return
                    yield p

            stream = tenant_parts()
            yield from fn(tenant, stream)
            for _ in stream:
                pass
            head = following["next"]

    return laid.mapInPandas(run, schema)


def _split_by_key(batches: Iterator[pd.DataFrame], key: str):
    for b in batches:
        if b.empty:
            continue
        for tenant, part in b.groupby(key, sort=False, dropna=False):
            yield tenant, part
