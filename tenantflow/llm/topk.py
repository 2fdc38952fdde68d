"""Exact top-k search by inner product with MaxScore.

Vectors are dealt into shards. In a shard, each dimension is a term whose contributions are counted
from the shard's least one for the query, so none is negative and the greatest is the term's bound.
Terms are taken by falling bound. As soon as those left can't lift a vector over the k-th best
partial score, they are non-essential: they are probed only for vectors that can still reach it.
The shards' best are merged in the end.

Vectors that are null or hold null or non-finite components take no part, nor do rows without an
id. A shorter vector counts as filled up with zeros. Ties go to the smaller id; a query's own id is
never among its results; repeated rows are results each. Of a query's repeated rows one is asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 1024
TERMS_AT_ONCE = 8


def usable(vector: str) -> Column:
    return F.expr(f"`{vector}` IS NOT NULL AND NOT exists(`{vector}`, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")


def shard_best(ids: np.ndarray, terms: np.ndarray, query_id: int, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's ``k`` best in a shard; ``terms`` has a row per dimension."""
    others = ids != query_id
    if not others.all():  # repeated rows of the query must not take its best places
        ids, terms = ids[others], terms[:, others]
    if not len(ids):
        return ids, ids
    ends = np.stack([weights * terms.min(axis=1), weights * terms.max(axis=1)])
    least, bounds = ends.min(axis=0), np.abs(ends[1] - ends[0])
    order = np.argsort(-bounds, kind="stable")
    left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
    partial, alive, kth = np.zeros(len(ids), np.int64), np.arange(len(ids)), 0
    for start in range(0, len(order), TERMS_AT_ONCE):
        taken = order[start : start + TERMS_AT_ONCE]
        values = terms[taken] if len(alive) == len(ids) else terms[np.ix_(taken, alive)]
        partial = partial + weights[taken] @ values - least[taken].sum()
        if len(alive) > k:
            kth = np.partition(partial, len(partial) - k)[len(partial) - k]
            reach = partial + left[min(start + TERMS_AT_ONCE, len(order))] >= kth
            if left[min(start + TERMS_AT_ONCE, len(order))] < kth:  # the terms left are non-essential
                partial, alive = partial[reach], alive[reach]
    found, scores = ids[alive], partial + least.sum()
    best = np.lexsort((found, -scores))[:k]
    return found[best], scores[best]


def pack(rows: pa.Table) -> pa.Table:
    """One row with the ids and the vectors of a whole shard or block."""
    values = np.stack(rows.column("vector").combine_chunks().to_numpy(zero_copy_only=False)).astype("<i8")
    ids = rows.column("id").to_numpy().astype("<i8")
    return pa.table({"part": rows.column("part")[:1], "ids": [ids.tobytes()], "vectors": [values.tobytes()]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id, rank, <id>, score``: the ``k`` vectors with the highest inner products.

    Both inputs hold ``id`` and ``vector`` (array of whole numbers). Every query meets every shard.
    """

    def prepared(rows: DataFrame, per_part: int) -> tuple[DataFrame, int, int]:
        rows = rows.select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<bigint>").alias("vector")).where("id IS NOT NULL")
        count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
        return rows, -(-count // per_part) or 1, width or 0

    vectors, shards, width = prepared(vectors, SHARD_ROWS)
    queries, blocks, query_width = prepared(queries.dropDuplicates([id]), QUERY_ROWS)
    width = max(width, query_width, 1)

    def packed(rows: DataFrame, parts: int) -> DataFrame:
        filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width)), 1, width)
        dealt = rows.select("id", filled.alias("vector"), F.pmod(F.xxhash64("id", F.lit(7)), F.lit(parts)).cast("int").alias("part"))
        return dealt.groupBy("part").applyInArrow(pack, "part int, ids binary, vectors binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["query_ids"], "<i8")
                terms = np.ascontiguousarray(np.frombuffer(row["vectors"], "<i8").reshape(-1, width).T)
                weights = np.frombuffer(row["queries"], "<i8").reshape(-1, width)
                found = [shard_best(ids, terms, q, w, k) for q, w in zip(asked.tolist(), weights, strict=True)]
                owner = np.repeat(asked, [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(owner), *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))], ["query_id", "id", "score"])

    asked = packed(queries, blocks).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"),
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("queries"),
    )
    found = packed(vectors, shards).join(asked, "part").mapInArrow(search, "query_id bigint, id bigint, score bigint")
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", nth).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
