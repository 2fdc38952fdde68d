"""Nearest neighbours of query vectors, exact or through an index of cells.

Distances are Euclidean (``l2``), one minus the cosine (``cosine``), or the inner product (``inner``,
largest first). For all three, vectors are seen as points whose Euclidean order is the same: scaled
to length one for the cosine, and with one more component that makes all items equally long for the
inner product. Items are dealt into cells of such points, and a cell into blocks of bounded size. A
block of queries meets a block of items as one matrix product. What that leaves for a query is
measured again one by one, so equal vectors have equal distances.

* ``exact_neighbours``: cells are rings around the mean point. A query's own ring gives a first
  bound for its k-th distance. By the triangle inequality, only rings within that bound can
  hold anything nearer, and only those are searched.
* ``build_index``, ``search_index``: cells around k-means centres, stored by cell. A query
  reads the few cells whose centres are nearest to it. Where vectors hardly cluster, neighbours
  often lie in different cells. So items are stored in several of their nearest cells, in as many
  as a sample needs for the recall asked for.

Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows
without an id. Shorter vectors are filled up with zeros. A zero vector's cosine is 0. Ties
go to the smaller id. Of repeated queries one is answered. Repeated items are items each in an exact
search, and one in an index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.session import written

METRICS = ("l2", "cosine", "inner")
ITEM_ROWS = 8192
QUERY_ROWS = 1024
#: Queries whose distances are measured at a time, and pairs, as equal vectors may all be among the nearest.
QUERIES_AT_ONCE = 128
PAIRS_AT_ONCE = 65_536
#: Most rings of the exact search.
RINGS = 64
#: Items from which the cells' centres are learned, about.
SAMPLE_ROWS = 100_000
#: Items whose neighbours among each other tell how many cells an item is stored in, at most.
TUNING_ROWS = 4096


def usable(vector: str) -> Column:
    return F.expr(f"size(`{vector}`) > 0 AND NOT exists(`{vector}`, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))")


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _vectors(rows: DataFrame, id: str, vector: str) -> DataFrame:
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    return rows.where(F.col(id).isNotNull() & usable(vector)).select(F.col(id).cast("bigint").alias("id"), values.alias("vector"))


def _extent(items: DataFrame) -> tuple[int, int, float]:
    """How many items there are, their greatest dimension, and the length of the longest."""
    count, width, longest = items.agg(F.count("*"), F.max(F.size("vector")), F.max(_norm("vector"))).first()
    return count, width or 1, longest or 0.0


def _points(rows: DataFrame, metric: str, width: int, longest: float | None = None) -> DataFrame:
    """``id, vector, point``; items have ``longest``, queries don't."""
    if metric not in METRICS:
        raise ValueError(f"metric is one of {METRICS}, not {metric!r}")
    filled = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, width)
    rows = rows.select("id", filled.alias("vector"))
    if metric == "l2":
        return rows.withColumn("point", F.col("vector"))
    if metric == "cosine":
        return rows.withColumn("norm", _norm("vector")).select(
            "id", "vector", F.transform("vector", lambda x: F.when(F.col("norm") > 0, x / F.col("norm")).otherwise(0.0)).alias("point")
        )
    extra = F.lit(0.0) if longest is None else F.sqrt(F.greatest(F.lit(longest**2) - F.pow(_norm("vector"), 2), F.lit(0.0)))
    return rows.withColumn("point", F.concat("vector", F.array(extra)))


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def distances(items: np.ndarray, queries: np.ndarray, metric: str) -> np.ndarray:
    """Distance of each query from the item in the same row; inner products are negative."""
    if metric == "l2":
        return np.sqrt(np.square(items - queries).sum(axis=1))
    products = (items * queries).sum(axis=1)
    if metric == "inner":
        return -products
    norms = np.sqrt(np.square(items).sum(axis=1)) * np.sqrt(np.square(queries).sum(axis=1))
    return 1 - np.divide(products, norms, out=np.zeros_like(products), where=norms > 0)


def block_neighbours(ids: np.ndarray, items: np.ndarray, queries: np.ndarray, k: int, metric: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the query, item id and distance of each query's ``k`` nearest items of a block."""
    if len(queries) > QUERIES_AT_ONCE:
        starts = range(0, len(queries), QUERIES_AT_ONCE)
        made = [block_neighbours(ids, items, queries[i : i + QUERIES_AT_ONCE], k, metric) for i in starts]
        query, item, found = zip(*made, strict=True)
        return np.concatenate([q + i for q, i in zip(query, starts, strict=True)]), np.concatenate(item), np.concatenate(found)
    rough = -(queries @ items.T)
    if metric == "l2":
        rough = 2 * rough + np.square(items).sum(axis=1)
    elif metric == "cosine":
        norms = np.sqrt(np.square(items).sum(axis=1))
        rough = np.divide(rough, norms, out=np.zeros_like(rough), where=norms > 0)
    if len(ids) > k:
        # Rounding may move the product a little, so take all that could still be among the nearest.
        slack = 1e-9 * (1 + np.abs(rough).max(axis=1))
        query, item = np.nonzero(rough <= (np.partition(rough, k - 1, axis=1)[:, k - 1] + slack)[:, None])
    else:
        query, item = (x.ravel() for x in np.indices(rough.shape))
    found = np.empty(len(item))
    for i in range(0, len(item), PAIRS_AT_ONCE):
        some = slice(i, i + PAIRS_AT_ONCE)
        found[some] = distances(items[item[some]], queries[query[some]], metric)
    order = np.lexsort((ids[item], found, query))
    query, item, found = query[order], item[order], found[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    return query[nth < k], ids[item[nth < k]], found[nth < k]


def _packed(rows: DataFrame, parts: list[str]) -> DataFrame:
    """One row for each combination of ``parts``, with its ids and vectors."""

    def pack(part: pa.Table) -> pa.Table:
        values = _matrix(part.column("vector").combine_chunks())
        row = {"ids": [part.column("id").to_numpy().astype("<i8").tobytes()], "vectors": [values.astype("<f8").tobytes()]}
        return pa.table({p: part.column(p)[:1] for p in parts} | row)

    kinds = dict(rows.dtypes)
    return rows.groupBy(*parts).applyInArrow(pack, ", ".join([*(f"{p} {kinds[p]}" for p in parts), "ids binary", "vectors binary"]))


def item_blocks(items: DataFrame) -> DataFrame:
    """Blocks of at most about ``ITEM_ROWS`` items each, from ``cell, id, vector``."""
    sizes = items.groupBy("cell").agg(F.ceil(F.count("*") / ITEM_ROWS).cast("int").alias("blocks"))
    dealt = items.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return _packed(dealt.select("cell", "block", "id", "vector"), ["cell", "block"])


def _search(blocks: DataFrame, probes: DataFrame, k: int, metric: str, width: int, once: bool = False) -> DataFrame:
    """``query_id, rank, item_id, distance`` from ``probes``: the cells that each query looks into.

    ``once`` if the cells may hold the same item.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            asked = np.frombuffer(row["query_ids"], "<i8")
            items, queries = (np.frombuffer(row[c], "<f8").reshape(-1, width) for c in ("vectors", "queries"))
            query, item, found = block_neighbours(np.frombuffer(row["ids"], "<i8"), items, queries, k, metric)
            yield pa.RecordBatch.from_arrays([pa.array(asked[query]), pa.array(item), pa.array(found)], ["query_id", "item_id", "distance"])

    sizes = probes.groupBy("cell").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("parts"))
    dealt = probes.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    asked = _packed(dealt.select("cell", "part", "id", "vector"), ["cell", "part"])
    asked = asked.select("cell", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # Every block of a cell is a key of its own, so that a large cell is searched by many tasks.
    asked = asked.join(blocks.select("cell", "block"), "cell")
    found = asked.join(blocks, ["cell", "block"]).select("query_ids", "queries", "ids", "vectors")
    found = found.mapInArrow(search, "query_id bigint, item_id bigint, distance double")
    found = found.dropDuplicates(["query_id", "item_id"]) if once else found
    nth = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "item_id"))
    return found.withColumn("rank", nth).where(F.col("rank") <= k).select("query_id", "item_id", "rank", "distance")


def _shown(found: DataFrame, metric: str) -> DataFrame:
    return found.withColumn("distance", -F.col("distance")) if metric == "inner" else found


def exact_neighbours(items: DataFrame, queries: DataFrame, k: int = 5, metric: str = "l2", id: str = "id", vector: str = "vector") -> DataFrame:
    """``query_id, item_id, rank, distance``: each query's ``k`` nearest items, itself included."""
    items, queries = _vectors(items, id, vector), _vectors(queries, id, vector).dropDuplicates(["id"])
    count, width, longest = _extent(items)
    width = max(width, _extent(queries)[1])
    items, queries = _points(items, metric, width, longest), _points(queries, metric, width)
    centre = np.array(items.agg(*[F.avg(F.get("vector", F.lit(i))) for i in range(width)]).first(), float) if count else np.zeros(width)
    centre = np.append(centre, 0.0) if metric == "inner" else centre

    @F.arrow_udf("double")
    def height(points: pa.Array) -> pa.Array:
        return pa.array(np.sqrt(np.square(_matrix(points) - centre).sum(axis=1)))

    items, queries = items.withColumn("height", height("point")), queries.withColumn("height", height("point"))
    rings = min(RINGS, count // ITEM_ROWS + 1)
    edges = sorted(set(items.approxQuantile("height", [i / rings for i in range(1, rings)], 0.2 / rings))) if rings > 1 else []

    def ring(height: Column) -> Column:
        """How many edges are at most as high."""
        return F.size(F.filter(F.array(*map(F.lit, edges)).cast("array<double>"), lambda e: e <= height))

    blocks = written(item_blocks(items.select(ring(F.col("height")).alias("cell"), "id", "vector")), "vector-blocks")
    own = _search(blocks, queries.select(ring(F.col("height")).alias("cell"), "id", "vector"), k, metric, width)
    if not edges:
        return _shown(own, metric)
    last = own.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("distance").alias("last"))
    bounds = {
        "l2": F.col("last"),
        "cosine": F.sqrt(2 * F.greatest("last", F.lit(0.0))),
        "inner": F.sqrt(F.greatest(F.pow(_norm("vector"), 2) + longest**2 + 2 * F.col("last"), F.lit(0.0))),
    }
    # A little more for rounding; queries with fewer than k items in their ring look everywhere.
    reach = F.coalesce(bounds[metric] * (1 + 1e-6) + 1e-6 * (1 + longest), F.lit(float("inf")))
    near = queries.join(last, "id", "left").withColumn("reach", reach)
    cells = F.sequence(ring(F.col("height") - F.col("reach")), ring(F.col("height") + F.col("reach")))
    return _shown(_search(blocks, near.select(F.explode(cells).alias("cell"), "id", "vector"), k, metric, width), metric)


def _nearest_cells(centres: np.ndarray, most: int):
    """Column function: the numbers of the ``most`` centres nearest to a point."""

    @F.arrow_udf("array<int>")
    def cells(points: pa.Array) -> pa.Array:
        rough = np.square(centres).sum(axis=1) - 2 * _matrix(points) @ centres.T
        best = np.argsort(rough, axis=1, kind="stable")[:, :most].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(best) + 1, dtype=np.int32) * best.shape[1]), pa.array(best.ravel()))

    return cells


def _cells_needed(points: np.ndarray, queries: np.ndarray, centres: np.ndarray, k: int, probes: int, recall: float) -> int:
    """In how many cells an item has to be for queries to find their ``k`` nearest ones in ``probes``."""
    near = np.argsort(np.square(points).sum(axis=1) - 2 * queries @ points.T, axis=1, kind="stable")[:, :k]
    own, asked = (np.argsort(np.square(centres).sum(axis=1) - 2 * x @ centres.T, axis=1, kind="stable") for x in (points, queries))
    for needed in range(1, len(centres)):
        seen = (own[near][:, :, :needed, None] == asked[:, None, None, :probes]).any(axis=(2, 3))
        if seen.mean() >= recall:
            return needed
    return len(centres)


def build_index(
    items: DataFrame, path: str, lists: int = 16, metric: str = "l2", id: str = "id", vector: str = "vector",
    k: int = 5, probes: int = 4, recall: float = 0.95, sample_rows: int = SAMPLE_ROWS,
) -> None:
    """Write an index of all items to the new folder ``path``: one folder a cell, and the centres.

    ``lists`` centres are learned by k-means from about ``sample_rows`` items. Every item is stored,
    in as many cells as searches for ``k`` items in ``probes`` cells need for the ``recall``.
    """
    items = _vectors(items, id, vector)
    count, width, longest = _extent(items)
    points = _points(items, metric, width, longest)
    drawn = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_000)) / 1_000_000
    learned = points.where(drawn < sample_rows / max(count, 1)).select(array_to_vector("point").alias("features"))
    centres = np.zeros((1, width + (metric == "inner")))
    if learned.limit(2).count() == 2:
        centres = np.array(KMeans(k=lists, seed=7, maxIter=20).fit(learned).clusterCenters())
    tuning = np.array([r.point for r in points.where(drawn < TUNING_ROWS / max(count, 1)).select("point").limit(TUNING_ROWS).collect()])
    queries = tuning[:512].copy()
    if metric == "inner" and count:
        queries[:, -1] = 0  # the component that only items have
    needed = _cells_needed(tuning, queries, centres, k, probes, recall) if count else 1
    about = [(metric, width, i, c.tolist()) for i, c in enumerate(centres)]
    spark = items.sparkSession
    spark.createDataFrame(about, "metric string, width int, cell int, centre array<double>").coalesce(1).write.parquet(f"{path}/centres")
    dealt = points.select(F.explode(_nearest_cells(centres, needed)("point")).alias("cell"), "id", "vector")
    item_blocks(dealt).write.partitionBy("cell").parquet(f"{path}/items")


def search_index(spark: SparkSession, path: str, queries: DataFrame, k: int = 5, probes: int = 4, id: str = "id", vector: str = "vector") -> DataFrame:
    """``query_id, item_id, rank, distance`` from the ``probes`` cells nearest to each query."""
    about = spark.read.parquet(f"{path}/centres").orderBy("cell").collect()  # a row for each cell
    metric, width, centres = about[0].metric, about[0].width, np.array([r.centre for r in about])
    blocks = spark.read.schema("block int, ids binary, vectors binary, cell int").parquet(f"{path}/items")
    asked = _points(_vectors(queries, id, vector).dropDuplicates(["id"]), metric, width)
    near = asked.select(F.explode(_nearest_cells(centres, probes)("point")).alias("cell"), "id", "vector")
    return _shown(_search(blocks, near, k, metric, width, once=True), metric)
