"""Similarity joins that stay equi-joins: every pair that can pass the exact test shares at
least one generated key, and no key generation depends on a cap. Keys take far more memory than the files
they are made from, so they are merged and not sent to all tasks.

* ``jaccard_pairs``      - set similarity with prefix filtering over a global token order.
* ``edit_distance_pairs`` - edit distance at most ``d`` by an index of what deletions leave.
* ``radius_pairs``        - points within a great-circle distance through a 3-D grid.
* ``overlap_pairs``       - sets sharing at least one element, joined on the element.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EARTH_RADIUS_KM = 6371.0


def jaccard_pairs(sets: DataFrame, id_col: str, tokens_col: str, threshold: float) -> DataFrame:
    """Pairs (a < b) whose token sets have Jaccard similarity >= ``threshold``.

    Tokens are ordered globally by rarity; a set of size n keeps its first
    n - ceil(threshold * n) + 1 tokens as its prefix. Two sets reaching the threshold must
    share a prefix token, so joining on prefix tokens finds every qualifying pair, and common
    tokens rarely enter a prefix. Candidates are verified exactly.
    """
    items = sets.select(F.col(id_col).alias("id"), F.array_distinct(tokens_col).alias("toks")).where(
        F.size("toks") > 0
    )
    exploded = items.select("id", F.size("toks").alias("n"), F.explode("toks").alias("tok"))
    freq = exploded.groupBy("tok").agg(F.count(F.lit(1)).alias("df"))
    ranked = exploded.join(freq, "tok").withColumn(
        "pos", F.row_number().over(Window.partitionBy("id").orderBy("df", "tok"))
    )
    prefix = ranked.where(
        F.col("pos") <= F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - 1e-9) + 1
    ).select("id", "tok")
    a, b = prefix.alias("a"), prefix.alias("b").hint("merge")
    cand = a.join(b, (F.col("a.tok") == F.col("b.tok")) & (F.col("a.id") < F.col("b.id"))).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")
    ).distinct()
    ia = items.select(F.col("id").alias("id_a"), F.col("toks").alias("ta"))
    ib = items.select(F.col("id").alias("id_b"), F.col("toks").alias("tb"))
    scored = cand.join(ia, "id_a").join(ib, "id_b")
    inter = F.size(F.array_intersect("ta", "tb"))
    union = F.size(F.array_union("ta", "tb"))
    sim = (inter / union).cast("double")
    return scored.select("id_a", "id_b", sim.alias("similarity")).where(F.col("similarity") >= threshold)


#: Characters from the start of a text that its keys are made of.
KEY_CHARACTERS = 16


def deletions(text: Column, most: int) -> Column:
    """All distinct texts that are left after deleting up to ``most`` characters."""

    def without_one(t: Column) -> Column:
        places = F.sequence(F.lit(0), F.length(t))
        return F.transform(places, lambda i: F.when(i == 0, t).otherwise(F.concat(F.substring(t, 1, i - 1), F.substring(t, i + 1, F.length(t)))))

    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.flatten(F.transform(found, without_one)))
    return found


def edit_distance_pairs(
    rows: DataFrame, id_col: str, text_col: str, max_distance: int, block_col: str | None = None
) -> DataFrame:
    """Pairs (a < b) with Levenshtein distance at most ``max_distance``, optionally within
    equal ``block_col`` values.

    Texts within distance d are equal once up to d characters are deleted from each, and so are
    their first ``KEY_CHARACTERS``. Rows meet on the hashes of what such deletions leave, and each
    meeting is verified with ``levenshtein``.
    """
    block = F.col(block_col) if block_col else F.lit("")
    texts = rows.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("s"), block.cast("string").alias("block"))
    start = F.substring("s", 1, KEY_CHARACTERS)
    keyed = texts.where("block IS NOT NULL").select("id", "s", F.explode(F.transform(deletions(start, max_distance), lambda t: F.xxhash64("block", t))).alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    near = F.levenshtein("a.s", "b.s", max_distance)
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id"))).where(near >= 0)
    return pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), near.alias("distance")).distinct()


def _unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def radius_pairs(points: DataFrame, id_col: str, lat_col: str, lon_col: str, radius_km: float) -> DataFrame:
    """Pairs (a < b) of points within ``radius_km`` by great-circle (haversine) distance.

    Points are placed on the unit sphere and binned into cubes whose side is the chord of
    the radius; two points within the radius lie in the same or adjacent cubes, whatever
    their latitude and across the date line. Each point is probed in its 27 neighbouring
    cubes; candidates are verified with the haversine formula.
    """
    cell = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    cell = max(cell, 1e-9)
    x, y, z = _unit_vector(F.col(lat_col), F.col(lon_col))
    base = points.where(F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(lat_col).alias("lat"), F.col(lon_col).alias("lon"),
        F.floor(x / cell).alias("cx"), F.floor(y / cell).alias("cy"), F.floor(z / cell).alias("cz"),
    )
    offsets = F.array(
        *[
            F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"), F.lit(k).alias("dz"))
            for i in (-1, 0, 1)
            for j in (-1, 0, 1)
            for k in (-1, 0, 1)
        ]
    )
    probe = base.select(
        F.col("id").alias("pid"), F.col("lat").alias("plat"), F.col("lon").alias("plon"),
        F.explode(offsets).alias("o"), "cx", "cy", "cz",
    ).select(
        "pid", "plat", "plon",
        (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
    )
    cand = probe.join(base, ["cx", "cy", "cz"]).where(F.col("pid") < F.col("id"))
    dist = haversine_km(F.col("plat"), F.col("plon"), F.col("lat"), F.col("lon"))
    return cand.select(
        F.col("pid").alias("id_a"), F.col("id").alias("id_b"), dist.alias("distance_km")
    ).where(F.col("distance_km") <= radius_km)


def overlap_pairs(rows: DataFrame, id_col: str, group_col: str, set_col: str) -> DataFrame:
    """Pairs (a < b) in the same group whose sets share an element, with the shared count
    and containment both ways. Joined on (group, element); NULL or empty sets never match."""
    items = rows.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("g"), F.array_distinct(set_col).alias("set")
    ).where(F.size("set") > 0)
    el = items.select("id", "g", F.explode("set").alias("e"))
    a, b = el.alias("a"), el.alias("b").hint("merge")
    shared = a.join(
        b, (F.col("a.g") == F.col("b.g")) & (F.col("a.e") == F.col("b.e")) & (F.col("a.id") < F.col("b.id"))
    ).groupBy(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).agg(
        F.count(F.lit(1)).cast("int").alias("shared")
    )
    sizes_a = items.select(F.col("id").alias("id_a"), F.size("set").alias("na"))
    sizes_b = items.select(F.col("id").alias("id_b"), F.size("set").alias("nb"))
    j = shared.join(sizes_a, "id_a").join(sizes_b, "id_b")
    return j.select(
        "id_a", "id_b", "shared",
        (F.col("shared") == F.col("nb")).alias("a_contains_b"),
        (F.col("shared") == F.col("na")).alias("b_contains_a"),
    )
