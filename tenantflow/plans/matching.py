"""Record linkage and search: similar ad names, look-alike logins, nearby networks,
overlapping blocked-site lists and accent-insensitive term search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantflow import session
from tenantflow.functions import expr as X
from tenantflow.operators import search, similarity
from tenantflow.sources.tables import read_table


def name_trigrams(name) -> F.Column:
    """Trigram set of a name: lower-cased and trimmed, words are runs of letters and
    digits, each padded with two spaces before and one after."""
    words = F.filter(F.split(F.lower(F.trim(name)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(grams))


def ad_name_trigram_pairs(
    spark: SparkSession, tables_dir: str, company_id: int = 1, threshold: float = 0.3
) -> DataFrame:
    """Pairs of one tenant's ads whose names have trigram similarity >= threshold."""
    ads = read_table(spark, tables_dir, "ads").where(F.col("company_id") == company_id)
    sets = ads.select("id", name_trigrams(F.col("name")).alias("tg"))
    pairs = similarity.jaccard_pairs(sets, "id", "tg", threshold)
    return pairs.select(F.col("id_a").alias("ad_a"), F.col("id_b").alias("ad_b"), "similarity")


def login_fuzzy_match(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """Pairs of payment users whose lower-cased logins share the Soundex code of their
    letters and are within ``max_distance`` edits."""
    users = read_table(spark, tables_dir, "payment_users").where(F.col("login").isNotNull())
    rows = users.select(
        "user_id", F.lower("login").alias("l"), X.letters_soundex(F.col("login")).alias("code")
    ).where(F.col("code").isNotNull())
    pairs = similarity.edit_distance_pairs(rows, "user_id", "l", max_distance, block_col="code")
    return pairs.select(
        F.col("id_a").alias("user_a"), F.col("id_b").alias("user_b"), F.col("distance").cast("int")
    )


NETWORK_RADIUS_PAIRS_SQL = """
WITH p AS (SELECT addrs, latlon.lat AS lat, latlon.lon AS lon FROM geo_networks
           WHERE latlon IS NOT NULL AND latlon.lat IS NOT NULL AND latlon.lon IS NOT NULL)
SELECT * FROM (
  SELECT a.addrs AS addrs_a, b.addrs AS addrs_b,
         2 * 6371.0 * asin(least(1.0, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))
           AS distance_km
  FROM p a JOIN p b ON a.addrs < b.addrs
) WHERE distance_km <= 50
"""


def network_radius_pairs(spark: SparkSession, tables_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Pairs of network locations within ``radius_km`` of each other."""
    nets = read_table(spark, tables_dir, "geo_networks").select(
        "addrs", F.col("latlon.lat").alias("lat"), F.col("latlon.lon").alias("lon")
    )
    pairs = similarity.radius_pairs(nets, "addrs", "lat", "lon", radius_km)
    return pairs.select(F.col("id_a").alias("addrs_a"), F.col("id_b").alias("addrs_b"), "distance_km")


BLOCKED_SITE_OVERLAP_SQL = """
WITH c AS (SELECT id, company_id, list_distinct(blocked_site_urls) AS s FROM campaigns
           WHERE len(blocked_site_urls) > 0)
SELECT * FROM (
  SELECT a.id AS campaign_a, b.id AS campaign_b,
         CAST(len(list_intersect(a.s, b.s)) AS INTEGER) AS shared,
         len(list_intersect(a.s, b.s)) = len(b.s) AS a_contains_b,
         len(list_intersect(a.s, b.s)) = len(a.s) AS b_contains_a
  FROM c a JOIN c b ON a.company_id = b.company_id AND a.id < b.id
) WHERE shared > 0
"""


def blocked_site_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a tenant's campaigns whose blocked-site sets overlap (case matters)."""
    c = read_table(spark, tables_dir, "campaigns")
    pairs = similarity.overlap_pairs(c, "id", "company_id", "blocked_site_urls")
    return pairs.select(
        F.col("id_a").alias("campaign_a"), F.col("id_b").alias("campaign_b"),
        "shared", "a_contains_b", "b_contains_a",
    )


#: Terms of the search and their synonyms.
SYNONYMS = {"sale": ["discount"]}


def document_term_search(spark: SparkSession, tables_dir: str, terms: dict[str, list[str]] | None = None) -> DataFrame:
    """Documents containing any term or synonym, ignoring case and accents, with the number of hits."""
    path = session.scratch_path(spark, "document_index")
    search.build_index(read_table(spark, tables_dir, "documents"), path)
    wanted = [word for term, others in (terms or SYNONYMS).items() for word in (term, *others)]
    return search.search(spark, path, wanted).withColumnRenamed("doc", "doc_id")
