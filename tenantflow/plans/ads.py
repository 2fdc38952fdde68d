"""Tenant reports over the ad platform tables (companies, campaigns, ads, clicks, impressions).

Every table is keyed by ``company_id``, the tenant. Single-tenant jobs filter on it first, so
the predicate reaches the Parquet scan (and prunes buckets on a bucketed layout); jobs that
join clicks or impressions to ads aggregate the large fact table first and join the small
per-ad result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tenantflow.functions import expr as X
from tenantflow.functions import times
from tenantflow.operators import joins
from tenantflow.operators.running import Total, running_totals
from tenantflow.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 12, 1)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------------------
# Single-tenant lookups and rankings
# ---------------------------------------------------------------------------

TENANT_AD_LOOKUP_SQL = """
SELECT id, company_id, campaign_id, name, target_url FROM ads WHERE company_id = 1
"""


def tenant_ad_lookup(
    spark: SparkSession, tables_dir: str, company_id: int = 1, ad_id: int | None = None
) -> DataFrame:
    """One tenant's ads, or one ad of it."""
    ads = _t(spark, tables_dir, "ads").where(F.col("company_id") == company_id)
    if ad_id is not None:
        ads = ads.where(F.col("id") == ad_id)
    return ads.select("id", "company_id", "campaign_id", "name", "target_url")


AD_IMPRESSION_RANK_SQL = """
WITH shown AS (
  SELECT ad_id, count(*) AS n_impressions FROM ad_impressions WHERE company_id = 1 GROUP BY ad_id
), placed AS (
  SELECT campaign_id, ad_id, n_impressions
  FROM shown JOIN (SELECT id AS ad_id, campaign_id FROM ads WHERE company_id = 1) USING (ad_id)
)
SELECT *, CAST(rank() OVER (PARTITION BY campaign_id ORDER BY n_impressions DESC) AS INTEGER) AS rank
FROM placed
"""


def ad_impression_rank(spark: SparkSession, tables_dir: str, company_id: int = 1) -> DataFrame:
    """Rank one tenant's ads by impressions within each campaign (ties share a rank)."""
    ads = _t(spark, tables_dir, "ads").where(F.col("company_id") == company_id)
    imps = _t(spark, tables_dir, "ad_impressions").where(F.col("company_id") == company_id)
    per_ad = imps.groupBy("company_id", "ad_id").agg(F.count(F.lit(1)).alias("n_impressions"))
    joined = per_ad.join(
        ads.select("company_id", F.col("id").alias("ad_id"), "campaign_id"),
        ["company_id", "ad_id"],
    )
    w = Window.partitionBy("campaign_id").orderBy(F.desc("n_impressions"))
    return joined.select(
        "campaign_id", "ad_id", "n_impressions", F.rank().over(w).cast("int").alias("rank")
    )


AD_VISITS_BY_PREFIX_SQL = """
WITH a AS (
  SELECT id, company_id, target_url FROM ads
  WHERE company_id = 1
    AND starts_with(regexp_extract(target_url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*://)?[^/?]*([^?]*)', 1), '/shop/')
), c AS (
  SELECT company_id, ad_id, count(*) AS n FROM ad_clicks
  WHERE company_id = 1 AND clicked_at > TIMESTAMP '2026-12-01 00:00:00' - INTERVAL 7 DAY
    AND clicked_at <= TIMESTAMP '2026-12-01 00:00:00'
  GROUP BY 1, 2
)
SELECT a.id AS ad_id, a.target_url, coalesce(c.n, 0) AS clicks
FROM a LEFT JOIN c ON c.company_id = a.company_id AND c.ad_id = a.id
"""


def ad_visits_by_prefix(
    spark: SparkSession,
    tables_dir: str,
    company_id: int = 1,
    prefix: str = "/shop/",
    as_of: dt.datetime = DEFAULT_AS_OF,
    period: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Recent clicks per ad of a tenant whose target URL path starts with ``prefix``;
    unclicked ads show 0. Clicks are filtered and counted before the join."""
    ads = _t(spark, tables_dir, "ads").where(
        (F.col("company_id") == company_id) & X.url_path("target_url").startswith(prefix)
    )
    clicks = _t(spark, tables_dir, "ad_clicks").where(
        (F.col("company_id") == company_id)
        & (F.col("clicked_at") > times.ntz_lit(as_of - period))
        & (F.col("clicked_at") <= times.ntz_lit(as_of))
    )
    counted = clicks.groupBy("company_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
    joined = ads.join(
        counted,
        (counted["company_id"] == ads["company_id"]) & (counted["ad_id"] == ads["id"]),
        "left",
    )
    return joined.select(
        ads["id"].alias("ad_id"), "target_url", F.coalesce("n", F.lit(0)).cast("bigint").alias("clicks")
    )


ADS_WITHOUT_CLICKS_SQL = """
SELECT id, campaign_id FROM ads
WHERE company_id = 1 AND id NOT IN (SELECT ad_id FROM ad_clicks WHERE company_id = 1)
"""


def ads_without_clicks(spark: SparkSession, tables_dir: str, company_id: int = 1) -> DataFrame:
    """A tenant's ads whose id is NOT IN its clicked ad ids (null-aware)."""
    ads = _t(spark, tables_dir, "ads").where(F.col("company_id") == company_id)
    clicked = _t(spark, tables_dir, "ad_clicks").where(F.col("company_id") == company_id)
    return joins.not_in(ads, clicked.select("ad_id"), "id", "ad_id").select("id", "campaign_id")


CAMPAIGNS_WITH_CLICKS_SQL = """
SELECT c.id, c.company_id, c.name FROM campaigns c
WHERE EXISTS (
  SELECT 1 FROM ads a JOIN ad_clicks k ON k.company_id = a.company_id AND k.ad_id = a.id
  WHERE a.company_id = c.company_id AND a.campaign_id = c.id)
"""


def campaigns_with_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns with at least one clicked ad, each once: two semi joins, clicks first
    reduced to their distinct (company, ad) keys."""
    campaigns = _t(spark, tables_dir, "campaigns")
    ads = _t(spark, tables_dir, "ads")
    clicked = _t(spark, tables_dir, "ad_clicks").select("company_id", F.col("ad_id").alias("id")).distinct()
    clicked_ads = ads.join(clicked, ["company_id", "id"], "left_semi")
    keys = clicked_ads.select("company_id", F.col("campaign_id").alias("id")).distinct()
    return campaigns.join(keys, ["company_id", "id"], "left_semi").select("id", "company_id", "name")


# ---------------------------------------------------------------------------
# Click and impression facts
# ---------------------------------------------------------------------------

CLICK_IMPRESSION_JOIN_SQL = """
SELECT c.company_id, c.id AS click_id, count(*) AS impressions_before,
       max(i.seen_at) AS last_seen_at
FROM (SELECT DISTINCT * FROM ad_clicks) c
JOIN ad_impressions i ON i.ad_id = c.ad_id AND i.user_ip = c.user_ip AND i.seen_at <= c.clicked_at
GROUP BY 1, 2
"""


def click_impression_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each distinct click, the impressions of the same ad and address seen at or before
    it: their count and the latest time.

    Rather than joining every click to every impression of its (ad, address), both tables are
    unioned and scanned once in time order per (ad, address) with running totals, so the work
    grows with rows, not with pairs. An address with very many rows is scanned by many tasks.
    """
    clicks = _t(spark, tables_dir, "ad_clicks").select(
        "company_id", "id", "ad_id", "user_ip", "clicked_at"
    ).distinct()
    imps = _t(spark, tables_dir, "ad_impressions")
    events = clicks.select(
        "ad_id", "user_ip", F.col("clicked_at").alias("t"), F.lit(1).alias("kind"),
        "company_id", F.col("id").alias("click_id"),
    ).unionByName(
        imps.select("ad_id", "user_ip", F.col("seen_at").alias("t"), F.lit(0).alias("kind")), allowMissingColumns=True
    ).where(F.col("ad_id").isNotNull() & F.col("user_ip").isNotNull())
    is_imp = F.col("kind") == 0
    totals = {
        "impressions_before": Total(is_imp.cast("bigint")),
        "last_seen_at": Total(F.when(is_imp, F.col("t")), F.max),
    }
    scanned = running_totals(events, ["ad_id", "user_ip"], times.micros("t"), ["t", "kind"], totals)
    return scanned.where((F.col("kind") == 1) & (F.col("impressions_before") > 0)).select(
        "company_id", "click_id", "impressions_before", "last_seen_at"
    )


AD_CLICK_RECONCILE_SQL = """
WITH c AS (SELECT company_id, ad_id, count(*) AS n FROM ad_clicks GROUP BY 1, 2)
SELECT coalesce(a.company_id, c.company_id) AS company_id, coalesce(a.id, c.ad_id) AS ad_id,
       a.clicks_count AS stored, coalesce(c.n, 0) AS counted,
       CASE WHEN a.id IS NULL THEN 'no_ad' WHEN c.n IS NULL THEN 'no_clicks'
            WHEN a.clicks_count = c.n THEN 'match' ELSE 'mismatch' END AS status
FROM ads a FULL OUTER JOIN c ON c.company_id = a.company_id AND c.ad_id = a.id
"""


def ad_click_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored click counters against counted clicks, full outer on (company, ad)."""
    ads = _t(spark, tables_dir, "ads").select(
        "company_id", F.col("id").alias("ad_id"), F.col("clicks_count").alias("stored")
    )
    counted = _t(spark, tables_dir, "ad_clicks").groupBy("company_id", "ad_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    j = ads.withColumn("__ad", F.lit(True)).join(counted, ["company_id", "ad_id"], "full")
    status = (
        F.when(F.col("__ad").isNull(), "no_ad")
        .when(F.col("n").isNull(), "no_clicks")
        .when(F.col("stored") == F.col("n"), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "company_id", "ad_id", "stored",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("counted"), status.alias("status"),
    )


VISITOR_SITE_LISTS_SQL = """
SELECT user_ip, list_sort(list_distinct(list(site_url))) AS sites, count(*) AS impressions
FROM ad_impressions WHERE company_id = 1 GROUP BY 1
"""


def visitor_site_lists(spark: SparkSession, tables_dir: str, company_id: int = 1) -> DataFrame:
    """Per visitor address of a tenant's impressions, the sorted distinct sites and the
    impression count. The set per address is bounded by the number of sites."""
    imps = _t(spark, tables_dir, "ad_impressions").where(F.col("company_id") == company_id)
    return imps.groupBy("user_ip").agg(
        F.sort_array(F.collect_set("site_url")).alias("sites"),
        F.count(F.lit(1)).alias("impressions"),
    )


DEDUPE_CLICKS_SQL = "SELECT DISTINCT * FROM ad_clicks"


def dedupe_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct click rows: exact repeats from client retries removed."""
    return _t(spark, tables_dir, "ad_clicks").distinct()


def click_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click with a point from user_data.location when both coordinates are JSON
    numbers within bounds, else NULL."""
    clicks = _t(spark, tables_dir, "ad_clicks")
    loc = X.json_last_value(X.json_fields("user_data"), "location")
    lon_v = F.try_variant_get(loc, "$.lon", "variant")
    lat_v = F.try_variant_get(loc, "$.lat", "variant")
    lon = F.try_variant_get(loc, "$.lon", "double")
    lat = F.try_variant_get(loc, "$.lat", "double")
    ok = (
        X.variant_is_number(lon_v) & X.variant_is_number(lat_v)
        & lon.between(-180, 180) & lat.between(-90, 90)
    )
    point = F.when(F.coalesce(ok, F.lit(False)), F.struct(lon.alias("lon"), lat.alias("lat")))
    return clicks.select(
        F.col("id").alias("click_id"), "company_id", point.alias("location"),
        point.isNotNull().alias("valid"),
    )


def click_json_summary(spark: SparkSession, tables_dir: str, key: str = "segment") -> DataFrame:
    """Per click: whether user_data has top-level ``key``, and a JSON summary object."""
    clicks = _t(spark, tables_dir, "ad_clicks")
    has = X.json_has_key(X.json_fields("user_data"), key)
    with_flag = clicks.select("id", "ad_id", "site_url", has.alias("has_key"))
    summary = F.to_json(
        F.struct("id", "ad_id", "site_url", "has_key"), {"ignoreNullFields": "false"}
    )
    return with_flag.select(F.col("id").alias("click_id"), "has_key", summary.alias("summary"))


def click_json_breakdown(
    spark: SparkSession, tables_dir: str, company_id: int = 1, key: str = "is_mobile"
) -> DataFrame:
    """One tenant's clicks per text value of top-level JSON ``key`` (last occurrence wins;
    missing, null and unparseable are one NULL group)."""
    clicks = _t(spark, tables_dir, "ad_clicks").where(F.col("company_id") == company_id)
    value = X.variant_text(X.json_last_value(X.json_fields("user_data"), key))
    return clicks.groupBy(value.alias("attribute_value")).agg(F.count(F.lit(1)).alias("clicks"))


def click_attribute_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per (key, value) of the top-level scalar attributes of user_data, read as a
    text map: a repeated key keeps its last value; nested objects and arrays are skipped."""
    clicks = _t(spark, tables_dir, "ad_clicks")
    entries = F.map_entries(X.json_fields("user_data"))
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda x: x["key"] == e["key"],
        ),
    )
    scalars = F.filter(last_only, lambda e: X.variant_is_scalar(e["value"]))
    attrs = clicks.select(F.explode(scalars).alias("e"))
    return attrs.groupBy(
        F.col("e.key").alias("attr_key"), X.variant_text(F.col("e.value")).alias("attr_value")
    ).agg(F.count(F.lit(1)).alias("clicks"))


CLICK_GAPS_SQL = """
SELECT company_id, id AS click_id, user_ip,
       CAST(row_number() OVER w AS INTEGER) AS seq,
       lag(clicked_at) OVER w AS prev_clicked_at
FROM (SELECT DISTINCT * FROM ad_clicks)
WINDOW w AS (PARTITION BY company_id, user_ip ORDER BY clicked_at, id)
"""


def click_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct click, the previous click time of the same address within the tenant."""
    clicks = _t(spark, tables_dir, "ad_clicks").distinct()
    totals = {"seq": Total(F.lit(1)), "prev_clicked_at": Total(F.col("clicked_at"), F.max, before=True)}
    gaps = running_totals(clicks, ["company_id", "user_ip"], times.micros("clicked_at"), ["clicked_at", "id"], totals)
    return gaps.select("company_id", F.col("id").alias("click_id"), "user_ip", F.col("seq").cast("int").alias("seq"), "prev_clicked_at")


RUNNING_SPEND_SQL = """
WITH d AS (
  SELECT company_id, CAST(clicked_at AS DATE) AS day,
         CAST(coalesce(sum(cost_per_click_usd), 0) AS DECIMAL(38,10)) AS spend
  FROM ad_clicks GROUP BY 1, 2
)
SELECT company_id, day, spend,
       CAST(sum(spend) OVER (PARTITION BY company_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,10)) AS running_spend,
       CAST(sum(spend) OVER (PARTITION BY company_id ORDER BY day
            RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(38,10)) AS trailing_7d
FROM d
"""


def running_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily spend per tenant with running and trailing seven-day totals.

    Clicks are reduced to one row per tenant and day first; the windows then run over that
    small daily table.
    """
    clicks = _t(spark, tables_dir, "ad_clicks")
    daily = clicks.groupBy("company_id", F.to_date("clicked_at").alias("day")).agg(
        F.coalesce(F.sum("cost_per_click_usd"), F.lit(0)).cast("decimal(38,10)").alias("spend")
    )
    daynum = F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1)))
    daily = daily.withColumn("__d", daynum)
    running = Window.partitionBy("company_id").orderBy("__d").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing = Window.partitionBy("company_id").orderBy("__d").rangeBetween(-6, 0)
    return daily.select(
        "company_id", "day", "spend",
        F.sum("spend").over(running).cast("decimal(38,10)").alias("running_spend"),
        F.sum("spend").over(trailing).cast("decimal(38,10)").alias("trailing_7d"),
    )


TENANT_SPEND_GROUPING_SETS_SQL = """
SELECT company_id, site_url,
       CAST(2 - grouping(company_id) - grouping(site_url) AS INTEGER) AS level,
       count(*) AS clicks, CAST(sum(cost_per_click_usd) AS DECIMAL(38,10)) AS spend
FROM ad_clicks
GROUP BY GROUPING SETS ((company_id, site_url), (company_id), ())
HAVING count(*) >= 1
"""


def tenant_spend_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click spend by (company, site), per company, and in total, in one aggregation."""
    clicks = _t(spark, tables_dir, "ad_clicks")
    out = clicks.rollup("company_id", "site_url").agg(
        (2 - F.grouping("company_id") - F.grouping("site_url")).cast("int").alias("level"),
        F.count(F.lit(1)).alias("clicks"),
        F.sum("cost_per_click_usd").cast("decimal(38,10)").alias("spend"),
    )
    return out.where(F.col("clicks") >= 1).select("company_id", "site_url", "level", "clicks", "spend")


SITE_SET_OPS_SQL = """
WITH a AS (SELECT site_url, count(*) AS n FROM ad_clicks GROUP BY 1),
     b AS (SELECT site_url, count(*) AS n FROM ad_impressions GROUP BY 1),
     j AS (SELECT coalesce(a.site_url, b.site_url) AS site_url,
                  coalesce(a.n, 0) AS na, coalesce(b.n, 0) AS nb
           FROM a FULL OUTER JOIN b ON a.site_url IS NOT DISTINCT FROM b.site_url),
     r AS (
       SELECT 'union' AS operator, site_url, 1 AS copies FROM j
       UNION ALL SELECT 'union_all', site_url, na + nb FROM j
       UNION ALL SELECT 'intersect', site_url, 1 FROM j WHERE na > 0 AND nb > 0
       UNION ALL SELECT 'intersect_all', site_url, least(na, nb) FROM j WHERE least(na, nb) > 0
       UNION ALL SELECT 'except', site_url, 1 FROM j WHERE na > 0 AND nb = 0
       UNION ALL SELECT 'except_all', site_url, na - nb FROM j WHERE na > nb)
SELECT operator, site_url, CAST(copies AS BIGINT) AS copies FROM r
"""


def site_set_ops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UNION, INTERSECT and EXCEPT of click sites (A) and impression sites (B), with and
    without ALL, as (operator, site, copies).

    Computed from per-site counts a and b in one full outer join: the set forms give one
    copy, UNION ALL a + b, INTERSECT ALL min(a, b), EXCEPT ALL max(a - b, 0) - the
    multiplicities Spark's unionAll, intersectAll and exceptAll produce, without
    materialising every copy. NULL sites match each other.
    """
    a = _t(spark, tables_dir, "ad_clicks").groupBy("site_url").agg(F.count(F.lit(1)).alias("na"))
    b = _t(spark, tables_dir, "ad_impressions").groupBy("site_url").agg(
        F.count(F.lit(1)).alias("nb")
    )
    j = a.join(b, a["site_url"].eqNullSafe(b["site_url"]), "full").select(
        F.coalesce(a["site_url"], b["site_url"]).alias("site_url"),
        F.coalesce("na", F.lit(0)).alias("na"),
        F.coalesce("nb", F.lit(0)).alias("nb"),
    )
    na, nb = F.col("na"), F.col("nb")
    def op(name, copies):
        return F.struct(F.lit(name).alias("op"), copies.cast("bigint").alias("n"))

    ops = F.array(
        op("union", F.lit(1)),
        op("union_all", na + nb),
        op("intersect", F.when((na > 0) & (nb > 0), 1).otherwise(0)),
        op("intersect_all", F.least(na, nb)),
        op("except", F.when((na > 0) & (nb == 0), 1).otherwise(0)),
        op("except_all", F.greatest(na - nb, F.lit(0))),
    )
    out = j.select("site_url", F.inline(ops))
    return out.where(F.col("n") > 0).select(
        F.col("op").alias("operator"), "site_url", F.col("n").alias("copies")
    )


# ---------------------------------------------------------------------------
# Network locations
# ---------------------------------------------------------------------------


def click_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click row with every network that strictly contains its address."""
    clicks = _t(spark, tables_dir, "ad_clicks").select("id", "company_id", "user_ip")
    nets = joins.parse_networks(_t(spark, tables_dir, "geo_networks"))
    j = joins.network_join(clicks, "user_ip", nets)
    return j.select(
        F.col("id").alias("click_id"), "company_id", "user_ip", "addrs",
        F.col("prefix_len").cast("int").alias("prefix_len"),
        F.col("latlon.lon").alias("lon"), F.col("latlon.lat").alias("lat"),
    )


def click_geolocation_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct click located by its most specific containing network.

    Clicks collapse to one address per (click, company) first (the smallest valid one);
    the matches of a click are then at most one per prefix length, and the longest wins.
    """
    clicks = _t(spark, tables_dir, "ad_clicks").where(X.ipv4_to_long("user_ip").isNotNull())
    one = clicks.groupBy("id", "company_id").agg(F.min("user_ip").alias("user_ip"))
    nets = joins.parse_networks(_t(spark, tables_dir, "geo_networks"))
    j = joins.network_join(one, "user_ip", nets)
    best = j.groupBy("id", "company_id").agg(
        F.max_by(F.struct("addrs", "prefix_len", "latlon"), F.col("prefix_len")).alias("m")
    )
    return best.select(
        F.col("id").alias("click_id"), "company_id", F.col("m.addrs").alias("addrs"),
        F.col("m.prefix_len").cast("int").alias("prefix_len"),
        F.col("m.latlon.lon").alias("lon"), F.col("m.latlon.lat").alias("lat"),
    )


CLICK_GEOLOCATION_SQL = """
WITH c AS (
  SELECT id, company_id, user_ip, string_split(user_ip, '.') AS p FROM ad_clicks
  WHERE regexp_full_match(trim(user_ip), '\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}')
), c2 AS (
  SELECT *, CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536
            + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) AS a
  FROM c WHERE CAST(p[1] AS INT) <= 255 AND CAST(p[2] AS INT) <= 255
           AND CAST(p[3] AS INT) <= 255 AND CAST(p[4] AS INT) <= 255
), n AS (
  SELECT addrs, latlon, CAST(split_part(addrs, '/', 2) AS INTEGER) AS plen,
         string_split(split_part(addrs, '/', 1), '.') AS q
  FROM geo_networks
), n2 AS (
  SELECT *, CAST(q[1] AS BIGINT) * 16777216 + CAST(q[2] AS BIGINT) * 65536
            + CAST(q[3] AS BIGINT) * 256 + CAST(q[4] AS BIGINT) AS base
  FROM n
)
SELECT c2.id AS click_id, c2.company_id, c2.user_ip, n2.addrs, n2.plen AS prefix_len,
       n2.latlon.lon AS lon, n2.latlon.lat AS lat
FROM c2 JOIN n2
  ON n2.plen < 32
 AND c2.a // (CAST(1 AS BIGINT) << (32 - n2.plen)) = n2.base // (CAST(1 AS BIGINT) << (32 - n2.plen))
"""

CLICK_GEOLOCATION_NEAREST_SQL = """
WITH c AS (
  SELECT id, company_id, min(user_ip) AS user_ip FROM ad_clicks
  WHERE regexp_full_match(trim(user_ip), '\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}\\.\\d{1,3}')
    AND list_bool_and(list_transform(string_split(user_ip, '.'), lambda x: CAST(x AS INT) <= 255))
  GROUP BY 1, 2
), c2 AS (
  SELECT *, string_split(user_ip, '.') AS p FROM c
), c3 AS (
  SELECT *, CAST(p[1] AS BIGINT) * 16777216 + CAST(p[2] AS BIGINT) * 65536
            + CAST(p[3] AS BIGINT) * 256 + CAST(p[4] AS BIGINT) AS a FROM c2
), n AS (
  SELECT addrs, latlon, CAST(split_part(addrs, '/', 2) AS INTEGER) AS plen,
         string_split(split_part(addrs, '/', 1), '.') AS q
  FROM geo_networks
), n2 AS (
  SELECT *, CAST(q[1] AS BIGINT) * 16777216 + CAST(q[2] AS BIGINT) * 65536
            + CAST(q[3] AS BIGINT) * 256 + CAST(q[4] AS BIGINT) AS base
  FROM n
), g AS (
  SELECT c3.id, c3.company_id, n2.addrs, n2.plen, n2.latlon
  FROM c3 JOIN n2
    ON n2.plen < 32
   AND c3.a // (CAST(1 AS BIGINT) << (32 - n2.plen)) = n2.base // (CAST(1 AS BIGINT) << (32 - n2.plen))
)
SELECT id AS click_id, company_id, arg_max(addrs, plen) AS addrs, max(plen) AS prefix_len,
       arg_max(latlon, plen).lon AS lon, arg_max(latlon, plen).lat AS lat
FROM g GROUP BY 1, 2
"""


def _click_summary(tenant, batches):
    """Example per-tenant code: clicks, distinct ads and spend, accumulated batch by batch."""
    import pandas as pd

    clicks, ads, spend = 0, set(), 0.0
    for b in batches:
        clicks += len(b)
        ads.update(b["ad_id"].dropna().tolist())
        spend += float(b["cost_per_click_usd"].dropna().astype(float).sum())
    yield pd.DataFrame(
        {"company_id": [tenant], "clicks": [clicks], "distinct_ads": [len(ads)], "spend": [spend]}
    )


def apply_per_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run user code over each tenant's click rows beside them: here a per-tenant summary
    computed incrementally over the tenant's batches."""
    from tenantflow.operators.per_tenant import apply_per_tenant as run

    clicks = _t(spark, tables_dir, "ad_clicks").select("company_id", "ad_id", "cost_per_click_usd")
    return run(
        clicks, "company_id", _click_summary,
        "company_id long, clicks long, distinct_ads long, spend double",
    )


APPLY_PER_TENANT_SQL = """
SELECT company_id, count(*) AS clicks, count(DISTINCT ad_id) AS distinct_ads,
       coalesce(sum(CAST(cost_per_click_usd AS DOUBLE)), 0) AS spend
FROM ad_clicks GROUP BY 1
"""
