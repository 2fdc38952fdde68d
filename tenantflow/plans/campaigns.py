"""Reports to advertisers about their campaigns: performance, refunds, and how often visitors see them.

Clicks and impressions count once per tenant and id, as repeats are client retries. They belong to
the campaign of their ad; those whose ad or campaign is unknown are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantflow.sources.tables import read_table

AD = ["company_id", "ad_id"]
CAMPAIGN = ["company_id", "campaign_id"]

_EVENTS_SQL = """
WITH events AS (
  SELECT DISTINCT ON (company_id, id) company_id, ad_id, true AS clicked, clicked_at AS happened_at, site_url, user_ip,
         cost_per_click_usd AS cost FROM ad_clicks
  UNION ALL
  SELECT DISTINCT ON (company_id, id) company_id, ad_id, false, seen_at, site_url, user_ip,
         cost_per_impression_usd FROM ad_impressions
), placed AS (
  SELECT e.*, c.id AS campaign_id, monthly_budget, blocked_site_urls,
         CASE WHEN cost_model = CASE WHEN clicked THEN 'cost_per_click' ELSE 'cost_per_impression' END
              THEN coalesce(cost, 0) ELSE 0 END AS charge
  FROM events e JOIN ads a ON a.company_id = e.company_id AND a.id = e.ad_id
  JOIN campaigns c ON c.company_id = a.company_id AND c.id = a.campaign_id
)
"""


def ad_events(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Clicks and impressions in one table, each once."""
    parts = [
        rows.dropDuplicates(["company_id", "id"]).select(
            *AD, F.lit(clicked).alias("clicked"), F.col(time).alias("at"), "site_url", "user_ip", F.col(cost).alias("cost")
        )
        for rows, clicked, time, cost in (
            (clicks.select("company_id", "id", "ad_id", "clicked_at", "site_url", "user_ip", "cost_per_click_usd"), True, "clicked_at", "cost_per_click_usd"),
            (impressions.select("company_id", "id", "ad_id", "seen_at", "site_url", "user_ip", "cost_per_impression_usd"), False, "seen_at", "cost_per_impression_usd"),
        )
    ]
    return parts[0].unionByName(parts[1])


def _read(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Events, ads with their campaign, and campaigns."""
    events = ad_events(read_table(spark, tables_dir, "ad_clicks"), read_table(spark, tables_dir, "ad_impressions"))
    ads = read_table(spark, tables_dir, "ads").select("company_id", F.col("id").alias("ad_id"), "campaign_id")
    return events, ads, read_table(spark, tables_dir, "campaigns").withColumnRenamed("id", "campaign_id")


def counted(clicked: bool) -> Column:
    return F.count_if(F.col("clicked") == clicked)


def costs(clicked: bool) -> Column:
    return F.coalesce(F.sum(F.when(F.col("clicked") == clicked, F.col("cost"))), F.lit(0)).cast("decimal(38,10)")


def charged(clicks: str, impressions: str) -> Column:
    """The costs that the campaign's model charges for."""
    charge = F.when(F.col("cost_model") == "cost_per_click", F.col(clicks)).when(F.col("cost_model") == "cost_per_impression", F.col(impressions))
    return F.coalesce(charge, F.lit(0)).cast("decimal(38,10)")


CAMPAIGN_DAILY_PERFORMANCE_SQL = _EVENTS_SQL + """
, days AS (
  SELECT company_id, campaign_id, monthly_budget, CAST(happened_at AS DATE) AS day, count(*) FILTER (NOT clicked) AS impressions,
         count(*) FILTER (clicked) AS clicks, CAST(sum(charge) AS DECIMAL(38,10)) AS charge
  FROM placed GROUP BY ALL
)
SELECT company_id, campaign_id, day, impressions, clicks, clicks / nullif(impressions, 0) AS click_through_rate, charge,
       CAST(sum(charge) OVER w AS DECIMAL(38,10)) AS month_to_date, sum(charge) OVER w > monthly_budget AS over_budget
FROM days WINDOW w AS (PARTITION BY company_id, campaign_id, date_trunc('month', day) ORDER BY day)
"""


def campaign_daily_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's impressions, clicks, click-through rate and charge by day, and whether the
    month's charges exceed its budget. Events become a row per ad and day before they meet the ads."""
    events, ads, campaigns = _read(spark, tables_dir)
    measures = {"impressions": counted(False), "clicks": counted(True), "click_costs": costs(True), "impression_costs": costs(False)}
    per_ad = events.groupBy(*AD, F.to_date("at").alias("day")).agg(*[m.alias(n) for n, m in measures.items()])
    days = per_ad.join(ads, AD).groupBy(*CAMPAIGN, "day").agg(*[F.sum(n).alias(n) for n in measures])
    days = days.join(campaigns.select(*CAMPAIGN, "cost_model", "monthly_budget"), CAMPAIGN)
    days = days.withColumn("charge", charged("click_costs", "impression_costs"))
    month = Window.partitionBy(*CAMPAIGN, F.trunc("day", "month")).orderBy("day")
    spent = F.sum("charge").over(month).cast("decimal(38,10)")
    return days.withColumn("month_to_date", spent).select(
        *CAMPAIGN, "day", "impressions", "clicks",
        F.try_divide("clicks", "impressions").alias("click_through_rate"),
        "charge", "month_to_date",
        (F.col("month_to_date") > F.col("monthly_budget")).alias("over_budget"),
    )


BLOCKED_SITE_REFUNDS_SQL = _EVENTS_SQL + """
SELECT company_id, campaign_id, lower(site_url) AS site, count(*) FILTER (clicked) AS clicks,
       count(*) FILTER (NOT clicked) AS impressions, CAST(sum(charge) AS DECIMAL(38,10)) AS refund
FROM placed WHERE list_contains(list_transform(blocked_site_urls, lambda s: lower(s)), lower(site_url)) GROUP BY ALL
"""


def blocked_site_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What campaigns were charged for ads on sites that they had blocked, by site."""
    events, ads, campaigns = _read(spark, tables_dir)
    blocked = campaigns.select(*CAMPAIGN, "cost_model", F.explode("blocked_site_urls").alias("site"))
    blocked = blocked.select(*CAMPAIGN, "cost_model", F.lower("site").alias("site")).distinct()
    measures = {"clicks": counted(True), "impressions": counted(False), "click_costs": costs(True), "impression_costs": costs(False)}
    per_ad = events.groupBy(*AD, F.lower("site_url").alias("site")).agg(*[m.alias(n) for n, m in measures.items()])
    found = per_ad.join(ads, AD).join(blocked, [*CAMPAIGN, "site"]).groupBy(*CAMPAIGN, "site", "cost_model")
    return found.agg(*[F.sum(n).alias(n) for n in measures]).select(
        *CAMPAIGN, "site", "clicks", "impressions", charged("click_costs", "impression_costs").alias("refund")
    )


CAMPAIGN_FREQUENCY_SQL = _EVENTS_SQL + """
, visitors AS (
  SELECT company_id, campaign_id, user_ip, count(*) FILTER (NOT clicked) AS views, count(*) FILTER (clicked) AS clicks
  FROM placed GROUP BY ALL
), counts AS (
  SELECT company_id, campaign_id, views, count(*) AS visitors, count(*) FILTER (clicks > 0) AS clicking_visitors,
         CAST(sum(clicks) AS BIGINT) AS clicks
  FROM visitors GROUP BY ALL
)
SELECT *, (SELECT CAST(coalesce(sum(o.visitors * (o.views - c.views)), 0) AS BIGINT) FROM counts o
           WHERE o.company_id = c.company_id AND o.campaign_id = c.campaign_id AND o.views > c.views) AS saved_impressions
FROM counts c
"""


def campaign_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors saw a campaign how often, how they clicked, and what a cap would save.

    A cap at n views saves the views above n of all who saw more: from the highest count down,
    their views less n times their number.
    """
    events, ads, campaigns = _read(spark, tables_dir)
    per_ad = events.groupBy(*AD, "user_ip").agg(counted(False).alias("views"), counted(True).alias("clicks"))
    visitors = per_ad.join(ads, AD).groupBy(*CAMPAIGN, "user_ip").agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
    counts = visitors.groupBy(*CAMPAIGN, "views").agg(
        F.count("*").alias("visitors"), F.count_if(F.col("clicks") > 0).alias("clicking_visitors"), F.sum("clicks").alias("clicks")
    )
    more = Window.partitionBy(*CAMPAIGN).orderBy(F.desc("views"))
    saved = F.sum(F.col("visitors") * F.col("views")).over(more) - F.col("views") * F.sum("visitors").over(more)
    known = campaigns.select(*CAMPAIGN)
    return counts.withColumn("saved_impressions", saved).join(known, CAMPAIGN, "left_semi").select(
        *CAMPAIGN, "views", "visitors", "clicking_visitors", "clicks", "saved_impressions"
    )
