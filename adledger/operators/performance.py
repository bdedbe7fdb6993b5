"""Aggregate historical delivery and cost by ad, campaign, group, advertiser and goal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import kpis
from adledger.functions.dates import month_start
from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import all_not_null, lookup_join

TOP_ADS = 3

_HIERARCHY_COLUMNS = ("campaign_group_id", "campaign_id", "ad_id")

# Funnel steps after the video start: (source counter, total column, rate relative to starts).
_VIDEO_FUNNEL_STEPS = (
    ("videoQ1Playbacks", "q1_plays", "q1_rate"),
    ("videoQ2Playbacks", "q2_plays", "q2_rate"),
    ("videoQ3Playbacks", "q3_plays", "q3_rate"),
    ("videoCompletions", "completions", "completion_rate"),
)


def with_month_start(history: DataFrame) -> DataFrame:
    """Drop rows with a null date and add `month_start`."""
    return history.filter(F.col("date").isNotNull()).withColumn(
        "month_start", month_start("date")
    )


def compute_hierarchy_rollup(history: DataFrame) -> DataFrame:
    """Compute monthly totals and ratios at each `grain`: `ad`, `campaign`, `group` and `total`.

    Rows are pre-aggregated by ad and month, so the grouping sets do not expand every daily row.
    """
    monthly_ad_totals = (
        with_month_start(history)
        .groupBy("month_start", *_HIERARCHY_COLUMNS)
        .agg(*(F.sum(name).alias(name) for name in kpis.TOTAL_COLUMNS.values()))
    )
    grouping_sets = [
        ["month_start", *_HIERARCHY_COLUMNS[:depth]]
        for depth in range(len(_HIERARCHY_COLUMNS) + 1)
    ]
    grain = (
        F.when(F.grouping("campaign_group_id") == 1, "total")
        .when(F.grouping("campaign_id") == 1, "group")
        .when(F.grouping("ad_id") == 1, "campaign")
        .otherwise("ad")
    )
    totals = monthly_ad_totals.groupingSets(
        grouping_sets, "month_start", *_HIERARCHY_COLUMNS
    ).agg(
        grain.alias("grain"),
        F.count_distinct("ad_id").alias("num_ads"),
        *kpis.delivery_totals(),
    )
    return totals.select(
        "month_start",
        "grain",
        *_HIERARCHY_COLUMNS,
        "num_ads",
        *kpis.TOTAL_COLUMNS,
        *kpis.delivery_ratios(),
    )


def compute_advertiser_spend(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each advertiser's monthly ad count, cost, cost share and month-over-month change.

    Ads with no advertiser in the catalog are grouped under a null advertiser, so no cost is lost.
    """
    advertiser_lookup = catalog.select(
        "ad_id", F.col("campaign.campaignGroup.advertiser.id").alias("advertiser_id")
    )
    monthly_ad_costs = (
        with_month_start(history)
        .groupBy("ad_id", "month_start")
        .agg(F.sum("cost").alias("cost"))
    )
    spend = (
        monthly_ad_costs.join(advertiser_lookup, "ad_id", "left")
        .groupBy("advertiser_id", "month_start")
        .agg(
            F.count("ad_id").alias("num_ads"),
            zero_if_null(F.sum("cost")).alias("total_cost_cents"),
        )
    )
    monthly_totals = monthly_ad_costs.groupBy("month_start").agg(
        F.sum("cost").alias("month_cost")
    )
    advertiser_window = Window.partitionBy("advertiser_id").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(advertiser_window) == F.add_months(
        "month_start", -1
    )
    cost_change = F.col("total_cost_cents") - F.lag("total_cost_cents").over(
        advertiser_window
    )
    spend_with_change = spend.withColumn(
        "change_cents", F.when(is_consecutive_month, cost_change)
    )
    return lookup_join(spend_with_change, monthly_totals, ["month_start"]).select(
        *spend.columns,
        F.try_divide("total_cost_cents", "month_cost").alias("share_of_month"),
        "change_cents",
    )


def compute_video_funnel(history: DataFrame) -> DataFrame:
    """Compute each campaign's video funnel from rows where all five counters are non-null."""
    counters = ["videoStarts", *(counter for counter, _, _ in _VIDEO_FUNNEL_STEPS)]
    starts = F.sum("videoStarts")
    cost_per_completion = kpis.cost_per_unit(F.sum("cost"), F.sum("videoCompletions"))
    return (
        history.filter(all_not_null(*counters))
        .groupBy("campaign_id")
        .agg(
            starts.alias("starts"),
            *(F.sum(counter).alias(total) for counter, total, _ in _VIDEO_FUNNEL_STEPS),
            *(
                F.try_divide(F.sum(name), starts).alias(rate)
                for name, _, rate in _VIDEO_FUNNEL_STEPS
            ),
            cost_per_completion.alias("cost_per_completion_dollars"),
        )
    )


def compute_goal_performance(history: DataFrame) -> DataFrame:
    """Compute totals, conversion and engagement rates, and CPA per month and goal type."""
    return (
        with_month_start(history)
        .groupBy("month_start", "goalType")
        .agg(
            F.count_distinct("campaign_id").alias("num_campaigns"),
            *kpis.delivery_totals(),
            F.sum("clickConversions").alias("total_conversions"),
            F.sum("engagements").alias("total_engagements"),
        )
        .withColumns(
            {
                "conversion_rate": F.try_divide("total_conversions", "total_clicks"),
                "engagement_rate": F.try_divide(
                    "total_engagements", "total_impressions"
                ),
                "cpa_dollars": kpis.cost_per_unit(
                    "total_cost_cents", "total_conversions"
                ),
            }
        )
    )


def get_top_ads(history: DataFrame, limit: int = TOP_ADS) -> DataFrame:
    """Return each campaign's top `limit` ads by cost, with their share of the campaign's cost.

    Spark applies the limit in each task before the shuffle. Campaign cost is aggregated
    separately, because a window sum would shuffle all of a campaign's ads to a single task.
    """
    valid_rows = history.filter(all_not_null("campaign_id", "ad_id"))
    rank_window = Window.partitionBy("campaign_id").orderBy(
        F.desc_nulls_last("total_cost_cents"), "ad_id"
    )
    top_ads = (
        valid_rows.groupBy("campaign_id", "ad_id")
        .agg(*kpis.delivery_totals())
        .withColumn("ad_rank", F.row_number().over(rank_window))
        .filter(F.col("ad_rank") <= limit)
    )
    campaign_costs = valid_rows.groupBy("campaign_id").agg(
        F.sum("cost").alias("campaign_cost")
    )
    return top_ads.join(campaign_costs, "campaign_id").select(
        "campaign_id",
        "ad_rank",
        "ad_id",
        *kpis.TOTAL_COLUMNS,
        F.try_divide("total_clicks", "total_impressions").alias("ctr"),
        F.try_divide("total_cost_cents", "campaign_cost").alias("cost_share"),
    )
