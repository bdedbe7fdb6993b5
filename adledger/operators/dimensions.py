"""Ad and campaign dimensions derived from the history: attributes, names and delivery gaps.

Window partitions and collected sets hold at most one entry per calendar day for each ad or
campaign, regardless of its row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.keyed import (
    get_adjacent_dates,
    all_not_null,
    has_fact_key,
    get_latest_per_key,
    lookup_join,
)
from adledger.schemas import AD_ATTRIBUTES

_NAME_COLUMNS = ("campaign_group_name", "campaign_name")


def get_current_ads(history: DataFrame) -> DataFrame:
    """Return each ad's most recently loaded attributes, date range and number of days with data."""
    return (
        history.filter(has_fact_key())
        .groupBy("ad_id")
        .agg(
            F.max(F.struct("_loaded_at", "date", *AD_ATTRIBUTES)).alias("latest"),
            F.collect_set("date").alias("days"),
        )
        .select(
            "ad_id",
            *(f"latest.{name}" for name in AD_ATTRIBUTES),
            F.array_min("days").alias("first_date"),
            F.array_max("days").alias("last_date"),
            F.array_size("days").cast("bigint").alias("days_of_data"),
        )
    )


def find_delivery_gaps(history: DataFrame) -> DataFrame:
    """Return the ranges of missing dates between each ad's first and last date."""
    return (
        get_adjacent_dates(history.filter(has_fact_key()), ["ad_id"])
        .select(
            "ad_id",
            F.date_add("date", 1).alias("gap_start"),
            F.date_sub("next_date", 1).alias("gap_end"),
            (F.datediff("next_date", "date") - 1).alias("gap_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def build_name_periods(history: DataFrame) -> DataFrame:
    """Split each campaign's history into numbered periods during which its name is unchanged."""
    keys = ["campaign_id", "date"]
    order_by = ["_loaded_at", "campaign_name"]
    daily_names = get_latest_per_key(
        history.select(*keys, *order_by).filter(all_not_null(*keys)), keys, order_by
    )
    campaign_window = Window.partitionBy("campaign_id").orderBy("date")
    name = F.struct("campaign_name")
    return (
        daily_names.withColumn(
            "starts_period", ~name.eqNullSafe(F.lag(name).over(campaign_window))
        )
        .withColumn(
            "period_no", F.count_if("starts_period").over(campaign_window).cast("int")
        )
        .groupBy("campaign_id", "period_no", "campaign_name")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days_of_data"),
        )
    )


def find_name_collisions(history: DataFrame) -> DataFrame:
    """Find (group name, campaign name) pairs used by multiple campaigns on the same day.

    The aggregates cover only the days with a collision.
    """
    campaign_days = (
        history.filter(all_not_null("campaign_id", "date"))
        .groupBy(*_NAME_COLUMNS, "date", "campaign_id", "campaign_group_id")
        .agg(F.sum("cost").alias("cost"))
    )
    collision_days = (
        campaign_days.groupBy(*_NAME_COLUMNS, "date")
        .agg((F.min("campaign_id") != F.max("campaign_id")).alias("shared"))
        .filter("shared")
    )
    return (
        lookup_join(
            campaign_days, collision_days, [*_NAME_COLUMNS, "date"], "left_semi"
        )
        .groupBy(*_NAME_COLUMNS)
        .agg(
            F.count_distinct("date").alias("days_merged"),
            F.count_distinct("campaign_id").alias("num_campaigns"),
            F.count_distinct("campaign_group_id").alias("num_campaign_groups"),
            F.sum("cost").alias("total_cost_cents"),
        )
    )
