"""Aggregate individual delivery events into ad-day facts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.dates import to_utc_date
from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import all_not_null
from adledger.schemas import COUNTERS, KEY_COLUMNS, METRICS

# Maps each counter metric to the event type it counts.
EVENT_TYPES = {
    "clicks": "click",
    "clickConversions": "click_conversion",
    "engagements": "engagement",
    "videoStarts": "video_start",
    "videoQ1Playbacks": "video_q1",
    "videoQ2Playbacks": "video_q2",
    "videoQ3Playbacks": "video_q3",
    "videoCompletions": "video_complete",
    "impressions": "impression",
}


def with_event_date(events: DataFrame) -> DataFrame:
    """Add a `date` column with the UTC date of the event."""
    return events.withColumn("date", to_utc_date("event_ts"))


def impression_viewer_id() -> Column:
    """Return `viewer_id` for impressions and null for other events."""
    return F.when(F.col("event_type") == EVENT_TYPES["impressions"], F.col("viewer_id"))


def additive_metrics() -> list[Column]:
    """Return aggregate expressions for the counters and `cost`, each defaulting to 0."""
    counters = [
        F.count_if(F.col("event_type") == EVENT_TYPES[name]).alias(name)
        for name in COUNTERS
    ]
    return [*counters, zero_if_null(F.sum("cost")).alias("cost")]


def aggregate_daily_metrics(events: DataFrame) -> DataFrame:
    """Aggregate deduplicated events per ad and day, skipping those with no ad ID or timestamp.

    Deduplication shuffles by event and the distinct count shuffles by viewer, so a hot ad's
    events stay distributed across all tasks until only partial aggregates remain.
    """
    viewer = impression_viewer_id().alias("viewer")
    deduplicated = (
        with_event_date(events)
        .filter(all_not_null("ad_id", "event_ts"))
        .select("event_id", *KEY_COLUMNS, "event_type", viewer, "cost")
        .distinct()
    )
    frequency = F.try_divide(F.count("viewer"), F.count_distinct("viewer")).alias(
        "frequency"
    )
    return (
        deduplicated.groupBy(*KEY_COLUMNS)
        .agg(*additive_metrics(), frequency)
        .select(*KEY_COLUMNS, *METRICS)
    )


def compute_arrival_delays(events: DataFrame) -> DataFrame:
    """Return the event count, cost and cumulative share per event type and arrival delay in days.

    `share_arrived` is the fraction of that type's events that a lookback of `delay_days` would
    capture. Each window partition holds one row per day of delay.
    """
    delay_days = F.datediff(to_utc_date("received_at"), to_utc_date("event_ts")).alias(
        "delay_days"
    )
    type_window = Window.partitionBy("event_type")
    cumulative_share = F.sum("events").over(type_window.orderBy("delay_days")) / F.sum(
        "events"
    ).over(type_window)
    return (
        events.filter(all_not_null("event_ts"))
        .select("event_id", "event_type", delay_days, "cost")
        .distinct()
        .groupBy("event_type", "delay_days")
        .agg(
            F.count("*").alias("events"),
            zero_if_null(F.sum("cost")).alias("cost_cents"),
        )
        .withColumn("share_arrived", cumulative_share)
    )


def get_catalog_attributes(catalog: DataFrame) -> DataFrame:
    """Flatten the ad catalog into the fact table's attribute columns, plus `has_campaign`."""
    return catalog.select(
        "ad_id",
        "ad_name",
        F.col("campaign.id").alias("campaign_id"),
        F.col("campaign.name").alias("campaign_name"),
        F.col("campaign.campaignGroup.id").alias("campaign_group_id"),
        F.col("campaign.campaignGroup.name").alias("campaign_group_name"),
        "campaign.goalType",
        F.col("campaign").isNotNull().alias("has_campaign"),
    )


def enrich_with_catalog(ad_days: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each ad's name, campaign and campaign group from the catalog.

    If the lookup fails, `reason` is set to `unknown_ad` or `missing_campaign`.
    """
    ad_attributes = get_catalog_attributes(catalog)
    has_campaign = F.col("has_campaign")
    reason = F.when(has_campaign.isNull(), "unknown_ad").when(
        ~has_campaign, "missing_campaign"
    )
    return (
        ad_days.join(ad_attributes, "ad_id", "left")
        .withColumn("reason", reason)
        .drop("has_campaign")
    )
