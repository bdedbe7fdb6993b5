"""Exact analytical queries over the history table and the load archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from adledger.models.lineage import find_campaign_families
from adledger.operators import (
    dimensions,
    events,
    performance,
    quality,
    restatements,
    trends,
)
from adledger.sources.inputs import DataFolder


def restatement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ad-day revision between loads, which the upsert does not retain."""
    return restatements.find_revisions(DataFolder(spark, data_dir).archive())


def restatement_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ad-day revisions by age, to help size the sync lookback window."""
    return restatements.summarize_revisions_by_age(
        DataFolder(spark, data_dir).archive()
    )


def report_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 5, 11, tzinfo=UTC),
) -> DataFrame:
    """Compare point-in-time campaign metrics at `as_of` with their later restated values."""
    return restatements.compare_campaigns_as_of(
        DataFolder(spark, data_dir).archive(), as_of
    )


def short_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated responses from the ad-days each archived batch lost since the prior one."""
    return restatements.detect_incomplete_loads(DataFolder(spark, data_dir).archive())


def history_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows per day that are provisional or were skipped by later loads, to plan a refetch."""
    return quality.compute_freshness(DataFolder(spark, data_dir).history())


def current_ad_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current row per ad, even though renames and moves only update refetched days."""
    return dimensions.get_current_ads(DataFolder(spark, data_dir).history())


def campaign_name_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's name history."""
    return dimensions.build_name_periods(DataFolder(spark, data_dir).history())


def campaign_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by distinct campaigns, which the summary aggregates together."""
    return dimensions.find_name_collisions(DataFolder(spark, data_dir).history())


def ad_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ad's daily time series, which indicate paused ads or missing loads."""
    return dimensions.find_delivery_gaps(DataFolder(spark, data_dir).history())


def campaign_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns connected by moved ads, to track spend across reorganisations."""
    return find_campaign_families(DataFolder(spark, data_dir).history())


def hierarchy_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly totals, CTR, CPC and CPM by ad, campaign, campaign group and overall."""
    return performance.compute_hierarchy_rollup(DataFolder(spark, data_dir).history())


def advertiser_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's monthly spend, share of the monthly total and change in spend."""
    data = DataFolder(spark, data_dir)
    return performance.compute_advertiser_spend(data.history(), data.catalog())


def video_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's video completion funnel and cost per completed view."""
    return performance.compute_video_funnel(DataFolder(spark, data_dir).history())


def goal_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversions, engagements and cost per conversion by goal type."""
    return performance.compute_goal_performance(DataFolder(spark, data_dir).history())


def top_ads_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by spend in each campaign."""
    return performance.get_top_ads(DataFolder(spark, data_dir).history())


def rolling_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, CTR, CPC and CPM over a trailing lookback window for each campaign day."""
    return trends.compute_rolling_kpis(DataFolder(spark, data_dir).history())


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spend spikes and drops relative to each campaign's recent median."""
    return trends.detect_spend_anomalies(DataFolder(spark, data_dir).history())


def implausible_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize history rows that violate metric plausibility rules, by month and rule."""
    return quality.summarize_rule_violations(DataFolder(spark, data_dir).history())


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ads that were renamed, moved or deleted since their last load, or were never loaded."""
    data = DataFolder(spark, data_dir)
    return quality.catalog_drift(data.history(), data.catalog())


def event_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival delay in days by event type, to help choose the allowed lateness."""
    return events.compute_arrival_delays(DataFolder(spark, data_dir).events())


def event_discrepancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily reported delivery with event counts, before either replaces the other."""
    data = DataFolder(spark, data_dir)
    return quality.reconcile_with_events(data.history(), data.events())
