"""Summary reports for a load. All accept facts with either typed or string metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions import kpis
from adledger.functions.dates import DEFAULT_DAYS_BACK, lookback_bounds
from adledger.functions.numbers import zero_if_null, format_with_thousands
from adledger.operators.metrics import (
    get_string_metric_columns,
    type_metrics,
    cast_metric,
)

SUMMARY_KEYS = ("date", "campaign_group_name", "campaign_name")
SAMPLE_COLUMNS = ("date", "ad_name", "campaign_name", "impressions", "clicks", "cost")
TOP_CAMPAIGN_DAYS = 20

_LOAD_TOTALS = {
    "total_cost_cents": "cost",
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_conversions": "clickConversions",
}


def compute_campaign_totals(facts: DataFrame) -> DataFrame:
    """Compute distinct ad counts and delivery totals per date, group name and campaign name.

    Grouping is by name, so campaigns that share both names are combined and a renamed one is split.
    """
    typed_facts = type_metrics(
        facts.select(*SUMMARY_KEYS, "ad_id", "impressions", "clicks", "cost")
    )
    return typed_facts.groupBy(*SUMMARY_KEYS).agg(
        F.count_distinct("ad_id").alias("num_ads"), *kpis.delivery_totals()
    )


def campaign_summary(facts: DataFrame) -> DataFrame:
    """Extend `compute_campaign_totals` with cost in dollars, CTR, CPC and CPM."""
    cost_dollars = kpis.cents_to_dollars(F.col("total_cost_cents")).alias(
        "total_cost_dollars"
    )
    return compute_campaign_totals(facts).select(
        "*", cost_dollars, *kpis.delivery_ratios()
    )


def top_campaign_days(facts: DataFrame, limit: int = TOP_CAMPAIGN_DAYS) -> DataFrame:
    """Return the top `limit` rows of `campaign_summary` by latest date, highest cost, then name."""
    sort_order = [
        F.desc_nulls_last("date"),
        F.desc_nulls_last("total_cost_cents"),
        F.asc_nulls_last("campaign_group_name"),
        F.asc_nulls_last("campaign_name"),
    ]
    return campaign_summary(facts).orderBy(*sort_order).limit(limit)


def load_total_aggregates() -> list[Column]:
    """Return sum expressions for cost, impressions, clicks and conversions, defaulting to 0."""
    return [
        zero_if_null(F.sum(F.col(metric).cast("double"))).alias(total)
        for total, metric in _LOAD_TOTALS.items()
    ]


def load_totals(facts: DataFrame) -> DataFrame:
    """Return a single row of totals, both as numbers and as formatted strings.

    Non-numeric values are skipped. Fractional values are summed unrounded, even for counters.
    """
    metrics = facts.select(*_LOAD_TOTALS.values())
    unrounded_metrics = {
        name: F.when(cast_metric(name).isNotNull(), F.col(name).try_cast("double"))
        for name in get_string_metric_columns(metrics)
    }
    cost_dollars = kpis.cents_to_dollars(F.col("total_cost_cents"))
    return (
        metrics.withColumns(unrounded_metrics)
        .agg(*load_total_aggregates())
        .select(
            "total_cost_cents",
            cost_dollars.alias("total_cost_dollars"),
            "total_impressions",
            "total_clicks",
            "total_conversions",
            format_with_thousands("total_cost_cents").alias("cost_cents_text"),
            format_with_thousands(cost_dollars, decimals=2).alias("cost_dollars_text"),
            format_with_thousands("total_impressions").alias("impressions_text"),
            format_with_thousands("total_clicks").alias("clicks_text"),
            format_with_thousands("total_conversions").alias("conversions_text"),
        )
    )


def coverage(facts: DataFrame) -> DataFrame:
    """Return one row: date range, row count and exact counts of days, groups, campaigns and ads."""
    return facts.agg(
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.count_distinct("date").alias("days_of_data"),
        F.count("*").alias("total_rows"),
        F.count_distinct("campaign_group_id").alias("num_campaign_groups"),
        F.count_distinct("campaign_id").alias("num_campaigns"),
        F.count_distinct("ad_id").alias("num_ads"),
    )


def first_row_aggregate(order_by: Sequence[str]) -> Column:
    """Aggregate the `SAMPLE_COLUMNS` of the first row by `order_by` into a `sample` struct."""
    return F.min_by(F.struct(*SAMPLE_COLUMNS), F.struct(*order_by)).alias("sample")


def sample_batches(archive: DataFrame) -> DataFrame:
    """Return the row count and first row of each archived batch."""
    return (
        archive.groupBy("_loaded_at")
        .agg(F.count("*").alias("batch_rows"), first_row_aggregate(["archive_id"]))
        .select("_loaded_at", "batch_rows", "sample.*")
    )


def filter_date_range(
    facts: DataFrame, date_from: date | Column, date_to: date | Column
) -> DataFrame:
    """Filter to an inclusive date range and add its bounds as string columns."""
    start_date = F.lit(date_from)
    end_date = F.lit(date_to)
    return facts.filter(F.col("date").between(start_date, end_date)).withColumns(
        {"date_from": start_date.cast("string"), "date_to": end_date.cast("string")}
    )


def filter_lookback_window(
    facts: DataFrame, as_of: date, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Apply `filter_date_range` from `days_back` days before `as_of` through `as_of`."""
    return filter_date_range(facts, *lookback_bounds(F.lit(as_of), days_back))
