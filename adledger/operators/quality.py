"""Data quality checks for implausible or stale history values that key and type checks miss."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import kpis
from adledger.functions.dates import month_start
from adledger.functions.numbers import zero_if_null
from adledger.operators.dimensions import get_current_ads
from adledger.operators.events import get_catalog_attributes, aggregate_daily_metrics
from adledger.operators.keyed import has_fact_key
from adledger.operators.restatements import SETTLED_AFTER_DAYS, age_days
from adledger.schemas import AD_ATTRIBUTES, COUNTERS, KEY_COLUMNS

_VIDEO_COUNTERS = [name for name in COUNTERS if name.startswith("video")]

# SQL predicates for values that normal ad delivery does not produce. Nulls are not violations.
QUALITY_RULES = {
    "negative_counter": f"least({', '.join(COUNTERS)}) < 0",
    "negative_cost": "cost < 0",
    "cost_without_impressions": "cost > 0 AND impressions = 0",
    "more_clicks_than_impressions": "clicks > impressions",
    "frequency_below_one": "impressions > 0 AND frequency < 1",
    "video_plays_rise": " OR ".join(f"{b} > {a}" for a, b in pairwise(_VIDEO_COUNTERS)),
}


def summarize_rule_violations(facts: DataFrame) -> DataFrame:
    """Summarize `QUALITY_RULES` violations per month and rule: rows, ads, date range and cost."""
    violated_rules = F.array(
        *(F.when(F.expr(predicate), rule) for rule, predicate in QUALITY_RULES.items())
    )
    return (
        facts.filter(
            " OR ".join(f"({predicate})" for predicate in QUALITY_RULES.values())
        )
        .withColumn("rule", F.explode(violated_rules))
        .filter(F.isnotnull("rule"))
        .groupBy(month_start("date").alias("month_start"), "rule")
        .agg(
            F.count("*").alias("num_rows"),
            F.count_distinct("ad_id").alias("num_ads"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("cost").alias("cost_cents"),
        )
    )


def compute_freshness(
    history: DataFrame, settled_after_days: int = SETTLED_AFTER_DAYS
) -> DataFrame:
    """Return each date's last load time and the count and cost of its potentially stale rows.

    A row is `unsettled` if it was loaded fewer than `settled_after_days` days after its date, and
    `passed_over` if a later load for that date did not restate it. Only a sync covering the date
    can correct either. Each window partition holds just one row per load.
    """
    loads = (
        history.filter(has_fact_key())
        .groupBy("date", "_loaded_at")
        .agg(F.count("*").alias("rows"), F.sum("cost").alias("cost"))
        .withColumn(
            "last_loaded_at", F.max("_loaded_at").over(Window.partitionBy("date"))
        )
    )

    def sum_rows_and_cost(prefix: str, condition: Column) -> list[Column]:
        return [
            zero_if_null(F.sum(F.when(condition, F.col("rows")))).alias(
                f"{prefix}_rows"
            ),
            zero_if_null(F.sum(F.when(condition, F.col("cost")))).alias(
                f"{prefix}_cost_cents"
            ),
        ]

    return loads.groupBy("date", "last_loaded_at").agg(
        F.max(age_days()).alias("age_days"),
        F.sum("rows").alias("num_rows"),
        *sum_rows_and_cost("unsettled", age_days() < settled_after_days),
        *sum_rows_and_cost(
            "passed_over", F.col("_loaded_at") < F.col("last_loaded_at")
        ),
    )


def reconcile_with_events(history: DataFrame, events: DataFrame) -> DataFrame:
    """Compare reported delivery totals with aggregated events for every date in either input.

    `missing_side` is `history` or `events` when that input has no data for the date.
    `impression_gap` is (counted - reported) / reported impressions.
    """
    metrics = list(kpis.TOTAL_COLUMNS.values())
    reported_totals = (
        history.filter(has_fact_key())
        .groupBy(*KEY_COLUMNS)
        .agg(F.struct(*(F.sum(name).alias(name) for name in metrics)).alias("reported"))
    )
    event_totals = aggregate_daily_metrics(events).select(
        *KEY_COLUMNS, F.struct(*metrics).alias("counted")
    )
    metric_sums = (
        zero_if_null(F.sum(f"{side}.{name}")).alias(f"{side}_{name}")
        for name in metrics
        for side in ("reported", "counted")
    )
    impression_diff = F.col("counted_impressions") - F.col("reported_impressions")
    missing_side = F.expr(
        "CASE 0 WHEN reported_ads THEN 'history' WHEN counted_ads THEN 'events' END"
    )
    return (
        reported_totals.join(event_totals, list(KEY_COLUMNS), "full")
        .groupBy("date")
        .agg(
            F.count("reported").alias("reported_ads"),
            F.count("counted").alias("counted_ads"),
            F.count_if(F.isnotnull("reported") & F.isnotnull("counted")).alias(
                "ads_in_both"
            ),
            *metric_sums,
        )
        .withColumn(
            "impression_gap", F.try_divide(impression_diff, "reported_impressions")
        )
        .withColumn("missing_side", missing_side)
    )


def catalog_drift(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ads that differ between the history and the API's catalog.

    `finding` is `deleted` (only in the history), `never_loaded` (only in the catalog) or `stale`.
    For a stale ad, `changed_columns` lists the attributes that differ from the last loaded values.
    """
    history_ads = get_current_ads(history).select(
        "ad_id", F.struct(*AD_ATTRIBUTES).alias("loaded"), "last_date"
    )
    catalog_ads = get_catalog_attributes(catalog).select(
        "ad_id", F.struct(*AD_ATTRIBUTES).alias("listed")
    )
    in_both = F.isnotnull("loaded") & F.isnotnull("listed")
    changed_columns = (
        F.when(in_both & ~F.equal_null(f"loaded.{name}", f"listed.{name}"), name)
        for name in AD_ATTRIBUTES
    )
    finding = (
        F.when(F.isnull("listed"), "deleted")
        .when(F.isnull("loaded"), "never_loaded")
        .when(F.col("changed_columns") != "", "stale")
    )
    return (
        history_ads.join(catalog_ads, "ad_id", "full")
        .withColumn("changed_columns", F.concat_ws(",", *changed_columns))
        .select("ad_id", finding.alias("finding"), "changed_columns", "last_date")
        .filter(F.isnotnull("finding"))
    )
