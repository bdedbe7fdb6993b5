"""Track restatements of ad-day metrics across loads, which the upserted history does not retain.

All functions read the archive of full batches. A key has one version per batch: the row with
the highest `archive_id` in that batch. Rows with a null key are skipped.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.dates import to_utc_date
from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import has_fact_key, lookup_join
from adledger.schemas import KEY_COLUMNS

VERSION_ORDER = ("_loaded_at", "archive_id")

# The service keeps attributing conversions to a date for roughly this many days.
SETTLED_AFTER_DAYS = 14

_CHANGE_COLUMNS = {
    "impressions": "impressions_change",
    "clicks": "clicks_change",
    "clickConversions": "conversions_change",
    "cost": "cost_change_cents",
}


def age_days() -> Column:
    """Return the number of days between a row's `date` and its UTC load date."""
    return F.datediff(to_utc_date("_loaded_at"), "date")


def get_metric_versions(archive: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the given metrics per key and `_loaded_at`, with at most one row per key and batch."""
    return (
        archive.filter(has_fact_key())
        .groupBy(*KEY_COLUMNS, "_loaded_at")
        .agg(*(F.max_by(name, "archive_id").alias(name) for name in metrics))
    )


def _compare_with_previous_version(archive: DataFrame) -> DataFrame:
    """Return metric deltas and a `restated` flag for each version that has a previous version."""
    version_window = Window.partitionBy(*KEY_COLUMNS).orderBy("_loaded_at")
    metric_values = F.struct(*_CHANGE_COLUMNS)
    deltas = [
        (zero_if_null(metric) - zero_if_null(f"previous.{metric}")).alias(delta_name)
        for metric, delta_name in _CHANGE_COLUMNS.items()
    ]
    return (
        get_metric_versions(archive, list(_CHANGE_COLUMNS))
        .withColumns(
            {
                "previous": F.lag(metric_values).over(version_window),
                "previous_loaded_at": F.lag("_loaded_at").over(version_window),
            }
        )
        .filter(F.col("previous_loaded_at").isNotNull())
        .withColumn("restated", metric_values != F.col("previous"))
        .select(*KEY_COLUMNS, "_loaded_at", "previous_loaded_at", *deltas, "restated")
    )


def find_revisions(archive: DataFrame) -> DataFrame:
    """Return versions whose impressions, clicks, conversions or cost differ from the prior one."""
    return _compare_with_previous_version(archive).filter("restated").drop("restated")


def summarize_revisions_by_age(archive: DataFrame) -> DataFrame:
    """Summarize restatements by age in days, with the share a lookback that long would miss."""
    revisions_by_age = (
        _compare_with_previous_version(archive)
        .groupBy(age_days().alias("age_days"))
        .agg(
            F.count("*").alias("compared"),
            F.count_if("restated").alias("restated"),
            F.sum(F.abs("cost_change_cents")).alias("cost_moved_cents"),
            F.sum("conversions_change").alias("conversions_gained"),
        )
    )
    # The unpartitioned window has one row per age, so it grows with the date range, not data volume.
    oldest_first = Window.orderBy(F.desc("age_days"))
    older_ages = oldest_first.rowsBetween(Window.unboundedPreceding, -1)
    all_ages = oldest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    restated_cost = F.sum("cost_moved_cents")
    return revisions_by_age.withColumn(
        "share_missed",
        F.try_divide(
            zero_if_null(restated_cost.over(older_ages)), restated_cost.over(all_ages)
        ),
    )


def detect_incomplete_loads(archive: DataFrame) -> DataFrame:
    """Count, per batch, the previous batch's keys in its date range and how many are missing.

    A truncated response raises no error, so a spike in `missing_share` is the only signal.
    A batch's date range runs from its earliest date to its load date, because truncation drops
    the most recent dates. The unpartitioned window holds one row per batch.
    """
    batches = (
        archive.filter(has_fact_key())
        .groupBy("_loaded_at")
        .agg(F.min("date").alias("first_date"))
        .withColumn(
            "previous_loaded_at", F.lag("_loaded_at").over(Window.orderBy("_loaded_at"))
        )
    )
    previous_versions = get_metric_versions(archive, ["cost"]).select(
        "date",
        "cost",
        F.col("_loaded_at").alias("previous_loaded_at"),
        F.lead("_loaded_at")
        .over(Window.partitionBy(*KEY_COLUMNS).orderBy("_loaded_at"))
        .alias("seen_at"),
    )
    is_missing = ~F.equal_null("seen_at", "_loaded_at")
    return (
        lookup_join(previous_versions, batches, ["previous_loaded_at"], "inner")
        .filter(F.col("date").between(F.col("first_date"), to_utc_date("_loaded_at")))
        .groupBy("_loaded_at", "previous_loaded_at")
        .agg(
            F.count("*").alias("expected_keys"),
            F.count_if(is_missing).alias("missing_keys"),
            zero_if_null(F.sum(F.when(is_missing, F.col("cost")))).alias(
                "missing_cost_cents"
            ),
        )
        .withColumn("missing_share", F.col("missing_keys") / F.col("expected_keys"))
    )


def compare_campaigns_as_of(archive: DataFrame, as_of: datetime) -> DataFrame:
    """Compare cost and conversions at `as_of` with their latest values, per date and campaign.

    Only keys loaded by `as_of` are included, each attributed to its campaign at that time.
    """
    version = F.struct(*VERSION_ORDER, "campaign_id", "cost", "clickConversions")
    return (
        archive.filter(has_fact_key())
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(F.when(F.col("_loaded_at") <= as_of, version)).alias("old"),
            F.max(version).alias("new"),
        )
        .filter(F.col("old").isNotNull())
        .groupBy("date", "old.campaign_id")
        .agg(
            F.count("*").alias("num_ads"),
            F.sum("old.cost").alias("cost_then_cents"),
            F.sum("new.cost").alias("cost_now_cents"),
            F.sum("old.clickConversions").alias("conversions_then"),
            F.sum("new.clickConversions").alias("conversions_now"),
        )
    )
