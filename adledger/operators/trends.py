"""Rolling KPIs and spend anomaly detection per campaign and date.

The history is aggregated by campaign and date first, so each window partition holds one row per
calendar day regardless of how many ads the campaign has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import kpis
from adledger.functions.dates import DEFAULT_DAYS_BACK
from adledger.functions.numbers import median_of_sorted, zero_if_null
from adledger.operators.keyed import get_adjacent_dates, all_not_null

_CAMPAIGN_DAY_KEYS = ("campaign_id", "date")
_SUM_COLUMNS = tuple(kpis.TOTAL_COLUMNS.values())


def daily_costs(history: DataFrame) -> DataFrame:
    """Return `cost_cents` per campaign and date, skipping rows with a null campaign, date or cost."""
    return (
        history.filter(all_not_null(*_CAMPAIGN_DAY_KEYS, "cost"))
        .groupBy(*_CAMPAIGN_DAY_KEYS)
        .agg(F.sum("cost").alias("cost_cents"))
    )


def _compute_ad_count_deltas(facts: DataFrame, days_back: int) -> DataFrame:
    """Emit `ads_gained` of +1 when an ad enters its campaign's lookback window and -1 on exit."""

    def is_outside_lookback(adjacent_date: str) -> Column:
        return F.isnull(adjacent_date) | (
            F.abs(F.datediff(adjacent_date, "date")) > days_back
        )

    entry_date = F.when(is_outside_lookback("previous_date"), F.col("date"))
    exit_date = F.when(
        is_outside_lookback("next_date"), F.date_add("date", days_back + 1)
    )
    deltas = F.stack(F.lit(2), entry_date, F.lit(1), exit_date, F.lit(-1)).alias(
        "date", "ads_gained"
    )
    return (
        get_adjacent_dates(
            facts.filter(all_not_null("ad_id")), ["campaign_id", "ad_id"]
        )
        .select("campaign_id", deltas)
        .filter(all_not_null("date"))
    )


def compute_rolling_kpis(
    history: DataFrame, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Compute trailing-window totals, ratios and exact distinct ad counts per campaign and date.

    The ad count is a running sum of window entries and exits, which avoids exploding each row
    across the lookback window or collecting a campaign's ad IDs in a single task.
    """
    if days_back < 0:
        raise ValueError("days_back must not be negative")
    facts = history.filter(all_not_null(*_CAMPAIGN_DAY_KEYS))
    daily_totals = (
        facts.select(*_CAMPAIGN_DAY_KEYS, *_SUM_COLUMNS, F.lit(True).alias("has_rows"))
        .unionByName(
            _compute_ad_count_deltas(facts, days_back), allowMissingColumns=True
        )
        .groupBy(*_CAMPAIGN_DAY_KEYS)
        .agg(
            F.bool_or("has_rows").alias("has_rows"),
            *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "ads_gained")),
        )
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("day_no")
    lookback_window = cumulative_window.rangeBetween(-days_back, 0)
    rolling_totals = [
        F.sum(name).over(lookback_window).alias(total)
        for total, name in kpis.TOTAL_COLUMNS.items()
    ]
    return (
        daily_totals.withColumn("day_no", F.unix_date("date"))
        .select(
            *_CAMPAIGN_DAY_KEYS,
            F.count("has_rows").over(lookback_window).alias("days_of_data"),
            zero_if_null(F.sum("ads_gained").over(cumulative_window)).alias("num_ads"),
            *rolling_totals,
            "has_rows",
        )
        .filter("has_rows")
        .drop("has_rows")
        .select("*", *kpis.delivery_ratios())
    )


def detect_spend_anomalies(
    history: DataFrame,
    baseline_span: int = 30,
    min_baseline_days: int = 14,
    factor: float = 3.0,
) -> DataFrame:
    """Return campaign days with cost over `factor` times above (`spike`) or below (`drop`) baseline.

    The baseline is the exact median daily cost over the preceding `baseline_span` calendar days.
    Days without data are excluded, and at least `min_baseline_days` must remain.
    """
    baseline_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_span, -1)
    )
    cost = F.col("cost_cents")
    median = F.col("median_cents")
    anomaly_type = F.when(cost > factor * median, "spike").when(
        factor * cost < median, "drop"
    )
    return (
        daily_costs(history)
        .withColumn(
            "baseline", F.sort_array(F.collect_list(cost).over(baseline_window))
        )
        .select(
            *_CAMPAIGN_DAY_KEYS,
            cost,
            F.array_size("baseline").cast("bigint").alias("baseline_days"),
            median_of_sorted(F.col("baseline")).alias("median_cents"),
        )
        .withColumn("kind", anomaly_type)
        .filter(
            (F.col("baseline_days") >= min_baseline_days)
            & (median > 0)
            & anomaly_type.isNotNull()
        )
    )
