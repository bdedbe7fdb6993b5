"""Forecast daily spend for each active campaign as its baseline level times a weekday factor.

Both are estimated with medians to be robust to single-day spikes and drops.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.trends import daily_costs
from adledger.sources.scratch import materialize, create_scratch_dir

# A campaign is active if it has costs on at least ACTIVE_WINDOW_DAYS of the last
# LEVEL_WINDOW_DAYS days.
LEVEL_WINDOW_DAYS = 14
ACTIVE_WINDOW_DAYS = 7

# Number of days of history used to estimate the weekday factors.
SEASONALITY_WINDOW_DAYS = 28


def _in_trailing_window(end_date: date, days: int) -> Column:
    return F.col("date").between(end_date - timedelta(days - 1), end_date)


def compute_weekday_factors(costs: DataFrame) -> list[float]:
    """Return the median ratio of daily cost to campaign mean for each weekday, Monday first."""
    campaign_window = Window.partitionBy("campaign_id")
    # The median keeps a count per distinct value, so clamp and round to at most 7,001 values.
    ratio = F.round(
        F.least(F.greatest(F.try_divide("cost_cents", "mean"), F.lit(0)), F.lit(7)), 3
    )
    median_ratios = (
        costs.withColumn("mean", F.avg("cost_cents").over(campaign_window))
        .withColumn("days", F.count("*").over(campaign_window))
        .filter((F.col("mean") > 0) & (F.col("days") >= ACTIVE_WINDOW_DAYS))
        .groupBy(F.weekday("date"))
        .agg(F.median(ratio).alias("factor"))
        .filter(F.col("factor") > 0)
    )
    factor_by_weekday = dict(median_ratios.collect())
    return [factor_by_weekday.get(weekday, 1.0) for weekday in range(7)]


def forecast_spend(history: DataFrame, as_of: date, horizon_days: int = 7) -> DataFrame:
    """Return `forecast_cents` and any known `actual_cents` per active campaign and forecast day.

    The forecast starts the day after `as_of` and is not affected by rows dated after `as_of`.
    """
    forecast_dates = [
        as_of + timedelta(offset) for offset in range(1, horizon_days + 1)
    ]
    recent_history = history.filter(
        _in_trailing_window(forecast_dates[-1], SEASONALITY_WINDOW_DAYS + horizon_days)
    )
    costs = materialize(
        daily_costs(recent_history),
        create_scratch_dir(history.sparkSession, "daily-costs"),
    )
    factors = compute_weekday_factors(
        costs.filter(_in_trailing_window(as_of, SEASONALITY_WINDOW_DAYS))
    )
    factor = F.get(F.lit(factors), F.weekday("date"))
    return (
        costs.filter(_in_trailing_window(as_of, LEVEL_WINDOW_DAYS))
        .groupBy("campaign_id")
        .agg(
            F.median(F.col("cost_cents") / factor).alias("level"),
            F.count("*").alias("days"),
        )
        .filter(F.col("days") >= ACTIVE_WINDOW_DAYS)
        .withColumn("date", F.explode(F.lit(forecast_dates)))
        .select(
            "campaign_id",
            "date",
            F.greatest(F.col("level") * factor, F.lit(0.0)).alias("forecast_cents"),
        )
        .join(costs.filter(F.col("date") > as_of), ["campaign_id", "date"], "left")
        .withColumnRenamed("cost_cents", "actual_cents")
    )
