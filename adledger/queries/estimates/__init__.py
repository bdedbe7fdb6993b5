"""Approximate queries: sketch-based aggregates and models fitted to the history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adledger.models import click_rates, forecast, maturity, smoothing
from adledger.operators import sketches
from adledger.sources.inputs import DataFolder


def approx_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile monthly and overall history coverage, estimating group, campaign and ad counts."""
    return sketches.approx_coverage(DataFolder(spark, data_dir).history())


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's reach (distinct viewers) and frequency (impressions per viewer)."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_reach(data.events(), data.catalog())


def approx_cpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of ad-day CPM by month and goal type."""
    return sketches.approx_cpm_quantiles(DataFolder(spark, data_dir).history())


def smoothed_ad_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed click-through rates that are comparable across low- and high-volume ads."""
    return smoothing.compute_smoothed_rates(DataFolder(spark, data_dir).history())


def predict_ad_ctr(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 5, 18)
) -> DataFrame:
    """Predict CTR for ad-days on or after `cutoff`, using a model trained on earlier days."""
    return click_rates.train_and_predict(DataFolder(spark, data_dir).history(), cutoff)


def forecast_campaign_spend(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 5, 24)
) -> DataFrame:
    """Forecast each active campaign's daily spend for the week after `as_of`."""
    return forecast.forecast_spend(DataFolder(spark, data_dir).history(), as_of)


def conversion_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final conversion counts for recent ad-days from past restatements."""
    return maturity.expected_conversions(DataFolder(spark, data_dir).archive())
