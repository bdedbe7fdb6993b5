"""Load reports, and the extracts and rollup that feed them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.dates import DEFAULT_DAYS_BACK
from adledger.operators import reports
from adledger.operators.events import aggregate_daily_metrics
from adledger.operators.metrics import build_cast_report
from adledger.sources.inputs import DataFolder


def top_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 campaigns by spend for the latest staged days, with CTR, CPC and CPM."""
    return reports.top_campaign_days(DataFolder(spark, data_dir).staging())


def campaign_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ad count, impressions, clicks, cost, CTR, CPC and CPM per history campaign day."""
    return reports.campaign_summary(DataFolder(spark, data_dir).history())


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the staged batch's cost, impressions, clicks and conversions, as numbers and text."""
    return reports.load_totals(DataFolder(spark, data_dir).staging())


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staging and history: date range and exact row, day, group, campaign and ad counts."""
    data = DataFolder(spark, data_dir)
    staging_df, history_df = (
        reports.coverage(data.read(name)).select(F.lit(name).alias("table_name"), "*")
        for name in ("ad_staging", "ad_history")
    )
    return staging_df.unionByName(history_df)


def batch_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first row of each archived batch, for manual spot checks."""
    return reports.sample_batches(DataFolder(spark, data_dir).archive())


def history_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 5, 31),
    days_back: int = DEFAULT_DAYS_BACK,
    date_range: tuple[date, date] | None = None,
) -> DataFrame:
    """Filter the history to the lookback window ending on `as_of`, or to `date_range` if given."""
    history_df = DataFolder(spark, data_dir).history()
    if date_range is not None:
        return reports.filter_date_range(history_df, *date_range)
    return reports.filter_lookback_window(history_df, as_of, days_back)


def strict_metric_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each metric's staged strings would pass a strict cast, and which would fail."""
    return build_cast_report(DataFolder(spark, data_dir).staging())


def ad_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery events into the eleven metrics per ad and day."""
    return aggregate_daily_metrics(DataFolder(spark, data_dir).events())
