"""Queries that replay a recorded table through a streaming job, with a restart halfway through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.queries.shared import create_dataset_with_history, create_temp_warehouse
from adledger.sources.inputs import DataFolder
from adledger.streaming import events, responses, summary
from adledger.streaming.replay import replay


def stream_sync_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed responses into the history and return the full table."""
    data = DataFolder(spark, data_dir)
    dataset = create_dataset_with_history(data)
    replay(data, "insight_responses", responses.start_history_sync, dataset)
    return dataset.history.read()


def stream_land_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the record log's record, response and ad counts and total cost by run and day."""
    dataset = create_temp_warehouse(spark).dataset()
    replay(
        DataFolder(spark, data_dir),
        "insight_responses",
        responses.start_record_log,
        dataset,
    )
    return (
        responses.read_record_log(dataset)
        .groupBy("run_id", "date")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("response_id").alias("responses"),
            F.count_distinct("ad_id").alias("num_ads"),
            F.sum("cost").alias("total_cost_cents"),
        )
    )


def stream_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly status counts and the rate of bad responses, which a sync treats as no data."""
    dataset = create_temp_warehouse(spark).dataset()
    replay(
        DataFolder(spark, data_dir),
        "insight_responses",
        responses.start_health_watch,
        dataset,
    )
    return responses.read_health(dataset)


def stream_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a live campaign summary based on each ad-day's latest version."""
    dataset = create_temp_warehouse(spark).dataset()
    replay(
        DataFolder(spark, data_dir),
        "load_archive",
        summary.start_campaign_summary,
        dataset,
    )
    return dataset.table(summary.LIVE_SUMMARY_TABLE).read()


def stream_ad_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed events into ad-day counts and cost, dropping duplicates and late data."""
    dataset = create_temp_warehouse(spark).dataset()
    replay(
        DataFolder(spark, data_dir),
        "delivery_events",
        events.start_ad_day_rollup,
        dataset,
    )
    return dataset.table(events.AD_DAYS_TABLE).read().drop("batch_id")
