"""Queries that load, merge, repair, describe and read warehouse tables."""

from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.kpis import TOTAL_COLUMNS
from adledger.operators import merge_audit
from adledger.operators.reports import SUMMARY_KEYS
from adledger.plans import maintenance
from adledger.plans.backfill import backfill
from adledger.plans.drills import InjectedFailure, FaultInjectingTable
from adledger.plans.event_load import load_events
from adledger.plans.merge import merge_staging
from adledger.plans.parallel import run_concurrently
from adledger.plans.rollback import roll_back
from adledger.queries.shared import (
    copy_history,
    create_dataset_with_history,
    create_temp_warehouse,
)
from adledger.schemas import API_SOURCE, FACTS
from adledger.sources.inputs import DataFolder, create_local_df
from adledger.sources.warehouse import HISTORY_TABLE, STAGING_TABLE, Dataset

# Example of user-supplied SQL: compares history and staging counts per day.
DAILY_COMPARISON_SQL = """
    SELECT date,
           sum(history_rows) AS history_rows,
           sum(staging_rows) AS staging_rows,
           count(ad_id) FILTER (WHERE history_rows > 0) AS history_ads,
           count(ad_id) FILTER (WHERE staging_rows > 0) AS staging_ads,
           count(ad_id) FILTER (WHERE history_rows = 0) AS new_ads
    FROM (
        SELECT date, ad_id, count_if(NOT staged) AS history_rows, count_if(staged) AS staging_rows
        FROM (SELECT date, ad_id, _source, false AS staged FROM ads
              UNION ALL
              SELECT date, ad_id, _source, true AS staged FROM ads_temp)
        WHERE _source = :source AND date IS NOT NULL
        GROUP BY date, ad_id
    )
    GROUP BY date
"""


def _create_pre_merge_dataset(data: DataFolder) -> Dataset:
    dataset = create_temp_warehouse(data.spark).dataset()
    run_concurrently(
        data.spark,
        lambda: copy_history(data, dataset),
        lambda: dataset.staging.create(data.staging()),
    )
    return dataset


def merge_staging_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert the staged batch, and return the full history table."""
    dataset = _create_pre_merge_dataset(DataFolder(spark, data_dir))
    merge_staging(dataset.staging, dataset)
    return dataset.history.read()


def create_history_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load and return the history, a typed copy of the entire staged batch."""
    dataset = create_temp_warehouse(spark).dataset()
    merge_staging(DataFolder(spark, data_dir).staging(), dataset)
    return dataset.history.read()


def resume_backfill(
    spark: SparkSession, data_dir: str, batches_per_merge: int = 4
) -> DataFrame:
    """Backfill from the archive, inject a mid-merge failure, resume, and return the history."""
    archive_df = DataFolder(spark, data_dir).archive()
    dataset = create_temp_warehouse(spark).dataset()
    with suppress(InjectedFailure):
        backfill(archive_df, dataset, FaultInjectingTable(dataset.history))
    backfill(archive_df, dataset, batches_per_merge=batches_per_merge)
    return (
        dataset.history.read()
        if dataset.history.exists()
        else create_local_df(spark, [], FACTS)
    )


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine duplicate and null keys, and return the repaired history."""
    dataset = create_dataset_with_history(DataFolder(spark, data_dir))
    maintenance.repair_history(dataset)
    return dataset.history.read()


def roll_back_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 5, 19, tzinfo=UTC),
) -> DataFrame:
    """Roll back all loads after `as_of` using the archive, and return the full history."""
    data = DataFolder(spark, data_dir)
    dataset = create_dataset_with_history(data)
    roll_back(dataset, data.archive(), as_of)
    return dataset.history.read()


def refresh_summary_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged batch and return the incrementally refreshed campaign summary table."""
    dataset = _create_pre_merge_dataset(DataFolder(spark, data_dir))
    maintenance.refresh_summary(dataset.history, dataset)
    maintenance.merge_and_refresh(dataset.staging, dataset)
    return (
        dataset.table(maintenance.SUMMARY_TABLE)
        .read()
        .select(*SUMMARY_KEYS, "num_ads", *TOTAL_COLUMNS)
    )


def rollup_events_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery events by ad and day, upsert them, and return the full history."""
    data = DataFolder(spark, data_dir)
    dataset = create_dataset_with_history(data)
    load_events(data.events(), data.catalog(), dataset)
    return dataset.history.read()


def load_and_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the history, append all archived batches, and return its rows."""
    data = DataFolder(spark, data_dir)
    dataset = create_temp_warehouse(spark).dataset()
    dataset.load(data.history(), "all_loads", "create")
    dataset.load(data.archive().drop("archive_id"), "all_loads", "append")
    return dataset.table("all_loads").read()


def _load_raw_tables(data: DataFolder, dataset: Dataset) -> None:
    run_concurrently(
        data.spark,
        lambda: dataset.load(data.history(), HISTORY_TABLE, "create"),
        lambda: dataset.load(data.staging(), STAGING_TABLE, "create"),
    )


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timestamps, row counts and byte sizes for history, staging and an empty table.

    A missing table is also requested and produces no row.
    """
    data = DataFolder(spark, data_dir)
    dataset = create_temp_warehouse(spark, default_project="local").dataset()
    run_concurrently(
        spark,
        lambda: _load_raw_tables(data, dataset),
        lambda: dataset.load(data.history().limit(0), "ads_empty", "create"),
    )
    return dataset.statistics(
        [HISTORY_TABLE, STAGING_TABLE, "ads_empty", "ads_missing"]
    )


def named_table_sql(
    spark: SparkSession, data_dir: str, source: str = API_SOURCE
) -> DataFrame:
    """Run `DAILY_COMPARISON_SQL` against the named tables, with `source` as a bind parameter."""
    dataset = create_temp_warehouse(spark).dataset()
    _load_raw_tables(DataFolder(spark, data_dir), dataset)
    return dataset.sql(DAILY_COMPARISON_SQL, {"source": source})


def merge_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in staging and history that would fail or corrupt a merge."""
    data = DataFolder(spark, data_dir)

    def find_key_violations(table_name: str) -> DataFrame:
        return maintenance.validate_keys(data.read(table_name)).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    violation_dfs = run_concurrently(
        spark,
        lambda: find_key_violations("ad_staging"),
        lambda: find_key_violations("ad_history"),
    )
    return DataFrame.unionByName(*violation_dfs)


def merge_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and return the action, changed columns and cost delta per staged key."""
    data = DataFolder(spark, data_dir)
    return merge_audit.preview_merge(data.history(), data.staging())


def orphaned_history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ad-days missing from a refetch that remain in history because merges never delete."""
    data = DataFolder(spark, data_dir)
    return merge_audit.find_orphaned_keys(data.history(), data.staging())
