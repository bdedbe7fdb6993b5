"""Queries and audits over landed listings, responses and their records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import gaps, ingest_audit, records
from adledger.operators.requests import RequestLimits
from adledger.operators.responses import classify
from adledger.plans.listings import cap_with_warning, scan_with_warning
from adledger.queries.shared import create_temp_warehouse
from adledger.schemas import DATA_COLUMNS, KEY_COLUMNS
from adledger.sources.export import JSON_LINES, export_accepted, read_export
from adledger.sources.inputs import DataFolder
from adledger.sources.scratch import materialize, create_scratch_dir


def _read_landing_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    data = DataFolder(spark, data_dir)
    return data.requests(), data.listings(), data.responses()


def advertiser_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all usable advertiser listings, with their positions."""
    entries_df = scan_with_warning(DataFolder(spark, data_dir).listings())
    return entries_df.select("listing_id", "position", "run_id", "advertiser_id")


def advertiser_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first 100 advertisers and the number that this limit would exclude."""
    return cap_with_warning(DataFolder(spark, data_dir).listings())


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's status (ok, empty, invalid or failed) and record count."""
    classified_df = classify(DataFolder(spark, data_dir).responses())
    return classified_df.select("response_id", "run_id", "status", "record_count")


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid records into typed rows, with the advertiser and the campaign's first goal."""
    columns = [*DATA_COLUMNS, *records.EXTRA_COLUMNS]
    valid_df = records.sound_records(DataFolder(spark, data_dir).responses(), columns)
    return valid_df.select("response_id", "position", "run_id", *columns)


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid records to a quarantine table and return them with their rejection reasons."""
    dataset = create_temp_warehouse(spark).dataset()
    responses_df = DataFolder(spark, data_dir).responses()
    exploded_df = records.explode_records(responses_df, KEY_COLUMNS)
    dataset.quarantine("records", records.unsound_records(exploded_df), F.col("run_id"))
    return dataset.table("quarantine_records").read().drop("content", "load_id")


def export_accepted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export `ok` responses as JSON Lines, then compute per-response totals from the export."""
    export_table = (
        create_temp_warehouse(spark).dataset().table("accepted_responses", JSON_LINES)
    )
    export_accepted(DataFolder(spark, data_dir).responses(), export_table)
    return ingest_audit.summarize_responses(read_export(export_table))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advertisers, responses by status, records, valid records and distinct keys per run."""
    return ingest_audit.summarize_runs(*_read_landing_tables(spark, data_dir))


def record_scope_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records and cost kept or dropped by listing and window, per run and advertiser."""
    return ingest_audit.audit_scope(*_read_landing_tables(spark, data_dir))


def fetch_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each advertiser's date ranges that were requested but not covered by any response."""
    return gaps.find_gaps(*_read_landing_tables(spark, data_dir))


def gap_refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bulk requests needed to backfill all fetch gaps, with advertiser IDs as JSON."""
    gaps_df = materialize(
        fetch_gap_ranges(spark, data_dir), create_scratch_dir(spark, "gaps")
    )
    return gaps.build_gap_requests(gaps_df, RequestLimits()).select(
        "date_from",
        "date_to",
        F.array_size("advertiser_ids").alias("num_advertisers"),
        F.to_json("advertiser_ids").alias("advertiser_ids"),
    )


def api_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API error messages per run, including those returned with accepted data."""
    return ingest_audit.summarize_errors(DataFolder(spark, data_dir).responses())


def metric_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each metric's observed JSON types per run, and flag unknown metrics."""
    return ingest_audit.count_metric_types(DataFolder(spark, data_dir).responses())


def unparsable_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-numeric metric values by run and kind. A sync stores these values as null."""
    return ingest_audit.count_unparsable_values(DataFolder(spark, data_dir).responses())


def campaign_goal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's latest advertiser and whether its goal type matches its first goal."""
    return ingest_audit.check_goal_consistency(DataFolder(spark, data_dir).responses())


def advertiser_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the advertisers added or silently dropped in each run relative to the previous run."""
    data = DataFolder(spark, data_dir)
    return ingest_audit.find_listing_changes(data.requests(), data.listings())


def sync_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and cost each run added or restated, and the keys it refetched unchanged."""
    return ingest_audit.count_run_changes(*_read_landing_tables(spark, data_dir))
