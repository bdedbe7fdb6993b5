"""Queries for the sync pipeline and its stages, from fetch to history merge."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import schemas
from adledger.operators import reports
from adledger.operators.fetch_audit import (
    find_incomplete_pagination,
    summarize_paged_runs,
)
from adledger.operators.listings import get_listed_advertisers
from adledger.operators.requests import (
    RequestLimits,
    summarize_advertiser_outcomes,
    summarize_run_outcomes,
)
from adledger.operators.responses import classify
from adledger.operators.runs import fill_request_defaults
from adledger.plans.fetch import fetch_insights, fetch_runs, send_requests
from adledger.plans.parallel import run_concurrently
from adledger.plans.requests import (
    SyncRequest,
    get_latest_request,
    read_requests,
    results_to_df,
)
from adledger.plans.stage import stage_run
from adledger.plans.sync import catch_up, build_load_reports, serve, sync
from adledger.queries.shared import (
    copy_history,
    create_dataset_with_history,
    create_temp_warehouse,
)
from adledger.sources.inputs import DataFolder, create_local_df
from adledger.sources.recorded import (
    RECORDED_REQUESTS_PER_BATCH,
    RecordedPages,
    RecordedService,
    get_recorded_requests,
)
from adledger.sources.scratch import materialize, create_scratch_dir
from adledger.sources.service import AccountProvider, LiveService
from adledger.sources.transport import Transport
from adledger.sources.warehouse import Dataset

log = logging.getLogger(__name__)


def stage_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest run and return its valid, in-scope records, typed and with load metadata."""
    data = DataFolder(spark, data_dir)
    dataset = create_temp_warehouse(spark).dataset()
    request = get_latest_request(data.requests())
    if request is None or not stage_run(request, data, dataset).rows:
        return create_local_df(spark, [], schemas.FACTS)
    return dataset.staging.read().select(*schemas.FACT_COLUMNS)


def _sync_latest_run(data: DataFolder) -> Dataset:
    request = get_latest_request(data.requests())
    if request is None:
        return create_dataset_with_history(data)
    warehouse = create_temp_warehouse(data.spark)
    dataset = copy_history(
        data, warehouse.dataset(request.dataset_id, request.project_id)
    )
    sync(request, data, warehouse)
    return dataset


def sync_and_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and merge the latest run, and return the full history table."""
    return _sync_latest_run(DataFolder(spark, data_dir)).history.read()


def sync_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the latest run, log statistics and coverage, and return its top campaign days."""
    dataset = _sync_latest_run(DataFolder(spark, data_dir))
    if not dataset.staging.exists():
        return reports.top_campaign_days(create_local_df(spark, [], schemas.FACTS))
    report = build_load_reports(dataset)
    statistics, coverage = run_concurrently(
        spark, report.statistics.collect, report.coverage.first
    )
    log.info("tables: %s; staged: %s", statistics, coverage)
    return report.top_campaign_days


def serve_sync_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests in run order against initially empty datasets and return the results."""
    data = DataFolder(spark, data_dir)
    requests = read_requests(data.requests())
    results = serve(requests, data, create_temp_warehouse(spark), count_history=True)
    # A history table written only by syncs has exactly one row per key.
    return (
        results_to_df(spark, results)
        .withColumnRenamed("history_rows", "history_keys")
        .drop("finished_at", "duration_seconds")
    )


def replay_sync_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed runs and return the full history. Later runs override earlier ones."""
    data = DataFolder(spark, data_dir)
    dataset = create_dataset_with_history(data)
    catch_up(read_requests(data.requests()), data, dataset)
    return dataset.history.read()


def _materialize_classified_responses(landing: DataFolder) -> DataFrame:
    return materialize(classify(landing.responses()), landing.root / "classified")


def _replay_fetch(data: DataFolder, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replay a recorded fetch and return the requested advertisers and classified responses."""
    landing = DataFolder(data.spark, create_scratch_dir(data.spark, "landing"))
    service = RecordedService(data)
    advertisers_df = materialize(
        get_listed_advertisers(service.listings(runs)), landing.root / "asked"
    )
    fetch_insights(service, runs, advertisers_df, landing)
    return advertisers_df, _materialize_classified_responses(landing)


def fetch_bulk_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch bulk runs from recorded responses and summarize the outcome of each run."""
    data = DataFolder(spark, data_dir)
    runs = fill_request_defaults(data.requests()).filter("use_bulk")
    return summarize_run_outcomes(runs, *_replay_fetch(data, runs))


def fetch_per_advertiser_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch non-bulk runs from recorded responses and summarize the outcome per advertiser."""
    data = DataFolder(spark, data_dir)
    runs = fill_request_defaults(data.requests()).filter(~F.col("use_bulk"))
    return summarize_advertiser_outcomes(*_replay_fetch(data, runs))


def _build_page_replay_service(spark: SparkSession, data_dir: str) -> LiveService:
    """Build a `LiveService` over recorded pages, with no delay and one bulk request per account."""
    limits = RequestLimits(advertisers=None, delivery=RECORDED_REQUESTS_PER_BATCH)
    return LiveService(
        RecordedPages(data_dir), 0, spark.sparkContext.defaultParallelism, limits
    )


def fetch_live_insights(
    spark: SparkSession,
    data_dir: str,
    transport: Transport | AccountProvider | None = None,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Fetch paginated listings and insights for every requested run, and summarize each outcome.

    Requests are sent through `transport`, such as `HttpTransport.from_environment()`. If it is
    omitted, the same fetch replays the recorded pages in `data_dir` with no delay between requests.
    """
    if transport is None:
        service = _build_page_replay_service(spark, data_dir)
    else:
        service = LiveService(
            transport, pause_seconds, limits=RequestLimits(advertisers=None)
        )
    landing = DataFolder(spark, create_scratch_dir(spark, "landing"))
    fetch_runs(service, read_requests(DataFolder(spark, data_dir).requests()), landing)
    outcomes_df = summarize_paged_runs(
        landing.requests(), landing.listings(), landing.responses()
    )
    return outcomes_df.withColumn(
        "answered_by", F.lit(type(service.transport).__name__)
    )


def fetch_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped for each incomplete recorded listing or response."""
    data = DataFolder(spark, data_dir)
    service = _build_page_replay_service(spark, data_dir)
    landing = DataFolder(spark, create_scratch_dir(spark, "landing"))
    runs = data.read("listing_pages").select("run_id").distinct()
    run_concurrently(
        spark,
        lambda: landing.land("advertiser_listings", service.listings(runs)),
        lambda: send_requests(
            service, get_recorded_requests(data.read("insight_pages")), landing
        ),
    )
    return find_incomplete_pagination(landing.listings(), landing.responses())


def refetch_advertiser_range(
    spark: SparkSession,
    data_dir: str,
    goal_type: str = "CPC",
    first_day: date = date(2024, 5, 28),
    last_day: date = date(2024, 6, 3),
    loaded_at: datetime = datetime(2024, 6, 21, 9, tzinfo=UTC),
) -> DataFrame:
    """Refetch a date range for advertisers with the given goal type and return the full history."""
    data = DataFolder(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    dataset = copy_history(data, warehouse.dataset())
    ads_df = data.catalog().filter(F.col("campaign.goalType") == goal_type)
    sync(
        SyncRequest(requested_at=loaded_at, first_day=first_day, last_day=last_day),
        DataFolder(spark, create_scratch_dir(spark, "landing")),
        warehouse,
        RecordedService(data, any_run=True),
        advertisers=ads_df.selectExpr(
            "campaign.campaignGroup.advertiser.id AS advertiser_id"
        ),
    )
    return dataset.history.read()
