"""Sync jobs: stage a run's lookback window, merge it into the history and record the result."""

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.reports import coverage, top_campaign_days
from adledger.plans.fetch import (
    Advertisers,
    fetch_gaps,
    fetch_named_advertisers,
    fetch_runs,
)
from adledger.plans.merge import merge_latest, merge_persisted_batch
from adledger.plans.parallel import run_concurrently
from adledger.plans.requests import RunResult, SyncRequest, results_to_df
from adledger.plans.stage import quarantine_invalid_records, stage_parsed_run
from adledger.plans.triage import RunCounts, ParsedRuns, triage
from adledger.sources.inputs import DataFolder
from adledger.sources.service import Service
from adledger.sources.tables import Table
from adledger.sources.warehouse import HISTORY_TABLE, STAGING_TABLE, Dataset, Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "sync_runs"


class SyncFailedError(RuntimeError):
    """A run failed to fetch, stage or merge. No history is lost, and the run is safe to retry."""

    def __init__(self, result: RunResult):
        super().__init__(result.message)
        self.result = result


class LoadReports(NamedTuple):
    """History and staging table statistics, plus staging coverage and top campaign days."""

    statistics: DataFrame
    coverage: DataFrame
    top_campaign_days: DataFrame


def sync(
    request: SyncRequest,
    landing: DataFolder,
    warehouse: Warehouse,
    service: Service | None = None,
    gaps_only: bool = False,
    advertisers: Advertisers | None = None,
    count_history: bool = False,
) -> RunResult:
    """Sync a single run into its target dataset.

    If `service` is given, data is first fetched into `landing`: in full, for missing ranges only
    (`gaps_only`), or for specific `advertisers`, which skips the advertiser listing. Otherwise the
    data must already have landed. Records are deduplicated by key, keeping the last one fetched.
    Reruns are idempotent.

    Only history partitions that receive records are read, unless `count_history` requests a full
    row count.
    """
    if advertisers is not None and (service is None or gaps_only):
        raise ValueError(
            "advertisers can be named only for a fetch, and not for one of gaps"
        )
    dataset = _get_request_dataset(request, warehouse)
    with _record_run_failure(request, dataset) as started_at:
        if advertisers is not None:
            fetch_named_advertisers(service, request, advertisers, landing)
        elif service is not None and gaps_only:
            fetch_gaps(service, request, landing)
        elif service is not None:
            fetch_runs(service, [request], landing)
        with triage([request], landing) as run, dataset.exclusive():
            history_rows = _count_rows(dataset.history) if count_history else None
            return _load_run(
                request,
                run,
                run.counts()[request.run_id],
                dataset,
                started_at,
                history_rows,
            )


def serve(
    requests: Sequence[SyncRequest],
    landing: DataFolder,
    warehouse: Warehouse,
    count_history: bool = False,
) -> list[RunResult]:
    """Sync landed runs into their target datasets. A failed run does not block later runs.

    Runs for the same dataset execute sequentially in the given order; datasets run concurrently.
    With `count_history`, each history table is counted once and the count is updated incrementally.
    """
    with triage(requests, landing) as runs:
        counts = runs.counts()
        results = {}

        def process_queue(queue: list[SyncRequest]) -> None:
            dataset = _get_request_dataset(queue[0], warehouse)
            history_rows = None
            for request in queue:
                run = runs.of_run(request.run_id)
                run_counts = counts[request.run_id]
                try:
                    with _record_run_failure(
                        request, dataset
                    ) as started_at, dataset.exclusive():
                        if count_history and history_rows is None:
                            history_rows = _count_rows(dataset.history)
                        results[request] = _load_run(
                            request, run, run_counts, dataset, started_at, history_rows
                        )
                except SyncFailedError as error:
                    log.exception("run %d failed", request.run_id)
                    results[request] = error.result
                history_rows = results[request].history_rows

        queues = _group_requests_by_dataset(requests, warehouse)
        run_concurrently(
            warehouse.spark, *(partial(process_queue, queue) for queue in queues)
        )
    return [results[request] for request in requests]


def get_pending_requests(
    requests: Sequence[SyncRequest], warehouse: Warehouse
) -> list[SyncRequest]:
    """Return the requests after each dataset's last processed run. Input must be in run order.

    Earlier failed runs are excluded, because retrying them would overwrite later restatements.
    """
    pending = set()
    for queue in _group_requests_by_dataset(requests, warehouse):
        processed_ids = _get_processed_run_ids(
            queue, _get_request_dataset(queue[0], warehouse)
        )
        for request in reversed(queue):
            if request.run_id in processed_ids:
                break
            pending.add(request)
    return [request for request in requests if request in pending]


def catch_up(
    requests: Sequence[SyncRequest], landing: DataFolder, dataset: Dataset
) -> None:
    """Backfill a history table in a single merge, equivalent to syncing the runs in run order."""
    with triage(requests, landing) as runs, dataset.exclusive():
        history = dataset.history
        staged_df = runs.staged()
        run_concurrently(
            dataset.spark,
            lambda: merge_latest(history, staged_df, history.parts_of(staged_df)),
            lambda: quarantine_invalid_records(runs, dataset),
        )


def build_load_reports(dataset: Dataset) -> LoadReports:
    """Build the reports for a dataset's latest load."""
    staged_df = dataset.staging.read()
    statistics_df = dataset.statistics([HISTORY_TABLE, STAGING_TABLE])
    return LoadReports(statistics_df, coverage(staged_df), top_campaign_days(staged_df))


def _get_request_dataset(request: SyncRequest, warehouse: Warehouse) -> Dataset:
    return warehouse.dataset(request.dataset_id, request.project_id)


def _group_requests_by_dataset(
    requests: Sequence[SyncRequest], warehouse: Warehouse
) -> list[list[SyncRequest]]:
    requests_by_path = defaultdict(list)
    for request in requests:
        requests_by_path[str(_get_request_dataset(request, warehouse).root)].append(
            request
        )
    return list(requests_by_path.values())


def _get_processed_run_ids(
    requests: Sequence[SyncRequest], dataset: Dataset
) -> set[int]:
    results_table = dataset.table(RESULTS_TABLE)
    if not results_table.exists():
        return set()
    is_requested = F.col("run_id").isin([request.run_id for request in requests])
    completed_df = results_table.read().filter(
        is_requested & F.isnotnull("staging_rows")
    )
    return {row.run_id for row in completed_df.select("run_id").distinct().collect()}


@contextmanager
def _record_run_failure(request: SyncRequest, dataset: Dataset) -> Iterator[datetime]:
    """Yield the start time. On failure, record an error result and raise `SyncFailedError`."""
    started_at = datetime.now(UTC)
    try:
        yield started_at
    except Exception as error:
        result = RunResult.of(
            request, started_at, status="error", message=f"Sync failed: {error}"
        )
        try:
            _record_result(result, dataset)
        except Exception:
            log.exception("the failure of run %d could not be recorded", request.run_id)
        raise SyncFailedError(result) from error


def _load_run(
    request: SyncRequest,
    run: ParsedRuns,
    counts: RunCounts,
    dataset: Dataset,
    started_at: datetime,
    history_rows: int | None,
) -> RunResult:
    """Stage, merge and record a run. If given, `history_rows` is updated incrementally."""
    stage_report = stage_parsed_run(run, counts, dataset)
    if stage_report.rows:
        replaced_rows = (
            0
            if history_rows is None
            else _count_rows(dataset.history, stage_report.parts)
        )
        write_result = merge_persisted_batch(
            dataset.history, dataset.staging, stage_report.parts
        )
        if history_rows is not None:
            history_rows += write_result.rows - replaced_rows
    result = RunResult.of(
        request,
        started_at,
        status=counts.status,
        message=_format_run_counts(counts),
        records_synced=stage_report.rows,
        merged=stage_report.rows > 0,
        staging_rows=stage_report.rows or _count_rows(dataset.staging),
        history_rows=history_rows,
    )
    _record_result(result, dataset)
    return result


def _record_result(result: RunResult, dataset: Dataset) -> None:
    dataset.table(RESULTS_TABLE).append(results_to_df(dataset.spark, [result]))


def _count_rows(table: Table, partitions: list[str] | None = None) -> int:
    return table.read(partitions).count() if table.exists() else 0


def _format_run_counts(counts: RunCounts) -> str:
    if not counts.knows_advertisers:
        return "No usable advertiser listing; nothing was synced."
    num_unfinished = counts.unfinished_requests
    return (
        f"Records synced: {counts.staged_records}; quarantined: {counts.unsound_records}. "
        f"Bad responses: {counts.bad_responses}; unusable listings: {counts.unusable_listings}."
    ) + (f" Requests that broke off: {num_unfinished}." if num_unfinished else "")
