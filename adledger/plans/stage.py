"""Overwrite a dataset's staging table with the records of a single run."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.reports import first_row_aggregate, load_total_aggregates
from adledger.plans.merge import PRECEDENCE_COLUMN
from adledger.plans.parallel import run_concurrently
from adledger.plans.requests import SyncRequest
from adledger.plans.triage import RunCounts, ParsedRuns, triage
from adledger.sources.inputs import DataFolder
from adledger.sources.scratch import observe_metrics
from adledger.sources.warehouse import STAGING_TABLE, Dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """A staged batch's row count, load totals, first fetched row and target history partitions."""

    rows: int = 0
    totals: dict[str, float] = field(default_factory=dict)
    sample: dict[str, Any] | None = None
    parts: list[str] = field(default_factory=list)


def stage_run(
    request: SyncRequest,
    landing: DataFolder,
    dataset: Dataset,
    staging_name: str = STAGING_TABLE,
) -> StageReport:
    """Stage a run's landed data without merging it. See `stage_parsed_run`."""
    with triage([request], landing) as run, dataset.exclusive():
        return stage_parsed_run(
            run, run.counts()[request.run_id], dataset, staging_name
        )


def stage_parsed_run(
    run: ParsedRuns,
    counts: RunCounts,
    dataset: Dataset,
    staging_name: str = STAGING_TABLE,
) -> StageReport:
    """Overwrite staging with a run's in-scope records and quarantine its invalid records.

    Duplicate keys are preserved. If there are no records to stage, the table is left unchanged.
    """

    def write_staging() -> StageReport:
        if not counts.staged_records:
            return StageReport()
        return _overwrite_staging(dataset, staging_name, run.staged())

    def write_quarantine() -> None:
        if counts.unsound_records:
            quarantine_invalid_records(run, dataset)

    report, _ = run_concurrently(dataset.spark, write_staging, write_quarantine)
    log.info("%s: %s gave %s", dataset.qualified_name, counts, report)
    return report


def quarantine_invalid_records(runs: ParsedRuns, dataset: Dataset) -> None:
    """Write invalid records to `quarantine_records`, using their run ID as the load ID."""
    invalid_df = runs.unsound()
    dataset.quarantine("records", invalid_df, invalid_df["run_id"])


def _overwrite_staging(
    dataset: Dataset, staging_name: str, df: DataFrame
) -> StageReport:
    df, observation = observe_metrics(
        df,
        totals=F.struct(*load_total_aggregates()),
        sample=first_row_aggregate([PRECEDENCE_COLUMN]),
        parts=F.sort_array(F.collect_set(dataset.history.layout().part())),
    )
    write_result = dataset.table(staging_name).replace(df, in_place=True)
    metrics = observation.get
    return StageReport(
        write_result.rows,
        metrics["totals"].asDict(),
        metrics["sample"].asDict(),
        metrics["parts"],
    )
