"""Upsert batches into a history table, rewriting only the affected partitions."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import has_fact_key, get_latest_per_key, lookup_join
from adledger.operators.merge import (
    filter_mergeable_rows,
    get_retained_target_rows,
    deduplicate_batch,
    rejected_rows,
    repeated_keys,
)
from adledger.operators.merge_audit import (
    is_null_or_duplicate_key,
    count_rows_per_key,
    preview_merge,
)
from adledger.operators.metrics import build_cast_report, type_metrics
from adledger.plans.parallel import run_concurrently
from adledger.schemas import FACT_COLUMNS, KEY_COLUMNS
from adledger.sources.files import Location
from adledger.sources.layout import WriteResult
from adledger.sources.scratch import (
    observe_metrics,
    materialize,
    stash_measured,
    temporary_folder,
)
from adledger.sources.tables import LatestRows, Table
from adledger.sources.warehouse import HISTORY_TABLE, Dataset

log = logging.getLogger(__name__)

# Added to staging by sync jobs. Deduplication keeps the row with the highest value for each key.
PRECEDENCE_COLUMN = "_fetch_order"


class UnparsableMetricsError(ValueError):
    """Raised when a strict load encounters non-numeric metric values."""


@dataclass(frozen=True)
class MergeReport:
    """The result of merging a staged batch. `repeated_keys` counts duplicated non-null keys."""

    created: bool
    merged_rows: int
    rejected_rows: int
    null_key_rows: int
    repeated_keys: int
    parts: list[str]


def _upsert_partitions(
    target: Table,
    batch: DataFrame,
    partitions: Collection[str],
    unstored: DataFrame | None,
    adding: LatestRows | None = None,
    excluded_keys: DataFrame | None = None,
) -> WriteResult:
    """Upsert a batch made up of the `unstored` rows plus the `adding` rows not in `excluded_keys`."""
    with temporary_folder(target.spark, "repeats") as temp_dir:

        def get_rows_to_persist(existing: DataFrame) -> DataFrame:
            retained = get_retained_target_rows(
                existing, batch, repeated=materialize(repeated_keys(existing), temp_dir)
            )
            return (
                retained if unstored is None else retained.unionByName(unstored, True)
            )

        return target.rewrite(partitions, get_rows_to_persist, adding, excluded_keys)


def merge_batch(target: Table, batch: DataFrame, partitions: Collection[str]) -> None:
    """Upsert a batch, creating the target if it does not exist. An empty batch is a no-op.

    The batch must have unique, non-null keys and fall within the given target `partitions`.
    """
    if target.exists():
        _upsert_partitions(target, batch, partitions, unstored=batch)
    elif partitions:
        target.create(batch)


def merge_persisted_batch(
    target: Table,
    staging: Table,
    partitions: Collection[str],
    columns: Sequence[str] = FACT_COLUMNS,
) -> WriteResult:
    """Merge a batch from a staging table. Its rows need no recovery copy, so are written only once.

    The batch must be non-empty and have no null keys. Keys must also be unique unless the batch
    has a `PRECEDENCE_COLUMN`.
    """
    staging_ref = _make_latest_rows_ref(staging)
    batch = staging_ref.read(target.spark).select(*columns)
    if not target.exists():
        return target.create(batch)
    return _upsert_partitions(
        target, batch, partitions, unstored=None, adding=staging_ref
    )


def merge_latest(target: Table, rows: DataFrame, partitions: Collection[str]) -> None:
    """Keep the row with the highest `PRECEDENCE_COLUMN` per key, then apply `merge_batch`."""
    merge_batch(target, _select_effective_rows(rows), partitions)


def require_numeric_metrics(staged: DataFrame) -> None:
    """Raise `UnparsableMetricsError` unless every metric value is null or numeric."""
    failures = (
        build_cast_report(staged).filter(~F.col("passes")).orderBy("metric").collect()
    )
    if failures:
        details = (
            f"{r.metric}: {r.rejected_values}, such as {r.least_rejected!r}"
            for r in failures
        )
        raise UnparsableMetricsError(
            f"values that are no numbers in {'; '.join(details)}"
        )


def merge_staging(
    staging: Table | DataFrame,
    dataset: Dataset,
    target_name: str = HISTORY_TABLE,
    strict: bool = False,
) -> MergeReport:
    """Cast a staged batch's metrics and merge it into one of the dataset's history tables.

    If the target does not exist, it is created from the whole batch, including invalid keys.
    Otherwise keys are validated before any write: rows with a null key, and all rows of a key with
    conflicting values, go to `quarantine_<target>_staged`. A non-numeric metric fails the batch
    when `strict` is set and is cast to null otherwise.

    Rows from a staging table are written to the history once, and an interrupted merge is
    recovered from that table. A DataFrame may not survive a failure, so its rows are persisted first.
    """
    staged = staging.read() if isinstance(staging, Table) else staging
    if strict:
        require_numeric_metrics(staged)
    staged = _select_effective_rows(staged)
    target = dataset.table(target_name, dataset.layout)
    if target.exists():
        quarantine_name = f"{target_name}_staged"
        output_uris = {
            target.root.uri(),
            dataset.quarantine_table(quarantine_name).root.uri(),
        }
        is_replayable = (
            isinstance(staging, Table) and staging.root.uri() not in output_uris
        )
        staging_ref = _make_latest_rows_ref(staging) if is_replayable else None
        with temporary_folder(dataset.spark, "merge") as temp_dir:
            report = _validate_and_upsert(
                staged, staging_ref, target, dataset, quarantine_name, temp_dir
            )
    else:
        report = _create_target_from_staging(staged, target)
    log.info("%s: %s", target.table_id, report)
    return report


def preview_staging_merge(staged: DataFrame, target: Table) -> DataFrame:
    """Run `preview_merge` against an existing table, reading only the affected partitions."""
    return preview_merge(
        target.read(target.parts_of(staged)), _select_effective_rows(staged)
    )


def _make_latest_rows_ref(staging: Table) -> LatestRows:
    order_columns = [
        name for name in staging.definition().schema.names if name == PRECEDENCE_COLUMN
    ]
    return LatestRows(staging.root.uri(), KEY_COLUMNS, order_columns)


def _select_effective_rows(staged: DataFrame) -> DataFrame:
    """Select the fact columns, keeping the latest row per key if `PRECEDENCE_COLUMN` is present."""
    if PRECEDENCE_COLUMN not in staged.columns:
        return staged.select(*FACT_COLUMNS)
    with_precedence = staged.select(*FACT_COLUMNS, PRECEDENCE_COLUMN)
    return get_latest_per_key(with_precedence, KEY_COLUMNS, [PRECEDENCE_COLUMN]).drop(
        PRECEDENCE_COLUMN
    )


def _key_violation_aggregates() -> dict[str, Column]:
    row_count = F.col("num_rows")
    return {
        "null_key_rows": zero_if_null(F.sum(F.when(~has_fact_key(), row_count))),
        "repeated_keys": F.count_if(has_fact_key() & (row_count > 1)),
    }


def _merge_aggregates(is_merged: Column, target: Table) -> dict[str, Column]:
    partitions = F.sort_array(F.collect_set(F.when(is_merged, target.layout().part())))
    return {"merged_rows": F.count_if(is_merged), "parts": partitions}


def _create_target_from_staging(staged: DataFrame, target: Table) -> MergeReport:
    key_violations = count_rows_per_key(staged).agg(
        *_key_violation_aggregates().values()
    )
    write_result, (null_key_rows, duplicate_keys) = run_concurrently(
        target.spark, lambda: target.create(type_metrics(staged)), key_violations.first
    )
    return MergeReport(
        True, write_result.rows, 0, null_key_rows, duplicate_keys, write_result.parts
    )


def _validate_and_upsert(
    staged: DataFrame,
    staging_ref: LatestRows | None,
    target: Table,
    dataset: Dataset,
    quarantine_name: str,
    temp_dir: Location,
) -> MergeReport:
    """Validate keys, upsert the valid rows and quarantine the rest.

    Rows are counted per key first, so only null and duplicate keys need a full-row comparison.
    """
    key_counts, observation = observe_metrics(
        count_rows_per_key(staged),
        **_key_violation_aggregates(),
        **_merge_aggregates(~is_null_or_duplicate_key(), target),
    )
    invalid_keys = materialize(
        key_counts.filter(is_null_or_duplicate_key()).select(*KEY_COLUMNS),
        temp_dir / "suspects",
    )
    report = MergeReport(created=False, rejected_rows=0, **observation.get)

    def upsert(
        unique_rows: DataFrame, resolved_rows: DataFrame, partitions: list[str]
    ) -> None:
        batch = unique_rows.unionByName(resolved_rows)
        _upsert_partitions(
            target,
            batch,
            partitions,
            resolved_rows if staging_ref else batch,
            staging_ref,
            invalid_keys,
        )

    if not (report.null_key_rows or report.repeated_keys):
        typed_rows = type_metrics(staged)
        upsert(typed_rows, typed_rows.limit(0), report.parts)
        return report

    is_mergeable = F.isnull("reason")
    deduplicated, dedup_stats = stash_measured(
        deduplicate_batch(
            type_metrics(lookup_join(staged, invalid_keys, KEY_COLUMNS, "left_semi"))
        ),
        temp_dir / "judged",
        load_id=F.max(F.unix_micros("_loaded_at")),
        rejected_rows=zero_if_null(F.sum(F.when(~is_mergeable, F.col("copies")))),
        **_merge_aggregates(is_mergeable, target),
    )
    report = replace(
        report,
        merged_rows=report.merged_rows + dedup_stats["merged_rows"],
        rejected_rows=dedup_stats["rejected_rows"],
        parts=sorted({*report.parts, *dedup_stats["parts"]}),
    )
    unique_rows = type_metrics(
        lookup_join(staged, invalid_keys, KEY_COLUMNS, "left_anti")
    )
    jobs = [
        lambda: upsert(unique_rows, filter_mergeable_rows(deduplicated), report.parts)
    ]
    if report.rejected_rows:
        rejected = type_metrics(rejected_rows(staged, deduplicated))
        jobs.append(
            lambda: dataset.quarantine(
                quarantine_name, rejected, dedup_stats["load_id"]
            )
        )
    run_concurrently(target.spark, *jobs)
    return report
