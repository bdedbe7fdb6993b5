"""Resumable, batch-by-batch backfill of a history table from the archive."""

import logging
from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.operators.keyed import has_fact_key, get_latest_per_key
from adledger.operators.restatements import VERSION_ORDER
from adledger.plans.merge import merge_batch
from adledger.plans.parallel import run_concurrently
from adledger.schemas import FACT_COLUMNS, KEY_COLUMNS
from adledger.sources.files import Location
from adledger.sources.tables import Table
from adledger.sources.warehouse import Dataset

log = logging.getLogger(__name__)

# The batch list is collected to the driver, so archives with more batches than this are rejected.
MAX_BATCHES = 100_000


def _get_journal_dir(dataset: Dataset) -> Location:
    """Return the directory of empty marker files, one `<sequence>_<batch ID>` per merged batch."""
    return dataset.job_folder("backfill")


def _mark_batches_completed(dataset: Dataset, batch_ids: list[int]) -> None:
    journal_dir = _get_journal_dir(dataset)
    for sequence, batch_id in enumerate(batch_ids, start=len(journal_dir.entries())):
        (journal_dir / f"{sequence:09}_{batch_id}").write_text("")


def get_completed_batches(dataset: Dataset) -> list[int]:
    """Return the IDs of the backfilled batches (`_loaded_at` in epoch microseconds).

    Merging an older batch overwrites data from newer ones, so those no longer count as completed.
    """
    completed = []
    for entry in sorted(_get_journal_dir(dataset).entries()):
        batch_id = int(entry.partition("_")[2])
        completed[bisect_left(completed, batch_id) :] = [batch_id]
    return completed


def backfill(
    archive: DataFrame,
    dataset: Dataset,
    history: Table | None = None,
    batches_per_merge: int = 1,
) -> list[int]:
    """Merge archived batches into the history, oldest first, and return the IDs merged in this run.

    Each batch is checkpointed after its merge completes. On restart, completed batches are skipped
    and the interrupted merge is retried. If a late-arriving batch is older than completed ones,
    those are replayed after it. Rows with a null key go to `quarantine_archive`.

    Batches overlap, so upserting `batches_per_merge` of them at once produces the same history
    with proportionally fewer partition rewrites, but more work to redo after a failure.
    Recovery drills can pass their own handle to the dataset's `history` table.
    """
    if batches_per_merge < 1:
        raise ValueError("batches_per_merge must be at least 1")
    history = history or dataset.history
    with dataset.exclusive():
        partitions_by_batch = _get_partitions_by_batch(archive, history)
        unmerged_ids = partitions_by_batch.keys() - get_completed_batches(dataset)
        if not unmerged_ids:
            return []
        resume_from = min(unmerged_ids)
        ids_to_merge = pending_ids = sorted(
            batch_id for batch_id in partitions_by_batch if batch_id >= resume_from
        )
        while pending_ids:
            chunk_size = batches_per_merge if history.exists() else 1
            batch_ids, pending_ids = pending_ids[:chunk_size], pending_ids[chunk_size:]
            partitions = {
                partition
                for batch_id in batch_ids
                for partition in partitions_by_batch[batch_id]
            }
            _merge_batches(archive, batch_ids, partitions, dataset, history)
    return ids_to_merge


def _batch_id() -> Column:
    return F.unix_micros("_loaded_at")


def _get_partitions_by_batch(
    archive: DataFrame, history: Table
) -> dict[int, list[str]]:
    """Map each batch ID to the history partitions that its rows belong to."""
    batches = (
        archive.select("_loaded_at", "date", has_fact_key().alias("keyed"))
        .distinct()
        .groupBy(_batch_id())
        .agg(F.collect_set(F.when(F.col("keyed"), history.layout().part())))
        .take(MAX_BATCHES + 1)
    )
    if len(batches) > MAX_BATCHES:
        raise ValueError(f"more than {MAX_BATCHES} batches; backfill them in portions")
    return dict(batches)


def _merge_batches(
    archive: DataFrame,
    batch_ids: list[int],
    partitions: set[str],
    dataset: Dataset,
    history: Table,
) -> None:
    """Merge consecutive batches. The time range filter is pushed down to skip other batches."""
    start_ts, end_ts = (
        F.timestamp_micros(F.lit(batch_id))
        for batch_id in (batch_ids[0], batch_ids[-1])
    )
    rows = archive.filter(F.col("_loaded_at").between(start_ts, end_ts))
    latest_rows = get_latest_per_key(
        rows.filter(has_fact_key()), KEY_COLUMNS, VERSION_ORDER
    ).select(*FACT_COLUMNS)
    null_key_rows = rows.filter(~has_fact_key()).withColumn("reason", F.lit("null_key"))
    run_concurrently(
        dataset.spark,
        lambda: merge_batch(history, latest_rows, partitions),
        lambda: dataset.quarantine("archive", null_key_rows, _batch_id()),
    )
    _mark_batches_completed(dataset, batch_ids)
    log.info("%s: batches %s are complete", history.table_id, batch_ids)
