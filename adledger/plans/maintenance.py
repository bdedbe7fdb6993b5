"""History table maintenance: repair null and duplicate keys, and refresh the campaign summary."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.keyed import has_fact_key, get_latest_per_key, lookup_join
from adledger.operators.merge_audit import (
    classify_invalid_keys,
    problem_keys,
    get_invalid_key_variants,
)
from adledger.operators.reports import campaign_summary
from adledger.plans.merge import MergeReport, merge_staging
from adledger.schemas import KEY_COLUMNS
from adledger.sources.scratch import (
    materialize,
    stash_measured,
    temporary_folder,
    create_scratch_dir,
)
from adledger.sources.tables import Table
from adledger.sources.warehouse import Dataset

log = logging.getLogger(__name__)

SUMMARY_TABLE = "campaign_summary"


def validate_keys(facts: DataFrame) -> DataFrame:
    """Return one row per null or duplicate key, with its problem type and row and variant counts."""
    invalid_keys = materialize(
        problem_keys(facts), create_scratch_dir(facts.sparkSession, "problem-keys")
    )
    return classify_invalid_keys(get_invalid_key_variants(facts, invalid_keys))


def repair_history(dataset: Dataset) -> int:
    """Deduplicate the history, drop rows with a null key, and return the number of rows removed.

    The most recently loaded row is kept for each key; ties go to the greatest values in column
    order. Removed rows are first written to `quarantine_history`, with identical rows collapsed
    into one with a `copies` count. Only partitions with invalid keys are rewritten, and only rows
    with those keys are compared.
    """
    history = dataset.history
    with dataset.exclusive(), temporary_folder(dataset.spark, "repair") as temp_dir:
        history.recover()
        invalid_keys, key_stats = stash_measured(
            problem_keys(history.read()),
            temp_dir / "keys",
            parts=F.collect_set(history.layout().part()),
            surplus_rows=F.sum("num_rows") - F.count_if(has_fact_key()),
        )
        if not key_stats["parts"]:
            return 0
        affected_rows = history.read(key_stats["parts"])
        # A retried repair computes the same fingerprint, so it overwrites its own quarantine entry.
        variants, variant_stats = stash_measured(
            get_invalid_key_variants(affected_rows, invalid_keys),
            temp_dir / "variants",
            fingerprint=F.bit_xor(F.xxhash64(*affected_rows.columns, "copies")),
        )
        latest_rows = get_latest_per_key(
            variants.filter(has_fact_key()).drop("copies"), KEY_COLUMNS, ["_loaded_at"]
        )
        latest_rows = materialize(latest_rows, temp_dir / "winners")
        dataset.quarantine(
            "history",
            _get_discarded_rows(variants, latest_rows),
            variant_stats["fingerprint"],
        )
        history.rewrite(
            key_stats["parts"],
            lambda existing: lookup_join(
                existing, invalid_keys, KEY_COLUMNS, "left_anti"
            ).unionByName(latest_rows),
        )
    log.info(
        "%s: the repair removed %d rows", history.table_id, key_stats["surplus_rows"]
    )
    return key_stats["surplus_rows"]


def _get_discarded_rows(variants: DataFrame, retained_rows: DataFrame) -> DataFrame:
    """Return the variants minus one copy of each retained row, with a removal `reason`."""
    row_struct = F.struct(*retained_rows.columns)
    is_retained = row_struct.eqNullSafe(F.col("winner"))
    return (
        lookup_join(
            variants,
            retained_rows.select(*KEY_COLUMNS, row_struct.alias("winner")),
            KEY_COLUMNS,
        )
        .withColumn("copies", F.col("copies") - is_retained.cast("int"))
        .filter(F.col("copies") > 0)
        .withColumn(
            "reason", F.when(has_fact_key(), "repeated_key").otherwise("null_key")
        )
        .drop("winner")
    )


def refresh_summary(
    facts: Table,
    dataset: Dataset,
    partitions: Collection[str] | None = None,
    summary_name: str = SUMMARY_TABLE,
) -> None:
    """Recompute a fact table's campaign summary for the given partitions, or in full.

    The summary is partitioned like the fact table and no group spans multiple dates, so each
    partition can be refreshed independently.
    """
    summary = dataset.table(summary_name, facts.layout())
    if partitions is None or not summary.exists() or summary.layout() != facts.layout():
        summary.replace(campaign_summary(facts.read()))
    elif partitions:
        summary.overwrite_parts(campaign_summary(facts.read(partitions)))


def refresh_stale_partitions(
    facts: Table, dataset: Dataset, summary_name: str = SUMMARY_TABLE
) -> list[str]:
    """Refresh and return the summary partitions that are out of date with the fact table.

    Staleness is based on file modification times, so it does not matter which job changed the
    facts or where that job failed.
    """
    summary = dataset.table(summary_name, facts.layout())
    with dataset.exclusive():
        facts.recover()
        summary.recover()
        fact_mtimes = facts.written_at()
        has_same_layout = summary.exists() and summary.layout() == facts.layout()
        summary_mtimes = summary.written_at() if has_same_layout else {}
        stale = {
            partition
            for partition, mtime in fact_mtimes.items()
            if mtime >= summary_mtimes.get(partition, mtime)
        }
        orphaned = summary_mtimes.keys() - fact_mtimes.keys()
        refresh_summary(facts, dataset, stale, summary_name)
        summary.rewrite(orphaned, lambda rows: rows.limit(0))
    return sorted(stale | orphaned)


def merge_and_refresh(
    staging: Table | DataFrame, dataset: Dataset, strict: bool = False
) -> MergeReport:
    """Merge a staged batch into the history, then refresh the affected summary partitions."""
    with dataset.exclusive():
        report = merge_staging(staging, dataset, strict=strict)
        refresh_summary(dataset.history, dataset, report.parts)
    return report
