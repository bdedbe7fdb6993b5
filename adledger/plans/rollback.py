"""Roll back bad loads. Upserts overwrite old values, so they are restored from archived batches."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import (
    KEY_BUCKET_COLUMN,
    has_fact_key,
    get_latest_per_key,
    lookup_join,
    replicate_rows,
)
from adledger.operators.restatements import VERSION_ORDER
from adledger.schemas import FACT_COLUMNS, KEY_COLUMNS
from adledger.sources.scratch import stash_measured, temporary_folder
from adledger.sources.warehouse import HISTORY_TABLE, Dataset

log = logging.getLogger(__name__)


class RollbackReport(NamedTuple):
    """Counts of restored and removed rows, and the affected partitions."""

    restored_rows: int
    removed_rows: int
    parts: list[str]


def roll_back(
    dataset: Dataset,
    archive_df: DataFrame,
    as_of: datetime,
    table_name: str = HISTORY_TABLE,
) -> RollbackReport:
    """Roll back every history row loaded after `as_of`.

    Each row is restored to the latest archived version of its key as of that time, or deleted if
    there is none. The affected rows are first saved to `quarantine_<table>_undone` with their
    `outcome`; exact duplicates are stored once, with their count in `copies`. Only the affected
    partitions are rewritten, and the operation is idempotent.
    """
    if as_of.tzinfo is None:
        raise ValueError("as_of needs a time zone")
    history = dataset.table(table_name)
    is_after_cutoff = F.col("_loaded_at") > as_of
    versions_df = get_latest_per_key(
        archive_df.filter(has_fact_key() & ~is_after_cutoff), KEY_COLUMNS, VERSION_ORDER
    )
    versions_df = versions_df.select(*KEY_COLUMNS, F.struct(*FACT_COLUMNS).alias("old"))
    is_restored = F.col("old").isNotNull()

    with dataset.exclusive(), temporary_folder(dataset.spark, "rollback") as temp_dir:
        history.recover()
        grouped_rows = history.read().filter(is_after_cutoff).groupBy(*FACT_COLUMNS)
        rollback_df, metrics = stash_measured(
            lookup_join(
                grouped_rows.agg(F.count("*").alias("copies")), versions_df, KEY_COLUMNS
            ),
            temp_dir,
            restored_rows=zero_if_null(F.sum(F.when(is_restored, F.col("copies")))),
            removed_rows=zero_if_null(F.sum(F.when(~is_restored, F.col("copies")))),
            parts=F.sort_array(F.collect_set(history.layout().part())),
            fingerprint=F.bit_xor(F.xxhash64(*FACT_COLUMNS, "copies")),
        )
        report = RollbackReport(*(metrics[name] for name in RollbackReport._fields))
        if report.parts:
            outcome = F.when(is_restored, "restored").otherwise("removed")
            quarantine_df = rollback_df.withColumn("outcome", outcome).drop("old")
            # A retry after an interruption selects the same rows, so it overwrites its own entry.
            dataset.quarantine(
                f"{table_name}_undone", quarantine_df, metrics["fingerprint"]
            )
            restored_df = replicate_rows(
                rollback_df.filter(is_restored), F.col("copies")
            )
            restored_df = restored_df.select("old.*", KEY_BUCKET_COLUMN)
            history.rewrite(
                report.parts,
                lambda df: df.filter(~is_after_cutoff.eqNullSafe(True)).unionByName(
                    restored_df, True
                ),
            )
    log.info("%s: %s", history.table_id, report)
    return report
