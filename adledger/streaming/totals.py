"""Running totals stored in a table and updated exactly once per micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.sources.tables import Table


def add_to_totals(
    totals: Table, increments: DataFrame, keys: Sequence[str], batch_id: int
) -> None:
    """Add a batch's increments (one row per key) to the totals. Batch ids must be increasing.

    Each stored row records the last batch it includes in `batch_id`, in the same write as its
    sums. This makes the update idempotent: reprocessing a batch adds nothing.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.columns if name not in keys
    ]

    def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        already_applied = existing_df.filter(F.col("batch_id") >= batch_id)
        return (
            existing_df.unionByName(
                incoming_df.join(already_applied, list(keys), "left_anti")
            )
            .groupBy(*keys)
            .agg(*sum_exprs, F.max("batch_id").alias("batch_id"))
        )

    totals.absorb(
        increments.withColumn("batch_id", F.lit(batch_id).cast("bigint")), merge_totals
    )
