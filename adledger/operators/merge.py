"""Upsert by key, with pre-merge key validation and deduplication of a batch."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import (
    ROWS_PER_BUCKET,
    KEY_BUCKET_COLUMN,
    all_not_null,
    has_fact_key,
    lookup_join,
    replicate_rows,
    bloom_filter_join,
)
from adledger.schemas import KEY_COLUMNS

# Maximum number of skewed keys to salt, largest first, which bounds the broadcast size. Any key
# beyond this limit holds less than 1 / _SALTED_KEYS of all rows.
_SALTED_KEYS = 100_000

_SCAN_PARTITION_ID = "scanned_by_task"


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Upsert `source`, which must have unique, non-null keys, into `target` and return the result.

    Matched target rows are overwritten with all source values, including nulls. New keys are
    inserted. Unmatched target rows and duplicates within the target are preserved.
    """
    return (
        get_retained_target_rows(target, source, keys)
        .drop(KEY_BUCKET_COLUMN)
        .unionByName(source)
    )


def _with_partition_id(df: DataFrame) -> DataFrame:
    return df.withColumn(_SCAN_PARTITION_ID, F.spark_partition_id())


def repeated_keys(target: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return duplicate non-null keys with their row count (`stored`) and first scan partition."""
    return (
        _with_partition_id(target.filter(all_not_null(*keys)))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("stored"),
            F.min(_SCAN_PARTITION_ID).alias(_SCAN_PARTITION_ID),
        )
        .filter(F.col("stored") > 1)
    )


def get_retained_target_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = KEY_COLUMNS,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Return the `upsert` result minus the source rows, with `KEY_BUCKET_COLUMN` for the write.

    The result holds the unmatched target rows, plus extra copies of each source row whose key is
    duplicated in the target. Null keys never match and bypass the join. Skewed keys are detected
    by row count and salted, because identical rows compress so well that adaptive query execution
    misses the skew. Other rows from the same scan partition share a write bucket.

    Identical rows are distinguishable only by position, so `target` must be read from files,
    where a retried task sees them in the same order.

    The target's `repeated_keys` are used three times. Pass a materialized copy as `repeated` to
    avoid recomputing them.
    """
    columns = [f"`{name}`" for name in target.columns]
    non_null_key_rows = _with_partition_id(target.filter(all_not_null(*keys)))
    repeated = repeated_keys(target, keys) if repeated is None else repeated
    num_buckets = F.coalesce(F.ceil(F.col("stored") / ROWS_PER_BUCKET), F.lit(1))
    exploded_buckets = F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias(
        KEY_BUCKET_COLUMN
    )
    skewed_keys = (
        repeated.filter(num_buckets > 1)
        .orderBy(F.desc("stored"), *keys)
        .limit(_SALTED_KEYS)
    )

    def with_key_counts(df: DataFrame) -> DataFrame:
        return lookup_join(df, F.broadcast(skewed_keys.drop(_SCAN_PARTITION_ID)), keys)

    salted_target = with_key_counts(non_null_key_rows).withColumn(
        KEY_BUCKET_COLUMN, F.monotonically_increasing_id() % num_buckets
    )
    salted_source_keys = with_key_counts(source.select(*keys)).select(
        *keys, exploded_buckets
    )
    # Force a sort-merge join: keys compress so well on disk that Spark would broadcast millions.
    unmatched_rows = lookup_join(
        salted_target,
        salted_source_keys.hint("merge"),
        [*keys, KEY_BUCKET_COLUMN],
        "left_anti",
    )

    # Avoid a broadcast here too: a load that ran twice leaves just as many duplicate keys.
    rows_to_replicate = lookup_join(
        bloom_filter_join(source, repeated, *keys),
        repeated.hint("merge"),
        keys,
        "inner",
    )
    replicated_rows = replicate_rows(rows_to_replicate, F.col("stored") - 1)
    null_key_rows = _with_partition_id(target.filter(~all_not_null(*keys))).withColumn(
        KEY_BUCKET_COLUMN, F.lit(0)
    )
    write_bucket = (
        zero_if_null(_SCAN_PARTITION_ID) + zero_if_null(KEY_BUCKET_COLUMN)
    ).alias(KEY_BUCKET_COLUMN)
    branches = (
        df.select(*columns, write_bucket)
        for df in (null_key_rows, unmatched_rows, replicated_rows)
    )
    return reduce(DataFrame.union, branches)


def deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Deduplicate a typed batch by key, including null keys, and add `copies` and `reason`.

    Identical rows collapse into one. `reason` is null for a mergeable key, `null_key` if any key
    column is null, and `conflicting_key` if the key's rows differ.
    """
    value_struct = F.struct(
        *(name for name in batch.columns if name not in KEY_COLUMNS)
    )
    reason = F.when(~has_fact_key(), "null_key").when(
        F.col("least") != F.col("greatest"), "conflicting_key"
    )
    return (
        batch.groupBy(*KEY_COLUMNS)
        .agg(
            F.min(value_struct).alias("least"),
            F.max(value_struct).alias("greatest"),
            F.count("*").alias("copies"),
        )
        .select(*KEY_COLUMNS, "greatest.*", "copies", reason.alias("reason"))
        .select(*batch.columns, "copies", "reason")
    )


def filter_mergeable_rows(deduplicated: DataFrame) -> DataFrame:
    """Return the rows from `deduplicate_batch` that can be merged."""
    return deduplicated.filter(F.col("reason").isNull()).drop("copies", "reason")


def rejected_rows(batch: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return all batch rows whose key `deduplicate_batch` rejected, with the `reason`."""
    rejected_keys = deduplicated.filter(F.col("reason").isNotNull()).select(
        *KEY_COLUMNS, "reason"
    )
    return lookup_join(batch, rejected_keys, KEY_COLUMNS, "inner")
