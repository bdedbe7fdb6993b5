"""Skew-resistant helpers for per-key aggregation, joins and repartitioning."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import bit_mask
from adledger.schemas import KEY_COLUMNS

# Internal column that distributes a hot key's rows across tasks, up to and including the write.
KEY_BUCKET_COLUMN = "share_of_key"
ROWS_PER_BUCKET = 10_000

# Number of 64-bit words in the `bloom_filter_join` bitmap, which caps the rows it broadcasts.
_SIEVE_WORDS = 2**20


def all_not_null(*column_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to Parquet scans."""
    return reduce(and_, (F.col(name).isNotNull() for name in column_names))


def has_fact_key() -> Column:
    """Check that a fact row has a non-null `ad_id` and `date`."""
    return all_not_null(*KEY_COLUMNS)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values (nulls sort lowest).

    Uses an aggregate instead of a window, so each task reduces a key to one row before the
    shuffle. Select only the required columns first, since every column is shuffled.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*order_by, *other_columns)).alias("last")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "last.*").select(*df.columns)


def get_adjacent_dates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key and distinct `date`, with the key's `previous_date` and `next_date`.

    Each key's dates are shuffled as one set, whose size is bounded by the number of calendar days
    regardless of row count.
    """
    return (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_set("date")).alias("days"))
        .select("*", F.posexplode("days").alias("index", "date"))
        .select(
            *keys,
            "date",
            F.get("days", F.col("index") - 1).alias("previous_date"),
            F.get("days", F.col("index") + 1).alias("next_date"),
        )
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) does not split a skewed partition if an aggregate before or
    after the join shares its shuffle. Null-safe keys are hashed differently, so this join always
    gets its own shuffle, or none if the lookup table is small enough to broadcast.
    """
    key_aliases = {key: f"{key}_looked_up" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _salt(salt_by: str) -> Column:
    return F.pmod(F.hash(salt_by), F.lit(64))


def collect_salt_mask(salt_by: str) -> Column:
    """Return the `salts` aggregate: a bitmask of which of the 64 salts occur in a key's rows."""
    return F.bit_or(bit_mask(_salt(salt_by))).alias("salts")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup_join` salted on `salt_by`, distributing each key across up to 64 tasks.

    `lookup_df` must have a `salts` column from `collect_salt_mask`. Its rows are replicated only
    for the salts that occur, so never more times than their key appears in `df`.
    """
    all_salts = F.sequence(F.lit(0), F.lit(63))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    lookup_df = lookup_df.withColumn("salt", F.explode(used_salts)).drop("salts")
    df = df.withColumn("salt", _salt(salt_by))
    return lookup_join(df, lookup_df, [*keys, "salt"], how).drop("salt")


def bloom_filter_join(
    df: DataFrame, keys_df: DataFrame, *keys: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key may be in `keys_df`, or with `left_anti` those whose key is definitely not.

    Rows are tested against a fixed-size broadcast bitmap, so they are not shuffled. Use this as a
    prefilter to keep most wide rows out of an exact join. The false positive rate grows with the
    number of keys in `keys_df`.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit = bit_mask(F.pmod(key_hash, F.lit(64)).cast("int"))
    bitmap = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit).alias("sieve_bits")
    )
    is_bit_set = (word_index == bitmap["sieve_word"]) & (
        bitmap["sieve_bits"].bitwiseAND(bit) != 0
    )
    return df.join(F.broadcast(bitmap), is_bit_set, how)


def repartition_without_coalescing(
    df: DataFrame, *partition_by: str, at_least: int = 1
) -> DataFrame:
    """Repartition across all shuffle partitions, using an explicit count so AQE won't coalesce them."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffle_partitions, at_least), *partition_by)


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row `num_copies` times, which must be at least 1.

    Large counts are split across tasks in buckets identified by `KEY_BUCKET_COLUMN`.
    """
    bucket_ids = F.sequence(F.lit(0), F.ceil(num_copies / ROWS_PER_BUCKET) - 1)
    bucket_size = F.least(
        num_copies - F.col(KEY_BUCKET_COLUMN) * ROWS_PER_BUCKET, F.lit(ROWS_PER_BUCKET)
    ).cast("int")
    return (
        repartition_without_coalescing(
            df.withColumn(KEY_BUCKET_COLUMN, F.explode(bucket_ids))
        )
        .withColumn(
            KEY_BUCKET_COLUMN, F.explode(F.array_repeat(KEY_BUCKET_COLUMN, bucket_size))
        )
        .withColumn(
            KEY_BUCKET_COLUMN,
            F.when(num_copies > ROWS_PER_BUCKET, F.col(KEY_BUCKET_COLUMN)),
        )
    )
