"""What would break a merge, what a merge would change, and what it would leave behind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import has_fact_key, lookup_join
from adledger.operators.merge import deduplicate_batch
from adledger.operators.metrics import type_metrics
from adledger.schemas import DATA_COLUMNS, KEY_COLUMNS

_COMPARED_COLUMNS = tuple(name for name in DATA_COLUMNS if name not in KEY_COLUMNS)


def count_rows_per_key(facts: DataFrame) -> DataFrame:
    """Every key, null keys included, with its `num_rows`."""
    return facts.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("num_rows"))


def is_null_or_duplicate_key() -> Column:
    """Whether a key of `key_sizes` is partly null or has several rows."""
    return ~has_fact_key() | (F.col("num_rows") > 1)


def problem_keys(facts: DataFrame) -> DataFrame:
    """The keys that are partly null or have several rows, with their `num_rows`."""
    return count_rows_per_key(facts).filter(is_null_or_duplicate_key())


def get_invalid_key_variants(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct typed rows of the `problem_keys`, each with its number of `copies`.

    With `keys` stored, and so of known size, only these rows are shuffled at full width.
    """
    affected = type_metrics(
        lookup_join(facts, keys.select(*KEY_COLUMNS), KEY_COLUMNS, "left_semi")
    )
    return affected.groupBy(*facts.columns).agg(F.count("*").alias("copies"))


def classify_invalid_keys(variants: DataFrame) -> DataFrame:
    """Per key of `problem_variants`: `null_key`, `identical` or `conflicting`, and its size."""
    problem = (
        F.when(~has_fact_key(), "null_key")
        .when(F.col("num_variants") == 1, "identical")
        .otherwise("conflicting")
    )
    return (
        variants.groupBy(*KEY_COLUMNS)
        .agg(F.sum("copies").alias("num_rows"), F.count("*").alias("num_variants"))
        .select(*KEY_COLUMNS, problem.alias("problem"), "num_rows", "num_variants")
    )


def _filter_to_staging_range(history: DataFrame, staging: DataFrame) -> DataFrame:
    """The history rows with a key that are dated from the first to the last staged day."""
    first, last = (staging.select(bound("date")).scalar() for bound in (F.min, F.max))
    return history.filter(has_fact_key() & F.col("date").between(first, last))


def _aggregate_min_max(history: DataFrame) -> DataFrame:
    """Per key: its rows, their cost, and each column's least and greatest value, null least."""
    least = ", ".join(
        f"if(count({c}) = count(*), min({c}), NULL) AS {c}" for c in _COMPARED_COLUMNS
    )
    greatest = ", ".join(f"max({c}) AS {c}" for c in _COMPARED_COLUMNS)
    return history.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("stored_rows"),
        F.sum("cost").alias("stored_cost"),
        F.expr(f"struct({least}) AS least"),
        F.expr(f"struct({greatest}) AS greatest"),
    )


def _column_differs(name: str) -> Column:
    return F.expr(f"NOT (least.{name} <=> {name} AND greatest.{name} <=> {name})")


def preview_merge(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Per staged key: the merge's `action`, the columns it would change and the change in cost.

    Some history row differs from the staged one exactly if a column's least or greatest value
    does. So both sides are reduced to one row per key before they meet, however often it repeats.
    """
    staged = deduplicate_batch(type_metrics(staging.filter(has_fact_key())))
    stored = _aggregate_min_max(_filter_to_staging_range(history, staging))
    differing = F.concat_ws(
        ",", *(F.when(_column_differs(name), name) for name in _COMPARED_COLUMNS)
    )
    action = (
        F.when(F.isnotnull("reason"), "reject")
        .when(F.isnull("stored_rows"), "insert")
        .when(F.col("differing") != "", "update")
        .otherwise("unchanged")
    )
    is_update = F.col("action") == "update"
    moves_cost = (F.col("action") == "insert") | (is_update & _column_differs("cost"))
    cost_after = zero_if_null("cost") * F.coalesce("stored_rows", F.lit(1))
    cost_change = F.when(moves_cost, cost_after - zero_if_null("stored_cost"))
    return (
        staged.join(stored, list(KEY_COLUMNS), "left")
        .withColumn("differing", differing)
        .withColumn("action", action)
        .select(
            *KEY_COLUMNS,
            "action",
            zero_if_null("stored_rows").alias("history_rows"),
            F.when(is_update, F.col("differing"))
            .otherwise("")
            .alias("changed_columns"),
            zero_if_null(cost_change).alias("cost_change_cents"),
        )
    )


def find_orphaned_keys(history: DataFrame, staging: DataFrame) -> DataFrame:
    """The history's keys in the staged date range that staging no longer has."""
    staged_ads = staging.select("ad_id").distinct().withColumn("staged", F.lit(True))
    return (
        _filter_to_staging_range(history, staging)
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("history_rows"), F.sum("cost").alias("cost_cents"))
        .join(staging.select(*KEY_COLUMNS).distinct(), list(KEY_COLUMNS), "left_anti")
        .join(staged_ads, "ad_id", "left")
        .withColumn("ad_still_staged", F.col("staged").isNotNull())
        .drop("staged")
    )
