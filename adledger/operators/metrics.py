"""Cast raw string metrics to numeric types and report lossy casts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adledger.functions.numbers import has_fraction, zero_if_null, to_amount, to_counter
from adledger.schemas import COUNTERS, METRICS


def cast_metric(name: str) -> Column:
    """Cast a string metric column to that metric's type; non-numeric values become null."""
    return to_counter(name) if name in COUNTERS else to_amount(name)


def get_string_metric_columns(facts: DataFrame) -> list[str]:
    """Return the names of the metric columns that are still strings."""
    return [
        field.name
        for field in facts.schema
        if field.name in METRICS and isinstance(field.dataType, StringType)
    ]


def type_metrics(facts: DataFrame) -> DataFrame:
    """Cast all string metrics to numeric types. Non-numeric values become null, never 0."""
    return facts.withColumns(
        {name: cast_metric(name) for name in get_string_metric_columns(facts)}
    )


def classify_metric_casts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `count` and cast outcome (`fate`) per `by`, `metric` and raw `text` value.

    The outcome is `null`, `rejected`, `rounded` or `exact`. Raw values have low cardinality
    within a batch, so they are aggregated first and each is classified only once.
    """
    raw_value = F.col("text")
    is_counter = F.col("metric").isin(*COUNTERS)
    cast_value = F.when(is_counter, to_counter("text")).otherwise(to_amount("text"))
    cast_outcome = (
        F.when(raw_value.isNull(), "null")
        .when(cast_value.isNull(), "rejected")
        .when(is_counter & has_fraction("text"), "rounded")
        .otherwise("exact")
    )
    return (
        facts.select(*by, *(F.col(name).cast("string") for name in METRICS))
        .unpivot(list(by), list(METRICS), "metric", "text")
        .groupBy(*by, "metric", "text")
        .count()
        .withColumn("fate", cast_outcome)
    )


def build_cast_report(facts: DataFrame) -> DataFrame:
    """Return the counts of null, numeric, rejected and rounded values for each metric."""
    all_metrics = facts.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(METRICS))).alias("metric")
    )

    def count_values(*outcomes: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("fate").isin(*outcomes), F.col("count")))
        )

    return (
        classify_metric_casts(facts)
        .unionByName(all_metrics, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            count_values("null").alias("null_values"),
            count_values("exact", "rounded").alias("numeric_values"),
            count_values("rejected").alias("rejected_values"),
            count_values("rounded").alias("rounded_values"),
            F.min(F.when(F.col("fate") == "rejected", F.col("text"))).alias(
                "least_rejected"
            ),
            (count_values("rejected") == 0).alias("passes"),
        )
    )
