"""Estimate final conversions for recent ad-days from how older ad-days grew between loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.operators.keyed import lookup_join
from adledger.operators.restatements import (
    SETTLED_AFTER_DAYS,
    age_days,
    get_metric_versions,
)
from adledger.schemas import KEY_COLUMNS


def expected_conversions(
    archive: DataFrame, settled_after: int = SETTLED_AFTER_DAYS
) -> DataFrame:
    """Estimate final conversions per unsettled ad-day as reported conversions times a growth factor.

    The growth factor for an age is the ratio of settled ad-days' final conversions to those
    reported at that age. It defaults to 1 if none were reported.
    """
    latest_first_window = Window.partitionBy(*KEY_COLUMNS).orderBy(F.desc("_loaded_at"))
    versions = (
        get_metric_versions(archive, ["clickConversions"])
        .withColumnRenamed("clickConversions", "reported_conversions")
        .withColumn("age_days", age_days())
        .filter(F.col("reported_conversions").isNotNull() & (F.col("age_days") >= 0))
        .withColumns(
            {
                "is_latest": F.row_number().over(latest_first_window) == 1,
                "settled": F.first("age_days").over(latest_first_window)
                >= settled_after,
                "final": F.first("reported_conversions").over(latest_first_window),
            }
        )
    )
    growth_by_age = (
        versions.filter("settled")
        .groupBy("age_days")
        .agg(
            F.try_divide(F.sum("final"), F.sum("reported_conversions")).alias("growth")
        )
    )
    unsettled = versions.filter(F.col("is_latest") & ~F.col("settled"))
    growth_factor = F.coalesce("growth", F.lit(1.0))
    return lookup_join(unsettled, growth_by_age, ["age_days"]).select(
        *KEY_COLUMNS,
        "age_days",
        "reported_conversions",
        growth_factor.alias("growth_factor"),
        (F.col("reported_conversions") * growth_factor).alias("expected_conversions"),
    )
