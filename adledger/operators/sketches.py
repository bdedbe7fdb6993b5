"""Approximate aggregations using bounded-size, mergeable sketches to avoid shuffling every value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions import kpis
from adledger.functions.dates import month_start
from adledger.functions.numbers import bit_mask, zero_if_null
from adledger.operators.events import EVENT_TYPES
from adledger.operators.performance import with_month_start

# 2**14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six sigma.
HLL_LOG_REGISTERS = 14

# The quantile rank error is at most 1/2000 of a group's row count.
QUANTILE_ACCURACY = 2000

_DISTINCT_COUNT_COLUMNS = {
    "num_campaign_groups": "campaign_group_id",
    "num_campaigns": "campaign_id",
    "num_ads": "ad_id",
}
_CPM_QUANTILES = {"cpm_p50": 0.5, "cpm_p90": 0.9, "cpm_p99": 0.99}


def _build_id_sketch(id_column: str) -> Column:
    """Build an HLL sketch of IDs, hashing them first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column)), HLL_LOG_REGISTERS
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    """Estimate the distinct count of a group of sketches, independent of insertion order.

    An unmerged sketch gives an order-dependent estimate, so the result is also unioned with itself.
    """
    merged = F.hll_union_agg(sketch_column)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))


def approx_coverage(history: DataFrame) -> DataFrame:
    """Return coverage statistics per month and overall (period `all`).

    Row and day counts are exact; campaign group, campaign and ad counts are approximate.
    The history is scanned once: the overall row merges the monthly sketches, and each month's
    days are tracked in an integer bitmask.
    """
    monthly_stats = history.groupBy(month_start("date").alias("month")).agg(
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.bit_count(F.bit_or(bit_mask(F.dayofmonth("date")))).alias("days_of_data"),
        F.count("*").alias("total_rows"),
        *(
            _build_id_sketch(id_column).alias(name)
            for name, id_column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    month_label = F.regexp_replace(F.col("month").cast("string"), "-01$", "")
    periods = F.explode(F.array_compact(F.array(month_label, F.lit("all"))))
    overall_placeholder = history.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("period")
    )
    return (
        monthly_stats.withColumn("period", periods)
        .unionByName(overall_placeholder, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.min("earliest_date").alias("earliest_date"),
            F.max("latest_date").alias("latest_date"),
            zero_if_null(F.sum("days_of_data")).alias("days_of_data"),
            zero_if_null(F.sum("total_rows")).alias("total_rows"),
            *(
                _estimate_distinct_count(name).alias(name)
                for name in _DISTINCT_COUNT_COLUMNS
            ),
        )
    )


def approx_reach(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return exact impressions with a known viewer, estimated reach and frequency per campaign.

    Viewers are pre-aggregated into one sketch per ad, so high-volume ads do not skew the catalog
    join. Ads with no campaign in the catalog are grouped under a null `campaign_id`.
    """
    is_viewer_impression = (F.col("event_type") == EVENT_TYPES["impressions"]) & F.col(
        "viewer_id"
    ).isNotNull()
    return (
        events.filter(is_viewer_impression)
        .select("event_id", "ad_id", "viewer_id")
        .distinct()
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("impressions"),
            F.hll_sketch_agg("viewer_id", HLL_LOG_REGISTERS).alias("viewers"),
        )
        .join(
            catalog.select("ad_id", F.col("campaign.id").alias("campaign_id")),
            "ad_id",
            "left",
        )
        .groupBy("campaign_id")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.least(_estimate_distinct_count("viewers"), F.sum("impressions")).alias(
                "reach"
            ),
        )
        .withColumn("frequency", F.col("impressions") / F.col("reach"))
    )


def approx_cpm_quantiles(history: DataFrame) -> DataFrame:
    """Return the approximate p50, p90 and p99 of row-level CPM per month and goal type."""
    cpm = kpis.cost_per_mille("cost", "impressions")
    quantiles = F.percentile_approx(
        cpm, list(_CPM_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_month_start(history)
        .filter(F.col("cost").isNotNull() & (F.col("impressions") > 0))
        .groupBy("month_start", "goalType")
        .agg(
            F.count("*").alias("num_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_CPM_QUANTILES)
            ),
        )
    )
