"""Find advertiser date ranges missed by failed requests, and build requests to backfill them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.listings import get_listed_advertisers
from adledger.operators.requests import RequestLimits, batch_requests
from adledger.operators.responses import classify, is_successful_response
from adledger.operators.runs import with_run
from adledger.operators.walks import is_pagination_complete


def _ranges_to_deltas(ranges: DataFrame, delta_column: str) -> DataFrame:
    """Convert each non-empty range to +1 on its start date and -1 on the day after its end date."""
    deltas = F.stack(
        F.lit(2), "date_from", F.lit(1), F.date_add("date_to", 1), F.lit(-1)
    )
    nonempty_ranges = ranges.filter(F.col("date_from") <= F.col("date_to"))
    return nonempty_ranges.select("advertiser_id", deltas.alias("day", delta_column))


def find_gaps(
    requests: DataFrame, listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each advertiser's date ranges that a run requested but no successful response covered.

    Uses a sweep line over range endpoints instead of exploding ranges into days. An advertiser's
    window partition holds at most one row per calendar day, regardless of the number of requests.
    """
    requested_ranges = with_run(get_listed_advertisers(listings), requests)
    covered_ranges = (
        classify(responses)
        .filter(is_successful_response() & is_pagination_complete())
        .select(
            F.explode("advertiser_ids").alias("advertiser_id"), "date_from", "date_to"
        )
    )
    advertiser_window = Window.partitionBy("advertiser_id").orderBy("day")
    in_gap = (F.sum("wanted").over(advertiser_window) > 0) & (
        F.sum("covered").over(advertiser_window) == 0
    )
    gap_boundaries = (
        _ranges_to_deltas(requested_ranges, "wanted")
        .unionByName(
            _ranges_to_deltas(covered_ranges, "covered"), allowMissingColumns=True
        )
        .groupBy("advertiser_id", "day")
        .agg(
            zero_if_null(F.sum("wanted")).alias("wanted"),
            zero_if_null(F.sum("covered")).alias("covered"),
        )
        .withColumn("in_gap", in_gap)
        .withColumn(
            "was_in_gap", F.lag("in_gap", default=False).over(advertiser_window)
        )
        .filter(F.col("in_gap") != F.col("was_in_gap"))
    )
    return (
        gap_boundaries.withColumn("next_day", F.lead("day").over(advertiser_window))
        .filter("in_gap")
        .select(
            "advertiser_id",
            F.col("day").alias("gap_start"),
            F.date_sub("next_day", 1).alias("gap_end"),
            F.datediff("next_day", "day").alias("gap_days"),
        )
    )


def build_gap_requests(
    gaps: DataFrame, limits: RequestLimits, use_bulk: bool = True
) -> DataFrame:
    """Build requests for exactly the `find_gaps` ranges, batching advertisers with the same gap."""
    gap_ranges = gaps.withColumnsRenamed(
        {"gap_start": "date_from", "gap_end": "date_to"}
    )
    return batch_requests(
        gap_ranges.drop("gap_days").withColumn("use_bulk", F.lit(use_bulk)), limits
    )
