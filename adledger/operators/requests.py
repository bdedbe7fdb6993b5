"""Plan each run's metrics requests and summarize their outcomes."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import lookup_join
from adledger.operators.listings import LISTING_LIMIT
from adledger.operators.responses import (
    EMPTY,
    FAILED,
    OK,
    STATUSES,
    status_count_aggregates,
)

# Approximate advertisers per shard when assigning row numbers, so no task sorts an entire run.
SHARD_SIZE = 100_000


@dataclass(frozen=True)
class RequestLimits:
    """Batch and page sizes for a fetch. These limits split the work but never drop data.

    `advertisers` and `days` cap the size of a bulk request; None means unlimited. `listing` and
    `page` are the page sizes for advertisers and records; each page is a single row, so it must
    fit in a task's memory. Responses are written in batches of about `delivery` requests, so an
    interruption loses at most that many.
    """

    advertisers: int | None = 100
    days: int | None = None
    listing: int = LISTING_LIMIT
    page: int = 1000
    delivery: int = 500

    def __post_init__(self):
        if any(limit is not None and limit < 1 for limit in astuple(self)):
            raise ValueError(f"limits must be at least 1: {self}")


def plan_requests(
    runs: DataFrame, advertisers: DataFrame, limits: RequestLimits
) -> DataFrame:
    """Return one row per request: `run_id`, `use_bulk`, `date_from`, `date_to`, `advertiser_ids`.

    `runs` must already have defaults applied. `advertisers` holds distinct rows of `run_id` and
    `advertiser_id`; if it also has an `account_id`, requests are planned separately per account.
    """
    run_options = runs.select("run_id", "use_bulk", "date_from", "date_to")
    return batch_requests(
        lookup_join(advertisers, run_options, ["run_id"], "inner"), limits
    )


def batch_requests(advertisers: DataFrame, limits: RequestLimits) -> DataFrame:
    """Batch distinct rows that differ only in `advertiser_id` into requests for `advertiser_ids`.

    The input must also have `date_from`, `date_to` and `use_bulk`. When `use_bulk` is false, each
    advertiser gets a separate request.
    """
    group_columns = [name for name in advertisers.columns if name != "advertiser_id"]
    is_unlimited_bulk = F.col("use_bulk") & F.lit(limits.advertisers is None)
    shard_counts = advertisers.groupBy(*group_columns).agg(
        F.when(is_unlimited_bulk, 1)
        .otherwise(F.ceil(F.count("*") / SHARD_SIZE))
        .alias("shards")
    )
    shard_window = Window.partitionBy(*group_columns, "shard").orderBy("advertiser_id")
    batch_size = F.when(F.col("use_bulk"), limits.advertisers or math.inf).otherwise(1)
    requests = (
        lookup_join(advertisers, shard_counts, group_columns, "inner")
        .withColumn("shard", F.pmod(F.xxhash64("advertiser_id"), "shards"))
        .withColumn(
            "request_no", F.ceil(F.row_number().over(shard_window) / batch_size)
        )
        .groupBy(*group_columns, "shard", "request_no")
        .agg(F.sort_array(F.collect_list("advertiser_id")).alias("advertiser_ids"))
        .drop("shard", "request_no")
    )
    return (
        requests if limits.days is None else _split_date_ranges(requests, limits.days)
    )


def _split_date_ranges(requests: DataFrame, days: int) -> DataFrame:
    max_offset = F.greatest(F.datediff("date_to", "date_from"), F.lit(0))
    chunk_start = F.date_add("date_from", "offset")
    return (
        requests.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), max_offset, F.lit(days)))
        )
        .withColumn("date_to", F.least("date_to", F.date_add(chunk_start, days - 1)))
        .withColumn("date_from", chunk_start)
        .drop("offset")
    )


def summarize_advertiser_outcomes(
    requested_advertisers: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the response count, record count and best status per run and requested advertiser.

    `responses` is the output of `classify`. An advertiser with no response counts as failed.
    """
    join_keys = ["run_id", "advertiser_id"]
    response_counts = (
        responses.withColumn(
            "advertiser_id", F.explode(F.array_distinct("advertiser_ids"))
        )
        .groupBy(*join_keys)
        .agg(
            *status_count_aggregates(),
            F.count("*").alias("landed"),
            F.sum("record_count").alias("held"),
        )
    )
    best_status = F.coalesce(
        *(F.when(F.col(f"{status}_responses") > 0, status) for status in STATUSES)
    )
    return requested_advertisers.join(response_counts, join_keys, "left").select(
        *join_keys,
        F.coalesce(best_status, F.lit(FAILED)).alias("outcome"),
        zero_if_null("landed").alias("responses"),
        zero_if_null("held").alias("records"),
    )


def summarize_run_outcomes(
    runs: DataFrame, requested_advertisers: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count each run's requested and failed advertisers, total and `ok` responses, and records."""
    advertiser_counts = (
        summarize_advertiser_outcomes(requested_advertisers, responses)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("advertisers"),
            F.count_if(~F.col("outcome").isin(OK, EMPTY)).alias("advertisers_lost"),
        )
    )
    response_counts = responses.groupBy("run_id").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("status") == OK).alias("accepted"),
        F.sum("record_count").alias("records"),
    )
    return (
        runs.join(advertiser_counts, "run_id", "left")
        .join(response_counts, "run_id", "left")
        .select(
            "run_id",
            "advertisers",
            "responses",
            "accepted",
            "records",
            "advertisers_lost",
        )
        .fillna(0)
    )
