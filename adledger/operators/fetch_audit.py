"""Audit reports for paginated fetches, built from the landed listings and responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.listings import (
    get_advertisers_by_account,
    count_listing_entries,
)
from adledger.operators.responses import classify, is_successful_response
from adledger.operators.walks import is_pagination_truncated


def _get_response_sizes(responses: DataFrame) -> DataFrame:
    """Add `elements`, like `count_listing_entries`. It is null unless the page is ok or empty."""
    return classify(responses).withColumn(
        "elements", F.when(is_successful_response(), F.col("record_count"))
    )


def summarize_paged_runs(
    runs: DataFrame, listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize each run: advertisers found and lost, pages and records landed, and `status`.

    Advertisers are counted once per account, and count as lost if any request that includes them
    was truncated. The status is `error` if the run has no successful listing page or has only
    failed responses, otherwise `partial` if any request was truncated.
    """
    advertiser_counts = (
        get_advertisers_by_account(listings)
        .groupBy("run_id")
        .agg(F.count("*").alias("advertisers"))
    )
    listing_counts = (
        count_listing_entries(listings)
        .groupBy("run_id")
        .agg(
            F.count("elements").alias("good_listings"),
            F.count_if(is_pagination_truncated()).alias("unfinished_listings"),
        )
    )
    response_counts = (
        _get_response_sizes(responses)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("responses"),
            F.count("elements").alias("good_responses"),
            F.count_if(F.col("elements") > 0).alias("accepted"),
            F.sum("elements").alias("records"),
        )
    )
    lost_advertiser_counts = (
        responses.filter(is_pagination_truncated())
        .select("run_id", "account_id", F.explode("advertiser_ids"))
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("advertisers_lost"))
    )
    summary = runs.select("run_id")
    for counts in (
        advertiser_counts,
        listing_counts,
        response_counts,
        lost_advertiser_counts,
    ):
        summary = summary.join(counts, "run_id", "left")
    return summary.fillna(0).selectExpr(
        "run_id",
        "advertisers",
        "responses",
        "accepted",
        "records",
        "advertisers_lost",
        "unfinished_listings",
        """CASE WHEN good_listings = 0 OR responses > 0 AND good_responses = 0 THEN 'error'
                WHEN unfinished_listings + advertisers_lost > 0 THEN 'partial'
                ELSE 'success' END AS status""",
    )


def find_incomplete_pagination(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per truncated request, with its progress and the reason pagination stopped.

    `advertiser_id` is set only for single-advertiser requests. `error_body` holds the response
    body for HTTP errors.
    """
    error_body = F.when(F.col("walk") == "http_error", F.col("body"))
    single_advertiser_id = F.when(
        F.size("advertiser_ids") == 1, F.get("advertiser_ids", 0)
    )
    pages = (
        count_listing_entries(listings.withColumn("error_body", error_body))
        .withColumn("kind", F.lit("listing"))
        .unionByName(
            _get_response_sizes(
                responses.withColumn("error_body", error_body)
            ).withColumns(
                {"kind": F.lit("insights"), "advertiser_id": single_advertiser_id}
            ),
            allowMissingColumns=True,
        )
    )
    last_page = F.struct(
        F.col("after_cursor").alias("last_cursor"),
        F.col("walk").alias("reason"),
        "http_status",
        "error",
        "error_body",
    )
    request_columns = ["kind", "run_id", "account_id", "advertiser_id"]
    return (
        pages.groupBy(*request_columns, "request_id")
        .agg(
            F.count("elements").alias("good_pages"),
            zero_if_null(F.sum("elements")).alias("elements"),
            F.max(F.when(is_pagination_truncated(), last_page)).alias("last"),
        )
        .filter(F.col("last").isNotNull())
        .select(*request_columns, "good_pages", "elements", "last.*")
    )
