"""Extract advertisers from each run's raw listing responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger import schemas
from adledger.operators.documents import parse_json_bodies
from adledger.operators.responses import http_succeeded
from adledger.operators.walks import is_pagination_truncated

# Number of advertisers requested from the API per listing page.
LISTING_LIMIT = 100


def explode_listings(listings: DataFrame) -> DataFrame:
    """Return one row per entry; an empty or unusable listing yields one with a null `position`."""
    edges = F.when(http_succeeded(), F.col("document.data.advertisers.edges"))
    return parse_json_bodies(listings, schemas.LISTING_DOCUMENT).select(
        "listing_id",
        "run_id",
        "fetched_at",
        "account_id",
        "walk",
        edges.isNotNull().alias("usable"),
        F.posexplode_outer(edges["node"]["id"]).alias("position", "advertiser_id"),
    )


def extract_advertiser_entries(listings: DataFrame) -> DataFrame:
    """Return all entries of usable listings with `position`, keeping duplicates and null ids."""
    return (
        explode_listings(listings).filter(F.col("position").isNotNull()).drop("usable")
    )


def aggregate_listing_counts(listings: DataFrame) -> DataFrame:
    """Return partial listing counts per run and `advertiser_id`, including null ids.

    Each listing is counted only on its first entry, so summing `usable_listings` and the other
    counts per run gives exact totals. This yields both advertisers and counts from a single parse.
    """
    is_first_row = F.coalesce("position", F.lit(0)) == 0
    return (
        explode_listings(listings)
        .groupBy("run_id", "advertiser_id")
        .agg(
            F.count_if(is_first_row & F.col("usable")).alias("usable_listings"),
            F.count_if(~F.col("usable")).alias("unusable_listings"),
            F.count_if(is_first_row & is_pagination_truncated()).alias(
                "unfinished_listings"
            ),
        )
    )


def get_listed_advertisers(listings: DataFrame) -> DataFrame:
    """Return the distinct pairs of `run_id` and non-null `advertiser_id`."""
    return (
        explode_listings(listings).select("run_id", "advertiser_id").dropna().distinct()
    )


def get_advertisers_by_account(listings: DataFrame) -> DataFrame:
    """Return the distinct non-null advertisers per run and the `account_id` that listed them."""
    entries = explode_listings(listings).filter(F.col("advertiser_id").isNotNull())
    return entries.select("run_id", "account_id", "advertiser_id").distinct()


def count_listing_entries(listings: DataFrame) -> DataFrame:
    """Replace `body` with `elements`: the number of entries, or null for an unusable listing."""
    edges = F.when(http_succeeded(), F.col("document.data.advertisers.edges"))
    parsed = parse_json_bodies(listings, schemas.LISTING_DOCUMENT)
    return parsed.withColumn("elements", F.array_size(edges)).drop(
        "well_formed", "document"
    )


def cap_advertisers(listings: DataFrame, limit: int = LISTING_LIMIT) -> DataFrame:
    """Return each run's first `limit` entries with an id, and the overflow count in `left_out`.

    Spark pushes a limit of up to 1,000 below the shuffle, so no task processes an entire run.
    """
    entries = extract_advertiser_entries(listings).filter(
        F.col("advertiser_id").isNotNull()
    )
    run_window = Window.partitionBy("run_id").orderBy(
        "fetched_at", "listing_id", "position"
    )
    capped_entries = entries.select(
        "run_id", F.row_number().over(run_window).alias("entry_no"), "advertiser_id"
    ).filter(F.col("entry_no") <= limit)
    overflow_counts = entries.groupBy("run_id").agg(
        F.greatest(F.count("*") - limit, F.lit(0)).alias("left_out")
    )
    return capped_entries.join(overflow_counts, "run_id")
