"""Fetch from a service, landing every response, including failures, before it is processed.

Responses are written in independently committed batches, without holding a lock. A run's sync
request is written last as a commit marker, so any run found in the landing folder is complete.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger import schemas
from adledger.operators.gaps import find_gaps, build_gap_requests
from adledger.operators.listings import get_advertisers_by_account
from adledger.operators.requests import plan_requests
from adledger.operators.runs import fill_request_defaults
from adledger.plans.requests import SyncRequest, requests_to_df
from adledger.sources.inputs import DataFolder, create_local_df
from adledger.sources.scratch import materialize, stash_measured, temporary_folder
from adledger.sources.service import Service

# Advertiser IDs, or a DataFrame with an `advertiser_id` column.
Advertisers = Iterable[str] | DataFrame


def send_requests(service: Service, requests: DataFrame, landing: DataFolder) -> None:
    """Send planned requests and write the responses to the landing folder in batches."""
    with temporary_folder(landing.spark, "requests") as temp_dir:
        requests, stats = stash_measured(requests, temp_dir, requests=F.count("*"))
        num_batches = max(math.ceil(stats["requests"] / service.limits.delivery), 1)
        hash_bucket = F.pmod(F.xxhash64(*requests.columns), F.lit(num_batches))
        for batch_index in range(num_batches):
            landing.land(
                "insight_responses",
                service.insights(requests.filter(hash_bucket == batch_index)),
            )


def fetch_insights(
    service: Service,
    runs: DataFrame,
    listed_advertisers: DataFrame,
    landing: DataFolder,
) -> None:
    """Fetch insights for each run's advertisers and date window, and land the responses."""
    send_requests(
        service, plan_requests(runs, listed_advertisers, service.limits), landing
    )


def fetch_runs(
    service: Service, requests: Sequence[SyncRequest], landing: DataFolder
) -> None:
    """List the advertisers of each run, then fetch their insights."""
    runs, listings = _list_advertisers(service, requests, landing)
    fetch_insights(service, runs, get_advertisers_by_account(listings), landing)
    landing.land("sync_requests", runs)


def fetch_named_advertisers(
    service: Service,
    request: SyncRequest,
    advertisers: Advertisers,
    landing: DataFolder,
) -> None:
    """Fetch a run for the given advertisers only, landing their IDs instead of a listing."""
    if isinstance(advertisers, str):
        raise TypeError(
            "advertisers must be several ids or a DataFrame, not one string"
        )
    if not isinstance(advertisers, DataFrame):
        rows = [{"advertiser_id": advertiser_id} for advertiser_id in advertisers]
        advertisers = create_local_df(landing.spark, rows, schemas.NAMED_ADVERTISERS)
    run_id = F.lit(request.run_id).cast("bigint").alias("run_id")
    landing.land(
        "named_advertisers", advertisers.select(run_id, "advertiser_id").distinct()
    )
    named_advertisers = (
        landing.read_runs("named_advertisers", [request.run_id]).dropna().distinct()
    )
    run = fill_request_defaults(requests_to_df(landing.spark, [request]))
    fetch_insights(service, run, named_advertisers, landing)
    landing.location("advertiser_listings").make_folder()
    landing.land("sync_requests", run)


def fetch_gaps(service: Service, request: SyncRequest, landing: DataFolder) -> None:
    """Fetch only the advertiser days in a run's window that no landed response covers.

    This recovers from an outage with few requests, but misses restatements of other days.
    """
    run, listings = _list_advertisers(service, [request], landing)
    with temporary_folder(landing.spark, "gaps") as temp_dir:
        gaps = find_gaps(run, listings, _read_overlapping_responses(request, landing))
        gaps = materialize(
            gaps.join(get_advertisers_by_account(listings), "advertiser_id"), temp_dir
        )
        send_requests(
            service, build_gap_requests(gaps, service.limits, request.use_bulk), landing
        )
    landing.land("sync_requests", run)


def _list_advertisers(
    service: Service, requests: Sequence[SyncRequest], landing: DataFolder
) -> tuple[DataFrame, DataFrame]:
    """Fetch and land each run's advertiser listings, then return the runs and their listings."""
    runs = fill_request_defaults(requests_to_df(landing.spark, requests))
    landing.land("advertiser_listings", service.listings(runs))
    return runs, landing.read_runs(
        "advertiser_listings", [request.run_id for request in requests]
    )


def _read_overlapping_responses(request: SyncRequest, landing: DataFolder) -> DataFrame:
    """Read responses from any run whose requested date range overlaps this request's window."""
    if not landing.location("insight_responses").exists():
        return create_local_df(landing.spark, [], schemas.RESPONSES)
    overlaps = (F.col("date_from") <= request.date_to) & (
        F.col("date_to") >= request.date_from
    )
    return landing.responses().filter(overlaps)
