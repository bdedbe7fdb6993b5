"""Parse and validate landed JSON in a single pass, as the first step of every sync.

Parsing is by far the most expensive step, so it is done once for any number of runs and the
result is materialized. Staging, quarantine and all counts are then cheap reads of that result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.functions.numbers import zero_if_null
from adledger.operators.keyed import repartition_without_coalescing
from adledger.operators.listings import aggregate_listing_counts
from adledger.operators.records import (
    FETCH_ORDER,
    is_valid_record,
    is_invalid_record,
    is_first_response_row,
    add_load_metadata,
    explode_records,
    unsound_records,
)
from adledger.operators.responses import status_count_aggregates
from adledger.operators.runs import (
    RUN_ORDER,
    flag_listed,
    is_in_sync_window,
    fill_request_defaults,
)
from adledger.operators.walks import is_pagination_truncated
from adledger.plans.merge import PRECEDENCE_COLUMN
from adledger.plans.requests import SyncRequest, requests_to_df
from adledger.schemas import DATA_COLUMNS, FACT_COLUMNS
from adledger.sources.inputs import DataFolder
from adledger.sources.scratch import materialize, temporary_folder


@dataclass(frozen=True)
class RunCounts:
    """Ingestion counts for a single run."""

    usable_listings: int = 0
    unusable_listings: int = 0
    ok_responses: int = 0
    empty_responses: int = 0
    invalid_responses: int = 0
    failed_responses: int = 0
    staged_records: int = 0
    unsound_records: int = 0
    named_advertisers: int = 0
    unfinished_requests: int = 0

    @property
    def knows_advertisers(self) -> bool:
        """Whether the run has a usable listing or explicitly specified advertisers."""
        return bool(self.usable_listings or self.named_advertisers)

    @property
    def bad_responses(self) -> int:
        """The number of invalid or failed responses, which carry no delivery data."""
        return self.invalid_responses + self.failed_responses

    @property
    def status(self) -> str:
        """The run status: `success`, `partial` or `error`.

        `error` if no advertisers are known or all responses were bad; otherwise `partial` if any
        listing or response was unusable or pagination was truncated.
        """
        usable_responses = self.ok_responses + self.empty_responses
        if not self.knows_advertisers or (self.bad_responses and not usable_responses):
            return "error"
        num_failures = (
            self.unusable_listings + self.bad_responses + self.unfinished_requests
        )
        return "partial" if num_failures else "success"


@dataclass(frozen=True)
class ParsedRuns:
    """The parsed listings and records of one or more runs."""

    listings: DataFrame
    records: DataFrame

    def of_run(self, run_id: int) -> ParsedRuns:
        """Filter the listings and records to a single run."""
        matches_run = F.col("run_id") == run_id
        return ParsedRuns(
            self.listings.filter(matches_run), self.records.filter(matches_run)
        )

    def staged(self) -> DataFrame:
        """Return the in-scope records as fact rows with `PRECEDENCE_COLUMN`.

        A record is in scope if it is valid and within its run's advertiser listing and sync window.
        """
        precedence = F.struct(*RUN_ORDER, *FETCH_ORDER).alias(PRECEDENCE_COLUMN)
        facts_df = add_load_metadata(
            self.records.filter("in_scope"), F.col("requested_at")
        )
        return facts_df.select(*FACT_COLUMNS, precedence)

    def unsound(self) -> DataFrame:
        """Return the invalid records to quarantine."""
        return unsound_records(self.records)

    def counts(self) -> Mapping[int, RunCounts]:
        """Return counts keyed by `run_id`, defaulting to zeros for runs with no landed data."""
        truncated_count = F.count_if(
            is_first_response_row() & is_pagination_truncated()
        )
        aggregates = F.struct(
            zero_if_null(F.sum("usable_listings")).alias("usable_listings"),
            zero_if_null(F.sum("unusable_listings")).alias("unusable_listings"),
            *status_count_aggregates(is_first_response_row()),
            F.count_if("in_scope").alias("staged_records"),
            F.count_if(is_invalid_record()).alias("unsound_records"),
            zero_if_null(F.sum("named_advertisers")).alias("named_advertisers"),
            (zero_if_null(F.sum("unfinished_listings")) + truncated_count).alias(
                "unfinished_requests"
            ),
        )
        combined_df = self.records.unionByName(self.listings, allowMissingColumns=True)
        run_counts = combined_df.groupBy("run_id").agg(aggregates).collect()
        return defaultdict(
            RunCounts, {run_id: RunCounts(**row.asDict()) for run_id, row in run_counts}
        )


def _get_run_advertisers(landing: DataFolder, run_ids: list[int]) -> DataFrame:
    """Combine `aggregate_listing_counts` with advertisers specified in place of a listing."""
    listed_df = aggregate_listing_counts(
        landing.read_runs("advertiser_listings", run_ids)
    )
    listed_df = listed_df.withColumn("named_advertisers", F.lit(0))
    if not landing.location("named_advertisers").exists():
        return listed_df
    named_df = landing.read_runs("named_advertisers", run_ids)
    return (
        listed_df.unionByName(named_df.withColumn("named_advertisers", F.lit(1)), True)
        .groupBy(*named_df.columns)
        .agg(
            *(
                F.max(name).alias(name)
                for name in listed_df.columns
                if name not in named_df.columns
            )
        )
    )


@contextmanager
def triage(
    requests: Sequence[SyncRequest], landing: DataFolder
) -> Iterator[ParsedRuns]:
    """Parse the landed data for the given runs. The result is readable until the context exits."""
    spark = landing.spark
    run_ids = [request.run_id for request in requests]
    windows_df = fill_request_defaults(requests_to_df(spark, requests))
    # Safe to broadcast: four fixed-width columns and at most `MAX_REQUESTS` rows.
    runs_df = F.broadcast(windows_df.select(*RUN_ORDER, "date_from", "date_to"))
    # A run's response bodies sit in few input splits, and shuffling is far cheaper than parsing.
    responses_df = repartition_without_coalescing(
        landing.read_runs("insight_responses", run_ids), "response_id"
    )
    with temporary_folder(spark, "triage") as temp_dir:
        listings_df = materialize(
            _get_run_advertisers(landing, run_ids), temp_dir / "listings"
        )
        records_df = (
            explode_records(responses_df, [*DATA_COLUMNS, "advertiser_id"])
            .join(runs_df, "run_id")
            .transform(flag_listed, listings_df)
            .withColumn(
                "in_scope", is_valid_record() & F.col("listed") & is_in_sync_window()
            )
        )
        # A partitioned write adds a sort, which is only worthwhile if runs are read individually.
        partition_columns = ["run_id"] if len(run_ids) > 1 else []
        yield ParsedRuns(
            listings_df,
            materialize(records_df, temp_dir / "records", partition_columns),
        )
