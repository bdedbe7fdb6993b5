"""Stubs for the reporting service that replay recorded responses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.keyed import repartition_without_coalescing, lookup_join
from adledger.operators.requests import RequestLimits
from adledger.sources.graphql import LISTING_OPERATION, GraphQLOperation
from adledger.sources.inputs import DataFolder
from adledger.sources.transport import TransportResponse, Transport

# Replay has no request latency, so an interrupted batch is cheap to redo and batches can be large.
RECORDED_REQUESTS_PER_BATCH = 1_000_000

# Target on-disk size of the responses per task. They are about 20 times larger in memory.
_STORED_BYTES_PER_TASK = 4 * 2**20


@dataclass(frozen=True)
class RecordedService:
    """Serves requests by joining them to the responses recorded by earlier runs.

    A request matches responses from the same run that share any of its advertisers. With
    `any_run`, it matches such responses from every run with an overlapping date range, since the
    live service returns the same data regardless of the run.
    """

    recording: DataFolder
    limits: RequestLimits = RequestLimits(delivery=RECORDED_REQUESTS_PER_BATCH)
    any_run: bool = False

    def listings(self, runs_df: DataFrame) -> DataFrame:
        """Return the recorded listings for the given runs."""
        return lookup_join(self.recording.listings(), runs_df, ["run_id"], "left_semi")

    def insights(self, requests_df: DataFrame) -> DataFrame:
        """Return the responses that match any request, deduplicated per requesting run.

        A shuffle hash join avoids sorting the response bodies, and the partition count scales
        with the size of the recording.
        """

        def explode_advertisers(df: DataFrame, *extra_cols: str) -> DataFrame:
            advertiser_id = F.explode("advertiser_ids").alias("advertiser_id")
            return df.select(
                "run_id", "date_from", "date_to", advertiser_id, *extra_cols
            )

        overlap_sql = "greatest(had.date_from, asks.date_from) <= least(had.date_to, asks.date_to)"
        in_scope = F.expr(overlap_sql if self.any_run else "had.run_id = asks.run_id")
        same_advertiser = F.col("had.advertiser_id") == F.col("asks.advertiser_id")
        responses_df = self.recording.responses()
        matched_ids_df = (
            explode_advertisers(responses_df, "response_id")
            .alias("had")
            .join(
                explode_advertisers(requests_df).alias("asks").hint("merge"),
                same_advertiser & in_scope,
            )
            .select("response_id", "asks.run_id")
            .distinct()
        )
        if not self.any_run:
            run_ids_df = F.broadcast(requests_df.select("run_id").distinct())
            responses_df = responses_df.join(run_ids_df, "run_id", "left_semi")
        min_partitions = (
            self.recording.location("insight_responses").size()
            // _STORED_BYTES_PER_TASK
        )
        repartitioned_df = repartition_without_coalescing(
            responses_df.drop("run_id"), "response_id", at_least=min_partitions
        )
        return repartitioned_df.join(matched_ids_df.hint("shuffle_hash"), "response_id")


@dataclass(frozen=True)
class RecordedPages:
    """Account provider that replays a data folder's `listing_pages` and `insight_pages`.

    Each request is joined to its own pages, so a task holds only one request's pages at a time.
    If a page was recorded twice, the first copy is used. A missing page yields no response.
    """

    data_dir: str

    def of_runs(self, runs_df: DataFrame) -> DataFrame:
        """Return the accounts that have a recorded listing page in each run."""
        pages_df = DataFolder(runs_df.sparkSession, self.data_dir).read("listing_pages")
        return (
            pages_df.select("run_id", "account_id")
            .distinct()
            .join(runs_df, "run_id", "left_semi")
        )

    def equip(self, requests_df: DataFrame, operation: GraphQLOperation) -> DataFrame:
        """Add the recorded `pages` column. Pages of bulk requests have a null `advertiser_id`."""
        input_name = "listing_pages"
        join_keys = ["run_id", "account_id"]
        if operation != LISTING_OPERATION:
            input_name = "insight_pages"
            join_keys = [*join_keys, "advertiser_id"]
            advertiser_id = F.when(~F.col("use_bulk"), F.get("advertiser_ids", 0))
            requests_df = requests_df.withColumn("advertiser_id", advertiser_id)
        page_struct = F.struct(
            "page_id", "after_cursor", "http_status", "body", "error"
        )
        grouped = (
            DataFolder(requests_df.sparkSession, self.data_dir)
            .read(input_name)
            .groupBy(*join_keys)
        )
        pages_df = grouped.agg(
            F.sort_array(F.collect_list(page_struct), asc=False).alias("pages")
        )
        return lookup_join(requests_df, pages_df, join_keys)

    def transport(self, request: dict) -> Transport:
        """Return a transport that looks up the recorded page for each cursor."""
        responses_by_cursor = {
            page["after_cursor"]: TransportResponse(
                page["http_status"], page["body"], page["error"]
            )
            for page in request["pages"] or ()
        }
        return lambda _query, variables: responses_by_cursor.get(
            variables["after"], TransportResponse(None, None)
        )


def get_recorded_requests(insight_pages_df: DataFrame) -> DataFrame:
    """Return the distinct requests that have a recorded page.

    Date ranges and the advertisers of bulk requests cannot be recovered from the pages.
    """
    return insight_pages_df.select(
        "run_id",
        "account_id",
        F.isnull("advertiser_id").alias("use_bulk"),
        F.array_compact(F.array("advertiser_id")).alias("advertiser_ids"),
        *(F.lit(None).cast("date").alias(name) for name in ("date_from", "date_to")),
    ).distinct()
