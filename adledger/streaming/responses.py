"""Streaming jobs that consume landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adledger.operators.ingest_audit import count_responses_by_hour
from adledger.operators.keyed import repartition_without_coalescing, get_latest_per_key
from adledger.operators.records import (
    FETCH_ORDER,
    is_valid_record,
    is_invalid_record,
    add_load_metadata,
    explode_records,
    unsound_records,
)
from adledger.operators.responses import EMPTY
from adledger.plans.merge import merge_persisted_batch
from adledger.plans.parallel import run_concurrently
from adledger.schemas import DATA_COLUMNS, KEY_COLUMNS
from adledger.sources.inputs import create_local_df
from adledger.sources.scratch import observe_metrics, stash_measured, temporary_folder
from adledger.sources.warehouse import Dataset
from adledger.streaming.launch import build_stream_writer
from adledger.streaming.totals import add_to_totals

APPLIED_TABLE = "ads_applied_fetches"
BATCH_TABLE = "ads_streamed_batch"
RECORD_LOG_TABLE = "record_log"
HEALTH_TABLE = "response_health"


def apply_responses(responses: DataFrame, batch_id: int, dataset: Dataset) -> None:
    """Upsert a batch's valid records into the history, unless a later fetch is already applied.

    `ads_applied_fetches` tracks the fetch order of the applied record for each key. Both tables
    are merged from `ads_streamed_batch`, which stages the records to upsert.
    """
    layout = dataset.history.layout()
    applied_table = dataset.table(APPLIED_TABLE, layout)
    batch_table = dataset.table(BATCH_TABLE)
    with dataset.exclusive(), temporary_folder(dataset.spark, "responses") as temp_dir:
        records, metrics = stash_measured(
            # A batch has few, skewed files, and shuffling a body is cheaper than parsing it.
            explode_records(repartition_without_coalescing(responses, "response_id")),
            temp_dir / "records",
            parts=F.collect_set(F.when(is_valid_record(), layout.part())),
        )

        def upsert_records() -> None:
            valid_df = records.filter(is_valid_record()).select(
                *DATA_COLUMNS, *FETCH_ORDER
            )
            latest_df = get_latest_per_key(valid_df, KEY_COLUMNS, FETCH_ORDER)
            if applied_table.exists():
                latest_df = _drop_superseded_records(
                    latest_df, applied_table.read(metrics["parts"])
                )
            facts = add_load_metadata(latest_df, F.col("fetched_at"))
            facts, observation = observe_metrics(
                facts, parts=F.collect_set(layout.part())
            )
            batch_table.replace(facts, in_place=True)
            if partitions := observation.get["parts"]:
                run_concurrently(
                    dataset.spark,
                    lambda: merge_persisted_batch(
                        dataset.history, batch_table, partitions
                    ),
                    lambda: merge_persisted_batch(
                        applied_table,
                        batch_table,
                        partitions,
                        [*KEY_COLUMNS, *FETCH_ORDER],
                    ),
                )

        run_concurrently(
            dataset.spark,
            upsert_records,
            lambda: dataset.quarantine(
                "streamed_records", unsound_records(records), batch_id
            ),
        )


def _drop_superseded_records(records: DataFrame, applied_df: DataFrame) -> DataFrame:
    """Drop records older than the applied fetch. Ties are kept so a partial batch can be retried."""
    fetch_position = F.struct(*FETCH_ORDER)
    applied_positions = applied_df.select(
        *KEY_COLUMNS, fetch_position.alias("applied")
    ).hint("merge")
    is_current = F.col("applied").isNull() | (fetch_position >= F.col("applied"))
    return (
        records.join(applied_positions, list(KEY_COLUMNS), "left")
        .filter(is_current)
        .drop("applied")
    )


def start_history_sync(
    responses: DataFrame, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each key's last fetched record, regardless of arrival order."""
    writer = build_stream_writer(responses, dataset, "history_sync", interval)
    return writer.foreachBatch(
        lambda batch_df, batch_id: apply_responses(batch_df, batch_id, dataset)
    ).start()


def start_record_log(
    responses: DataFrame, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Append every record to the table `record_log` exactly once; see `read_record_log`.

    Quarantined rows go to two extra partitions of the same file sink, so bodies are parsed once
    and a batch's valid and rejected rows become visible in one commit.
    """
    kind = (
        F.when(is_valid_record(), "sound")
        .when(is_invalid_record(), "unsound")
        .otherwise("bad_response")
    )
    log_df = (
        explode_records(responses)
        .filter(F.col("status") != EMPTY)
        .withColumn("kind", kind)
    )
    table = dataset.table(RECORD_LOG_TABLE)
    if not table.exists():
        table.create(create_local_df(dataset.spark, [], log_df.schema))
    writer = build_stream_writer(log_df, dataset, "record_log", interval)
    return writer.format("parquet").partitionBy("kind").start(str(table.data))


def read_record_log(dataset: Dataset, kind: str = "sound") -> DataFrame:
    """Return logged rows of one kind: `sound` (valid), `unsound` (invalid) or `bad_response`."""
    return (
        dataset.table(RECORD_LOG_TABLE)
        .read()
        .filter(F.col("kind") == kind)
        .drop("kind")
    )


def start_health_watch(
    responses: DataFrame, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates hourly counts in `response_health`, with no lateness cutoff."""

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(
            dataset.table(HEALTH_TABLE),
            count_responses_by_hour(batch_df),
            ["hour_start"],
            batch_id,
        )

    if not dataset.table(HEALTH_TABLE).exists():
        update_counts(create_local_df(dataset.spark, [], responses.schema), batch_id=-1)
    return (
        build_stream_writer(responses, dataset, "health_watch", interval)
        .foreachBatch(update_counts)
        .start()
    )


def read_health(dataset: Dataset) -> DataFrame:
    """Return the stored hourly counts, with the fraction of invalid and failed responses."""
    bad_count = F.col("invalid_responses") + F.col("failed_responses")
    bad_share = bad_count / (
        F.col("ok_responses") + F.col("empty_responses") + bad_count
    )
    return (
        dataset.table(HEALTH_TABLE)
        .read()
        .drop("batch_id")
        .withColumn("bad_share", bad_share)
    )
