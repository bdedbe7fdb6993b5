"""Streaming aggregation of delivery events into daily counts and cost per ad."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.dates import DEFAULT_DAYS_BACK, to_epoch_hour, to_utc_date
from adledger.operators.events import additive_metrics, with_event_date
from adledger.operators.keyed import has_fact_key
from adledger.plans.parallel import run_concurrently
from adledger.schemas import KEY_COLUMNS
from adledger.sources.layout import Layout
from adledger.sources.tables import Table
from adledger.sources.warehouse import Dataset
from adledger.streaming.launch import build_stream_writer
from adledger.streaming.totals import add_to_totals

LEDGER_TABLE = "counted_events"
AD_DAYS_TABLE = "event_ad_days"

_LEDGER_COLUMNS = (
    "event_id",
    *KEY_COLUMNS,
    "event_type",
    "cost",
    "received_on",
    "received_hour",
)


def apply_events(
    events: DataFrame,
    batch_id: int,
    dataset: Dataset,
    days_back: int = DEFAULT_DAYS_BACK,
) -> None:
    """Aggregate a micro-batch's new events into `event_ad_days`. Batch ids must be increasing.

    Events that arrive more than `days_back` days after their event date, or that have a null ad
    id or timestamp, are written to `quarantine_streamed_events`.
    """
    is_too_late = F.datediff("received_on", "date") > days_back
    validated_df = (
        with_event_date(events)
        .withColumn("received_on", to_utc_date("received_at"))
        .withColumn(
            "reason", F.when(~has_fact_key(), "null_key").when(is_too_late, "too_late")
        )
    )
    is_valid = F.col("reason").isNull()

    def update_totals() -> None:
        ledger = dataset.table(
            LEDGER_TABLE, Layout("received_on", dataset.layout.grain)
        )
        new_events = _append_new_events(validated_df.filter(is_valid), batch_id, ledger)
        increments = new_events.groupBy(*KEY_COLUMNS).agg(*additive_metrics())
        add_to_totals(
            dataset.table(AD_DAYS_TABLE, dataset.layout),
            increments,
            KEY_COLUMNS,
            batch_id,
        )

    run_concurrently(
        dataset.spark,
        update_totals,
        lambda: dataset.quarantine(
            "streamed_events", validated_df.filter(~is_valid), batch_id
        ),
    )


def _append_new_events(events: DataFrame, batch_id: int, ledger: Table) -> DataFrame:
    """Append unseen events to the ledger and return all ledger rows for this batch id.

    Duplicates of an event share the same `received_at`, so deduplication only scans the ledger
    for the arrival hours in this batch, regardless of how old the event timestamps are.
    """
    events = events.withColumn("received_hour", to_epoch_hour("received_at"))
    partitions, hours = events.select(
        F.collect_set(ledger.layout().part()), F.collect_set("received_hour")
    ).first()
    in_batch_hours = F.col("received_hour").isin(hours)

    new_events = events.select(*_LEDGER_COLUMNS).distinct()
    if ledger.exists():
        new_events = new_events.join(
            ledger.read(partitions).filter(in_batch_hours), "event_id", "left_anti"
        )
    entries = new_events.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    ledger.append(entries)
    return ledger.read(partitions).filter(F.col("batch_id") == batch_id)


def start_ad_day_rollup(
    events: DataFrame,
    dataset: Dataset,
    interval: str | None = None,
    days_back: int = DEFAULT_DAYS_BACK,
) -> StreamingQuery:
    """Start a query that updates `event_ad_days`, deduplicating within and across batches."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_events(batch_df, batch_id, dataset, days_back)

    return (
        build_stream_writer(events, dataset, "ad_day_rollup", interval)
        .foreachBatch(process_batch)
        .start()
    )
