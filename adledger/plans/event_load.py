"""Load the history from raw ad delivery events instead of the service's daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.events import enrich_with_catalog, aggregate_daily_metrics
from adledger.operators.keyed import all_not_null
from adledger.operators.records import add_load_metadata
from adledger.plans.merge import merge_persisted_batch
from adledger.plans.parallel import run_concurrently
from adledger.schemas import EVENT_SOURCE, FACT_COLUMNS
from adledger.sources.scratch import stash_measured, temporary_folder
from adledger.sources.warehouse import Dataset


def load_events(events: DataFrame, catalog: DataFrame, dataset: Dataset) -> int:
    """Aggregate events into ad-day facts, stage and merge them, and return the merged row count.

    The load timestamp is the latest `received_at`, which makes the job idempotent. Events with a
    null `ad_id` or `event_ts` go to `quarantine_events`, and facts for ads that cannot be resolved
    in the catalog go to `quarantine_event_facts`.
    """
    spark = dataset.spark
    [load_id] = events.select(F.unix_micros(F.max("received_at"))).first()
    if load_id is None:
        return 0
    null_key_events = events.filter(~all_not_null("ad_id", "event_ts")).withColumn(
        "reason", F.lit("null_key")
    )
    enriched = enrich_with_catalog(aggregate_daily_metrics(events), catalog)
    is_valid = F.col("reason").isNull()

    with dataset.exclusive(), temporary_folder(spark, "events") as temp_dir:
        facts, stats = stash_measured(
            add_load_metadata(
                enriched, F.timestamp_micros(F.lit(load_id)), EVENT_SOURCE
            ),
            temp_dir,
            rows=F.count_if(is_valid),
            parts=F.collect_set(F.when(is_valid, dataset.history.layout().part())),
        )

        def stage_and_merge() -> None:
            if stats["rows"]:
                dataset.staging.replace(
                    facts.filter(is_valid).select(*FACT_COLUMNS), in_place=True
                )
                merge_persisted_batch(dataset.history, dataset.staging, stats["parts"])

        run_concurrently(
            spark,
            stage_and_merge,
            lambda: dataset.quarantine("events", null_key_events, load_id),
            lambda: dataset.quarantine("event_facts", facts.filter(~is_valid), load_id),
        )
    return stats["rows"]
