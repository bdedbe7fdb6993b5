"""Streaming campaign summary over archive rows, where restatements replace earlier values."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adledger.functions.kpis import TOTAL_COLUMNS
from adledger.operators.keyed import has_fact_key, get_latest_per_key
from adledger.operators.reports import SUMMARY_KEYS
from adledger.operators.restatements import VERSION_ORDER
from adledger.plans.maintenance import refresh_summary
from adledger.schemas import KEY_COLUMNS
from adledger.sources.warehouse import Dataset
from adledger.streaming.launch import build_stream_writer

VERSIONS_TABLE = "latest_versions"
LIVE_SUMMARY_TABLE = "live_campaign_summary"

_VERSION_COLUMNS = ("ad_id", *SUMMARY_KEYS, *TOTAL_COLUMNS.values(), *VERSION_ORDER)


def apply_archive_rows(batch_df: DataFrame, dataset: Dataset) -> None:
    """Upsert archive rows into `latest_versions` and refresh the affected summary partitions."""
    versions = dataset.table(VERSIONS_TABLE, dataset.layout)

    def merge_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing_df.unionByName(incoming_df), KEY_COLUMNS, VERSION_ORDER
        )

    write_result = versions.absorb(
        batch_df.filter(has_fact_key()).select(*_VERSION_COLUMNS), merge_latest
    )
    refresh_summary(versions, dataset, write_result.parts, LIVE_SUMMARY_TABLE)


def start_campaign_summary(
    archive: DataFrame, dataset: Dataset, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_campaign_summary` from each key's latest version, in any arrival order."""
    # Spark cannot prune scan columns from inside foreachBatch, so select them up front.
    writer = build_stream_writer(
        archive.select(*_VERSION_COLUMNS), dataset, "campaign_summary", interval
    )
    return writer.foreachBatch(
        lambda batch_df, _: apply_archive_rows(batch_df, dataset)
    ).start()
