"""Sync request and run result dataclasses, and their DataFrame conversions."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adledger import schemas
from adledger.functions.dates import DEFAULT_DAYS_BACK
from adledger.operators.runs import RUN_ORDER, fill_request_defaults
from adledger.sources.inputs import create_local_df

# Requests are held on the driver to orchestrate jobs, so larger batches are rejected.
MAX_REQUESTS = 100_000

_EPOCH = datetime.fromtimestamp(0, UTC)
_MICROSECOND = timedelta(microseconds=1)

_RESULTS_SCHEMA = """
    run_id BIGINT, project_id STRING, dataset_id STRING, days_back INT, use_bulk BOOLEAN,
    date_from DATE, date_to DATE, status STRING, records_synced BIGINT, merged BOOLEAN,
    staging_rows BIGINT, history_rows BIGINT, message STRING,
    finished_at TIMESTAMP, duration_seconds DOUBLE
"""


@dataclass(frozen=True)
class SyncRequest:
    """Parameters of a sync run. Defaults to a bulk sync of the last 30 days into `raw_ads`.

    `first_day` and `last_day` override the bounds of the sync window. They do not affect the
    load timestamp, which is always `requested_at`.
    """

    days_back: int = DEFAULT_DAYS_BACK
    use_bulk: bool = True
    dataset_id: str = schemas.DEFAULT_DATASET
    project_id: str | None = None
    requested_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    run_id: int = field(default_factory=time.time_ns)
    first_day: date | None = None
    last_day: date | None = None

    def __post_init__(self):
        if self.requested_at.tzinfo is None:
            raise ValueError("requested_at needs a time zone")

    @property
    def date_to(self) -> date:
        """The end date of the sync window, inclusive."""
        return self.last_day or self.requested_at.astimezone(UTC).date()

    @property
    def date_from(self) -> date:
        """The start date of the sync window; later than `date_to` if `days_back` is negative."""
        ordinal = self.date_to.toordinal() - self.days_back
        return self.first_day or date.fromordinal(
            min(max(ordinal, 1), date.max.toordinal())
        )


@dataclass(frozen=True)
class RunResult:
    """The result of a sync run. `status` is `success`, `partial` or `error`.

    `staging_rows` and `history_rows` are the table row counts after the run, or None if it failed.
    `history_rows` is also None unless the count was requested.
    """

    run_id: int
    project_id: str | None
    dataset_id: str
    days_back: int
    use_bulk: bool
    date_from: date
    date_to: date
    status: str
    message: str
    finished_at: datetime
    duration_seconds: float
    records_synced: int = 0
    merged: bool = False
    staging_rows: int | None = None
    history_rows: int | None = None

    @classmethod
    def of(
        cls, request: SyncRequest, started_at: datetime, **result_fields
    ) -> RunResult:
        """Build the result for a request, using the current time as `finished_at`."""
        now = datetime.now(UTC)
        options = {
            name: v
            for name, v in asdict(request).items()
            if name in cls.__annotations__
        }
        return cls(
            **options,
            date_from=request.date_from,
            date_to=request.date_to,
            finished_at=now,
            duration_seconds=(now - started_at).total_seconds(),
            **result_fields,
        )


def _check_request_limit(requests: Sequence[SyncRequest]) -> None:
    if len(requests) > MAX_REQUESTS:
        raise ValueError(
            f"more than {MAX_REQUESTS} sync requests; serve them in portions"
        )


def requests_to_df(spark: SparkSession, requests: Sequence[SyncRequest]) -> DataFrame:
    """Convert up to `MAX_REQUESTS` requests to a DataFrame with the `schemas.REQUESTS` schema."""
    _check_request_limit(requests)
    return create_local_df(spark, [*map(asdict, requests)], schemas.REQUESTS)


def results_to_df(spark: SparkSession, results: Sequence[RunResult]) -> DataFrame:
    """Convert run results to a DataFrame with the `sync_runs` table schema."""
    return create_local_df(
        spark, [*map(asdict, results)], StructType.fromDDL(_RESULTS_SCHEMA)
    )


def _collect_requests(requests_df: DataFrame) -> list[SyncRequest]:
    """Collect requests to the driver, with defaults filled in.

    Timestamps are collected as epoch microseconds because `collect` converts them to local time.
    """
    df = fill_request_defaults(requests_df).withColumn(
        "requested_at", F.unix_micros("requested_at")
    )
    return [
        SyncRequest(
            **row.asDict() | {"requested_at": _EPOCH + row.requested_at * _MICROSECOND}
        )
        for row in df.select(*schemas.REQUESTS.names).collect()
    ]


def read_requests(requests_df: DataFrame) -> list[SyncRequest]:
    """Return the requests in a requests table in run order, with defaults filled in."""
    requests = _collect_requests(
        requests_df.orderBy(*RUN_ORDER).limit(MAX_REQUESTS + 1)
    )
    _check_request_limit(requests)
    return requests


def get_latest_request(requests_df: DataFrame) -> SyncRequest | None:
    """Return the latest request in run order, or None if the table is empty."""
    requests = _collect_requests(requests_df.orderBy(*map(F.desc, RUN_ORDER)).limit(1))
    return requests[0] if requests else None
