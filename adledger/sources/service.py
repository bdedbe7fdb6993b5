"""Client for the reporting service that runs paginated requests on the executors."""

from __future__ import annotations

import secrets
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from itertools import chain, repeat
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from adledger import schemas
from adledger.operators.requests import RequestLimits
from adledger.sources.graphql import (
    CONTINUED,
    INSIGHTS_OPERATION,
    LISTING_OPERATION,
    RETRIED,
    GraphQLOperation,
)
from adledger.sources.shipping import prepare_workers
from adledger.sources.transport import TransportResponse, Transport

DEFAULT_CONNECTIONS = 8

# A task flushes its buffered pages when their total body length or their count reaches its limit.
_MAX_BATCH_CHARS = 4 * 2**20
_MAX_BATCH_PAGES = 256


class Service(Protocol):
    """Serves a sync's requests. Both methods are lazy, so materialize each result once."""

    limits: RequestLimits

    def listings(self, runs_df: DataFrame) -> DataFrame:
        """Return the advertiser listings for each `run_id`, with schema `schemas.LISTINGS`."""

    def insights(self, requests_df: DataFrame) -> DataFrame:
        """Return responses to the output of `plan_requests`, with schema `schemas.RESPONSES`."""


class AccountProvider(Protocol):
    """Provides the accounts that a fetch uses and the transport for each request."""

    def of_runs(self, runs_df: DataFrame) -> DataFrame:
        """Return the (`run_id`, `account_id`) pairs to list advertisers for."""

    def equip(self, requests_df: DataFrame, operation: GraphQLOperation) -> DataFrame:
        """Enrich the requests with any additional columns that `transport` needs."""

    def transport(self, request: dict) -> Transport:
        """Return the transport for one row of `equip` output. Runs on an executor."""


@dataclass(frozen=True)
class AccountTransports:
    """Maps account IDs to transports. Requests without an account use the first transport."""

    transports: Mapping[int, Transport]

    def of_runs(self, runs_df: DataFrame) -> DataFrame:
        """Pair every run with every account."""
        account_ids = F.lit(list(self.transports)).cast("array<bigint>")
        return runs_df.select("run_id", F.explode(account_ids).alias("account_id"))

    def equip(self, requests_df: DataFrame, operation: GraphQLOperation) -> DataFrame:
        """Return the requests unchanged."""
        return requests_df

    def transport(self, request: dict) -> Transport:
        """Return the transport for the request's account."""
        account_id = request.get("account_id")
        return self.transports[
            next(iter(self.transports)) if account_id is None else account_id
        ]


@dataclass(frozen=True)
class LiveService:
    """Fetches all pages of every request, using `connections` concurrent tasks.

    Tasks are staggered and rate limited so that together they average at most one page per
    `pause_seconds`. Each page becomes a row whose `walk` column holds its pagination status.
    Transport exceptions are captured in the `error` column and do not affect other requests. If a
    task is lost, its requests are resent, which is safe because they are read-only.

    Transient failures are retried up to `retries` times per page with exponential backoff. Every
    attempt becomes a row, so the failures remain visible to the audits.
    """

    transport: Transport | AccountProvider
    pause_seconds: float = 1.0
    connections: int = DEFAULT_CONNECTIONS
    limits: RequestLimits = RequestLimits()
    retries: int = 0

    def __post_init__(self):
        if self.connections < 1 or self.pause_seconds < 0 or self.retries < 0:
            raise ValueError(
                "connections must be at least 1, and pause and retries at least 0"
            )

    @property
    def _accounts(self) -> AccountProvider:
        return (
            AccountTransports({0: self.transport})
            if callable(self.transport)
            else self.transport
        )

    def listings(self, runs_df: DataFrame) -> DataFrame:
        """Return one listing row per run, account, page and attempt."""
        variables = {"limit": self.limits.listing}
        return self._ask(
            self._accounts.of_runs(runs_df),
            LISTING_OPERATION,
            lambda _: variables,
            schemas.LISTINGS,
        )

    def insights(self, requests_df: DataFrame) -> DataFrame:
        """Return one response row per request, page and attempt."""

        def build_variables(request: dict) -> dict:
            return {
                "advertisers": request["advertiser_ids"],
                "first": str(request["date_from"]),
                "last": str(request["date_to"]),
                "limit": self.limits.page,
            }

        return self._ask(
            requests_df, INSIGHTS_OPERATION, build_variables, schemas.RESPONSES
        )

    def _walk(
        self, transport: Transport, operation: GraphQLOperation, variables: dict
    ) -> Iterator[dict]:
        """Paginate one request, yielding each response with the cursor sent and `walk` status."""
        cursor, seen_cursors, attempt = None, {None}, 0
        while True:
            response = _send_request(
                transport, operation.query, variables | {"after": cursor}
            )
            if response.is_transient and attempt < self.retries:
                page_status, next_cursor = RETRIED, cursor
            elif response.http_status is None:
                page_status, next_cursor = "no_answer", None
            elif response.http_status >= HTTPStatus.BAD_REQUEST:
                page_status, next_cursor = "http_error", None
            else:
                page_status, next_cursor = operation.next_step(
                    response.body, seen_cursors
                )
            yield response._asdict() | {
                "after_cursor": _sanitize_utf8(cursor),
                "walk": page_status,
            }
            if page_status not in (RETRIED, CONTINUED):
                return
            cursor = next_cursor
            attempt = attempt + 1 if page_status == RETRIED else 0
            seen_cursors.add(cursor)
            time.sleep(self.pause_seconds * self.connections * 2**attempt)

    def _ask(
        self,
        requests_df: DataFrame,
        operation: GraphQLOperation,
        build_variables: Callable[[dict], dict],
        schema: StructType,
    ) -> DataFrame:
        prepare_workers(requests_df.sparkSession)
        arrow_schema = to_arrow_schema(schema)
        id_column = schema.names[0]
        accounts = self._accounts

        def fetch_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
            delay_factors = chain(
                [TaskContext.get().partitionId()], repeat(self.connections)
            )
            for request, delay_factor in zip(
                _iter_rows(batches), delay_factors, strict=False
            ):
                time.sleep(self.pause_seconds * delay_factor)
                request["request_id"] = secrets.randbits(63)
                request_fields = {name: request.get(name) for name in schema.names}
                for page in self._walk(
                    accounts.transport(request), operation, build_variables(request)
                ):
                    fetch_metadata = {
                        id_column: secrets.randbits(63),
                        "fetched_at": datetime.now(UTC),
                    }
                    yield request_fields | page | fetch_metadata

        repartitioned_df = accounts.equip(requests_df, operation).repartition(
            self.connections
        )
        return repartitioned_df.mapInArrow(
            lambda batches: _to_record_batches(fetch_pages(batches), arrow_schema),
            schema,
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Convert rows to dicts lazily, since each may carry a large payload for its transport."""
    for batch in batches:
        yield from (row.as_py() for row in batch.to_struct_array())


def _sanitize_utf8(text: str | None) -> str | None:
    """Replace lone surrogates, which cannot be encoded as UTF-8."""
    return None if text is None else text.encode(errors="replace").decode()


def _send_request(
    transport: Transport, query: str, variables: dict
) -> TransportResponse:
    try:
        status, body, error = TransportResponse(*transport(query, variables))
        return TransportResponse(
            None if status is None else int(status),
            _sanitize_utf8(body),
            _sanitize_utf8(error),
        )
    except Exception as error:
        return TransportResponse(
            None, None, _sanitize_utf8(f"{type(error).__name__}: {error}")
        )


def _to_record_batches(
    pages: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for page in pages:
        buffer.append(page)
        buffered_chars += len(page["body"] or "")
        if buffered_chars >= _MAX_BATCH_CHARS or len(buffer) == _MAX_BATCH_PAGES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
