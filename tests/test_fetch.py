"""Tests for fetching through a transport. No test uses the network; hosts and keys are fake."""

import http.client
import json
import time
from dataclasses import replace
from itertools import pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest

from adledger.operators import requests
from adledger.operators.gaps import find_gaps
from adledger.operators.requests import RequestLimits
from adledger.operators.runs import fill_request_defaults
from adledger.plans.fetch import fetch_runs
from adledger.plans.parallel import run_concurrently
from adledger.plans.requests import SyncRequest, read_requests, requests_to_df
from adledger.plans.sync import sync
from adledger.queries.syncs import fetch_live_insights
from adledger.sources import graphql
from adledger.sources.inputs import DataFolder
from adledger.sources.recorded import RecordedService
from adledger.sources.service import LiveService
from adledger.sources.transport import API_KEY_ENV_VAR, TransportResponse, HttpTransport
from tests.builders import (
    at,
    collect_multiset,
    costs,
    day,
    collect_dicts,
    fact,
    fake_transport,
    frame,
    listing,
    listing_body,
    response,
    write_data_folder,
)

REQUEST = SyncRequest(days_back=3, requested_at=at(10), run_id=1)


@pytest.fixture
def landing(spark, tmp_path):
    return DataFolder(spark, tmp_path / "landing")


@pytest.mark.parametrize(("use_bulk", "requests_sent"), [(True, 1), (False, 3)])
def test_bulk_and_non_bulk_syncs_match(
    landing, warehouse, dataset, use_bulk, requests_sent
):
    service = LiveService(
        fake_transport("v1", "v2", "v1", "idle", None), 0, connections=2
    )
    request = replace(REQUEST, use_bulk=use_bulk)
    assert sync(request, landing, warehouse, service).status == "success"
    assert costs(dataset.history) == {
        (f"ad of {advertiser}", day(n), 5): 1
        for advertiser in ("v1", "v2")
        for n in (7, 10)
    }
    assert landing.responses().count() == requests_sent
    assert read_requests(landing.requests()) == [request]


def test_failed_requests_are_recorded_without_affecting_other_batches(landing):
    transport = fake_transport("refused", "s1", "timeout", "u1", "v1")
    fetch_runs(
        LiveService(transport, 0, limits=RequestLimits(advertisers=2)),
        [REQUEST],
        landing,
    )
    statuses = {
        tuple(r["advertiser_ids"]): r["http_status"]
        for r in collect_dicts(landing.responses())
    }
    assert statuses == {("refused", "s1"): 429, ("timeout", "u1"): None, ("v1",): 200}


def test_transient_failures_are_retried_and_every_attempt_is_recorded(landing):
    base_transport = fake_transport("flaky", "forbidden", "refused")
    failures = [TransportResponse(None, None), TransportResponse(503, "later")]

    def transport(query, variables):
        advertisers = variables.get("advertisers")
        if advertisers == ["flaky"] and failures:
            return failures.pop()
        return (
            TransportResponse(403, "no")
            if advertisers == ["forbidden"]
            else base_transport(query, variables)
        )

    service = LiveService(transport, pause_seconds=0.05, connections=1, retries=3)
    fetch_runs(service, [replace(REQUEST, use_bulk=False)], landing)
    rows = collect_dicts(landing.responses().orderBy("fetched_at"))

    def get_attempts(advertiser, column="http_status"):
        return [row[column] for row in rows if row["advertiser_ids"] == [advertiser]]

    assert get_attempts("flaky") == [503, None, 200]
    assert get_attempts("forbidden") == [403]
    assert get_attempts("refused") == [429] * 4
    delays = [
        (b - a).total_seconds()
        for a, b in pairwise(get_attempts("refused", "fetched_at"))
    ]
    assert all(
        delay >= minimum for delay, minimum in zip(delays, [0.1, 0.2, 0.4], strict=True)
    )


def test_gap_sync_requests_only_missing_days(landing, warehouse, dataset):
    def run_gap_sync(run_id, days_back, *advertisers):
        request = replace(REQUEST, run_id=run_id, days_back=days_back)
        service = LiveService(fake_transport(*advertisers), 0, connections=1)
        assert (
            sync(request, landing, warehouse, service, gaps_only=True).status
            == "success"
        )
        rows = (
            row for row in collect_dicts(landing.responses()) if row["run_id"] == run_id
        )
        return sorted(
            (row["advertiser_ids"], row["date_from"], row["date_to"]) for row in rows
        )

    assert run_gap_sync(1, 3, "v1") == [(["v1"], day(7), day(10))]
    assert run_gap_sync(2, 5, "v1", "v2", "idle") == [
        (["idle", "v2"], day(5), day(10)),
        (["v1"], day(5), day(6)),
    ]
    assert run_gap_sync(3, 5, "v1", "v2", "idle") == []
    days_by_ad = {"ad of v1": (5, 6, 7, 10), "ad of v2": (5, 10)}
    assert costs(dataset.history) == {
        (ad, day(n), 5): 1 for ad, days in days_by_ad.items() for n in days
    }


def test_transport_exception_is_recorded_and_other_requests_succeed(landing, warehouse):
    service = LiveService(
        fake_transport("v1", "v2", "broken", "v3", "v4", "v5"), 0, connections=2
    )
    result = sync(replace(REQUEST, use_bulk=False), landing, warehouse, service)
    assert (result.status, result.records_synced) == ("partial", 10)
    assert collect_multiset(landing.responses(), "walk", "error") == {
        ("finished", None): 5,
        ("no_answer", "RuntimeError: session closed"): 1,
    }


def test_default_limits_fetch_all_advertisers_and_records(landing, warehouse, dataset):
    advertisers = [f"v{n}" for n in range(250)]
    base_transport = fake_transport(*advertisers)

    def capped_transport(query, variables):
        return base_transport(query, variables | {"limit": min(variables["limit"], 30)})

    assert (
        sync(REQUEST, landing, warehouse, LiveService(capped_transport, 0)).status
        == "success"
    )
    assert collect_multiset(dataset.history.read(), "ad_id") == {
        (f"ad of {a}",): 2 for a in advertisers
    }


@pytest.mark.parametrize("faulty", ["cut", "stuck"])
def test_incomplete_pagination_marks_run_partial_and_leaves_gap(
    landing, warehouse, dataset, faulty
):
    limits = RequestLimits(advertisers=1, listing=2, page=1)
    service = LiveService(fake_transport("v1", faulty, "v2"), 0, 2, limits)
    assert sync(REQUEST, landing, warehouse, service).status == "partial"

    expected = {("ad of v1",): 2, ("ad of v2",): 2, (f"ad of {faulty}",): 1}
    assert collect_multiset(dataset.history.read(), "ad_id") == expected
    gaps_df = find_gaps(landing.requests(), landing.listings(), landing.responses())
    assert collect_multiset(gaps_df, "advertiser_id", "gap_days") == {(faulty, 4): 1}


def test_listing_not_marked_complete_marks_run_partial(landing, warehouse):
    base_transport = fake_transport()

    def transport(query, variables):
        is_listing = "advertisers" not in variables
        return (
            TransportResponse(200, listing_body("v1"))
            if is_listing
            else base_transport(query, variables)
        )

    result = sync(REQUEST, landing, warehouse, LiveService(transport, 0, connections=1))
    assert (result.status, result.records_synced) == ("partial", 2)


def test_sync_updates_only_requested_advertisers_and_dates(
    spark, landing, warehouse, dataset
):
    existing_keys = [
        (f"ad of {a}", day(n)) for a in ("v1", "v2", "v3") for n in (1, 2, 8)
    ]
    dataset.history.create(frame(spark, [fact(*key, cost=1) for key in existing_keys]))
    request = SyncRequest(first_day=day(2), last_day=day(8))
    service = LiveService(fake_transport("never listed"), 0, connections=1)
    result = sync(request, landing, warehouse, service, advertisers=["v1", "v2", "v1"])

    assert (result.status, result.date_from, result.date_to) == (
        "success",
        day(2),
        day(8),
    )
    assert abs(request.requested_at.timestamp() - time.time()) < 600
    expected = {
        (
            ad,
            date,
            *(
                (5, request.requested_at)
                if ad < "ad of v3" and date > day(1)
                else (1, at(0))
            ),
        ): 1
        for ad, date in existing_keys
    }
    assert (
        collect_multiset(dataset.history.read(), "ad_id", "date", "cost", "_loaded_at")
        == expected
    )
    assert landing.listings().isEmpty() and read_requests(landing.requests()) == [
        request
    ]
    assert sync(request, landing, warehouse).records_synced == 4


def test_fetch_live_insights_uses_injected_transport(spark, tmp_path):
    write_data_folder(
        spark, tmp_path, sync_requests=[{"run_id": 1, "requested_at": at(10)}]
    )
    result_df = fetch_live_insights(
        spark, str(tmp_path), fake_transport("v1", "v2", "idle"), 0
    )
    assert collect_multiset(result_df.drop("answered_by")) == {
        (1, 3, 1, 1, 4, 0, 0, "success"): 1
    }


def test_slow_fetch_does_not_block_concurrent_fetch(spark, landing, tmp_path):
    base_transport = fake_transport("v1")
    waiting_marker = tmp_path / "waiting"
    done_marker = tmp_path / "done"

    def wait_for(marker):
        deadline = time.monotonic() + 120
        while not marker.exists():
            assert time.monotonic() < deadline
            time.sleep(0.05)

    def slow_transport(query, variables):
        if "advertisers" in variables:
            waiting_marker.touch()
            wait_for(done_marker)
        return base_transport(query, variables)

    def run_fast_fetch():
        wait_for(waiting_marker)
        fetch_runs(
            LiveService(base_transport, 0, 1), [replace(REQUEST, run_id=2)], landing
        )
        done_marker.touch()

    slow_service = LiveService(slow_transport, 0, 1)
    run_concurrently(
        spark, lambda: fetch_runs(slow_service, [REQUEST], landing), run_fast_fetch
    )
    assert collect_multiset(landing.responses(), "run_id", "walk") == {
        (1, "finished"): 1,
        (2, "finished"): 1,
    }
    assert collect_multiset(landing.requests(), "run_id") == {(1,): 1, (2,): 1}
    input_files = landing.read_runs("insight_responses", [2]).inputFiles()
    assert {Path(file).parents[1].name for file in input_files} == {"run=2"}


def test_aborted_fetch_keeps_previously_written_batches(landing):
    transport = fake_transport(*(f"v{n}" for n in range(20)))
    service = LiveService(transport, 0, 1, RequestLimits(1, delivery=10))
    batch_sizes = []

    def fail_on_second_batch(requests_df):
        if batch_sizes:
            raise ConnectionAbortedError
        batch_sizes.append(requests_df.count())
        return service.insights(requests_df)

    failing_service = SimpleNamespace(
        limits=service.limits, listings=service.listings, insights=fail_on_second_batch
    )
    with pytest.raises(ConnectionAbortedError):
        fetch_runs(failing_service, [REQUEST], landing)
    assert 0 < batch_sizes[0] == landing.responses().count() < 20
    assert not landing.location("sync_requests").exists()


def test_empty_listing_sends_no_insight_requests(landing):
    fetch_runs(LiveService(fake_transport(), 0), [REQUEST], landing)
    assert landing.listings().count() == 1 and landing.responses().isEmpty()


def test_requests_are_rate_limited(landing):
    service = LiveService(
        fake_transport("v1", "v2", "v3"), pause_seconds=0.3, connections=1
    )
    fetch_runs(service, [replace(REQUEST, use_bulk=False)], landing)
    times = sorted(
        fetched_at
        for [fetched_at] in collect_multiset(landing.responses(), "fetched_at")
    )
    assert [(b - a).total_seconds() >= 0.3 for a, b in pairwise(times)] == [True, True]


def test_rate_limit_applies_across_connections(landing):
    service = LiveService(
        fake_transport(*(f"v{n}" for n in range(12))), 0.1, connections=3
    )
    fetch_runs(service, [replace(REQUEST, use_bulk=False)], landing)
    times = sorted(
        fetched_at
        for [fetched_at] in collect_multiset(landing.responses(), "fetched_at")
    )
    assert (times[-1] - times[0]).total_seconds() >= (12 - 3) * 0.1


def test_sharded_planning_includes_each_advertiser_once_within_batch_size(
    spark, monkeypatch
):
    monkeypatch.setattr(requests, "SHARD_SIZE", 100)
    advertisers_df = spark.range(1000).selectExpr(
        "1L AS run_id", "string(id) AS advertiser_id"
    )
    runs_df = fill_request_defaults(requests_to_df(spark, [REQUEST]))
    planned_df = requests.plan_requests(
        runs_df, advertisers_df, RequestLimits(advertisers=7)
    )
    batches = [row.advertiser_ids for row in planned_df.collect()]
    assert sorted(int(advertiser) for batch in batches for advertiser in batch) == list(
        range(1000)
    )
    assert max(map(len, batches)) == 7 and len(batches) <= 1000 // 7 + 10


@pytest.mark.parametrize(
    ("days_back", "spans"),
    [
        (6, [(4, 6), (7, 9), (10, 10)]),
        (2, [(8, 10)]),
        (0, [(10, 10)]),
        (-1, [(11, 10)]),
    ],
)
def test_date_range_is_split_without_gaps_or_overlaps(spark, days_back, spans):
    advertisers_df = spark.range(1).selectExpr("1L AS run_id", "'v1' AS advertiser_id")
    runs_df = fill_request_defaults(
        requests_to_df(spark, [replace(REQUEST, days_back=days_back)])
    )
    planned_df = requests.plan_requests(runs_df, advertisers_df, RequestLimits(days=3))
    assert collect_multiset(planned_df, "date_from", "date_to") == {
        (day(a), day(b)): 1 for a, b in spans
    }


def test_recorded_response_is_written_once_regardless_of_batching(
    spark, tmp_path, landing
):
    recording = write_data_folder(
        spark,
        tmp_path / "recording",
        advertiser_listings=[listing(1, "v1", "v2")],
        insight_responses=[
            response(1, advertiser_ids=["v1", "v2"]),
            response(2, advertiser_ids=["unlisted"]),
            response(3, run_id=2),
        ],
    )
    fetch_runs(
        RecordedService(recording, RequestLimits(advertisers=1, days=1)),
        [REQUEST],
        landing,
    )
    assert collect_multiset(landing.responses(), "response_id") == {(1,): 1}


def test_graphql_queries_select_schema_fields():
    assert (
        "goalsConnection(first: 1) { edges { node { goalType } } }"
        in graphql.INSIGHTS_OPERATION.query
    )
    assert "{ edges { node { id name } } pageInfo {" in graphql.LISTING_OPERATION.query
    for query in (graphql.LISTING_OPERATION.query, graphql.INSIGHTS_OPERATION.query):
        assert query.count("{") == query.count("}")
        assert "(first: $limit, after: $after) { edges" in query and "pageInfo" in query


def test_http_transport_posts_json_reuses_connection_and_reconnects(monkeypatch):
    connections, sent_requests = [], []

    class FakeConnection:
        """Respond with HTTP 503, simulating a server disconnect on the third request."""

        sock = None

        def __init__(self, host, port, timeout):
            connections.append((host, port, timeout))

        def request(self, method, target, payload, headers):
            sent_requests.append(
                (method, target, json.loads(payload), headers["Authorization"])
            )
            self.sock = "open"

        def getresponse(self):
            if len(sent_requests) == 3:
                raise http.client.RemoteDisconnected
            return SimpleNamespace(status=503, read=lambda: b"later")

        def close(self):
            self.sock = None

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    monkeypatch.setenv("no_proxy", "*")
    # The endpoint and API key are dummy test values.
    transport = HttpTransport("https://service.invalid/graphql?v=1", "made-up-key")
    assert [transport("{ a }", {"b": 1}) for _ in range(3)] == [
        TransportResponse(503, "later")
    ] * 3
    payload = {"query": "{ a }", "variables": {"b": 1}}
    assert (
        sent_requests == [("POST", "/graphql?v=1", payload, "Bearer made-up-key")] * 4
    )
    assert connections == [("service.invalid", None, 30)] and "made-up-key" not in repr(
        transport
    )


def test_missing_api_key_raises(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=API_KEY_ENV_VAR):
        HttpTransport.from_environment()
