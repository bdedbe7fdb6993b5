"""Test the sync end to end, from landing data to the history, staging and run result tables."""

import logging
from dataclasses import replace

import pytest

from adledger.plans.drills import FaultInjectingTable
from adledger.plans.merge import merge_staging
from adledger.plans.requests import (
    SyncRequest,
    get_latest_request,
    read_requests,
    requests_to_df,
)
from adledger.plans.stage import stage_run
from adledger.plans.sync import (
    SyncFailedError,
    catch_up,
    serve,
    sync,
    get_pending_requests,
)
from adledger.plans.triage import RunCounts
from adledger.sources.tables import Table
from tests.builders import (
    at,
    collect_multiset,
    costs,
    get_data_file_mtimes,
    day,
    fact,
    frame,
    listing,
    record,
    response,
    write_data_folder,
)

FIRST = SyncRequest(days_back=3, requested_at=at(10), run_id=1)
SECOND_REQUEST = SyncRequest(days_back=1, requested_at=at(11), run_id=2)
NO_DATA_REQUEST = SyncRequest(requested_at=at(12), run_id=3)

EXPECTED_AFTER_FIRST_SYNC = {("a1", day(7), 1): 1, ("a1", day(10), 3): 1}
EXPECTED_AFTER_BOTH_SYNCS = {
    ("a1", day(7), 1): 1,
    ("a1", day(10), 30): 1,
    ("a2", day(11), 40): 1,
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    out_of_scope = [
        record(on=day(6), cost=9),
        record("a9", day(10), advertiser="v9", cost=9),
    ]
    responses = [
        response(
            2,
            record(on=day(7), cost=1),
            record(on=day(10), cost=2),
            *out_of_scope,
            None
        ),
        response(1, record(on=day(10), cost=3), fetched_at=at(10, 7)),
        response(3, http_status=502),
        response(4, record(on=day(10), cost=30), record(on=day(7), cost=10), run_id=2),
        response(5, record("a2", day(11), cost=40), run_id=2),
        response(6, run_id=3),
    ]
    return write_data_folder(
        spark,
        tmp_path_factory.mktemp("landing"),
        advertiser_listings=[
            listing(run_id, "v1", "v1", run_id=run_id) for run_id in (1, 2, 3)
        ],
        insight_responses=responses,
    )


@pytest.mark.parametrize(
    ("counts", "status"),
    [
        (RunCounts(), "error"),
        (RunCounts(unusable_listings=1, ok_responses=1), "error"),
        (
            RunCounts(usable_listings=1, invalid_responses=1, failed_responses=1),
            "error",
        ),
        (
            RunCounts(usable_listings=1, empty_responses=1, failed_responses=1),
            "partial",
        ),
        (RunCounts(usable_listings=1, unusable_listings=1), "partial"),
        (
            RunCounts(usable_listings=1, ok_responses=1, unfinished_requests=1),
            "partial",
        ),
        (RunCounts(usable_listings=1, empty_responses=1), "success"),
        (RunCounts(named_advertisers=1, ok_responses=1), "success"),
        (RunCounts(usable_listings=1), "success"),
    ],
)
def test_run_status(counts, status):
    assert counts.status == status


def test_requests_round_trip_through_dataframe_in_run_order(spark):
    tied_request = replace(FIRST, run_id=0, project_id="p", use_bulk=False)
    requests_df = requests_to_df(spark, [SECOND_REQUEST, FIRST, tied_request])
    assert read_requests(requests_df) == [tied_request, FIRST, SECOND_REQUEST]
    assert get_latest_request(requests_df) == SECOND_REQUEST


def test_stage_run_reports_statistics_and_supports_deferred_merge(landing, dataset):
    report = stage_run(FIRST, landing, dataset, "elsewhere")
    assert (report.rows, report.totals["total_cost_cents"], report.sample["cost"]) == (
        3,
        6,
        1,
    )
    assert dataset.table_names() == ["elsewhere", "quarantine_records"]
    merge_staging(dataset.table("elsewhere").read(), dataset)
    assert costs(dataset.history) == EXPECTED_AFTER_FIRST_SYNC


def test_overlapping_runs_restate_only_their_own_window(landing, warehouse, dataset):
    results = [
        sync(request, landing, warehouse, count_history=True)
        for request in (FIRST, FIRST, SECOND_REQUEST)
    ]
    assert [(r.status, r.records_synced, r.history_rows) for r in results] == [
        ("partial", 3, 2),
        ("partial", 3, 2),
        ("success", 2, 3),
    ]
    assert costs(dataset.history) == EXPECTED_AFTER_BOTH_SYNCS
    assert collect_multiset(
        dataset.table("quarantine_records").read(), "response_id", "position"
    ) == {(2, 4): 1}
    stored_runs = collect_multiset(
        dataset.table("sync_runs").read(),
        "date_from",
        "finished_at",
        "duration_seconds",
    )
    assert set(stored_runs) == {
        (r.date_from, r.finished_at, r.duration_seconds) for r in results
    }


def test_catch_up_matches_sequential_syncs_and_is_idempotent(landing, dataset):
    for _ in range(2):
        catch_up([NO_DATA_REQUEST, SECOND_REQUEST, FIRST], landing, dataset)
        assert costs(dataset.history) == EXPECTED_AFTER_BOTH_SYNCS


def test_empty_run_does_not_merge_stale_staging_data(
    spark, landing, warehouse, dataset
):
    dataset.staging.create(frame(spark, [fact("stale")]))
    mtimes_before = get_data_file_mtimes(dataset.staging)
    result = sync(NO_DATA_REQUEST, landing, warehouse)
    assert (result.status, result.merged, result.staging_rows) == ("success", False, 1)
    assert (
        get_data_file_mtimes(dataset.staging) == mtimes_before
        and not dataset.history.exists()
    )


def test_merge_failure_fails_run_and_can_be_retried(
    landing, warehouse, dataset, monkeypatch
):
    sync(FIRST, landing, warehouse)
    with monkeypatch.context() as patch, pytest.raises(SyncFailedError):
        patch.setattr(Table, "publish", FaultInjectingTable.publish)
        sync(SECOND_REQUEST, landing, warehouse)
    assert (2, "error") in collect_multiset(
        dataset.table("sync_runs").read(), "run_id", "status"
    )
    assert get_pending_requests(
        [FIRST, SECOND_REQUEST, NO_DATA_REQUEST], warehouse
    ) == [SECOND_REQUEST, NO_DATA_REQUEST]

    assert sync(SECOND_REQUEST, landing, warehouse).status == "success"
    assert costs(dataset.history) == EXPECTED_AFTER_BOTH_SYNCS


def test_failed_run_does_not_block_subsequent_runs(landing, warehouse, monkeypatch):
    monkeypatch.setattr(Table, "publish", FaultInjectingTable.publish)
    results = serve([FIRST, SECOND_REQUEST, NO_DATA_REQUEST], landing, warehouse)
    assert [result.status for result in results] == ["partial", "error", "success"]
    assert (
        get_pending_requests([FIRST, SECOND_REQUEST, NO_DATA_REQUEST], warehouse) == []
    )


def test_sync_reads_only_affected_partitions_and_writes_batch_rows_once(
    spark, landing, warehouse, dataset, caplog
):
    existing_rows = [
        fact(on=day(9)),
        fact(on=day(10)),
        fact("untouched", day(10), cost=7),
    ]
    dataset.history.create(frame(spark, existing_rows))
    [other_partition_file] = get_data_file_mtimes(dataset.history, str(day(9)))
    other_partition_file.write_text("corrupted on purpose for this test")
    with caplog.at_level(logging.INFO, "adledger"):
        assert sync(SECOND_REQUEST, landing, warehouse).status == "success"
    assert "default.raw_ads.ads: saved 1 rows and published 3" in caplog.messages
    assert set(
        collect_multiset(dataset.history.read_days(day(10), day(11)), "cost")
    ) == {(7,), (30,), (40,)}


def test_interrupted_merge_completes_before_staging_is_overwritten(
    spark, landing, warehouse, dataset, monkeypatch
):
    sync(FIRST, landing, warehouse)
    with monkeypatch.context() as patch, pytest.raises(SyncFailedError):
        patch.setattr(Table, "publish", FaultInjectingTable.publish)
        sync(SECOND_REQUEST, landing, warehouse)
    assert costs(dataset.history) == EXPECTED_AFTER_BOTH_SYNCS

    dataset.staging.replace(frame(spark, [fact("unrelated")]), in_place=True)
    published_df = spark.read.parquet(str(dataset.history.data))
    assert (
        costs(dataset.history)
        == collect_multiset(published_df, "ad_id", "date", "cost")
        == EXPECTED_AFTER_BOTH_SYNCS
    )
