"""Tables that grow with the data must not be broadcast, even when their files are small."""

import re

import pytest

from adledger.queries import ingest, syncs
from tests.builders import at, fact, listing, record, response, write_data_folder


@pytest.fixture
def joins(spark, tmp_path, executed_plans):
    """Return a helper that runs a query over two sync runs and looks up join strategies by key."""
    write_data_folder(
        spark,
        tmp_path,
        sync_requests=[
            {"run_id": run_id, "requested_at": at(10, run_id)} for run_id in (1, 2)
        ],
        advertiser_listings=[listing(run_id, "v1", run_id=run_id) for run_id in (1, 2)],
        insight_responses=[
            response(run_id, record(cost=run_id), run_id=run_id) for run_id in (1, 2)
        ],
        ad_history=[fact()],
    )

    def run_query(query):
        plans = "".join(executed_plans(lambda: query(spark, str(tmp_path)).collect()))
        join_nodes = re.findall(r"(\w+Join)\b.*\nLeft keys(.*)", plans)
        return lambda join_key: {
            strategy
            for strategy, left_keys in join_nodes
            if f"{join_key}#" in left_keys
        }

    return run_query


def test_sync_run_changes_uses_sort_merge_join_for_listed_advertisers(joins):
    assert joins(ingest.sync_run_changes)("salt") == {"SortMergeJoin"}


def test_serve_uses_sort_merge_join_for_listed_advertisers_and_merged_keys(joins):
    strategies_for = joins(syncs.serve_sync_requests)
    assert strategies_for("salt") == strategies_for("share_of_key") == {"SortMergeJoin"}


def test_replay_uses_sort_merge_join_for_listed_advertisers_and_merged_keys(joins):
    strategies_for = joins(syncs.replay_sync_runs)
    assert strategies_for("salt") == strategies_for("share_of_key") == {"SortMergeJoin"}


def test_replay_uses_sort_merge_join_for_duplicate_history_keys(
    spark, tmp_path, executed_plans
):
    write_data_folder(
        spark,
        tmp_path,
        sync_requests=[{"run_id": 1, "requested_at": at(10, 1)}],
        advertiser_listings=[listing(1, "v1", run_id=1)],
        insight_responses=[response(1, record(cost=7), run_id=1)],
        ad_history=[fact(), fact()],
    )
    rows = []
    plans = executed_plans(
        lambda: rows.extend(syncs.replay_sync_runs(spark, str(tmp_path)).collect())
    )
    key_join_pattern = (
        r"(\w+Join)\b.*\nLeft keys.*isnull\(ad_id#.*\nRight keys.*\nJoin type: Inner"
    )
    assert [row.cost for row in rows] == [7, 7]
    assert set(re.findall(key_join_pattern, "".join(plans))) == {"SortMergeJoin"}
