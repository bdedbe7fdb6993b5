"""Tests for upsert and related jobs: merge, backfill, repair, summary refresh and event load."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adledger import schemas
from adledger.operators.merge import upsert
from adledger.operators.reports import campaign_summary
from adledger.plans import maintenance
from adledger.plans.backfill import backfill, get_completed_batches
from adledger.plans.drills import InjectedFailure, FaultInjectingTable
from adledger.plans.event_load import load_events
from adledger.plans.merge import MergeReport, UnparsableMetricsError, merge_staging
from adledger.plans.rollback import roll_back
from adledger.sources.layout import BY_DAY, BY_MONTH, UNPARTITIONED
from adledger.sources.tables import Table
from adledger.sources.warehouse import Warehouse
from tests.builders import (
    at,
    collect_multiset,
    costs,
    get_data_file_mtimes,
    day,
    event,
    fact,
    frame,
)


def staged(spark, *rows):
    return frame(spark, rows, schemas.TEXT_FACTS)


ads = st.sampled_from(["a", "A", "a "])
days = st.sampled_from([day(1), day(2)])
cost = st.none() | st.integers(0, 3).map(float)


@settings(max_examples=10, deadline=None, database=None)
@given(
    target=st.lists(st.tuples(st.none() | ads, st.none() | days, cost)),
    source=st.dictionaries(st.tuples(ads, days), cost),
)
def test_upsert_matches_dict_update_semantics(spark, target, source):
    def build_facts_df(rows):
        return frame(spark, [fact(ad, date, cost=cents) for ad, date, cents in rows])

    expected = [(ad, date, source.get((ad, date), cents)) for ad, date, cents in target]
    expected += [
        (*key, source[key]) for key in source.keys() - {row[:2] for row in target}
    ]
    merged_df = upsert(
        build_facts_df(target),
        build_facts_df((*key, cents) for key, cents in source.items()),
    )
    assert collect_multiset(merged_df, "ad_id", "date", "cost") == Counter(expected)


@pytest.mark.parametrize("layout", [BY_MONTH, BY_DAY])
def test_merge_upserts_idempotently_and_preserves_unmatched_rows(
    spark, tmp_path, layout
):
    dataset = Warehouse(spark, tmp_path, layout=layout).dataset()
    existing = [
        ("a1", 1, 100),
        ("a1", 40, 200),
        ("a1", 40, 201),
        ("a2", 40, 300),
        ("a3", 40, 400),
    ]
    dataset.history.create(
        frame(spark, [fact(ad, day(n), cost=cents) for ad, n, cents in existing])
    )
    january_mtimes = get_data_file_mtimes(dataset.history, "2024-01")
    batch_df = staged(
        spark,
        fact("a1", day(40), cost="250", _loaded_at=at(-9)),
        fact("a2", day(40), cost="n/a"),
        fact("a1", day(70), cost="500"),
    )
    for _ in range(2):
        merge_staging(batch_df, dataset)
        assert costs(dataset.history) == {
            ("a1", day(1), 100): 1,
            ("a1", day(40), 250): 2,
            ("a2", day(40), None): 1,
            ("a3", day(40), 400): 1,
            ("a1", day(70), 500): 1,
        }
    assert (
        january_mtimes
        and get_data_file_mtimes(dataset.history, "2024-01") == january_mtimes
    )


@pytest.fixture
def faulty_batch(spark):
    return staged(
        spark,
        *(fact("same", cost=text) for text in ("12", "1.2E1")),
        *(fact("differs", cost=text) for text in ("1", "1", None)),
        fact(None, cost="3"),
        fact("a1", None, cost="4"),
    )


def test_initial_load_copies_all_rows_and_reports_invalid_keys(dataset, faulty_batch):
    report = merge_staging(faulty_batch, dataset)
    assert report == MergeReport(True, 7, 0, 2, 2, ["2024-01-01", "none"])
    assert dataset.history.read().schema == schemas.FACTS


def test_incremental_loads_quarantine_invalid_keys_once(spark, dataset, faulty_batch):
    dataset.history.create(frame(spark, [fact("differs", cost=9)]))
    for _ in range(2):
        report = merge_staging(faulty_batch, dataset)
        assert report == MergeReport(False, 1, 5, 2, 2, ["2024-01-01"])
    assert set(costs(dataset.history)) == {("same", day(1), 12), ("differs", day(1), 9)}
    quarantine_df = dataset.table("quarantine_ads_staged").read()
    assert collect_multiset(quarantine_df, "reason") == {
        ("conflicting_key",): 3,
        ("null_key",): 2,
    }


@pytest.fixture
def stored_batch(spark, dataset, faulty_batch):
    """Create the history and staging tables and return the expected costs after merging them."""
    existing = [("differs", 9), ("kept", 8), ("twice", 7), ("twice", 6)]
    dataset.history.create(
        frame(spark, [fact(ad, cost=cents) for ad, cents in existing])
    )
    valid_rows = [
        fact("twice", cost="5"),
        *(fact(f"new{n}", day(2), cost=f"{n}") for n in range(50)),
    ]
    dataset.staging.create(faulty_batch.union(staged(spark, *valid_rows)))
    first_day = [("differs", 9), ("kept", 8), ("twice", 5), ("twice", 5), ("same", 12)]
    second_day = [(f"new{n}", day(2), n) for n in range(50)]
    return Counter([(ad, day(1), cents) for ad, cents in first_day] + second_day)


def test_merge_saves_only_rows_not_recoverable_from_staging(
    dataset, stored_batch, caplog
):
    with caplog.at_level("INFO", "adledger"):
        report = merge_staging(dataset.staging, dataset)
    assert report == MergeReport(False, 52, 5, 2, 2, ["2024-01-01", "2024-01-02"])
    assert costs(dataset.history) == stored_batch
    assert "saved 4 rows and published 55" in caplog.text


def test_interrupted_merge_completes_before_staging_is_replaced(
    spark, dataset, stored_batch, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "publish", FaultInjectingTable.publish)
        merge_staging(dataset.staging, dataset)
    assert costs(dataset.history) == stored_batch
    dataset.staging.replace(staged(spark, fact("later", cost="1")), in_place=True)
    assert costs(dataset.history) == stored_batch
    merge_staging(dataset.staging, dataset)
    assert costs(dataset.history) == stored_batch + Counter([("later", day(1), 1)])


def test_table_can_be_merged_into_itself(spark, dataset):
    dataset.history.create(frame(spark, [fact(cost=1)]))
    assert merge_staging(dataset.history, dataset).merged_rows == 1
    assert costs(dataset.history) == {("a1", day(1), 1): 1}


def test_partition_is_rewritten_for_exact_duplicates_but_not_rejected_keys(
    spark, dataset
):
    dataset.history.create(frame(spark, [fact(cost=1), fact(on=day(40), cost=1)]))
    january_mtimes = get_data_file_mtimes(dataset.history, "2024-01")
    conflicting = [fact(cost="2"), fact(cost="3")]
    duplicates = [fact(on=day(40), cost="4")] * 3
    report = merge_staging(staged(spark, *conflicting, *duplicates), dataset)
    assert report == MergeReport(False, 1, 2, 0, 2, ["2024-02-09"])
    assert costs(dataset.history) == {("a1", day(1), 1): 1, ("a1", day(40), 4): 1}
    assert (
        january_mtimes
        and get_data_file_mtimes(dataset.history, "2024-01") == january_mtimes
    )


def test_strict_merge_rejects_unparsable_metrics_before_writing(spark, dataset):
    with pytest.raises(UnparsableMetricsError, match="clicks: 1, such as '5d'"):
        merge_staging(staged(spark, fact(clicks="5d")), dataset, strict=True)
    assert not dataset.root.exists()
    assert merge_staging(
        staged(spark, fact(clicks="5.0")), dataset, strict=True
    ).created


@pytest.fixture
def archive(spark):
    rows = [
        fact("a1", day(1), cost=1, _loaded_at=at(5)),
        fact("a2", day(2), cost=1, _loaded_at=at(5)),
        fact("a1", day(1), cost=None, _loaded_at=at(7)),
        fact("a1", day(1), cost=2, _loaded_at=at(6)),
        fact("a3", day(3), cost=9, _loaded_at=at(6)),
        fact("a3", day(3), cost=2, _loaded_at=at(6)),
        fact(None, day(3), cost=2, _loaded_at=at(6)),
    ]
    return frame(
        spark, [row | {"archive_id": n} for n, row in enumerate(rows)], schemas.ARCHIVE
    )


BACKFILLED = {("a1", day(1), None): 1, ("a2", day(2), 1): 1, ("a3", day(3), 2): 1}


@pytest.mark.parametrize("complete", [1, 2])
def test_interrupted_backfill_resumes_after_completed_batches(
    dataset, archive, complete
):
    backfill(archive.filter(archive["_loaded_at"] < at(5 + complete)), dataset)
    with pytest.raises(InjectedFailure):
        backfill(archive, dataset, FaultInjectingTable(dataset.history))
    assert len(get_completed_batches(dataset)) == complete

    assert len(backfill(archive, dataset)) == 3 - complete
    assert backfill(archive, dataset) == []
    assert costs(dataset.history) == BACKFILLED
    assert collect_multiset(
        dataset.table("quarantine_archive").read(), "archive_id"
    ) == {(6,): 1}


@pytest.mark.parametrize("batches_per_merge", [2, 5])
def test_backfill_result_is_independent_of_batches_per_merge(
    dataset, archive, batches_per_merge
):
    with pytest.raises(InjectedFailure):
        backfill(
            archive, dataset, FaultInjectingTable(dataset.history), batches_per_merge
        )
    assert len(get_completed_batches(dataset)) == 1

    assert len(backfill(archive, dataset, batches_per_merge=batches_per_merge)) == 2
    assert len(get_completed_batches(dataset)) == 3
    assert costs(dataset.history) == BACKFILLED
    assert collect_multiset(
        dataset.table("quarantine_archive").read(), "archive_id"
    ) == {(6,): 1}


def test_backfill_rejects_too_many_batches_before_writing(
    dataset, archive, monkeypatch
):
    monkeypatch.setattr("adledger.plans.backfill.MAX_BATCHES", 2)
    with pytest.raises(ValueError, match="more than 2 batches"):
        backfill(archive, dataset)
    assert not dataset.history.exists()


def test_late_arriving_batch_does_not_overwrite_newer_batches(dataset, archive):
    class FailOnSecondMergeTable(Table):
        merges = 0

        def rewrite(self, *args):
            self.merges += 1
            if self.merges == 2:
                raise InjectedFailure
            return super().rewrite(*args)

    history = dataset.history
    backfill(archive.filter(archive["_loaded_at"] != at(6)), dataset)
    with pytest.raises(InjectedFailure):
        backfill(
            archive, dataset, FailOnSecondMergeTable(history.root, history.table_id)
        )
    backfill(archive, dataset)
    assert costs(history) == BACKFILLED


def test_repair_recovers_from_failure_and_quarantines_removed_rows(
    spark, dataset, monkeypatch
):
    rows = [
        *[fact("copied", cost=1)] * 3,
        fact("restated", day(2), cost=None, _loaded_at=at(9)),
        *[fact("restated", day(2), cost=5)] * 2,
        *[fact("undated", None)] * 2,
        fact("clean", day(40), cost=7),
    ]
    dataset.history.create(frame(spark, rows))
    february_mtimes = get_data_file_mtimes(dataset.history, "2024-02")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "publish", FaultInjectingTable.publish)
        maintenance.repair_history(dataset)
    maintenance.repair_history(dataset)

    expected = {
        ("copied", day(1), 1): 1,
        ("restated", day(2), None): 1,
        ("clean", day(40), 7): 1,
    }
    assert (
        collect_multiset(
            spark.read.parquet(str(dataset.history.data)), "ad_id", "date", "cost"
        )
        == expected
    )
    assert collect_multiset(
        dataset.table("quarantine_history").read(), "ad_id", "reason", "copies"
    ) == {
        ("copied", "repeated_key", 2): 1,
        ("restated", "repeated_key", 2): 1,
        ("undated", "null_key", 2): 1,
    }
    assert get_data_file_mtimes(dataset.history, "2024-02") == february_mtimes


def test_repair_counts_removed_rows_and_is_idempotent(spark, dataset):
    dataset.history.create(frame(spark, [fact()] * 4 + [fact(None)] * 2))
    assert [maintenance.repair_history(dataset) for _ in range(2)] == [5, 0]


def test_refresh_overwrites_only_summary_partitions_affected_by_merge(spark, dataset):
    dataset.history.create(frame(spark, [fact(cost=1), fact(on=day(40), cost=2)]))
    maintenance.refresh_summary(dataset.history, dataset)
    summary = dataset.table(maintenance.SUMMARY_TABLE)
    january_mtimes = get_data_file_mtimes(summary, "2024-01")
    for _ in range(2):
        maintenance.merge_and_refresh(
            staged(spark, fact(on=day(40), campaign_name="New")), dataset
        )
        assert collect_multiset(summary.read()) == collect_multiset(
            campaign_summary(dataset.history.read())
        )
    assert set(collect_multiset(summary.read(), "campaign_name")) == {
        ("Spring",),
        ("New",),
    }
    assert january_mtimes and get_data_file_mtimes(summary, "2024-01") == january_mtimes


@pytest.mark.parametrize(
    ("layout", "changed"),
    [
        (BY_MONTH, ["2024-02-01", "none"]),
        (BY_DAY, ["2024-02-09", "none"]),
        (UNPARTITIONED, ["all"]),
    ],
)
def test_refresh_detects_changed_and_emptied_partitions(
    spark, tmp_path, layout, changed
):
    dataset = Warehouse(spark, tmp_path, layout=layout).dataset()
    history = dataset.history
    rows = [fact(cost=1), fact(on=None, cost=1), *[fact(on=day(40), cost=2)] * 2]
    all_partitions = history.create(frame(spark, rows)).parts
    assert maintenance.refresh_stale_partitions(history, dataset) == all_partitions

    maintenance.repair_history(dataset)
    assert [
        maintenance.refresh_stale_partitions(history, dataset) for _ in range(2)
    ] == [changed, []]
    summary_df = dataset.table(maintenance.SUMMARY_TABLE).read()
    assert collect_multiset(summary_df, "date", "total_cost_cents") == {
        (day(1), 1): 1,
        (day(40), 2): 1,
    }


def test_event_load_quarantines_invalid_and_unmatched_rows_idempotently(spark, dataset):
    indexed_ad_ids = enumerate(["a1", "a1", "bare", "deleted", None])
    events_df = frame(
        spark, [event(n, ad_id=ad, cost=2) for n, ad in indexed_ad_ids], schemas.EVENTS
    )
    catalog_rows = [{"ad_id": "a1", "campaign": {"id": "c1"}}, {"ad_id": "bare"}]
    for _ in range(2):
        assert (
            load_events(events_df, frame(spark, catalog_rows, schemas.CATALOG), dataset)
            == 1
        )
    assert costs(dataset.history) == costs(dataset.staging) == {("a1", day(1), 4): 1}
    assert collect_multiset(dataset.table("quarantine_events").read(), "event_id") == {
        (4,): 1
    }
    assert collect_multiset(
        dataset.table("quarantine_event_facts").read(), "ad_id", "reason"
    ) == {
        ("bare", "missing_campaign"): 1,
        ("deleted", "unknown_ad"): 1,
    }


def test_rollback_restores_or_deletes_rows_and_recovers_from_failure(
    spark, dataset, archive, monkeypatch
):
    rows = [
        *[fact("a1", day(1), cost=8, _loaded_at=at(9))] * 2,
        fact("a3", day(3), cost=8, _loaded_at=at(9)),
        fact("A3", day(4), cost=8, _loaded_at=at(9)),
        fact(None, day(3), cost=8, _loaded_at=at(9)),
        *[fact(None, day(40), cost=4, _loaded_at=at(6))] * 2,
    ]
    dataset.history.create(frame(spark, rows))
    february_mtimes = get_data_file_mtimes(dataset.history, "2024-02")
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(Table, "publish", FaultInjectingTable.publish)
        roll_back(dataset, archive, at(6))
    assert roll_back(dataset, archive, at(6)) == (0, 0, [])

    assert collect_multiset(
        dataset.history.read(), "ad_id", "date", "cost", "_loaded_at"
    ) == {
        ("a1", day(1), 2, at(6)): 2,
        ("a3", day(3), 2, at(6)): 1,
        (None, day(40), 4, at(6)): 2,
    }
    assert collect_multiset(
        dataset.table("quarantine_ads_undone").read(), "ad_id", "outcome", "copies"
    ) == {
        ("a1", "restored", 2): 1,
        ("a3", "restored", 1): 1,
        ("A3", "removed", 1): 1,
        (None, "removed", 1): 1,
    }
    assert (
        february_mtimes
        and get_data_file_mtimes(dataset.history, "2024-02") == february_mtimes
    )
