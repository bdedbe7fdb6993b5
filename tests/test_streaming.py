"""Test streaming jobs on late, duplicate and out-of-order input, restarting for each delivery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from adledger.plans.drills import FaultInjectingTable
from adledger.sources.inputs import INPUT_SCHEMAS, DataFolder
from adledger.sources.tables import Table
from adledger.streaming import events, responses, summary
from tests.builders import (
    at,
    collect_multiset,
    costs,
    get_data_file_mtimes,
    day,
    event,
    fact,
    frame,
    record,
    response,
)


class StreamingJobHarness:
    """Write input rows to the landing directory and run a streaming job until it processes them."""

    def __init__(self, dataset, name, start):
        self.dataset = dataset
        self.name = name
        self.start = start
        self.landing = DataFolder(
            dataset.spark, Path(str(dataset.root)).parents[2] / "landing"
        )

    def deliver(self, *rows):
        self.landing.land(
            self.name, frame(self.dataset.spark, rows, INPUT_SCHEMAS[self.name])
        )
        self.run()

    def run(self):
        self.start(self.landing.read_stream(self.name), self.dataset).awaitTermination()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash before its checkpoint commit."""
        commit_file = max(Path(str(self.dataset.root)).glob("*.job/commits/[0-9]"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.run()


def test_late_arriving_older_fetch_does_not_overwrite_restatement(spark, dataset):
    existing_rows = [fact(cost=0, _loaded_at=at(99))] * 2 + [fact(None, cost=0)]
    dataset.history.create(frame(spark, existing_rows))
    harness = StreamingJobHarness(
        dataset, "insight_responses", responses.start_history_sync
    )
    harness.deliver(
        response(5, record(cost=4), record(cost=5), record("a2", cost=5), None)
    )
    harness.deliver(
        response(
            4, *[record(cost=1)] * 3, record("a3", day(40), cost=1), record(on="soon")
        ),
        response(3, record("a2", cost=None), fetched_at=at(11)),
    )
    harness.repeat_last_batch()
    harness.deliver(response(9, http_status=500))

    assert costs(dataset.history) == {
        ("a1", day(1), 5): 2,
        ("a2", day(1), None): 1,
        ("a3", day(40), 1): 1,
        (None, day(1), 0): 1,
    }
    quarantine_df = dataset.table("quarantine_streamed_records").read()
    assert collect_multiset(quarantine_df, "reason") == {
        ("missing_parent",): 1,
        ("bad_date",): 1,
    }


def test_single_partition_batch_is_repartitioned_for_parsing(dataset, monkeypatch):
    file_counts = []
    original_stash = responses.stash_measured

    def stash_and_count_files(df, folder, **metrics):
        stored_df, observed_metrics = original_stash(df, folder, **metrics)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df, observed_metrics

    monkeypatch.setattr(responses, "stash_measured", stash_and_count_files)
    rows = [response(n, record(f"a{n}", cost=n)) for n in range(100)]
    batch_df = frame(dataset.spark, rows, INPUT_SCHEMAS["insight_responses"]).coalesce(
        1
    )
    responses.apply_responses(batch_df, 0, dataset)
    assert file_counts == [int(dataset.spark.conf.get("spark.sql.shuffle.partitions"))]
    assert costs(dataset.history) == {(f"a{n}", day(1), n): 1 for n in range(100)}


def test_record_log_writes_each_record_exactly_once(dataset):
    harness = StreamingJobHarness(
        dataset, "insight_responses", responses.start_record_log
    )
    harness.deliver(response(1, record(), record(), None))
    harness.deliver(response(2, record()), response(3), response(4, http_status=None))
    harness.repeat_last_batch()

    def collect_logged_keys(kind):
        return collect_multiset(
            responses.read_record_log(dataset, kind), "response_id", "position"
        )

    assert collect_logged_keys("sound") == {(1, 0): 1, (1, 1): 1, (2, 0): 1}
    assert collect_logged_keys("unsound") == {(1, 2): 1}
    assert collect_logged_keys("bad_response") == {(4, None): 1}


def test_health_metrics_count_late_responses_exactly_once(dataset):
    harness = StreamingJobHarness(
        dataset, "insight_responses", responses.start_health_watch
    )
    columns = ("hour_start", "records", "bad_share")
    harness.deliver(
        response(1, None, fetched_at=at(1, 6.9)), response(2, fetched_at=at(300))
    )
    assert collect_multiset(responses.read_health(dataset), *columns) == {
        (at(1), 1, 0): 1,
        (at(300), 0, 0): 1,
    }
    harness.deliver(response(3, body="", fetched_at=at(1, 6.1)))
    harness.repeat_last_batch()
    assert collect_multiset(responses.read_health(dataset), *columns) == {
        (at(1), 1, 0.5): 1,
        (at(300), 0, 0): 1,
    }


def test_summary_uses_latest_version_and_drops_empty_groups(dataset):
    harness = StreamingJobHarness(
        dataset, "load_archive", summary.start_campaign_summary
    )
    harness.deliver(fact(archive_id=1, cost=1, _loaded_at=at(5)))
    harness.deliver(
        fact(archive_id=2, cost=3, _loaded_at=at(7), campaign_name="Renamed")
    )
    harness.repeat_last_batch()
    harness.deliver(
        fact(archive_id=3, cost=2, _loaded_at=at(6)), fact(None, archive_id=4)
    )
    summary_df = dataset.table(summary.LIVE_SUMMARY_TABLE).read()
    assert collect_multiset(
        summary_df, "campaign_name", "num_ads", "total_cost_cents"
    ) == {("Renamed", 1, 3): 1}


def test_events_are_deduplicated_across_batches_and_crashes(dataset, monkeypatch):
    harness = StreamingJobHarness(
        dataset, "delivery_events", events.start_ad_day_rollup
    )
    far_future_event = event(9, event_ts=at(200), received_at=at(200))
    harness.deliver(
        event(1, cost=1), event(1, cost=1), event(8, event_ts=at(2)), far_future_event
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "publish", FaultInjectingTable.publish)
        harness.deliver(
            event(1, cost=1),
            event(2, "click", cost=2, received_at=at(31, 23.9)),
            event(3, cost=4, received_at=at(32, 0)),
        )
    harness.run()
    harness.repeat_last_batch()

    ad_days_df = dataset.table(events.AD_DAYS_TABLE).read()
    assert collect_multiset(ad_days_df, "date", "impressions", "clicks", "cost") == {
        (day(1), 1, 1, 3): 1,
        (day(2), 1, 0, 0): 1,
        (day(200), 1, 0, 0): 1,
    }
    quarantine_df = dataset.table("quarantine_streamed_events").read()
    assert collect_multiset(quarantine_df, "event_id", "reason") == {(3, "too_late"): 1}


@pytest.mark.parametrize(
    ("name", "start", "row_of_day"),
    [
        (
            "insight_responses",
            responses.start_history_sync,
            lambda n, d: response(n, record(on=day(d))),
        ),
        (
            "load_archive",
            summary.start_campaign_summary,
            lambda n, d: fact(on=day(d), archive_id=n),
        ),
        (
            "delivery_events",
            events.start_ad_day_rollup,
            lambda n, d: event(n, event_ts=at(d), received_at=at(d)),
        ),
    ],
)
def test_single_row_batch_modifies_one_partition_per_table(
    dataset, name, start, row_of_day
):
    def snapshot_files():
        tables = map(
            dataset.table, set(dataset.table_names()) - {responses.BATCH_TABLE}
        )
        return {
            item for table in tables for item in get_data_file_mtimes(table).items()
        }

    harness = StreamingJobHarness(dataset, name, start)
    harness.deliver(*(row_of_day(n, n) for n in (1, 2, 3)))
    files_before = snapshot_files()
    harness.deliver(row_of_day(4, 2))
    changed_partitions = {path.parent for path, _ in files_before ^ snapshot_files()}
    assert [partition.name for partition in changed_partitions] == [
        f"stored_part={day(2)}"
    ] * 2


def test_health_metrics_are_empty_before_first_response(dataset):
    StreamingJobHarness(
        dataset, "insight_responses", responses.start_health_watch
    ).deliver()
    assert responses.read_health(dataset).isEmpty()
