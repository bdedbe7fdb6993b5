"""Tests for per-task memory usage during a fetch. All response pages are synthetic."""

import importlib
import tracemalloc

from pyspark.sql import functions as F

from adledger.sources.recorded import RecordedService
from adledger.sources.service import LiveService, AccountTransports
from adledger.sources.transport import TransportResponse
from tests.builders import collect_multiset, record, response, write_data_folder


def test_worker_deserializes_and_releases_one_request_at_a_time(spark):
    class LargePayloadTransports(AccountTransports):
        def equip(self, requests, operation):
            return requests.withColumn(
                "pages", F.expr("repeat(md5(string(run_id)), 10000)")
            )

    memory_samples = []

    def report_memory(_query, _variables):
        if not memory_samples:
            # PyArrow imports pandas lazily; import it first to exclude it from the measurement.
            importlib.import_module("pandas")
            tracemalloc.start()
        memory_samples.append(tracemalloc.get_traced_memory()[0])
        if len(memory_samples) == 400:
            tracemalloc.stop()
        return TransportResponse(200, str(memory_samples[-1]))

    service = LiveService(LargePayloadTransports({0: report_memory}), 0, connections=1)
    responses = service.listings(spark.range(400).toDF("run_id")).collect()
    assert (
        len(responses) == 400 and max(int(row.body) for row in responses) < 20 * 2**20
    )


def test_partition_count_scales_with_recording_size(spark, tmp_path, monkeypatch):
    rows = [response(n, record(f"a{n}"), advertiser_ids=[f"v{n}"]) for n in range(800)]
    recording = write_data_folder(spark, tmp_path, insight_responses=rows)
    bytes_per_task = (tmp_path / "insight_responses.parquet").stat().st_size // 40
    monkeypatch.setattr(
        "adledger.sources.recorded._STORED_BYTES_PER_TASK",
        bytes_per_task,
        raising=False,
    )
    requests_df = recording.responses().select(
        "run_id", "date_from", "date_to", "advertiser_ids"
    )
    responses_df = RecordedService(recording).insights(requests_df)
    assert collect_multiset(responses_df, "response_id") == {
        (n,): 1 for n in range(800)
    }
    assert max(collect_multiset(responses_df, F.spark_partition_id()).values()) < 50
