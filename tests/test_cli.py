"""End-to-end CLI tests, from fetching data to querying it."""

import json

import pytest

from adledger.cli import main
from adledger.sources.transport import HttpTransport
from tests.builders import (
    at,
    collect_multiset,
    costs,
    day,
    event,
    fact,
    fake_transport,
    insights_body,
    listing,
    record,
    response,
    write_data_folder,
)


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args, exit_code=0):
        assert (
            main([*map(str, args), "--warehouse", str(warehouse.root)], spark)
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_sync_applies_options_and_prints_reports(run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        HttpTransport, "from_environment", lambda: fake_transport("v1", "v2")
    )
    data_args = ("--data", tmp_path / "data")
    target_args = ("--project", "p", "--dataset", "d")
    stdout = run(
        "sync", *data_args, *target_args, "--no-bulk", "--days-back", 2, "--pause", 0
    )

    result = json.loads(stdout.splitlines()[-1])
    assert (result["days_back"], result["use_bulk"], result["records_synced"]) == (
        2,
        False,
        4,
    )
    for expected in ("p.d.ads ", "p.d.ads_temp", "days_of_data", "cpm_dollars"):
        assert expected in stdout
    assert run("serve", *data_args) == ""
    assert (
        json.loads(run("merge", *target_args, "--summary", "by_campaign"))[
            "merged_rows"
        ]
        == 4
    )
    assert "p.d.by_campaign" in run("tables", *target_args)
    statement = "SELECT sum(cost) FROM ads WHERE ad_id = :ad"
    assert "10.0" in run("sql", statement, "--parameter", "ad=ad of v1", *target_args)

    empty_sync_stdout = run("sync", *data_args, "--landed", "--days-back", -1)
    assert json.loads(empty_sync_stdout)["merged"] is False


def test_failed_run_returns_nonzero_exit_code(run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        HttpTransport, "from_environment", lambda: fake_transport("timeout")
    )
    stdout = run("sync", "--data", tmp_path / "data", "--pause", 0, exit_code=1)
    assert json.loads(stdout)["status"] == "error"


def test_sync_prints_result_on_exception(spark, run, tmp_path):
    write_data_folder(
        spark, tmp_path / "data", sync_requests=[{"run_id": 1, "requested_at": at(1)}]
    )
    (tmp_path / "data" / "insight_responses.parquet").unlink()
    result = json.loads(
        run("sync", "--data", tmp_path / "data", "--run-id", 1, exit_code=1)
    )
    assert result["status"] == "error" and "PATH_NOT_FOUND" in result["message"]


def test_catch_up_stage_and_preview_commands(spark, run, tmp_path, dataset):
    folder = write_data_folder(
        spark,
        tmp_path / "data",
        sync_requests=[{"run_id": n, "requested_at": at(n)} for n in (1, 2)],
        advertiser_listings=[listing(n, "v1", run_id=n) for n in (1, 2)],
        insight_responses=[
            response(n, record(cost=0), record(cost=n), run_id=n) for n in (1, 2)
        ],
    )
    data_args = ("--data", folder.root)
    assert json.loads(run("catch-up", *data_args)) == {"runs": 2}
    report = json.loads(run("stage", *data_args, "--run-id", 1, "--staging", "older"))
    assert (report["rows"], report["totals"]["total_cost_cents"]) == (2, 1)

    run("preview", "--staging", "older", "--output", tmp_path / "preview")
    preview = spark.read.parquet(str(tmp_path / "preview"))
    assert collect_multiset(preview, "action", "cost_change_cents") == {
        ("update", -1): 1
    }
    assert costs(dataset.history) == {("a1", day(1), 2): 1}
    with pytest.raises(SystemExit, match="no such run"):
        run("stage", *data_args, "--run-id", 3)


def test_load_ingests_arbitrary_files_into_table(run, tmp_path, dataset):
    (tmp_path / "costs.csv").write_text("ad_id,date,cost\na1,2024-01-01,5\n")
    source_args = (tmp_path / "costs.csv", "costs", "--read-format", "csv")
    options = (
        "--read-option",
        "header=true",
        "--schema",
        "ad_id STRING, date DATE, cost DOUBLE",
    )
    for mode in ("create", "append"):
        stdout = run("load", *source_args, *options, "--mode", mode, "--format", "orc")
        assert json.loads(stdout) == {"rows": 1}
    table = dataset.table("costs")
    assert costs(table) == {("a1", day(1), 5): 2}
    assert (table.layout().split_by, table.layout().format) == ("date", "orc")


def test_raw_files_and_exports_can_be_replayed(spark, run, tmp_path, dataset):
    (tmp_path / "bodies.jsonl").write_text(
        f"{insights_body(record(cost=3))}\nno JSON\n"
    )
    source_dir = str(tmp_path / "first")
    replay_dir = str(tmp_path / "second")
    main(
        [
            "land-files",
            str(tmp_path / "bodies.jsonl"),
            "--run-id",
            "7",
            "--data",
            source_dir,
        ],
        spark,
    )
    assert json.loads(run("export", "--data", source_dir))["lines"] == 1
    run("land-export", "--data", replay_dir)
    run("stream", "history", "--data", replay_dir)
    assert costs(dataset.history) == {("a1", day(1), 3): 1}
    assert json.loads(run("refresh")) == {"parts": ["2024-01-01"]}


def test_remaining_commands_run_end_to_end(spark, run, tmp_path, dataset):
    folder = write_data_folder(
        spark,
        tmp_path / "data",
        load_archive=[fact(archive_id=1)],
        delivery_events=[event(1)],
        ad_catalog=[{"ad_id": "a1", "campaign": {"id": "c1"}}],
        insight_responses=[response(1, record("a2"))],
    )
    data_args = ("--data", folder.root)
    assert json.loads(run("backfill", *data_args, "--partition-by", "day")) == {
        "merged_batches": 1
    }
    assert json.loads(run("load-events", *data_args)) == {"merged_rows": 1}
    assert json.loads(run("repair")) == {"removed_rows": 0}
    assert json.loads(run("export", *data_args))["lines"] == 1
    run("stream", "history", *data_args, "--max-batch-bytes", 10**6)
    assert set(collect_multiset(dataset.history.read(), "ad_id")) == {("a1",), ("a2",)}
    assert "Spring" in run(
        "report", "--table", "ads", "--days", "2024-01-01", "2024-01-01"
    )
    assert "Spring" not in run(
        "report", "--table", "ads", "--days", "2024-01-02", "2024-01-31"
    )

    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "classify_responses",
            "--data",
            str(folder.root),
            "--output",
            output_path,
        ],
        spark,
    )
    assert collect_multiset(spark.read.parquet(output_path)) == {(1, 1, "ok", 1): 1}
