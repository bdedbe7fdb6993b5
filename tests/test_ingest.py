"""Tests for validating, flattening and exporting responses. Malformed bodies are synthetic."""

import json
import logging
from collections import Counter
from datetime import date
from functools import reduce
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adledger import schemas
from adledger.operators import ingest_audit, records
from adledger.operators.responses import classify
from adledger.plans.listings import cap_with_warning, scan_with_warning
from adledger.plans.requests import SyncRequest
from adledger.plans.sync import sync
from adledger.sources.body_files import read_body_files
from adledger.sources.export import JSON_LINES, export_accepted, read_export
from adledger.streaming.responses import apply_responses
from tests.builders import (
    at,
    collect_multiset,
    day,
    collect_dicts,
    frame,
    insights_body,
    listing,
    record,
    response,
    write_data_folder,
)

VALID_BODY = insights_body(record(clicks=1))
ALL_COLUMNS = [*schemas.DATA_COLUMNS, *records.EXTRA_COLUMNS]


def responses(spark, *rows):
    return frame(spark, rows, schemas.RESPONSES)


def changed(path: str, value) -> dict:
    """Build a valid record, then set the field at the dotted `path` to `value`."""
    edge = record(clicks=1)
    *parents, leaf = path.split(".")
    reduce(dict.get, parents, edge)[leaf] = value
    return edge


def test_classify_assigns_status_and_record_count_per_body(spark):
    def with_edges(edges):
        return '{"data":{"campaignGroupInsight":{"records":{"edges":' + edges + "}}}}"

    expected = {
        VALID_BODY: ("ok", 1),
        f"\n {VALID_BODY}\r\n": ("ok", 1),
        with_edges('[null, 5, "text", [], {"node": 1}]'): ("ok", 5),
        insights_body(record(), errors=[{"message": "slow"}], refused="x", frame=1): (
            "ok",
            1,
        ),
        insights_body(record(), errors="not a list"): ("ok", 1),
        '{"data":null,' + VALID_BODY[1:]: ("ok", 1),
        '{"more":1,"more":2,' + with_edges('[{"node": 1}]')[1:]: ("ok", 1),
        **dict.fromkeys(
            [VALID_BODY + ",null]}<html>", VALID_BODY + ",null", VALID_BODY + ",{}]}"],
            ("failed", 0),
        ),
        with_edges("[ ]"): ("empty", 0),
        **dict.fromkeys(map(with_edges, ["null", "{}", '""', '"[1]"']), ("invalid", 0)),
        **dict.fromkeys(
            ['{"data":null}', "{}", "null", "12", f"[{VALID_BODY}]"], ("invalid", 0)
        ),
        VALID_BODY.replace('"data"', '"Data"'): ("invalid", 0),
        **dict.fromkeys(
            [None, "", " ", "<html>", VALID_BODY[:-1], VALID_BODY[:90]], ("failed", 0)
        ),
        **dict.fromkeys(
            [
                VALID_BODY + "x",
                VALID_BODY + "]}",
                VALID_BODY * 2,
                f"{VALID_BODY},{VALID_BODY}",
            ],
            ("failed", 0),
        ),
        **dict.fromkeys(
            [VALID_BODY.replace('"', "'"), with_edges("[NaN]")], ("failed", 0)
        ),
        **dict.fromkeys(
            [with_edges("[{},]"), VALID_BODY.replace("Banner", "Ban\nner")],
            ("failed", 0),
        ),
    }
    responses_df = responses(
        spark, *(response(n, body=body) for n, body in enumerate(expected))
    )
    actual = sorted(
        collect_multiset(
            classify(responses_df), "response_id", "status", "record_count"
        )
    )
    assert dict(zip(expected, (row[1:] for row in actual), strict=True)) == expected


def test_valid_body_with_http_error_yields_no_records(spark):
    responses_df = responses(
        spark, *(response(1, record(), http_status=s) for s in (None, 400, 503))
    )
    assert collect_multiset(classify(responses_df), "status", "record_count") == {
        ("failed", 0): 3
    }
    assert records.sound_records(responses_df).isEmpty()


def test_record_is_flattened_to_one_typed_row(spark):
    edge = record(
        clicks=10, clickConversions="1", engagements=None, frequency=1.5, cost="500.0"
    )
    [row] = collect_dicts(
        records.sound_records(responses(spark, response(7, None, edge)), ALL_COLUMNS)
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "run_id": 1,
        "fetched_at": at(10),
        "response_id": 7,
        "position": 1,
        "ad_id": "a1",
        "ad_name": "Banner",
        "date": day(1),
        "campaign_id": "c1",
        "campaign_name": "Spring",
        "campaign_group_id": "g1",
        "campaign_group_name": "Brand",
        "goalType": "CPC",
        "clicks": 10,
        "clickConversions": 1,
        "frequency": 1.5,
        "cost": 500.0,
        "advertiser_id": "v1",
        "advertiser_name": "Shop",
        "first_goal_type": "CTR",
    }


def test_only_invalid_records_have_rejection_reason_and_raw_content(spark):
    campaign_path = "node.attributes.ad.campaign"
    cases = [
        (None, "missing_parent"),
        *(
            (edge, "missing_parent")
            for edge in ("garbage", 7, 1.5, True, [1], {"node": "oops"})
        ),
        (changed("node", None), "missing_parent"),
        (
            record(on=7, clicks=7, viewability={"share": 0.5}) | {"cursor": None},
            "bad_date",
        ),
        (changed("node.metrics", None), "missing_parent"),
        (changed("node.metrics", [1]), "missing_parent"),
        (changed(campaign_path, None), "missing_parent"),
        (changed(f"{campaign_path}.campaignGroup", "g1"), "missing_parent"),
        (record(ad_id=None, on="soon"), "null_key"),
        (record(on=None), "null_key"),
        (record(on=""), "bad_date"),
        (changed("node.metrics", {}), None),
        (changed("node.attributes.ad.name", None), None),
        (
            changed(
                f"{campaign_path}.campaignGoal", {"goalsConnection": {"edges": []}}
            ),
            None,
        ),
        (changed(f"{campaign_path}.campaignGroup.advertiser", None), None),
        (record(ad_id="", cost="n/a"), None),
        (record(on="2024-02-30", cost="7"), "bad_date"),
    ]
    responses_df = responses(spark, response(1, *(edge for edge, _ in cases)))
    for columns in (schemas.KEY_COLUMNS, ALL_COLUMNS):
        rows = collect_dicts(records.explode_records(responses_df, columns))
        assert [row["reason"] for row in rows] == [reason for _, reason in cases]
        contents = [row["content"] and json.loads(row["content"]) for row in rows]
        assert contents == [edge if reason else None for edge, reason in cases]


@pytest.mark.parametrize("job", ["sync", "stream"])
def test_jobs_quarantine_invalid_records_with_raw_content(
    spark, tmp_path, warehouse, dataset, job
):
    invalid_records = [
        "garbage",
        {"node": "oops"},
        record(on="soon", clicks=7, viewability=[1, 2]),
    ]
    landing = write_data_folder(
        spark,
        tmp_path / "landing",
        advertiser_listings=[listing(1, "v1")],
        insight_responses=[
            response(1, *invalid_records[:2], record()),
            response(2, record(), invalid_records[2]),
        ],
    )
    if job == "sync":
        sync(SyncRequest(requested_at=at(10), run_id=1), landing, warehouse)
    else:
        apply_responses(landing.responses(), 0, dataset)
    table = dataset.table(
        "quarantine_records" if job == "sync" else "quarantine_streamed_records"
    )
    quarantined_rows = table.read().orderBy("response_id", "position").collect()
    assert [json.loads(row.content) for row in quarantined_rows] == invalid_records


def test_number_parsing_is_unaffected_by_quoting_or_malformed_siblings(spark):
    expected_by_text = {
        "9007199254740993.0": 9007199254740993,
        "-9.007199254740993E15": -9007199254740993,
        "2.49999999999999999999": 2,
        "0.4" + "9" * 60: 0,
        "9223372036854775807": 2**63 - 1,
        "12.5": 13,
    }
    ad_id = 'looks like "clicks": 2.49999999999999999999'
    bodies = [
        insights_body(record(ad_id, clicks="?", cost=index), *siblings).replace(
            '"?"', literal
        )
        for index, text in enumerate(expected_by_text)
        for literal in (text, f'"{text}"')
        for siblings in ([], ["misshapen"])
    ]
    responses_df = responses(spark, *(response(1, body=body) for body in bodies))
    assert collect_multiset(
        records.sound_records(responses_df), "ad_id", "cost", "clicks"
    ) == {
        (ad_id, *cost_and_clicks): 4
        for cost_and_clicks in enumerate(expected_by_text.values())
    }


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text(),
            st.dates(date(1900, 1, 1)),
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
        ),
        min_size=5,
    )
)
def test_nesting_and_flattening_round_trip(spark, rows):
    edges = [
        record(ad, row_date, clicks=clicks, cost=cost)
        for ad, row_date, clicks, cost in rows
    ]
    responses_df = responses(spark, response(1, *edges[:2]), response(2, *edges[2:]))
    assert collect_multiset(
        records.sound_records(responses_df), "ad_id", "date", "clicks", "cost"
    ) == Counter(rows)


def test_errors_are_detected_under_unicode_escaped_key(spark):
    responses_df = responses(
        spark, response(1, body='{"\\u0065rrors":[{"message":"slow"}]}')
    )
    assert collect_multiset(
        ingest_audit.summarize_errors(responses_df), "message", "num_errors"
    ) == {("slow", 1): 1}


def test_export_preserves_documents_and_replays_identical_records(spark, dataset):
    document = json.loads(insights_body(record("é \n", cost=1), None, more={"a": None}))
    pretty_body = json.dumps(document, indent=2, ensure_ascii=False).replace(
        "\n", "\r\n"
    )
    accepted = response(1, body=pretty_body, fetched_at=at(10).replace(microsecond=7))
    responses_df = responses(spark, accepted, response(2), response(3, body="<html>"))
    export = dataset.table("export", JSON_LINES)

    assert [export_accepted(responses_df, export) for _ in range(2)] == [1, 1]
    [line] = b"".join(
        map(Path.read_bytes, Path(str(export.data)).glob("part-*"))
    ).splitlines()
    assert json.loads(line)["document"] == document
    replayed_df = records.sound_records(read_export(export), ALL_COLUMNS)
    assert collect_multiset(replayed_df) == collect_multiset(
        records.sound_records(responses_df, ALL_COLUMNS)
    )


def test_read_body_files_loads_json_and_jsonl_as_responses(spark, tmp_path):
    (tmp_path / "lines.jsonl").write_text(
        f"{VALID_BODY}\n\n{VALID_BODY}\n{VALID_BODY[:50]}\n"
    )
    (tmp_path / "whole.json").write_text(json.dumps(json.loads(VALID_BODY), indent=2))
    jsonl_df = read_body_files(spark, str(tmp_path / "*.jsonl"), run_id=1)
    json_df = read_body_files(
        spark, str(tmp_path / "*.json"), run_id=2, one_per_line=False
    )

    assert jsonl_df.dtypes == responses(spark).dtypes
    actual = collect_multiset(
        classify(jsonl_df.unionByName(json_df)), "run_id", "status"
    )
    assert actual == {(1, "ok"): 2, (1, "failed"): 1, (2, "ok"): 1}
    assert (
        len(collect_multiset(records.sound_records(jsonl_df), *records.FETCH_ORDER))
        == 2
    )


def test_unusable_and_truncated_listings_log_warnings(spark, caplog):
    rows = [
        listing(2, "v1", None, "v1"),
        listing(1, "v2"),
        listing(3, "v3", http_status=500),
    ]
    listings_df = frame(spark, rows, schemas.LISTINGS)
    with caplog.at_level(logging.WARNING, "adledger"):
        assert scan_with_warning(listings_df).count() == 4
        assert cap_with_warning(listings_df, limit=3).count() == 3
        assert set(collect_multiset(cap_with_warning(listings_df, limit=2))) == {
            (1, 1, "v2", 1),
            (1, 2, "v1", 1),
        }
    assert caplog.messages == [
        "1 advertiser listings are not usable",
        "the limit of 2 cuts off 1 entries in 1 runs",
    ]
