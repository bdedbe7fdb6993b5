"""Builders for synthetic rows and response bodies, and helpers for collecting test results."""

import json
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from adledger import schemas
from adledger.sources.inputs import INPUT_SCHEMAS, DataFolder, create_local_df
from adledger.sources.transport import TransportResponse


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(number)


def at(day_number: int, hour: float = 6) -> datetime:
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=day_number, hours=hour)


def fact(ad_id="a1", on=day(1), **overrides) -> dict:
    return {
        "ad_id": ad_id,
        "date": on,
        "campaign_id": "c1",
        "campaign_name": "Spring",
        "campaign_group_id": "g1",
        "campaign_group_name": "Brand",
        "_loaded_at": at(0),
        "_source": schemas.API_SOURCE,
    } | overrides


def record(ad_id="a1", on=day(1), advertiser="v1", **metrics) -> dict:
    campaign = {
        "id": "c1",
        "name": "Spring",
        "goalType": "CPC",
        "campaignGoal": {"goalsConnection": {"edges": [{"node": {"goalType": "CTR"}}]}},
        "campaignGroup": {
            "id": "g1",
            "name": "Brand",
            "advertiser": {"id": advertiser, "name": "Shop"},
        },
    }
    attributes = {
        "ad": {"id": ad_id, "name": "Banner", "campaign": campaign},
        "date": on.isoformat() if isinstance(on, date) else on,
    }
    return {"node": {"attributes": attributes, "metrics": metrics}}


def insights_body(*records, **extra_fields) -> str:
    data = {"campaignGroupInsight": {"records": {"edges": records}}}
    return json.dumps({"data": data, **extra_fields})


def listing_body(*advertisers) -> str:
    edges = [{"node": {"id": advertiser, "name": "Shop"}} for advertiser in advertisers]
    return json.dumps({"data": {"advertisers": {"edges": edges}}})


def response(response_id, *records, **overrides) -> dict:
    return {
        "response_id": response_id,
        "run_id": 1,
        "fetched_at": at(10),
        "advertiser_ids": ["v1"],
        "date_from": day(1),
        "date_to": day(10),
        "http_status": 200,
        "body": insights_body(*records),
    } | overrides


def listing(listing_id, *advertisers, **overrides) -> dict:
    return {
        "listing_id": listing_id,
        "run_id": 1,
        "fetched_at": at(10),
        "http_status": 200,
        "body": listing_body(*advertisers),
    } | overrides


def event(event_id, event_type="impression", **overrides) -> dict:
    return {
        "event_id": event_id,
        "ad_id": "a1",
        "event_type": event_type,
        "event_ts": at(1),
        "received_at": at(1, 7),
    } | overrides


def page_body(edges, listing=False, **page_info) -> str:
    page = {"edges": edges, "pageInfo": page_info}
    data = (
        {"advertisers": page}
        if listing
        else {"campaignGroupInsight": {"records": page}}
    )
    return json.dumps({"data": data})


def fake_transport(*advertisers):
    """Return a fake paginated API with a record per advertiser on the first and last requested day.

    The advertiser `idle` has no records. Requests for `refused`, `timeout` or `broken` fail, as
    does the second page for `cut`. Requests for `stuck` always return the same cursor.
    """

    def transport(_query, variables):
        requested = variables.get("advertisers", [])
        start = int(variables["after"] or 0)
        if "timeout" in requested:
            raise TimeoutError("timed out")
        if "broken" in requested:
            raise RuntimeError("session closed")
        if "refused" in requested or ("cut" in requested and start):
            return TransportResponse(429, "Too many requests")
        edges = [{"node": {"id": advertiser}} for advertiser in advertisers]
        if requested:
            days = variables["first"], variables["last"]
            active = [advertiser for advertiser in requested if advertiser != "idle"]
            edges = [record(f"ad of {a}", on, a, cost=5) for a in active for on in days]
        end = 1 if "stuck" in requested else start + variables["limit"]
        page_info = {"hasNextPage": end < len(edges), "endCursor": str(end)}
        return TransportResponse(
            200, page_body(edges[start:end], listing=not requested, **page_info)
        )

    return transport


def frame(spark, rows, schema=schemas.FACTS):
    return create_local_df(spark, list(rows), schema)


def write_data_folder(spark, path: Path, **tables) -> DataFolder:
    """Write every input table to `path` as Parquet. Tables not provided are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.pop(name, []), to_arrow_schema(schema))
        pq.write_table(table, path / f"{name}.parquet")
    assert not tables
    return DataFolder(spark, path)


def collect_dicts(df) -> list[dict]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of tuples."""
    return Counter(
        tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))
    )


def costs(table) -> Counter:
    return collect_multiset(table.read(), "ad_id", "date", "cost")


def get_data_file_mtimes(table, partition: str = "") -> dict[Path, int]:
    """Return the mtime of each Parquet file whose directory name contains `partition`."""
    paths = Path(str(table.data)).rglob("*.parquet")
    return {
        path: path.stat().st_mtime_ns for path in paths if partition in path.parent.name
    }
