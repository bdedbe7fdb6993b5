"""Flatten nested API responses into typed records at ad and date grain.

A record is valid if it can be loaded as a fact row. Otherwise it has a rejection `reason`:

- `missing_parent`: its ad, campaign, campaign group or metrics are null or absent;
- `null_key`: it has no ad id or no date;
- `bad_date`: its date is not a valid calendar date.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger import schemas
from adledger.functions.dates import parse_iso_date
from adledger.operators.documents import prune_schema, with_computed_once
from adledger.operators.metrics import type_metrics
from adledger.operators.responses import EDGES_PATH, decode_responses

# Sort columns that determine which record for a key was fetched last.
FETCH_ORDER = ("fetched_at", "response_id", "position")

# Requested from the API but not stored in the fact table.
EXTRA_COLUMNS = ("advertiser_id", "advertiser_name", "first_goal_type")

REJECT_COLUMNS = (
    "response_id",
    "position",
    "run_id",
    "reason",
    "ad_id",
    "date_text",
    "content",
)

# Path of each flattened column within a record's node.
_CAMPAIGN_PATH = "attributes.ad.campaign"
_CAMPAIGN_GROUP_PATH = f"{_CAMPAIGN_PATH}.campaignGroup"
_FIELD_PATHS = {
    "ad_id": "attributes.ad.id",
    "ad_name": "attributes.ad.name",
    "date": "attributes.date",
    "campaign_id": f"{_CAMPAIGN_PATH}.id",
    "campaign_name": f"{_CAMPAIGN_PATH}.name",
    "campaign_group_id": f"{_CAMPAIGN_GROUP_PATH}.id",
    "campaign_group_name": f"{_CAMPAIGN_GROUP_PATH}.name",
    "goalType": f"{_CAMPAIGN_PATH}.goalType",
    **{name: f"metrics.{name}" for name in schemas.METRICS},
    "advertiser_id": f"{_CAMPAIGN_GROUP_PATH}.advertiser.id",
    "advertiser_name": f"{_CAMPAIGN_GROUP_PATH}.advertiser.name",
    "first_goal_type": f"{_CAMPAIGN_PATH}.campaignGoal.goalsConnection.edges",
}

# The paths of these columns cover every parent struct that a valid record requires.
_ALWAYS_PARSED_COLUMNS = ("ad_id", "date", "campaign_group_id", "cost")


# Matches an unquoted counter value of 16 or more digits, which `from_json` would round to a double.
# In valid JSON, a field name followed by its closing quote and a colon cannot occur in a string.
_LONG_COUNTER_PATTERN = (
    rf'(:(?=\s*+-?[0-9.]{{16}})(?<="(?:{"|".join(schemas.COUNTERS)})"\s{{0,64}}:)\s*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)"
)


def _get_node_field(edge: Column, path: str) -> Column:
    return reduce(Column.getField, path.split("."), edge["node"])


def _get_field_expr(name: str) -> str:
    path = f"edge.node.{_FIELD_PATHS[name]}"
    return f"get({path}, 0).node.goalType" if name == "first_goal_type" else path


def _get_reject_reason(edge: Column, parsed_date: Column | None = None) -> Column:
    """Return the rejection reason, or null if valid. Pass `parsed_date` to avoid reparsing."""
    raw_date = _get_node_field(edge, _FIELD_PATHS["date"])
    return (
        F.when(
            _get_node_field(edge, _CAMPAIGN_GROUP_PATH).isNull()
            | _get_node_field(edge, "metrics").isNull(),
            "missing_parent",
        )
        .when(
            _get_node_field(edge, _FIELD_PATHS["ad_id"]).isNull() | raw_date.isNull(),
            "null_key",
        )
        .when(
            (parse_iso_date(raw_date) if parsed_date is None else parsed_date).isNull(),
            "bad_date",
        )
    )


def _extract_invalid_record_json() -> Column:
    """Return each invalid record's JSON, aligned with `edges`. Valid bodies are not reparsed."""
    raw_edges = F.try_variant_get(
        F.try_parse_json("received"), f"$.{EDGES_PATH}", "array<variant>"
    )
    return F.when(
        F.exists("edges", lambda edge: _get_reject_reason(edge).isNotNull()),
        F.zip_with(
            "edges",
            raw_edges,
            lambda edge, raw_edge: F.when(
                _get_reject_reason(edge).isNotNull(), F.to_json(raw_edge)
            ),
        ),
    ).otherwise(F.array().cast("array<string>"))


def explode_records(
    responses: DataFrame,
    columns: Sequence[str] = schemas.DATA_COLUMNS,
    with_content: bool = True,
) -> DataFrame:
    """Return one row per record, plus one with a null `position` for each non-`ok` response.

    Rows include `run_id`, `status`, `walk`, `FETCH_ORDER`, the key and the flattened `columns`.
    Invalid records also have `reason`, `date_text` and, if `with_content` is set, their raw JSON.
    A single pass therefore supports loading, quarantining and counting. The schema is pruned so
    the parser skips fields that `columns` does not need.
    """
    node_schema = prune_schema(
        schemas.INSIGHT,
        {_FIELD_PATHS[name] for name in (*_ALWAYS_PARSED_COLUMNS, *columns)},
    )
    column_exprs = {
        name: _get_field_expr(name) for name in (*columns, *schemas.KEY_COLUMNS)
    } | {"date": "day"}
    responses = responses.withColumn("received", F.col("body"))
    if not set(columns).isdisjoint(schemas.COUNTERS):
        responses = responses.withColumn(
            "body", F.regexp_replace("body", _LONG_COUNTER_PATTERN, '$1"$2"')
        )
    invalid_record_json = (
        _extract_invalid_record_json()
        if with_content
        else F.array().cast("array<string>")
    )
    edges_with_content = F.arrays_zip(
        F.col("edges").alias("edge"), invalid_record_json.alias("content")
    )
    return (
        decode_responses(responses, node_schema)
        .select("*", F.posexplode_outer(edges_with_content).alias("position", "pair"))
        .select("*", "pair.*")
        .transform(
            with_computed_once, "day", parse_iso_date(F.col(_get_field_expr("date")))
        )
        .withColumn(
            "reason",
            F.when(
                F.isnotnull("position"), _get_reject_reason(F.col("edge"), F.col("day"))
            ),
        )
        .selectExpr(
            "run_id",
            "status",
            "walk",
            *FETCH_ORDER,
            *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
            "reason",
            f"nvl2(reason, {_get_field_expr('date')}, NULL) AS date_text",
            "nvl2(reason, coalesce(content, 'null'), NULL) AS content",
        )
        .drop(*([] if with_content else ["content"]))
        .transform(type_metrics)
    )


def is_valid_record() -> Column:
    """Return whether a row from `explode_records` is a record that can be loaded."""
    return F.col("position").isNotNull() & F.col("reason").isNull()


def is_invalid_record() -> Column:
    """Return whether a row from `explode_records` is a record that must be quarantined."""
    return F.col("reason").isNotNull()


def is_first_response_row() -> Column:
    """Return a predicate that matches exactly one `explode_records` row per response."""
    return F.coalesce("position", F.lit(0)) == 0


def sound_records(
    responses: DataFrame, columns: Sequence[str] = schemas.DATA_COLUMNS
) -> DataFrame:
    """Return `run_id`, `FETCH_ORDER` and the flattened `columns` for every valid record."""
    records = explode_records(responses, columns, with_content=False)
    return records.filter(is_valid_record()).select("run_id", *FETCH_ORDER, *columns)


def unsound_records(records: DataFrame) -> DataFrame:
    """Return the invalid rows from `explode_records` for quarantine."""
    return records.filter(is_invalid_record()).select(*REJECT_COLUMNS)


def add_load_metadata(
    df: DataFrame, loaded_at: Column, source: str = schemas.API_SOURCE
) -> DataFrame:
    """Add the load metadata columns `_loaded_at` and `_source`."""
    return df.withColumns({"_loaded_at": loaded_at, "_source": F.lit(source)})
