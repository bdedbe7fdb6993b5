"""Column names and explicit schemas for every table and document the library reads.

Schemas are never inferred, so column types do not depend on the contents of a batch.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a `StructType` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _connection_schema(node_schema: StructType) -> StructType:
    return struct(edges=ArrayType(struct(node=node_schema)))


# Fact table columns. Metrics and goalType keep the reporting service's field names.
KEY_COLUMNS = ("ad_id", "date")
LABEL_COLUMNS = (
    "ad_id",
    "ad_name",
    "date",
    "campaign_id",
    "campaign_name",
    "campaign_group_id",
    "campaign_group_name",
    "goalType",
)
COUNTERS = (
    "clicks",
    "clickConversions",
    "engagements",
    "videoStarts",
    "videoQ1Playbacks",
    "videoQ2Playbacks",
    "videoQ3Playbacks",
    "videoCompletions",
    "impressions",
)
METRICS = (*COUNTERS, "frequency", "cost")
AD_ATTRIBUTES = tuple(name for name in LABEL_COLUMNS if name not in KEY_COLUMNS)
DATA_COLUMNS = (*LABEL_COLUMNS, *METRICS)
FACT_COLUMNS = (*DATA_COLUMNS, "_loaded_at", "_source")

# Values of the _source column.
API_SOURCE = "ads_graphql_api"
EVENT_SOURCE = "delivery_events"

# Used when a sync request does not specify a dataset.
DEFAULT_DATASET = "raw_ads"

_FACT_TYPES = {
    **{name: _DATE if name == "date" else _STRING for name in LABEL_COLUMNS},
    **{name: _LONG if name in COUNTERS else _DOUBLE for name in METRICS},
    "_loaded_at": _TIMESTAMP,
    "_source": _STRING,
}

FACTS = struct(**_FACT_TYPES)
TEXT_FACTS = struct(**(_FACT_TYPES | dict.fromkeys(METRICS, _STRING)))
ARCHIVE = struct(archive_id=_LONG, **_FACT_TYPES)

ADVERTISER = struct(id=_STRING, name=_STRING)
CAMPAIGN = struct(
    id=_STRING,
    name=_STRING,
    campaignGoal=struct(goalsConnection=_connection_schema(struct(goalType=_STRING))),
    goalType=_STRING,
    campaignGroup=struct(id=_STRING, name=_STRING, advertiser=ADVERTISER),
)

# Metrics are read as strings because the service sends both 12 and "12".
INSIGHT = struct(
    attributes=struct(
        ad=struct(id=_STRING, name=_STRING, campaign=CAMPAIGN), date=_STRING
    ),
    metrics=struct(**dict.fromkeys(METRICS, _STRING)),
)

LISTING_DOCUMENT = struct(data=struct(advertisers=_connection_schema(ADVERTISER)))


def insights_document_schema(node_schema: StructType = INSIGHT) -> StructType:
    """Return the schema of an insights response, using `node_schema` for each record."""
    return struct(
        data=struct(
            campaignGroupInsight=struct(records=_connection_schema(node_schema))
        ),
        errors=ArrayType(struct(message=_STRING)),
    )


REQUESTS = struct(
    run_id=_LONG,
    requested_at=_TIMESTAMP,
    days_back=_INT,
    use_bulk=BooleanType(),
    dataset_id=_STRING,
    project_id=_STRING,
    first_day=_DATE,
    last_day=_DATE,
)
NAMED_ADVERTISERS = struct(run_id=_LONG, advertiser_id=_STRING)

# Metadata recorded for each fetched page. Null for responses landed by other means.
# `walk` is the pagination status after this page; see `adledger.sources.graphql`.
PAGINATION_FIELDS = {
    "account_id": _LONG,
    "request_id": _LONG,
    "after_cursor": _STRING,
    "error": _STRING,
    "walk": _STRING,
}
LISTINGS = struct(
    listing_id=_LONG,
    run_id=_LONG,
    fetched_at=_TIMESTAMP,
    http_status=_INT,
    body=_STRING,
    **PAGINATION_FIELDS,
)
RESPONSES = struct(
    response_id=_LONG,
    run_id=_LONG,
    fetched_at=_TIMESTAMP,
    advertiser_ids=ArrayType(_STRING),
    date_from=_DATE,
    date_to=_DATE,
    http_status=_INT,
    body=_STRING,
    **PAGINATION_FIELDS,
)

# Recorded service responses for each cursor of a request.
_RECORDED_PAGE_FIELDS = {
    "after_cursor": _STRING,
    "http_status": _INT,
    "error": _STRING,
    "body": _STRING,
}
LISTING_PAGES = struct(
    page_id=_LONG, run_id=_LONG, account_id=_LONG, **_RECORDED_PAGE_FIELDS
)
INSIGHT_PAGES = struct(
    page_id=_LONG,
    run_id=_LONG,
    account_id=_LONG,
    advertiser_id=_STRING,
    **_RECORDED_PAGE_FIELDS,
)
CATALOG = struct(ad_id=_STRING, ad_name=_STRING, campaign=CAMPAIGN)
EVENTS = struct(
    event_id=_LONG,
    ad_id=_STRING,
    event_type=_STRING,
    event_ts=_TIMESTAMP,
    received_at=_TIMESTAMP,
    viewer_id=_LONG,
    cost=_DOUBLE,
)
