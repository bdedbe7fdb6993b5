"""Parse and validate raw responses to metrics requests.

A response is `failed` if the request failed or its body is not valid JSON, `invalid` if the JSON
has no records array, `empty` if that array is empty, and `ok` otherwise.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adledger import schemas
from adledger.operators.documents import parse_json_bodies

OK, EMPTY, INVALID, FAILED = STATUSES = ("ok", "empty", "invalid", "failed")

EDGES_PATH = "data.campaignGroupInsight.records.edges"
_EMPTY_SCHEMA = schemas.struct()


def http_succeeded() -> Column:
    """Return whether a response was received with an HTTP status below 400."""
    return F.coalesce(F.col("http_status") < 400, F.lit(False))


def is_successful_response() -> Column:
    """Return whether a decoded response has a valid result, even an empty one."""
    return F.col("status").isin(OK, EMPTY)


def decode_responses(
    responses: DataFrame, node_schema: StructType = _EMPTY_SCHEMA
) -> DataFrame:
    """Replace `body` with `status`, `record_count`, `edges` and `errors`.

    `edges` holds records only for `ok` responses, limited to the fields in `node_schema`.
    """
    edges = F.when(http_succeeded(), F.col(f"document.{EDGES_PATH}"))
    status = (
        F.when(~http_succeeded() | ~F.col("well_formed"), FAILED)
        .when(edges.isNull(), INVALID)
        .when(F.array_size(edges) == 0, EMPTY)
        .otherwise(OK)
    )
    output_columns = {
        "status": status,
        "record_count": F.coalesce(F.array_size(edges), F.lit(0)).cast("bigint"),
        "edges": edges,
        "errors": F.col("document.errors"),
    }
    parsed = parse_json_bodies(responses, schemas.insights_document_schema(node_schema))
    return parsed.withColumns(output_columns).drop("well_formed", "document")


def classify(responses: DataFrame) -> DataFrame:
    """Replace `body` with the response's `status` and `record_count`."""
    return decode_responses(responses).drop("edges", "errors")


def status_count_aggregates(condition: Column | bool = True) -> list[Column]:
    """Return a `<status>_responses` count expression per status, over rows matching `condition`."""
    return [
        F.count_if((F.col("status") == status) & condition).alias(f"{status}_responses")
        for status in STATUSES
    ]
