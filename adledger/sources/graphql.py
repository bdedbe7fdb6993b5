"""The two GraphQL queries of a sync, and how an answer leads from one page to the next.

Pages follow the GraphQL Cursor Connections convention: `first`, `after` and `pageInfo`. The walk
of a request is `finished` only by a good page that says that none follows. It ends unfinished on:

- `no_answer`, `http_error`: the request failed, or was refused;
- `bad_json`, `invalid`: the body is no JSON, or has no array of edges;
- `no_cursor`: the page does not say whether another follows, or how to ask for it;
- `repeated_cursor`: it leads to a page that was asked for before.
"""

import json
from collections.abc import Container
from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql.types import ArrayType, DataType, StructType

from adledger import schemas

# How a walk went on from a page at which it did not break off.
FINISHED, CONTINUED, RETRIED = UNBROKEN = ("finished", "continued", "retried")

# Arguments of nested fields in a request. Only a campaign's first goal is asked for.
_FIELD_ARGUMENTS = {"goalsConnection": "(first: 1)"}


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


class GraphQLOperation(NamedTuple):
    """A query's text, and the members that lead from an answer to its `edges` and `pageInfo`."""

    query: str
    path: tuple[str, ...]

    def next_step(
        self, body: str | None, sent: Container[str | None]
    ) -> tuple[str, str | None]:
        """How a walk goes on from an accepted body and, if it is `continued`, with which cursor."""
        try:
            document = json.loads(
                body, parse_constant=_reject_json_constant, parse_int=float
            )
        except (RecursionError, TypeError, ValueError):
            return "bad_json", None
        try:
            page = reduce(getitem, self.path, document)
            edges = page["edges"]
        except (LookupError, TypeError):
            return "invalid", None
        if not isinstance(edges, list):
            return "invalid", None
        match page.get("pageInfo"):
            case {"hasNextPage": False}:
                return FINISHED, None
            case {"hasNextPage": True, "endCursor": str(cursor)}:
                return (
                    ("repeated_cursor", None) if cursor in sent else (CONTINUED, cursor)
                )
        return "no_cursor", None


def build_selection_set(kind: DataType) -> str:
    """The GraphQL selection that returns a declared schema, so that the two cannot drift apart."""
    if isinstance(kind, ArrayType):
        return build_selection_set(kind.elementType)
    if not isinstance(kind, StructType):
        return ""
    members = (
        f.name + _FIELD_ARGUMENTS.get(f.name, "") + build_selection_set(f.dataType)
        for f in kind
    )
    return " { " + " ".join(members) + " }"


def _build_page_selection(node: StructType) -> str:
    return (
        "(first: $limit, after: $after) "
        f"{{ edges {{ node{build_selection_set(node)} }} pageInfo {{ hasNextPage endCursor }} }}"
    )


# The operations, their arguments and the type names are the service's own.
LISTING_OPERATION = GraphQLOperation(
    f"query Advertisers($limit: Int!, $after: String) {{ advertisers{_build_page_selection(schemas.ADVERTISER)} }}",
    ("data", "advertisers"),
)
INSIGHTS_OPERATION = GraphQLOperation(
    "query AdDays($advertisers: [ID!]!, $first: ISO8601Date!, $last: ISO8601Date!, $limit: Int!, "
    "$after: String) { campaignGroupInsight(attributes: [AD, DATE], "
    "date: {from: $first, to: $last}, filterBy: {advertiserIds: $advertisers}) "
    f"{{ ... on CampaignGroupInsightOutcome {{ records{_build_page_selection(schemas.INSIGHT)} }} }} }}",
    ("data", "campaignGroupInsight", "records"),
)
