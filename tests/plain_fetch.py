"""Sequential pure-Python reference implementation of the paginated fetch over recorded pages."""

import json
from functools import reduce


def _get_nested_field(value, *path):
    return reduce(
        lambda node, name: node.get(name) if isinstance(node, dict) else None,
        path,
        value,
    )


def _make_paginator(rows, *path):
    """Return a function that paginates a request.

    It returns the edges of each page (None for a failed page) and whether pagination completed.
    """
    pages = {
        (
            row["run_id"],
            row["account_id"],
            row.get("advertiser_id"),
            row["after_cursor"],
        ): row
        for row in sorted(rows, key=lambda row: -row["page_id"])
    }

    def read_page(key):
        try:
            payload = json.loads(pages[key]["body"])
            return (
                _get_nested_field(payload, "data", *path)
                if pages[key]["http_status"] < 400
                else None
            )
        except (KeyError, TypeError, ValueError):
            return None

    def paginate(*request):
        seen_cursors, page_edges = [None], []
        while True:
            page = read_page((*request, seen_cursors[-1]))
            if not isinstance(_get_nested_field(page, "edges"), list):
                return [*page_edges, None], False
            page_edges.append(page["edges"])
            has_next_page = _get_nested_field(page, "pageInfo", "hasNextPage")
            cursor = _get_nested_field(page, "pageInfo", "endCursor")
            if (
                has_next_page is not True
                or not isinstance(cursor, str)
                or cursor in seen_cursors
            ):
                return page_edges, has_next_page is False
            seen_cursors.append(cursor)

    return paginate


def reference_fetch(runs, listing_pages, insight_pages):
    fetch_advertisers = _make_paginator(listing_pages, "advertisers")
    fetch_insights = _make_paginator(insight_pages, "campaignGroupInsight", "records")
    for run in runs:
        run_id, listings, responses = run["run_id"], [], []
        num_advertisers = num_failed_advertisers = num_incomplete_listings = 0
        for account_id in {
            row["account_id"] for row in listing_pages if row["run_id"] == run_id
        }:
            pages, is_complete = fetch_advertisers(run_id, account_id, None)
            advertiser_ids = {
                _get_nested_field(edge, "node", "id")
                for page in pages
                for edge in page or ()
            } - {None}
            listings += pages
            num_incomplete_listings += not is_complete
            num_advertisers += len(advertiser_ids)
            use_bulk = advertiser_ids and run["use_bulk"] is not False
            for advertiser_id, batch_size in (
                [(None, len(advertiser_ids))]
                if use_bulk
                else [(a, 1) for a in advertiser_ids]
            ):
                pages, is_complete = fetch_insights(run_id, account_id, advertiser_id)
                responses += pages
                num_failed_advertisers += batch_size * (not is_complete)
        valid_pages = [page for page in responses if page is not None]
        failed = all(page is None for page in listings) or (
            responses and not valid_pages
        )
        status = (
            "error"
            if failed
            else (
                "partial"
                if num_failed_advertisers or num_incomplete_listings
                else "success"
            )
        )
        counts = len(responses), sum(map(bool, valid_pages)), sum(map(len, valid_pages))
        yield run_id, num_advertisers, *counts, num_failed_advertisers, num_incomplete_listings, status
