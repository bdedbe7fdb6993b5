"""Check queries against hand-computed results on small inputs with nulls, ties and duplicates."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from adledger.queries import get_query_registry
from adledger.schemas import METRICS
from tests.builders import (
    at,
    collect_multiset,
    day,
    event,
    fact,
    listing,
    record,
    response,
    write_data_folder,
)

JANUARY = day(1)
FEBRUARY = day(32)
APRIL = day(92)


def run(run_id, on=10, **options):
    return {"run_id": run_id, "requested_at": at(on)} | options


def archived(*rows):
    return [row | {"archive_id": archive_id} for archive_id, row in enumerate(rows)]


def make_fact_version(ad_id, on, load_day, **values):
    return fact(ad_id, day(on), _loaded_at=at(load_day, 0), **values)


def make_campaign_edge(campaign_id, **campaign_fields):
    edge = record()
    edge["node"]["attributes"]["ad"]["campaign"].update(
        id=campaign_id, **campaign_fields
    )
    return edge


def video(*play_counts, **values):
    video_metrics = [name for name in METRICS if name.startswith("video")]
    return fact(**dict(zip(video_metrics, play_counts, strict=True)), **values)


def catalogued(ad_id, advertiser=None, campaign_name="Spring"):
    group = {"id": "g1", "name": "Brand", "advertiser": {"id": advertiser}}
    return {
        "ad_id": ad_id,
        "campaign": {"id": "c1", "name": campaign_name, "campaignGroup": group},
    }


LANDING_TABLES = {
    "advertiser_listings": [
        listing(1, "v1", "v2", "v1", None, "v3", "v4"),
        listing(2, "v9", http_status=500),
    ],
    "insight_responses": [
        response(1, *[record(cost=2)] * 2, None, advertiser_ids=["v1", "v2", "v1"]),
        response(2, advertiser_ids=["v2"]),
        response(3, advertiser_ids=["v3"], body="{}"),
        response(4, record(), advertiser_ids=["v3"], http_status=None),
        response(5, record("a2", day(10), "v9", cost="n/a"), advertiser_ids=["v9"]),
    ],
}

RESTATED_TABLES = {
    "load_archive": archived(
        make_fact_version("a1", 1, 2, cost=99),
        make_fact_version("a1", 1, 5, cost=None, clicks=0, clickConversions=3),
        make_fact_version("a1", 1, 2, cost=30),
        make_fact_version("a2", 1, 2, cost=5),
        make_fact_version("a2", 1, 3, cost=15),
        make_fact_version("a2", 1, 5, cost=15),
        make_fact_version(None, 1, 2, cost=1),
        make_fact_version(None, 1, 3, cost=2),
    )
}

# Maps each query name to (input tables, expected rows).
EXAMPLES = {
    "fetch_bulk_insights": (
        LANDING_TABLES
        | {"sync_requests": [run(1), run(2, use_bulk=True), run(3, use_bulk=False)]},
        [(1, 4, 4, 1, 3, 2), (2, 0, 0, 0, 0, 0)],
    ),
    "fetch_per_advertiser_insights": (
        LANDING_TABLES | {"sync_requests": [run(1, use_bulk=False), run(2)]},
        [
            (1, "v1", "ok", 1, 3),
            (1, "v2", "ok", 2, 3),
            (1, "v3", "invalid", 2, 0),
            (1, "v4", "failed", 0, 0),
        ],
    ),
    "ingest_counts": (
        LANDING_TABLES | {"sync_requests": [run(1), run(2)]},
        [(1, 4, 2, 1, 1, 1, 4, 3, 2, 3), (2, 0, 0, 0, 0, 0, 0, 0, 0, 0)],
    ),
    "record_scope_audit": (
        {
            "sync_requests": [run(1, days_back=2)],
            "advertiser_listings": [listing(1, "v1", "v1", None)],
            "insight_responses": [
                response(1, *(record(on=day(n), cost=n) for n in (7, 8, 8, 10, 11))),
                response(
                    2,
                    record("a", day(9), None, cost=4),
                    record("a", day(9), "V1", cost="?"),
                ),
            ],
        },
        [
            (1, "v1", True, 5, 2, 3, 18),
            (1, None, False, 1, 0, 0, 4),
            (1, "V1", False, 1, 0, 0, 0),
        ],
    ),
    "metric_type_drift": (
        {
            "insight_responses": [
                response(
                    1,
                    *[record(clicks=1.5)] * 2,
                    record(None, clicks="1", Cost=None),
                    None,
                ),
                response(2, record(clicks=[1]), http_status=500),
            ]
        },
        [
            (1, "clicks", "number", 2, True),
            (1, "clicks", "string", 1, True),
            (1, "Cost", "null", 1, False),
        ],
    ),
    "campaign_goal_check": (
        {
            "insight_responses": [
                response(
                    2,
                    make_campaign_edge("c1"),
                    make_campaign_edge("c1", goalType="CTR"),
                ),
                response(3, make_campaign_edge("c2")),
                response(
                    1,
                    make_campaign_edge("c1"),
                    make_campaign_edge(None),
                    make_campaign_edge("c3"),
                ),
                response(
                    0, make_campaign_edge("c3", campaignGoal=None), fetched_at=at(11)
                ),
            ]
        },
        [
            ("c1", "v1", "Shop", "CTR", "CTR", "same"),
            ("c2", "v1", "Shop", "CPC", "CTR", "differs"),
            ("c3", "v1", "Shop", "CPC", None, "unset"),
        ],
    ),
    "batch_sample_rows": (
        {
            "load_archive": archived(
                make_fact_version(None, 2, 5),
                *[make_fact_version("a1", 1, 5, cost=3)] * 2,
                make_fact_version("a1", 1, 4, cost=1),
            )
        },
        [
            (at(5, 0), 3, day(2), None, "Spring", None, None, None),
            (at(4, 0), 1, day(1), None, "Spring", None, None, 1),
        ],
    ),
    "strict_metric_check": (
        {
            "ad_staging": [
                fact(clicks=raw_value, cost="0.5")
                for raw_value in (" 12 ", "1.2E1", "2.5", "2.5", "NaN", "5d")
            ]
        },
        [("clicks", 0, 4, 2, 2, "5d", False), ("cost", 0, 6, 0, 0, None, True)]
        + [
            (name, 6, 0, 0, 0, None, True)
            for name in METRICS
            if name not in ("clicks", "cost")
        ],
    ),
    "merge_key_check": (
        {
            "ad_staging": [fact(cost="12"), fact(cost="1.2E1"), fact("A1"), fact(None)],
            "ad_history": [
                fact(cost=1),
                fact(cost=1),
                fact(),
                fact(on=None),
                fact(on=None),
            ],
        },
        [
            ("ad_staging", "a1", day(1), "identical", 2, 1),
            ("ad_staging", None, day(1), "null_key", 1, 1),
            ("ad_history", "a1", day(1), "conflicting", 3, 2),
            ("ad_history", "a1", None, "null_key", 2, 1),
        ],
    ),
    "orphaned_history_rows": (
        {
            "ad_staging": [fact("a1", day(2)), fact(None, day(4)), fact("a2", None)],
            "ad_history": [
                *(fact("a1", day(n), cost=n) for n in (1, 2, 4, 4, 5)),
                *(fact(ad_id, day(2)) for ad_id in ("a2", "A1", None)),
            ],
        },
        [
            ("a1", day(4), 2, 8, True),
            ("a2", day(2), 1, None, True),
            ("A1", day(2), 1, None, False),
        ],
    ),
    "restatement_deltas": (
        RESTATED_TABLES,
        [
            ("a1", day(1), at(5, 0), at(2, 0), 0, 0, 3, -30),
            ("a2", day(1), at(3, 0), at(2, 0), 0, 0, 0, 10),
        ],
    ),
    "restatement_by_age": (
        RESTATED_TABLES,
        [(2, 1, 1, 10, 0, 0.75), (4, 2, 1, 30, 3, 0)],
    ),
    "report_as_of": (
        {
            "load_archive": archived(
                make_fact_version("a1", 1, 132, cost=1, campaign_id=None),
                make_fact_version("a1", 1, 132, cost=2, campaign_id=None),
                make_fact_version("a1", 1, 133, clickConversions=4),
                make_fact_version("a2", 1, 131, cost=5),
                make_fact_version("a3", 1, 133, cost=7),
            )
        },
        [(day(1), None, 1, 2, None, None, 4), (day(1), "c1", 1, 5, 5, None, None)],
    ),
    "conversion_maturity": (
        {
            "load_archive": archived(
                *(
                    make_fact_version("old", 1, n, clickConversions=c)
                    for n, c in [(3, 9), (3, 4), (15, 10)]
                ),
                make_fact_version("new", 13, 15, clickConversions=2),
                make_fact_version("new", 13, 16),
                make_fact_version("newer", 14, 15, clickConversions=3),
                make_fact_version("early", 16, 15, clickConversions=1),
            )
        },
        [("new", day(13), 2, 2, 2.5, 5), ("newer", day(14), 1, 3, 1, 3)],
    ),
    "current_ad_dimension": (
        {
            "ad_history": [
                make_fact_version("a1", 9, 1, ad_name="later day"),
                make_fact_version("a1", 2, 5, ad_name=None, goalType="CPC"),
                *[make_fact_version("a1", 2, 5, ad_name="")] * 2,
                make_fact_version("a1", 1, 5, ad_name="z"),
                fact("a1", None, ad_name="undated", _loaded_at=at(9)),
            ]
        },
        [("a1", "", "c1", "Spring", "g1", "Brand", None, day(1), day(9), 3)],
    ),
    "campaign_name_periods": (
        {
            "ad_history": [
                *(make_fact_version("a", n, 5, campaign_name="A") for n in (1, 4)),
                make_fact_version("a", 4, 5, campaign_name=None),
                make_fact_version("a", 5, 6, campaign_name=None),
                make_fact_version("a", 5, 5, campaign_name="Z"),
                make_fact_version(None, 6, 5, campaign_name="A"),
            ]
        },
        [
            ("c1", 1, "A", day(1), day(4), 2),
            ("c1", 2, None, day(5), day(5), 1),
            ("c1", 3, "A", day(6), day(6), 1),
        ],
    ),
    "campaign_name_collisions": (
        {
            "ad_history": [
                *[fact(campaign_name=None, cost=2)] * 2,
                fact(campaign_name=None, campaign_id="c2", campaign_group_id=None),
                fact(campaign_name=None, campaign_id="c3", on=day(2), cost=50),
                *(fact(campaign_id=campaign_id) for campaign_id in ("c4", None)),
            ]
        },
        [("Brand", None, 1, 2, 1, 4)],
    ),
    "ad_delivery_gaps": (
        {
            "ad_history": [
                fact(ad_id, day(n)) for ad_id in ("a1", None) for n in (1, 2, 2, 4, 61)
            ]
        },
        [("a1", day(3), day(3), 1), ("a1", day(5), day(60), 56)],
    ),
    "hierarchy_kpi_rollup": (
        {
            "ad_history": [
                *[fact(impressions=4, clicks=1, cost=100)] * 2,
                fact(campaign_id=None, on=day(31), clicks=0),
                fact(on=None, cost=9),
            ]
        },
        [
            (JANUARY, "ad", "g1", "c1", "a1", 1, 8, 2, 200, 0.25, 1, 250),
            (JANUARY, "ad", "g1", None, "a1", 1, None, 0, None, None, None, None),
            (JANUARY, "campaign", "g1", "c1", None, 1, 8, 2, 200, 0.25, 1, 250),
            (JANUARY, "campaign", "g1", None, None, 1, None, 0, None, None, None, None),
            (JANUARY, "group", "g1", None, None, 1, 8, 2, 200, 0.25, 1, 250),
            (JANUARY, "total", None, None, None, 1, 8, 2, 200, 0.25, 1, 250),
        ],
    ),
    "advertiser_monthly_spend": (
        {
            "ad_catalog": [catalogued("a1", "v1")],
            "ad_history": [
                *(fact(ad_id, cost=3) for ad_id in ("a1", "a1", "unknown", None)),
                fact(on=FEBRUARY),
                fact(on=APRIL, cost=1),
            ],
        },
        [
            ("v1", JANUARY, 1, 6, 0.5, None),
            (None, JANUARY, 1, 6, 0.5, None),
            ("v1", FEBRUARY, 1, 0, None, -6),
            ("v1", APRIL, 1, 1, 1, None),
        ],
    ),
    "video_completion_funnel": (
        {
            "ad_history": [
                *[video(4, 5, 2, 1, 1, cost=50)] * 2,
                video(9, 9, None, 9, 9, cost=9),
                video(0, 1, 0, 0, 0, cost=9, campaign_id=None),
            ]
        },
        [
            ("c1", 8, 10, 4, 2, 2, 1.25, 0.5, 0.25, 0.25, 0.5),
            (None, 0, 1, 0, 0, 0, None, None, None, None, None),
        ],
    ),
    "goal_type_performance": (
        {
            "ad_history": [
                *[
                    fact(
                        impressions=8,
                        clicks=4,
                        cost=300,
                        clickConversions=2,
                        engagements=1,
                    )
                ]
                * 2,
                fact(goalType="CPC", campaign_id=None, clicks=0, clickConversions=0),
                fact(goalType="cpc", on=None),
            ]
        },
        [
            (JANUARY, None, 1, 16, 8, 600, 4, 2, 0.5, 0.125, 1.5),
            (JANUARY, "CPC", 0, None, 0, None, 0, None, None, None, None),
        ],
    ),
    "top_ads_per_campaign": (
        {
            "ad_history": [
                *[fact("9", None, cost=2, impressions=4, clicks=1)] * 2,
                fact("10", cost=4, impressions=0, clicks=0),
                fact("0"),
                fact("credit", cost=-4),
                fact(None, cost=99),
            ]
        },
        [
            ("c1", 1, "10", 0, 0, 4, None, 1),
            ("c1", 2, "9", 8, 2, 4, 0.25, 1),
            ("c1", 3, "credit", None, None, -4, None, -1),
        ],
    ),
    "sync_run_changes": (
        {
            "sync_requests": [run(1), run(2), run(3, dataset_id="other")],
            "advertiser_listings": [listing(n, "v1", run_id=n) for n in (1, 2, 3)],
            "insight_responses": [
                response(1, record(cost=9), record(cost=5), record("a2", cost=1)),
                response(
                    2, record(cost="5"), record("a2"), record("a3", cost=2), run_id=2
                ),
                response(3, record(cost=5), run_id=3),
            ],
        },
        [(1, 2, 0, 0, 6, 0), (2, 1, 1, 1, 2, -1), (3, 1, 0, 0, 5, 0)],
    ),
    "advertiser_listing_changes": (
        {
            "sync_requests": [run(3, on=9), run(1), run(2)],
            "advertiser_listings": [
                listing(1, "v1", "v2", "v2", run_id=3),
                listing(2, None, run_id=1),
                listing(3, "v1", "V2", None, run_id=2),
            ],
        },
        [(2, 3, "v2", "dropped"), (2, 3, "V2", "added")],
    ),
    "unparsable_metric_values": (
        {
            "insight_responses": [
                response(n, record(None, cost=value))
                for n, value in enumerate(["87,330", "1,204", "1,204", "", 1, None])
            ]
        },
        [(1, "cost", "9,9", 3, "1,204"), (1, "cost", "", 1, "")],
    ),
    "implausible_metrics": (
        {
            "ad_history": [
                *[fact(impressions=0, clicks=1, cost=2)] * 2,
                fact(None, day(9), impressions=1, clicks=2),
                fact(clicks=5, cost=0),
            ]
        },
        [
            (JANUARY, "cost_without_impressions", 2, 1, day(1), day(1), 4),
            (JANUARY, "more_clicks_than_impressions", 3, 1, day(1), day(9), 4),
        ],
    ),
    "catalog_drift": (
        {
            "ad_history": [
                fact("same"),
                fact("same"),
                fact("renamed", day(2)),
                fact("gone"),
            ],
            "ad_catalog": [
                *map(catalogued, ["same", "new"]),
                catalogued("renamed", None, None),
            ],
        },
        [
            ("renamed", "stale", "campaign_name", day(2)),
            ("gone", "deleted", "", day(1)),
            ("new", "never_loaded", "", None),
        ],
    ),
    "event_arrival_delay": (
        {
            "delivery_events": [
                *[event(1)] * 2,
                event(2, event_ts=at(1, 23.9), received_at=at(2, 0)),
                event(3, None, received_at=at(0)),
                event(4, event_ts=None),
            ]
        },
        [("impression", 0, 1, 0, 0.5), ("impression", 1, 1, 0, 1), (None, -1, 1, 0, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the examples concurrently, since each query barely uses one core on inputs this small."""
    root = tmp_path_factory.mktemp("examples")
    queries = get_query_registry()

    def run_example(name):
        write_data_folder(spark, root / name, **EXAMPLES[name][0])
        return collect_multiset(queries[name](spark, str(root / name)))

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_example, name) for name in EXAMPLES}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == Counter(EXAMPLES[name][1])
