"""Generate small random synthetic input tables that are heavily biased towards edge cases.

Values come from low-cardinality pools, so nulls, ties, duplicates and near-identical strings
occur frequently. Malformed response bodies are intentional.
"""

import json
from random import Random

from adledger.operators.events import EVENT_TYPES
from adledger.schemas import COUNTERS, METRICS
from tests.builders import at, day, insights_body, listing_body, page_body

AD_IDS = [
    "a1",
    "a1",
    "a1",
    "a1",
    "a2",
    "A2",
    "a2 ",
    "10",
    "9",
    "",
    "￿",
    "\U0001f600",
    None,
]
CAMPAIGN_IDS = ["c1", "c1", "c2", "C2", "", "￿", "\U0001f600", None]
CAMPAIGN_NAMES = ["Spring", "spring", " Spring", "é", "é", 'a,"b"\r\nc', "", None]
ADVERTISER_IDS = ["v1", "v1", "v2", "V2", "v3", ""]
CURSORS = ["k", "K ", ""]
GOALS = ["CPC", "cpc", "CTR", "", None]
VALID_NUMBERS = ["12", "12.0", " 12 ", "12.5", "-2.5", "+7", "1.2E1", ".5", "0", None]
INVALID_NUMBERS = [
    "n/a",
    "",
    "NaN",
    "Infinity",
    "1,204",
    "5d",
    "0x1F",
    "\t3",
    "3\n",
    "٣",
]
INVALID_DATES = [
    "2024-02-30",
    "2024-06",
    "2024-6-1",
    "2024-05-30 10:00",
    " 2024-05-30",
    "",
    None,
]
WRONG_SCHEMA_BODIES = [
    '{"data":null}',
    '{"data":[]}',
    '{"errors":"no"}',
    "[]",
    "7",
    "null",
    '"text"',
]
MALFORMED_JSON_BODIES = ["", "<html>Bad gateway</html>", '{"data":{"adv', "{} {}", None]
LAST_DAY = 152


class EdgeCaseGenerator(Random):
    def tables(self) -> dict[str, list[dict]]:
        history = self.with_copies([self.fact(50) for _ in range(500)])
        restaged = [row | self.as_text(row) for row in self.sample(history, 25)]
        return {
            "sync_requests": [self.request(run_id) for run_id in range(1, 5)],
            "advertiser_listings": [self.listing(n) for n in range(16)],
            "insight_responses": [self.response(n) for n in range(70)],
            "ad_history": history,
            "ad_staging": self.with_copies(
                [self.staged() for _ in range(120)] + restaged
            ),
            "load_archive": [self.archived(n) for n in range(400)],
            "ad_catalog": [
                self.catalog_entry(ad_id)
                for ad_id in ("a1", "a2", "10", "9", "", "new")
            ],
            "delivery_events": self.with_copies([self.event(n) for n in range(400)]),
            "listing_pages": [self.page(n, listing=True) for n in range(50)],
            "insight_pages": [self.page(n, listing=False) for n in range(260)],
        }

    def often(self, value, *alternatives):
        return value if self.random() < 0.85 else self.choice(alternatives or [None])

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def as_text(self, row):
        return {name: None if row[name] is None else str(row[name]) for name in METRICS}

    def fact(self, days, last_day=LAST_DAY):
        return {
            "ad_id": self.choice(AD_IDS),
            "ad_name": self.choice(CAMPAIGN_NAMES),
            "date": self.often(day(last_day - self.randrange(days))),
            "campaign_id": self.choice(CAMPAIGN_IDS),
            "campaign_name": self.choice(CAMPAIGN_NAMES),
            "campaign_group_id": self.choice(["g1", "g2", None]),
            "campaign_group_name": self.choice(["Brand", None]),
            "goalType": self.choice(GOALS),
            **{
                name: self.often(self.choice([0, 0, 1, 5, 40, -1])) for name in COUNTERS
            },
            "frequency": self.often(self.randrange(8) / 4),
            "cost": self.often(self.choice([0, 0.25, 8, 30.5, 900, -12.75])),
            "_loaded_at": at(LAST_DAY + self.randrange(2), 23.5),
            "_source": self.often("ads_graphql_api", "manual"),
        }

    def staged(self):
        metrics = {
            name: self.often(self.choice(VALID_NUMBERS), *INVALID_NUMBERS)
            for name in METRICS
        }
        return self.fact(20, LAST_DAY + 5) | metrics

    def archived(self, archive_id):
        loaded_at = self.choice([at(124, 23.5), at(132, 0), at(140, 0.5)])
        return self.fact(25, 135) | {"archive_id": archive_id, "_loaded_at": loaded_at}

    def request(self, run_id):
        return {
            "run_id": run_id,
            "requested_at": at(LAST_DAY + self.choice([0, 3]), 23.75),
            "days_back": self.choice([None, None, 7, 4, 0, -1]),
            "use_bulk": [None, False, True][run_id % 3],
            "dataset_id": self.choice([None, "raw_ads", "../x y*"]),
            "project_id": self.choice([None, None, ""]),
        }

    def answer(self, body):
        return {
            "run_id": self.randint(1, 5),
            "fetched_at": at(
                LAST_DAY + self.randrange(2), self.choice([0.25, 0.75, 23.5])
            ),
            "http_status": self.often(200, None, 399, 400, 502),
            "body": self.often(
                self.often(body, *WRONG_SCHEMA_BODIES),
                *MALFORMED_JSON_BODIES,
                body[:-1],
                body + "]"
            ),
        }

    def listing(self, listing_id):
        advertisers = self.choices(
            [*ADVERTISER_IDS, None], k=self.choice([0, 2, 3, 70])
        )
        return {"listing_id": listing_id} | self.answer(listing_body(*advertisers))

    def page(self, page_id, listing):
        edges = [
            {"node": {"id": self.choice([*ADVERTISER_IDS, None])}},
            None,
        ] * self.randrange(3)
        page_info = {
            "hasNextPage": self.often(self.random() < 0.6, None, "true", 1, 0),
            "endCursor": self.often(self.choice(CURSORS), None, 7),
        }
        return self.answer(page_body(edges, listing, **self.often(page_info, {}))) | {
            "page_id": page_id * 7 % 1000,
            "account_id": self.randrange(2),
            "advertiser_id": self.choice([*ADVERTISER_IDS, None, None]),
            "after_cursor": self.choice([*CURSORS, None, None]),
            "error": self.often(None, "timed out"),
        }

    def campaign(self):
        goals = [
            {"node": {"goalType": self.choice(GOALS)}} for _ in range(self.randrange(3))
        ]
        advertiser = {
            "id": self.often(self.choice(ADVERTISER_IDS)),
            "name": self.choice(CAMPAIGN_NAMES),
        }
        group = {
            "id": "g1",
            "name": self.choice(CAMPAIGN_NAMES),
            "advertiser": self.often(advertiser),
        }
        return {
            "id": self.choice(CAMPAIGN_IDS),
            "name": self.choice(CAMPAIGN_NAMES),
            "campaignGoal": self.often({"goalsConnection": {"edges": goals}}),
            "goalType": self.choice(GOALS),
            "campaignGroup": self.often(group),
        }

    def record(self):
        values = [*VALID_NUMBERS, 3, 4.5, 1e2]
        metrics = {
            name: self.often(self.choice(values), *INVALID_NUMBERS, True, [1], {"a": 1})
            for name in self.sample(
                [*METRICS, "Clicks", "reach"], self.choice([0, 9, 13])
            )
        }
        date_str = str(day(LAST_DAY + 4 - self.randrange(10))) + self.often(
            "", "T23:30:00-05:00"
        )
        ad = {
            "id": self.choice(AD_IDS),
            "name": self.choice(CAMPAIGN_NAMES),
            "campaign": self.campaign(),
        }
        node = {
            "attributes": {"ad": ad, "date": self.often(date_str, *INVALID_DATES)},
            "metrics": self.often(metrics, None, [], "none"),
        }
        return self.often(
            {"node": node}, None, 5, [], {}, {"node": {"metrics": metrics}}
        )

    def response(self, response_id):
        errors = [
            {"message": "slow"},
            {"message": "slow"},
            {"message": "Slow"},
            {},
            None,
            "text",
        ]
        extra_fields = self.choice(
            [{}, {}, {"errors": self.sample(errors, 3)}, {"errors": {}}]
        )
        body = insights_body(
            *(self.record() for _ in range(self.choice([0, 8, 25]))), **extra_fields
        )
        start_day = LAST_DAY - self.randrange(25)
        return {
            "response_id": response_id,
            "advertiser_ids": self.choices(
                [*ADVERTISER_IDS, None], k=self.randrange(3)
            ),
            "date_from": day(start_day),
            "date_to": day(start_day + self.randint(-1, 4)),
        } | self.answer(self.often(body, json.dumps(json.loads(body), indent=1)))

    def catalog_entry(self, ad_id):
        campaign = None if ad_id == "9" else self.campaign()
        return {
            "ad_id": ad_id,
            "ad_name": self.choice(CAMPAIGN_NAMES),
            "campaign": campaign,
        }

    def event(self, event_id):
        event_day = LAST_DAY + 2 - self.randrange(4)
        event_types = [
            *EVENT_TYPES.values(),
            *["impression"] * 8,
            "Click",
            "click ",
            None,
        ]
        return {
            "event_id": event_id,
            "ad_id": self.choice(AD_IDS),
            "event_type": self.choice(event_types),
            "event_ts": self.often(at(event_day, self.choice([0, 12, 23.99]))),
            "received_at": at(
                event_day + self.choice([-1, 0, 0, 1, 30, 31]), self.choice([0, 23])
            ),
            "viewer_id": self.often(self.randrange(6)),
            "cost": self.often(self.randrange(16) / 8),
        }
