"""Generate small random tables dominated by edge cases. All values are synthetic.

Timestamps tie, miss a boundary by a microsecond, or fall into a daylight-saving gap. Names differ
only in case or whitespace. Keys repeat with different values, and pages are deliberately corrupted.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from shipgauge.schemas import (
    DEPLOYMENTS,
    FEED_BY_TABLE,
    INCIDENTS,
    PAGES_BY_TABLE,
    PULL_REQUESTS,
    REPOSITORIES,
    TEAM_RESPONSES,
    TableSpec,
)
from tests import records

_REPOSITORIES = [
    *["acme/api"] * 5,
    *[
        "acme/web",
        "Acme/API",
        "acme/api ",
        "acme/会員",
        "acme/\U0001f680",
        "acme/\uff5e",
    ],
    *(f"fork/{letter}" for letter in "edcba"),
]
_ENVIRONMENTS = [
    *["production"] * 5,
    *["Production ", " production", "staging", "STAGING", "prod", ""],
]
_STATUSES = [
    *["SUCCESS"] * 5,
    "success ",
    " SUCCESS",
    "FAILURE",
    "error",
    "pending",
    "INACTIVE",
]
_STATES = ["open", "open", "closed", "closed", "CLOSED", "closed ", "Open"]
_PRODUCTS = ["Basket", "Basket", "Ledger", "Finder", "basket", "### Severity", "", None]
_LABELS = [
    "incident",
    "INCIDENT",
    "production-incident",
    "Production",
    "env:production",
    "sév-1",
]
_EDGE_CASE_LABELS = [
    None,
    "incident, production",
    "[1]",
    '["a"] x',
    '{"a": 1}',
    '["a", null, "A"]',
    "[]",
]
_TEAMS = [
    ["Core"],
    ["Web", "Core"],
    ["Web", "Web", ""],
    ["Core", None],
    ["x" * 256],
    [],
    None,
]
_ISSUE_FORMS = [
    "### Product Affected\n\nBasket\n\n### Severity\n\nHigh",
    "### Product Affected\u00a0\r\n\u2003\r\n\u3000Led ger\t\r\n### Severity\r\n",
    "### Product Affected\n\n### Severity\n\nLow",
    "### Product\nFinder\nsee ### Product Affected\n" + "x" * 256,
    "### Product Affected Basket\nProduct Affected\nLedger",
    "",
    None,
]

_HISTORY_TIMES = [
    datetime(2023, 3, 12, 2),
    datetime(2023, 11, 1),
    datetime(2023, 11, 5, 1),
    datetime(2024, 1, 1),
    datetime(2024, 1, 24),
    datetime(2024, 1, 30),
]
_POLLED_TIMES = [datetime(2024, 1, 31), datetime(2024, 2, 1)]
_TICK = timedelta(microseconds=1)


class _RecordGenerator(Random):
    """Generates records with keys and timestamps drawn from small pools to force collisions."""

    def rarely(
        self, default: object, *edge_cases: object, chance: float = 0.05
    ) -> object:
        return self.choice(edge_cases) if self.random() < chance else default

    def time(self, base_times: list[datetime]) -> datetime:
        hours = self.choice([-48, -24, -24, -1, 0, 0, 0, 1, 7, 23, 24, 24])
        seconds = self.choice([0, 0, 0, 1, 59, -300, self.randrange(3600)])
        ticks = self.choice([0, 0, 0, 1, -1])
        return (
            self.choice(base_times)
            + timedelta(hours=hours, seconds=seconds)
            + ticks * _TICK
        )

    def commit(self, repository: str) -> str:
        """Return a commit SHA. Adjacent forks share one, so all forks are transitively linked."""
        if repository.startswith("fork/"):
            return f"f{ord(repository[-1]) + self.randrange(2)}"
        shared_sha = "hot" if repository.lower().startswith("acme/api") else repository
        return self.choice([shared_sha, f"{repository}:{self.randrange(30)}"])

    def deployment(self, number: int, base_times: list[datetime]) -> dict:
        repository = self.choice(_REPOSITORIES)
        return records.deployment(
            f"{'Dd'[number % 2]}{number // 2}",
            repository=repository,
            environment=self.choice(_ENVIRONMENTS),
            commit_sha=self.commit(repository),
            created_at=self.time(base_times),
            creator=self.choice(["kim", "Kim", "unknown", ""]),
            status=self.choice(_STATUSES),
            status_updated_at=self.rarely(self.time(base_times), None),
            collected_at=self.time(base_times),
        )

    def pull_request(self, number: int, base_times: list[datetime]) -> dict:
        repository = [*_REPOSITORIES, "acme/docs"][number % (len(_REPOSITORIES) + 1)]
        invalid_dates = (None, datetime(1970, 1, 1), datetime(1969, 12, 31, 23, 59, 30))
        return records.pull_request(
            number,
            repository=repository,
            title=self.choice(["Fix", "Add", None, "\U0001f680" * 500]),
            created_at=self.time(base_times),
            merged_at=self.time(base_times),
            merge_commit_sha=self.commit(repository),
            first_commit_date=self.rarely(
                self.time(base_times), *invalid_dates, chance=0.3
            ),
            collected_at=self.time(base_times),
        )

    def incident(self, number: int, base_times: list[datetime]) -> dict:
        return records.incident(
            number,
            repository=[*_REPOSITORIES, "acme/ops"][number % (len(_REPOSITORIES) + 1)],
            title=self.choice(["Basket is slow", "Ledger is down", None]),
            created_at=self.time(base_times),
            closed_at=self.rarely(self.time(base_times), None, chance=0.2),
            state=self.choice(_STATES),
            labels=json.dumps(self.sample(_LABELS, self.randrange(6))),
            product=self.choice(_PRODUCTS),
            collected_at=self.time(base_times),
        )

    def stored(
        self, table: TableSpec, factory: Callable[..., dict], count: int
    ) -> list[dict]:
        rows = [
            factory(number, [self.choice(_HISTORY_TIMES)]) for number in range(count)
        ]
        for row in self.sample(rows, count // 4):
            name = self.choice(
                [field.name for field in table.fields if not field.required]
            )
            row[name] = self.choice(_EDGE_CASE_LABELS) if name == "labels" else None
        return rows

    def sighting(
        self, table: TableSpec, record: dict, nullable_cols: list[str], chance: float
    ) -> dict:
        bounded_field = self.choice(
            [field for field in table.fields if field.max_length]
        )
        too_long = {bounded_field.name: "a/".ljust(bounded_field.max_length + 1, "é")}
        null_overrides = ({name: None} for name in nullable_cols)
        return record | self.rarely({}, too_long, *null_overrides, chance=chance)

    def feed(
        self, table: TableSpec, factory: Callable[..., dict], numbers: range
    ) -> list[dict]:
        nullable_in_feeds = ("environment", "commit_sha", "merge_commit_sha")
        nullable_cols = [name for name in nullable_in_feeds if name in table.columns]
        observations = [
            self.sighting(
                table,
                factory(self.choice(numbers), _POLLED_TIMES),
                nullable_cols,
                chance=0.15,
            )
            for _ in range(3 * len(numbers))
        ]
        return self.with_copies(records.to_observations(*observations))

    def pages(
        self, table: TableSpec, factory: Callable[..., dict], numbers: range
    ) -> list[dict]:
        nullable_cols = [name for name in table.columns if name != "labels"]
        pages = []
        for page_id in range(60):
            nodes = [
                factory(self.choice(numbers), _POLLED_TIMES)
                | {
                    "body_text": self.choice(_ISSUE_FORMS),
                    "base_branch": self.rarely("main", "Main"),
                }
                | self.rarely({}, {"created_at": "yesterday"}, {"merge_commit_sha": ""})
                for _ in range(self.randrange(6))
            ]
            nodes = [
                self.sighting(table, node, nullable_cols, chance=0.12) for node in nodes
            ]
            body = records.body(table, nodes)
            malformed_bodies = [
                None,
                "",
                "<html>",
                "{}",
                "null",
                "[]",
                body[:-1],
                f"{body}}}",
                body * 2,
            ]
            faults = [
                *({"http_status": status} for status in (None, 502)),
                *({"body": text} for text in malformed_bodies),
                *(
                    {"body": records.body(table, nodes, errors=e)}
                    for e in ([], [{}], None)
                ),
            ]
            poll = {
                "poll_id": page_id * 2 // 3,
                "collected_at": self.time(_POLLED_TIMES),
            }
            poll["organization"] = ["acme", "Acme", "fork"][poll["poll_id"] % 3]
            fault = self.rarely({}, *faults, chance=0.25)
            pages.append(records.page(page_id, table, *nodes, **poll, **fault))
        return self.with_copies(pages)

    def register(self) -> list[dict]:
        teams = ["Core", "Web, Core", "Core, Core, ", "Web,Core", "", None, None]
        return [
            records.repository(
                name, team=self.choice(teams), is_active=name != "acme/web"
            )
            for name in ["acme/idle", *sorted(set(_REPOSITORIES))[:-3]]
        ]

    def team_responses(self) -> list[dict]:
        responses = [
            records.team_response(
                number,
                self.choice(_TEAMS),
                repository=self.choice(_REPOSITORIES),
                status_code=self.rarely(200, 404, None, chance=0.2),
                collected_at=self.choice(_POLLED_TIMES),
            )
            for number in range(50)
        ]
        return self.with_copies(responses)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))


class _SameTimestampGenerator(_RecordGenerator):
    """Generates records whose events all share the same timestamp."""

    def time(self, base_times: list[datetime]) -> datetime:
        return _HISTORY_TIMES[-1]


def generate_edge_case_tables(
    seed: int, simultaneous: bool = False
) -> dict[TableSpec, list[dict]]:
    """Generate rows for every input table. Half of the polled records are already stored."""
    generator = (
        _SameTimestampGenerator(seed) if simultaneous else _RecordGenerator(seed)
    )
    tables = {
        REPOSITORIES: generator.register(),
        TEAM_RESPONSES: generator.team_responses(),
    }
    for table, factory, count in (
        (DEPLOYMENTS, generator.deployment, 400),
        (PULL_REQUESTS, generator.pull_request, 150),
        (INCIDENTS, generator.incident, 120),
    ):
        polled_numbers = range(count - 30, count + 30)
        tables[table] = generator.stored(table, factory, count)
        tables[FEED_BY_TABLE[table]] = generator.feed(table, factory, polled_numbers)
        tables[PAGES_BY_TABLE[table]] = generator.pages(table, factory, polled_numbers)
    return tables
