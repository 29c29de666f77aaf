"""Generate small synthetic tables with a high rate of edge cases.

Timestamps fall on and around boundary values, a third of all rows share one hot key, names differ
only in case or whitespace, rows are duplicated, and some of the JSON is deliberately malformed.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests import rows
from turnmeter.events import COUNTERS, EVENT_TYPES, SOURCES
from turnmeter.functions.measures import PRICE_COLUMNS
from turnmeter.sources.editor import PRODUCTIVITY_MEMBERS, TOKEN_MEMBERS
from turnmeter.sources.tables import SCHEMAS
from turnmeter.sources.transcripts import USAGE_MEMBERS

USERS = ["build-bot", "ana", "Ana", "ana ", "self", "ñu", "\U0001f600", "\uff21"]
SESSIONS = ["hot", "unknown", "", *(f"s{i}" for i in range(70))]
TASKS = ["CORE-1", "core-1", "", "spike", *(f"AB-{i}" for i in range(60))]
TOOLS = ["Read", "read", "", *(f"tool{i}" for i in range(17))]
MODELS = ["large", "small", "Large", "unpriced", ""]
EMAILS = ["ana@corp.example", "Ana@corp.example", "bo@corp.example", ""]
BRANCHES = [
    "main",
    "",
    "fix/AB-1-x",
    "AB-2/AB-2",
    "AB-1-and-CD-2",
    "wip/ab-1",
    "_AB-3",
    "éAB-4",
    "AB-5x",
]
PATHS = ["/src/app", "/src/app//", "/", "", "app", "C:\\src\\app", "/src/基盤"]
PHRASES = [
    *BRANCHES,
    *(
        "#task ab-7",
        "TASK\u00a0:\ufeffcd-8",
        "multitask: ab-9x",
        "Tarefa :\nzz-1",
        "# Task AB-1",
        "tas\u212a: ab-1",
    ),
    *(
        "#412",
        "#7",
        "gh-412",
        "GH-5",
        "UTF-8",
        "\ufeff",
        "\u2003",
        "\u0085",
        "ABCDEFGHIJK-1",
        "A-1",
        "AB-1-2",
    ),
]
INVALID_JSON_OBJECTS = [
    "",
    " \t",
    "\u00a0",
    "null",
    "42",
    "[]",
    '"x"',
    "log rotated",
    '{"a":',
    '{"a":1} x',
    "{}{}",
    "{'a':1}",
    "[{}]",
]

_MIDNIGHTS = [datetime(2025, 7, day) for day in (30, 1, 20, 21, 23, 24, 25, 28, 31)]
# Also cover New York's spring DST gap, the first day of the forecast lookback window, and a future date.
_TIMESTAMPS = [
    *_MIDNIGHTS,
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 5),
    datetime(2025, 8, 2),
]


def write_messy_tables(output_dir: Path, seed: int) -> None:
    generator = _MessyDataGenerator(seed)
    for table in SCHEMAS:
        rows.write_table(
            output_dir / f"{table}.parquet", table, getattr(generator, table)()
        )


class _MessyDataGenerator(Random):
    def pick(self, values: list, null_rate: float = 0.0):
        """Return None at `null_rate`; otherwise the first value a third of the time, else a random one."""
        if self.random() < null_rate:
            return None
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def time(self) -> datetime:
        minutes = self.choice([2, 10, 30]) * self.randint(-3, 3)
        microseconds = self.pick([0, 0, 1, -1, 1000, -1000, 45_000_500])
        return self.pick(_TIMESTAMPS) + timedelta(
            minutes=minutes, microseconds=microseconds
        )

    def amount(self) -> int:
        return self.choice(
            [0, 0, 1, 50, self.randint(0, 90_000), self.randint(0, 3) * 2**31]
        )

    def some(self, **fields) -> dict:
        """Return the fields with a few randomly set to null or omitted."""
        return {
            name: value if self.random() < 0.9 else None
            for name, value in fields.items()
            if self.random() < 0.9
        }

    def with_repeats(self, records: list[dict]) -> list[dict]:
        return records + self.sample(records, len(records) // 8)

    def text(self) -> str | None:
        return self.pick([" ".join(self.choices(PHRASES, k=self.randint(0, 2)))], 0.15)

    def event_columns(self) -> dict:
        session = self.pick(SESSIONS)
        # Most sessions share a task only with adjacent sessions, which links the tasks in long chains.
        tasks = (
            TASKS
            if session in SESSIONS[1:5]
            else TASKS[SESSIONS.index(session) % 60 :][:2]
        )
        return {
            "source": self.choice(SOURCES),
            "session_id": session,
            "user_name": self.pick(USERS),
            "tool": self.pick(TOOLS, 0.2),
            "project": self.pick(["monorepo", "app", "App", ""], 0.2),
            "task_id": self.pick(tasks, 0.4),
            "model": self.pick(MODELS, 0.2),
            **{counter: self.amount() for counter in COUNTERS},
            "cost_usd": self.pick(
                [0.0, -0.0, 0.00005, 0.0145, round(self.random(), 6)], 0.5
            ),
        }

    def usage_events(self) -> list[dict]:
        events = []
        for i in range(900):
            meta = self.some(
                latency_ms=self.choice([0, 7, self.randint(0, 300_000)]),
                stop_reason=self.pick(
                    ["end_turn", "max_tokens", "refusal", "Refusal", ""]
                ),
                upstream={"latency_ms": 5, "stop_reason": "nested"},
                cursorEmail=self.pick(EMAILS),
                email=self.pick(EMAILS),
                day=str(self.time().date()),
                extra=self.choice(["7", 7, -0.5, True, False, [1], "null"]),
                **{name: self.randint(0, 3) for name in ("web_search", "web_fetch")},
                **{
                    field: self.randint(0, 9)
                    for _, field in PRODUCTIVITY_MEMBERS.values()
                },
            )
            meta = (
                self.choice([*INVALID_JSON_OBJECTS, "{}", "{ }"])
                if self.random() < 0.1
                else meta
            )
            event_type = self.pick(["message", "tool_use", "tool_use", *EVENT_TYPES])
            ext_id = self.pick([f"u{i}"], 0.3)
            events.append(
                rows.event(
                    event_type,
                    meta=meta,
                    ts=self.time(),
                    ext_id=ext_id,
                    **self.event_columns(),
                )
            )
        return events

    def event_inbox(self) -> list[dict]:
        time_suffixes = [
            "T10:00:00+02:00",
            " 10:00:00Z",
            "T24:00:00Z",
            "T10:00:00.123456789Z",
            "T10:00:00Z\n",
        ]
        edge_cases = {
            "ts": [
                None,
                "",
                "2025-06-31T00:00:00Z",
                *(f"2025-07-01{suffix}" for suffix in time_suffixes),
            ],
            "source": [None, "Cursor", ""],
            "event": [None, "Message"],
            "user_name": [None, "", " "],
            "tokens_out": [None, -1],
            "cost_usd": [-0.5, float("nan")],
            "meta": [None, ' {"a": [1]} ', *INVALID_JSON_OBJECTS],
        }
        inbox = []
        for i in range(300):
            ext_id = self.pick(["hot", "", *(f"u{n}" for n in range(860, 940))], 0.2)
            base_row = {
                **self.event_columns(),
                "ts": rows.to_iso(self.time()),
                "meta": "{}",
                "ext_id": ext_id,
            }
            overrides = {
                name: self.choice(values)
                for name, values in edge_cases.items()
                if self.random() < 0.1
            }
            inbox.append(rows.make_inbox_row(batch_id=i // 7, **base_row | overrides))
        return inbox

    def line(self) -> dict | str:
        if self.random() < 0.1:
            return self.choice(INVALID_JSON_OBJECTS)
        ts, blocks = self.time(), []
        for _ in range(self.randint(0, 4)):
            call_id = self.pick([f"c{i}" for i in range(60)], 0.1)
            call = rows.make_tool_call(self.pick(TOOLS, 0.1), call_id)
            result = rows.result(
                call_id, self.pick([True, True, False, None, "true", 1])
            )
            blocks.append(self.choice([call, result] * 3 + [None, 5, "x"]))
        usage = self.some(
            **{field: self.amount() for field in USAGE_MEMBERS.values()},
            service_tier="standard",
            server_tool_use=self.some(web_search_requests=1, web_fetch_requests=2),
        )
        timestamps = [
            rows.to_iso(ts),
            f"{ts:%Y-%m-%dT%H:%M:%S}+05:30",
            f"{ts:%Y-%m-%dT%H:%M:%S}Z",
        ]
        return self.some(
            uuid=self.choice(
                ["copied", "", *(f"u{self.randint(700, 1700)}" for _ in range(40))]
            ),
            timestamp=self.choice(
                timestamps * 4
                + ["", "not set", "2025-02-30T00:00:00Z", "2025-07-01T10:00:00"]
            ),
            sessionId=self.pick(SESSIONS[:12]),
            cwd=self.choice(PATHS),
            gitBranch=self.choice(BRANCHES),
            message=self.some(
                role=self.choice(["assistant", "user"] * 4 + ["Assistant"]),
                model=self.pick(MODELS),
                stop_reason="end_turn",
                content=self.choice([blocks] * 5 + ["plain text", json.dumps(blocks)]),
                usage=self.choice([usage] * 4 + [{}]),
            ),
        )

    def transcript_lines(self) -> list[dict]:
        lines = []
        for file_index, num_lines in enumerate(
            [250, *(self.randint(1, 20) for _ in range(45))]
        ):
            path = f"{self.choice(USERS)}/{file_index}{self.choice(['.jsonl'] * 6 + ['.bak', '.JSONL'])}"
            transcript = rows.make_transcript(
                path,
                *(self.line() for _ in range(num_lines)),
                user_name=self.pick(USERS, 0.3),
            )
            # Spread out the long file's line numbers so that it spans many chunks.
            for row, landed_at in zip(
                transcript, sorted(self.time() for _ in transcript)
            ):
                lines.append(
                    row
                    | {
                        "landed_at": landed_at,
                        "line_no": row["line_no"] * (1 if file_index else 9_000),
                    }
                )
        self.shuffle(lines)
        return lines

    def broken(self, page: dict) -> dict:
        invalid_bodies = [
            None,
            '{"error": "too many requests"}',
            page["body"][:-2],
            *INVALID_JSON_OBJECTS,
        ]
        return (
            page | {"body": self.choice(invalid_bodies)}
            if self.random() < 0.15
            else page
        )

    def conversation(self) -> str | None:
        return self.pick(["hot", "c1", "unknown", "undefined", ""], 0.1)

    def usage_pages(self) -> list[dict]:
        requests = [
            self.some(
                timestamp=self.choice(
                    [str(rows.to_epoch_ms(self.time()))] * 12
                    + ["", "pending", "0", "-5", "1" * 14]
                ),
                conversationId=self.conversation(),
                model=self.pick(MODELS),
                userEmail=self.pick(EMAILS),
                chargedCents=self.choice([0, 10, 12.5, 0.0001, 12345678.5]),
            )
            for _ in range(250)
        ]
        pages = []
        for _ in range(70):
            page_requests = [
                request
                | self.some(
                    kind="included",
                    isHeadless=True,
                    tokenUsage={name: self.amount() for name in TOKEN_MEMBERS.values()},
                )
                for request in self.choices(requests, k=self.randint(0, 16))
            ]
            start = self.time()
            window = {
                "window_start": start,
                "pulled_at": start + timedelta(minutes=self.choice([-2, 0, 2, 10, 30])),
            }
            owner = {
                "user_name": self.pick(USERS, 0.2),
                "owner_email": self.pick(EMAILS, 0.3),
            }
            pages.append(
                self.broken(
                    rows.make_usage_page(
                        *[None] * self.randint(0, 1), *page_requests, **window, **owner
                    )
                )
            )
        return pages

    def daily_pages(self) -> list[dict]:
        def make_daily_record() -> dict:
            midnight = self.choice(_MIDNIGHTS)
            return self.some(
                userId=self.pick(["u1", "U1", "u2", ""]),
                email=self.pick(EMAILS),
                day=str(midnight.date()),
                date=self.choice(
                    [
                        rows.to_epoch_ms(midnight),
                        rows.to_iso(midnight),
                        f"{midnight.isoformat()}+02:00",
                    ]
                ),
                mostUsedModel=self.pick(MODELS),
                **{field: self.amount() for field, _ in PRODUCTIVITY_MEMBERS.values()},
            )

        return [
            self.broken(
                rows.make_daily_page(
                    *(make_daily_record() for _ in range(self.randint(0, 5))),
                    pulled_at=self.pick(_TIMESTAMPS),
                    user_name=self.pick(USERS, 0.2),
                )
            )
            for _ in range(60)
        ]

    def turn_ends(self) -> list[dict]:
        return self.with_repeats(
            [
                rows.make_turn_end(
                    self.time(),
                    user_name=self.pick(USERS, 0.1),
                    conversation_id=self.conversation(),
                    generation_id=self.pick(["", *(f"g{i}" for i in range(200))], 0.4),
                    workspace_roots=self.pick(
                        [
                            [self.choice(PATHS), "/other"],
                            [self.choice(PATHS)],
                            [],
                            [None, "/other"],
                        ],
                        0.1,
                    ),
                    branch=self.pick(BRANCHES, 0.1),
                    model=self.pick(MODELS, 0.1),
                    status=self.pick(["completed", "aborted"], 0.1),
                )
                for _ in range(300)
            ]
        )

    def session_starts(self) -> list[dict]:
        return self.with_repeats(
            [
                rows.make_session_start(
                    self.time(),
                    session_id=self.pick(SESSIONS[:30], 0.1),
                    task_file_text=self.text(),
                    branch=self.pick(BRANCHES, 0.1),
                )
                for _ in range(80)
            ]
        )

    def user_prompts(self) -> list[dict]:
        return self.with_repeats(
            [
                rows.make_prompt(
                    self.time(), self.text(), session_id=self.pick(SESSIONS, 0.1)
                )
                for _ in range(250)
            ]
        )

    def task_states(self) -> list[dict]:
        return [
            rows.task_state(
                session,
                self.pick(TASKS),
                user_name=self.pick(USERS, 0.2),
                set_at=self.pick(_TIMESTAMPS),
            )
            for session in self.sample(SESSIONS, 35)
        ]

    def model_prices(self) -> list[dict]:
        prices = {
            "large": (12.0, 60.0, 1.2, 15.0),
            "small": (0.35, 1.75, 0.05, 0.0),
            "": (0.0,) * 4,
            "unused": (1.0,) * 4,
        }
        return [
            {"model": model, **dict(zip(PRICE_COLUMNS.values(), rates))}
            for model, rates in prices.items()
        ]
