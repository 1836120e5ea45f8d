"""Small input tables covering the edge cases that their schemas and keys allow.

All data is synthetic, including the corrupted payloads and messages. Values are sampled from
short lists so that ties, boundary cases and duplicates are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from crowdlens.operators.signals import STANDARD_SIGNALS
from tests.support import time_at, write_tables

EDGE_CASE_WORDS = (
    "rust Rust python API llm gpt model show new stock the ai où 中 İZMİR ΟΔΟΣ straße ａｐｉ 𝒳yz ٤٢ "
    "don't snake_case &#x27; café null Ok🚀go alpha beta gamma delta omega sigma kappa"
).split()
SEPARATORS = [" ", " ", ", ", "\n", "\r\n", "\r", ' "', "\\", "\t", "; ", '""']
AUTHORS = [
    *["bot"] * 8,
    "ann",
    "Ann",
    "ann ",
    "bob",
    "émile",
    "𝒳",
    "ｚ",
    "",
    "[deleted]",
    None,
]
AUTHORS += [f"user{i}" for i in range(12)]
SOURCES = ["reddit", "reddit", "reddit", "hackernews", "forum", "forum "]
SUBREDDITS = ["golang", "Golang", "finance", 'a"b\\', "é/ü", "10", "8", "", None]
URLS = [
    *(f"https://site.example/{i}" for i in range(25)),
    *[
        "HTTP://WWW.Site.example:80/a",
        "https://www.www.example?x",
        "https://www.#",
        "http://",
    ],
    *["site.example/b", " https://site.example", "", None],
]
COUNTS = [0, 0, 1, 2, 41, 250, 500, 1000, 5000, -7, -3000, 2**33, None]
TIMES = [
    *(time_at(minutes=minutes) for minutes in (0, 0, 30, 60, 91, 360)),
    *(time_at(days=-days) for days in (1, 7, 8, 14, 15, 21, 28, 30, 400)),
    time_at(microseconds=-1),
    time_at(minutes=121, microseconds=1),
    time_at(days=8, hours=5, minutes=45),
    time_at(seconds=10.25),
    datetime(1970, 1, 1, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
]
INVALID_JSON = [
    None,
    "",
    " ",
    "<html>down</html>",
    '{"id": 1',
    "{'id': 1}",
    '{"id": 1} more',
    "[1]]",
]
UNEXPECTED_JSON = ["null", "{}", "[]", "7", '"text"', '[{"id": 1}]']


class EdgeCaseTables:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        all_rows = (
            rows
            + self.random.sample(rows, len(rows) // 5)
            + [rows[1]] * (len(rows) // 3)
        )
        return self.random.sample(all_rows, len(all_rows))

    def text(self) -> str | None:
        length = self.pick([None, 0, 1, 2, 5, 12, 30, 30, 600])
        if length is None:
            return None
        return "".join(
            self.pick(SEPARATORS) + self.pick(EDGE_CASE_WORDS) for _ in range(length)
        )

    def words(self) -> list[str | None] | None:
        length = self.pick([None, 0, 1, 2, 3, 5, 10, 11, 16])
        return (
            None
            if length is None
            else self.random.choices([*EDGE_CASE_WORDS, None], k=length)
        )

    def post(self, id: str) -> dict:
        return {
            "id": id,
            "source": self.pick(SOURCES),
            "author": self.pick(AUTHORS),
            "title": self.pick([None, "", " same title ", self.text()]),
            "body": self.pick([None, "", self.text()]),
            "url": self.pick(URLS),
            "score": self.pick(COUNTS),
            "num_comments": self.pick(COUNTS),
            "tags": self.words(),
            "subreddit": self.pick(SUBREDDITS),
            "created_at": self.pick(TIMES),
            "fetched_at": self.pick(TIMES),
        }

    def post_id(self) -> str:
        if self.sometimes(1 / 3):
            return "reddit_pinned"
        return (
            self.pick(["hn_", "reddit_"])
            + str(self.random.randrange(60))
            + self.pick(["", " "])
        )

    def damaged(self, fields: dict, invalid_values: dict) -> dict:
        """Randomly drop fields and occasionally set one to a value of the wrong type."""
        record = {
            name: value for name, value in fields.items() if not self.sometimes(0.06)
        }
        return (
            record | dict([self.pick(list(invalid_values.items()))])
            if self.sometimes(0.06)
            else record
        )

    def hn_item(self, item_id: int) -> dict:
        post = self.post("")
        fields = {
            "id": self.pick([item_id] * 12 + [None, item_id + 1]),
            "by": post["author"],
            "text": post["body"],
            "descendants": post["num_comments"],
            "time": int(post["created_at"].timestamp()),
            "kids": self.pick([None, [], [1, None]]),
            "extra": {"id": "x"},
            **{name: post[name] for name in ("title", "url", "score")},
        }
        return self.damaged(fields, {"id": "7", "score": 1.0, "time": "", "kids": {}})

    def reddit_child(self) -> dict | None:
        post = self.post(self.pick([None, "pinned", *map(str, range(70))]))
        fields = {
            "selftext": post["body"],
            "created_utc": self.pick(
                [post["created_at"].timestamp(), 1_700_000_000, None]
            ),
            **{
                name: post[name]
                for name in ("id", "author", "title", "url", "score", "subreddit")
            },
        }
        data = self.damaged(
            fields, {"num_comments": "3", "created_utc": "1.5", "score": True}
        )
        return self.pick([{"data": data}] * 12 + [None, {}, {"data": None}])

    def response(
        self, cycle_id: int, kind: str, request_key: str, body: object
    ) -> dict:
        payload = (
            self.pick(INVALID_JSON + UNEXPECTED_JSON)
            if self.sometimes(0.15)
            else json.dumps(body)
        )
        return {
            "cycle_id": cycle_id,
            "kind": kind,
            "request_key": request_key,
            "status": self.pick([200] * 20 + [None, 204, 503]),
            "payload": payload,
            "fetched_at": self.pick(TIMES),
        }

    def api_responses(self) -> list[dict]:
        rows = []
        for cycle_id in range(-1, 9):
            ids = self.random.choices([*range(70), None], k=self.pick([3, 60, 60]))
            rows += [
                self.response(cycle_id, "hn_top", key, ids) for key in ("", "best")
            ]
            rows.append(self.response(cycle_id, "other", "", ids))
            for item_id in self.random.sample(range(70), 40):
                rows.append(
                    self.response(
                        cycle_id, "hn_item", str(item_id), self.hn_item(item_id)
                    )
                )
            for subreddit in ("golang", "Golang", "finance", "8", "other"):
                children = [self.reddit_child() for _ in range(self.pick([0, 2, 6, 6]))]
                listing = {"data": {"children": self.pick([children] * 9 + [None, {}])}}
                rows.append(
                    self.response(cycle_id, "reddit_listing", subreddit, listing)
                )
        return self.with_repeats(rows)

    def crawl_cycles(self) -> list[dict]:
        return [
            {
                "cycle_id": cycle_id,
                "started_at": self.pick(TIMES),
                "finished_at": None if cycle_id == 2 else time_at(),
            }
            for cycle_id in (-1, 0, 1, 2, 3, 4, 5, 6, 7, 2**62)
        ]

    def fetched_posts(self) -> list[dict]:
        rows = [
            self.post(self.post_id()) | {"cycle_id": cycle_id, "seq": seq}
            for cycle_id, size in ((-5, 20), (0, 250), (3, 1), (4, 60), (2**62, 30))
            for seq in [2**63 - 1, *range(-9, 3 * size, 3)]
        ]
        for row in self.random.sample(rows, 60):
            row["fetched_at"] = time_at(days=22, hours=self.pick([0, 9, 10, 30]))
        return self.with_repeats(rows)

    def stored_posts(self) -> list[dict]:
        ids = [
            f"{prefix}{i}" for prefix in ("hn_", "reddit_", "#") for i in range(30, 130)
        ]
        return [self.post(id) for id in [*ids, "hn_30 ", "HN_30"]]

    def json_object(self, keys: list[str], values: list) -> str | None:
        if self.sometimes(0.2):
            return self.pick(INVALID_JSON + UNEXPECTED_JSON)
        sampled_keys = [
            key
            for key in self.random.sample(keys, len(keys))
            if not self.sometimes(0.1)
        ]
        return json.dumps({key: self.pick(values) for key in sampled_keys})

    def stored_profiles(self) -> list[dict]:
        scores = [
            0,
            0,
            1,
            0.2,
            0.3,
            0.5,
            0.6,
            0.6,
            0.9,
            41 / 20 / 1000,
            5e-05,
            0.99995,
        ] * 3
        keys = {
            (author, source)
            for author in AUTHORS
            for source in SOURCES
            if author is not None
        }
        return [
            {
                "username": username,
                "source": source,
                "post_count": self.pick(COUNTS),
                "avg_score": self.pick([None, 0.0, 2.675, -0.004, -1.005, 1e15, 1 / 3]),
                "total_engagement": self.pick(COUNTS),
                "top_keywords": self.words(),
                "active_hours": self.json_object(["8", "10", "0", "23"], [1, 2, 30]),
                "top_subreddits": self.json_object(SUBREDDITS[:-2], [1, 2**40]),
                "signals": self.json_object(
                    [*STANDARD_SIGNALS, "AI_interest", "a.b"],
                    [*scores, "0.9", None, True, 7, -1],
                ),
                **{
                    name: self.pick([*TIMES, None])
                    for name in ("first_seen", "last_seen", "updated_at")
                },
            }
            for username, source in self.random.sample(sorted(keys), 60)
        ]

    def message_value(self, post: dict) -> bytes | None:
        def format_timestamp(timestamp: datetime) -> str:
            naive = timestamp.isoformat().removesuffix("+00:00")
            shifted = (
                (timestamp + timedelta(hours=5.5)).isoformat().removesuffix("+00:00")
            )
            nanos = timestamp.strftime("%Y-%m-%dT%H:%M:%S.%f999Z")
            return self.pick(
                [f"{naive}Z", f"{shifted}+05:30", nanos] * 15 + [naive, naive[:10]]
            )

        timestamps = {
            name: format_timestamp(post[name]) for name in ("created_at", "fetched_at")
        }
        invalid_values = {
            "id": "",
            "score": 1.5,
            "tags": "x",
            "created_at": "2025-02-30T00:00:00Z",
        }
        value = json.dumps(
            self.damaged(post | timestamps, invalid_values), ensure_ascii=False
        ).encode()
        malformed = [
            None,
            b"",
            value[:-1],
            value + b"}",
            value.replace(b"title", b"\xff"),
            b"[]",
        ]
        return self.pick(malformed) if self.sometimes(0.08) else value

    def message_log(self) -> list[dict]:
        posts = [self.post(self.post_id()) for _ in range(400)]
        messages = [
            {
                "topic": self.pick(["posts"] * 5 + ["Posts"]),
                "msg_value": self.message_value(post),
                "sent_at": post["fetched_at"]
                + timedelta(minutes=self.pick([0, 15, 16, -5])),
            }
            for post in posts
        ]
        return [
            message
            | {"partition_id": self.random.randrange(3), "msg_offset": 2 * i + 5}
            for i, message in enumerate(self.with_repeats(messages))
        ]

    def topic_files(self) -> list[dict]:
        custom = (
            '{"a.b": ["rust"], "Wörter": ["OÙ", "İZMİR", "ΟΔΟΣ", "rust", "RUST", " llm", null],'
            ' "none": [], "gone": null, "recency": ["rust"], "a.b": ["alpha", "two words"]}'
        )
        files = {
            "custom.json": custom,
            "wide.json": custom,
            "flat.json": '{"a": ["b"], "c": "d"}',
        }
        files |= {"mixed.json": '{"a": ["b", 1]}', "nested.json": '{"a": [["b"]]}'}
        files |= {
            f"bad{i}.json": text
            for i, text in enumerate(INVALID_JSON + UNEXPECTED_JSON)
        }
        return [{"file_name": name, "file_text": text} for name, text in files.items()]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    tables = EdgeCaseTables(seed)
    targets = [("finance", 2**40), ("golang", -3), ("8", 0), ("silent", 5)]
    return write_tables(
        output_dir,
        api_responses=tables.api_responses(),
        crawl_cycles=tables.crawl_cycles(),
        crawl_targets=[
            {"subreddit": name, "list_position": pos} for name, pos in targets
        ],
        topic_files=tables.topic_files(),
        fetched_posts=tables.fetched_posts(),
        stored_posts=tables.stored_posts(),
        stored_profiles=tables.stored_profiles(),
        message_log=tables.message_log(),
        documents=[{"doc_id": doc_id, "text": tables.text()} for doc_id in range(60)],
    )
