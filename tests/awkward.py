"""Generate small edge-case tables with many ties, boundary values and corrupt records.

All data is synthetic, including the corrupt payloads and documents. Values are sampled from short lists so that
equal timestamps, equal offsets and exact boundaries are common. Each table is shuffled and split into
several files, and some rows are duplicated across files.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone
from pathlib import Path

from millrace.model import EVENT_TOPICS
from tests import wire
from tests.building import add_file, at

N_FILES = 3

# Starting offset per partition. The ranges cross 0, a word boundary, a block boundary, 2^31 and 2^53.
PARTITIONS = {
    ("view-event", 0): 65_500,
    ("view-event", 1): 2**31 - 9,
    ("view-event", 2): 0,
    ("view-event", -1): -20,
    ("search-event", 0): 2**53 + 1,
    ("purchase-event", 1): 60,
    ("View-Event", 0): 7,
    ("profile-update", 0): 0,
}
CLIENTS = ["archiver", "archiver", "indexer", "team:metrics", 'quo"te é']
ROUTES = [
    *EVENT_TOPICS[::2] * 5,
    "",
    " View-Event\t",
    "PURCHASE-EVENT\r\n",
    "bas\u212aet-event",
    "purchase-event2",
]
TEXTS = [
    '{"id":1,"id":"again","ok":true}',
    ' {"price":1.50,"tags":[1],"more":{"x":null},"none":null,"big":1e400} \n',
    '{"a\\u00e9.b":"\U0001f600","":0}',
    '{"id":1} trailing',
    '{"id":1},{"id":2}',
    '{"id":1,}',
    '{"id":NaN}',
    "{'id':1}",
    '{"id":',
    "{}",
    "[1]",
    "null",
    "",
    "x" * 70,
]
MALFORMED_DOCS = [
    None,
    "",
    "7",
    '{"offset":"7"}',
    '{"offset":7.0}',
    '{"offset":7e0}',
    '{"offset":9223372036854775808}',
    '{"offset":7} {"offset":8}',
    '{"Offset":7,"before":{"offset":7}}',
    '{"offset":"x","offset":65510,"broker":{"host":5,"port":4294967296}}',
    '{"offset":3,"broker":"none","consumer":[1]}',
    '{"offset":7',
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.offsets = {
            partition: self._offsets_from(start_offset)
            for partition, start_offset in PARTITIONS.items()
        }
        self.offsets["basket-event", 0] = [0]
        hours = [
            "2025/02/27/23",
            "2025/02/28/00",
            "2025/02/28/00",
            "2025/02/28/24",
            "2025/02/30/01",
        ]
        routes = ["view-event", "view-event", "search-event", "_old é:%41 +*"]
        self.folders = [
            f"/archive/{self.pick(routes)}/{self.pick(['hourly'] * 9 + ['daily'])}/{self.pick(hours)}/b{index}"
            for index in range(50)
        ]

    def pick(self, values):
        return self.random.choice(list(values))

    def _offsets_from(self, start_offset: int) -> list[int]:
        offsets = [start_offset]
        for _ in range(60):
            offsets.append(
                offsets[-1] + self.pick([1] * 30 + [2, 2, 64, 70_000, 3_000_000_000])
            )
        return offsets

    def time(self) -> datetime:
        return at(
            hours=self.pick([0, 0, 0, 24, 36]),
            seconds=self.pick([-1e-6, 0, 0, 19.5, 20, 300, 600, 600.000001]),
        )

    def broker(self) -> tuple:
        return self.pick(
            ["one.invalid", "ONE.invalid", "two.invalid", None]
        ), self.pick([9092, 9093, None])

    def place(self) -> tuple[str, int, int]:
        """Return a random topic, partition ID and offset in or near that partition's range."""
        partition = self.pick([*self.offsets, ("deleted-topic", 0)])
        offsets = self.offsets.get(partition, [5])
        boundary_offsets = [
            0,
            offsets[0] - 2,
            offsets[0] - 1,
            offsets[-1] + 1,
            offsets[-1] + 2,
        ]
        return *partition, self.pick(
            boundary_offsets if self.random.random() < 0.08 else offsets
        )

    def inner_events(self) -> list[tuple[str, str]]:
        return [
            (self.pick(["tap", "Tap", "", "a,b"]), self.pick(TEXTS))
            for _ in range(self.pick([0, 1, 1, 2, 4]))
        ]

    def payload(self) -> bytes | None:
        route = self.pick(ROUTES)
        events = self.inner_events()
        valid_payload = wire.envelope(route, events)
        edge_cases = [
            None,
            b"",
            valid_payload[: self.random.randrange(len(valid_payload))],
            valid_payload + b"\xff\xff",
            wire.envelope(route, events, self.inner_events(), sized=True, padding=2),
            wire.envelope(route, [(b"\xff", b"cut \xe2\x82 and \xed\xa0\x80")]),
            valid_payload[:-1] + wire.number(1) + wire.number(-3),
            valid_payload[:-1] + b"\x80" * 10 + b"\x00",
        ]
        return self.pick([valid_payload] * 12 + edge_cases)

    def message_log(self):
        for partition, offsets in self.offsets.items():
            content = (b"", wire.envelope("view-event"), at(hours=0))
            for offset in offsets:
                yield *partition, offset, *content, *self.broker()
                if self.random.random() < 0.85:
                    edge_timestamps = [
                        None,
                        datetime(1969, 12, 31, 23, 59, 50, tzinfo=timezone.utc),
                    ]
                    key = self.pick([None, b"", b"a", b"a", b"\xff", b"b"])
                    content = (
                        key,
                        self.payload(),
                        self.pick([self.time()] * 12 + edge_timestamps),
                    )

    def subscriptions(self):
        hosts = ("state.invalid:2181", "one.invalid", 9092)
        yield "archiver", ",".join(EVENT_TOPICS), None, "/etl/offsets", *hosts, 800_000
        yield "indexer", "view-event,,view-event, search-event,profile-update", 2, "", *hosts, 300
        yield "team:metrics", "View-Event,purchase-event,unknown", 3, "/readers", *hosts, 40
        yield 'quo"te é', "view-event", None, "/readers", *hosts, 1
        yield "no-base", "search-event", 1, None, None, "", 90_920, 0
        yield "no-count", "view-event", 0, "/readers", *hosts, 40
        yield "draft", None, -1, None, None, None, None, None

    def fetch_responses(self):
        for index in range(400):
            topic, partition_id, offset = self.place()
            error_code = (
                self.pick([0, 0, 0, 1, 6])
                if partition_id != 2
                else self.pick([0] + [6] * 9)
            )
            deltas = [
                self.pick([-1, 0, 1, 2, 3, 4, None])
                for _ in range(self.pick([0, 1, 3, 6]))
            ]
            returned_offsets = [
                None if delta is None else offset + delta for delta in deltas
            ]
            consumer_key = (self.pick(CLIENTS[:3]), topic, partition_id)
            yield index**3, *consumer_key, offset, self.pick(
                [returned_offsets] * 9 + [None]
            ), error_code, *self.broker(), self.time()

    def offset_ledger(self):
        for index in range(220):
            kind = self.pick(["received"] * 6 + ["processed"] * 3 + ["Processed"])
            yield index * 1_000_003 - 9, self.pick(
                CLIENTS
            ), kind, *self.place(), *self.broker(), self.time()

    def offset_docs(self):
        base_paths = {row[0]: row[3] for row in self.subscriptions()}
        for index in range(160):
            client, (topic, partition_id, offset), (host, port) = (
                self.pick(CLIENTS),
                self.place(),
                self.broker(),
            )
            parent = f"{self.pick([base_paths[client]] * 6 + ['/staging'])}/{client}/{topic}{self.pick(['', '/process'])}"
            name = self.pick(
                [f"/partition-{partition_id}"] * 12
                + ["", "/partition-01", "/partition-1\n"]
            )
            doc = {
                "consumer": {"id": client},
                "offset": offset,
                "partition": self.pick([partition_id] * 5 + [9, str(partition_id)]),
                "broker": {"host": host, "port": port},
                "topic": topic,
            }
            yield index, parent + name, self.pick(
                [json.dumps(doc)] * 24 + MALFORMED_DOCS
            ), self.time()

    def batch_records(self):
        for _ in range(170):
            folder = self.pick([*self.folders, "/archive/absent"])
            yield folder, self.pick(
                CLIENTS[:3]
            ), *self.place(), *self.broker(), self.time()

    def archive_files(self):
        probabilities = {
            "part-0.avro": 0.9,
            "part-1.avro": 0.5,
            "_SUCCESS": 0.7,
            "copy_SUCCESS": 0.2,
            "._SUCCESS.crc": 0.3,
        }
        probabilities |= {
            "_success": 0.2,
            "_logs/_SUCCESS": 0.2,
            "_hidden.avro": 0.2,
            "deep/part-0.avro": 0.2,
        }
        for folder in self.folders:
            timestamps = self.pick(
                [
                    [None],
                    [None, at(hours=-1)],
                    [at(hours=-1), at(hours=0)],
                    [at(hours=1), at(minutes=1)],
                ]
            )
            if self.random.random() < 0.9:
                yield folder, self.random.random() < 0.95, 4_096, self.pick(timestamps)
            for name, probability in probabilities.items():
                if self.random.random() < probability:
                    yield f"{folder}/{name}", self.random.random() < 0.1, self.pick(
                        [0, 500]
                    ), self.pick(timestamps)

    def archive_rows(self):
        for folder in self.folders:
            for name in [
                "part-0.avro",
                "part-1.avro",
                "_hidden.avro",
                "deep/part-0.avro",
            ]:
                for row_no in range(self.pick([0, 2, 12])):
                    trailing_events = self.pick(
                        [[], [], [], [None], [(None, "")], [("", "é" * 9_000)]]
                    )
                    events = self.inner_events()[:1] + trailing_events
                    yield f"{folder}/{name}", row_no, self.pick(
                        ["view-event", "view-event", "", "other"]
                    ), events

    def events(self):
        for _ in range(150):
            user_id = self.pick([None, -3, -2, 0, 1, 7])
            event_type = self.pick([None, "tap", "tap", "", "é"])
            props = self.pick([None, None, "\uffff", "\U0001f600", *TEXTS[-5:]])
            yield self.pick([1] * 10 + list(range(20))), user_id, event_type, props


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    generator = EdgeCaseGenerator(seed)
    without_duplicates = ["subscriptions", "archive_files", "archive_rows"]
    with_duplicates = [
        "message_log",
        "fetch_responses",
        "offset_ledger",
        "offset_docs",
        "batch_records",
        "events",
    ]
    for table in without_duplicates + with_duplicates:
        rows = list(getattr(generator, table)())
        if table in with_duplicates:
            rows += generator.random.choices(rows, k=len(rows) // 5)
        generator.random.shuffle(rows)
        for file_index in range(N_FILES):
            add_file(data_dir, table, rows[file_index::N_FILES])
    return str(data_dir)
