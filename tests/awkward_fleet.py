"""Synthetic fleet data covering the edge cases the table schemas allow.

The data is skewed: one device and one session hold a third of the rows. Timestamps cluster around
a few instants and the boundaries that jobs use, values repeat, and nullable columns contain nulls.
"""

import json
import random
from datetime import date

from crankwatch.periods import DAY_MS, HOUR_MS
from crankwatch.schemas import LEGACY_SENSORS, WIDE_COLUMNS
from tests.support import START, STOP, Inputs, record

DEVICES = ["hot", "a", "A", "b-1", "sjö", "", "unlisted", "c"]
USERS = ["u1", "u2", "U1", "a", "nobody", ""]
ENVIRONMENTAL_METRICS = ("g01envtw", "g01envpo", "g01envo2", "g01envh2s")
ANCHOR_TIMES_MS = [
    START,
    START + DAY_MS,
    START + 3 * DAY_MS,
    START + 7 * DAY_MS,
    STOP - 2_000_000,
    STOP,
]
OFFSETS_MS = [0, 2_000, 4_000, 5_000, 60_000, 120_000, 300_000, 600_000, 900_000]
# Deliberately corrupt values and payloads.
INVALID_VALUES = [
    None,
    "",
    "NaN",
    "Infinity",
    "47,25",
    "1e999",
    "1d",
    "0x10",
    "\t5",
    "--5",
    ".",
]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "[]",
    "42",
    "{}",
    '{"msgid": "cut',
    '{"MsgId": "m1"}',
    "text",
]


class EdgeCaseFleet:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        messages = [self.message(f"m{i}") for i in range(1500)]
        self.tables = {
            "messenger": sorted(messages, key=lambda row: row["stored_ms"]),
            "broker_records": [self.delivery(3 * seq, messages) for seq in range(600)],
            "status_messages": sorted(
                self.repeated(self.status, 400), key=lambda row: row["received_ms"]
            ),
            "gensets": [
                self.genset(device_id)
                for device_id in DEVICES
                if device_id != "unlisted"
            ],
            "user_profiles": [
                self.user(user_id) for user_id in USERS if user_id != "nobody"
            ],
            "ml_readings": [self.wide_row(f"m{i}") for i in range(1400, 1700)],
            "legacy_readings": self.repeated(self.legacy_row, 80),
            "user_activity": self.repeated(self.activity, 200),
            "run_inspections": [self.inspection(i) for i in range(30)],
            "map_lines": self.map_lines(),
            "fault_rules": [
                {"metric": "g01eleia", "lo": 47.5, "hi": 50.0},
                {"metric": "g01eles", "lo": None, "hi": 47.5},
                {"metric": "g01envtw", "lo": 1.0, "hi": None},
                {"metric": "g01envo2", "lo": None, "hi": None},
                {"metric": "unused", "lo": 0.0, "hi": 1.0},
            ],
            "holidays": [
                {"holiday_date": day, "name": name}
                for day in (date(2020, 4, 23), None)
                for name in ("b", "B", "b", None)
            ],
        }

    def write(self, inputs: Inputs, without: tuple[str, ...] = ()) -> Inputs:
        for table_name, rows in self.tables.items():
            if table_name not in without:
                inputs.add(table_name, *rows)
        return inputs

    def or_null(self, value):
        return None if self.random.random() < 0.06 else value

    def skewed(self, values: list):
        return self.or_null(
            values[0] if self.random.random() < 0.3 else self.pick(values)
        )

    def repeated(self, row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + self.random.choices(rows, k=count // 4)

    def time(self) -> int:
        if self.random.random() < 0.03:
            return self.pick([-90_000, 0, 1_587_340_800, STOP + 30 * DAY_MS])
        jitter_ms = self.pick([0, 0, 0, 1, -1])
        return (
            self.pick(ANCHOR_TIMES_MS)
            + self.pick([1, -1]) * self.pick(OFFSETS_MS)
            + jitter_ms
        )

    def arrival(self, event_ms: int | None) -> int:
        return (event_ms or START) + self.pick(
            [0, 0, 0, 1, -2_000_000, 2_000_000, 2_000_001, DAY_MS]
        )

    def number(self) -> str | None:
        draw = self.random.random()
        if draw < 0.08:
            return self.pick(INVALID_VALUES)
        if draw < 0.7:
            return self.pick(["47.5", "47.50", " 4.75e1 "])
        return self.pick(
            ["50", "0", "-3.3", "1500", "1425", f"{self.random.uniform(40, 60):.3f}"]
        )

    def entries(self, message_type: str, event_ms: int) -> list | None:
        if message_type == "operation":
            start = self.pick(
                [
                    event_ms - self.pick([*OFFSETS_MS, 30 * HOUR_MS]),
                    self.time(),
                    0,
                    "1.5",
                ]
            )
            end = self.pick([event_ms, event_ms, f" +{event_ms} ", 0, "unset"])
            pairs = [("g01opetb", str(start)), ("g01opete", str(end))]
            duplicate = (self.pick(pairs)[0], str(self.time()))
        else:
            metrics = (
                WIDE_COLUMNS if message_type == "electrical" else ENVIRONMENTAL_METRICS
            )
            pairs = [(metric, self.number()) for metric in metrics]
            duplicate = (self.pick(pairs)[0], self.number())
        data = [{"id": metric, "v": value} for metric, value in pairs]
        edge_cases = [
            {"v": duplicate[1], "id": duplicate[0]},
            {"id": duplicate[0]},
            {"v": "1"},
            {},
            None,
        ]
        edge_cases.append(
            {"id": duplicate[0].upper(), "v": 'a "long"\\\n ř' * 9, "q": "stale"}
        )
        for _ in range(self.pick([0, 0, 0, 0, 1, 2, 9])):
            data.insert(self.random.randrange(len(data) + 1), self.pick(edge_cases))
        return self.pick([data] * 20 + [[], None])

    def message(self, msgid: str) -> dict:
        message_type = self.pick(["operation", "electrical", "environmental"])
        event_ms = self.time()
        return {
            "msgid": msgid,
            "sessionid": self.skewed([f"s{i}" for i in range(40)]),
            "rpi": self.skewed(DEVICES),
            "time": self.or_null(event_ms),
            "type": self.or_null(message_type),
            "data": self.entries(message_type, event_ms),
            "stored_ms": self.arrival(event_ms),
        }

    def status(self) -> dict:
        rpi, event_ms = self.skewed(DEVICES), self.time()
        malformed_ids = [
            f"{rpi}-{event_ms}-Status",
            f"{rpi}-{'9' * 20}-status",
            f"{rpi}-{event_ms}-status\n",
        ]
        return {
            "msgid": self.or_null(
                self.pick([f"{rpi}-{event_ms}-status"] * 20 + malformed_ids)
            ),
            "rpi": rpi,
            "type": "status",
            "status": self.or_null(
                self.pick(["online", "offline", "offline"] * 4 + ["OFFLINE"])
            ),
            "received_ms": self.arrival(event_ms),
        }

    def genset(self, device_id: str) -> dict:
        field_choices = {"city": [0, 0, 1, 9], "size": [60, 250], "type": [1, 2]}
        fields = {
            key: self.or_null(self.pick(values))
            for key, values in field_choices.items()
        }
        installed_ms = self.or_null(
            START - self.pick([-DAY_MS, 400 * DAY_MS, 900 * DAY_MS])
        )
        ownership = {"userid": self.skewed(USERS), "time": self.or_null(self.time())}
        return {"msgid": device_id, "insatll": installed_ms, **ownership, **fields}

    def user(self, user_id: str) -> dict:
        device_id = self.pick(DEVICES)
        city = self.pick([0, 1, 2, 9])
        fields = {"generator_id": device_id, "name": " Ö ", "city": city}
        fields |= {"sex": True, "type": 1, "time": self.time()}
        return {
            "msgid": user_id,
            **{key: self.or_null(value) for key, value in fields.items()},
        }

    def delivery(self, seq: int, stored_messages: list[dict]) -> dict:
        topic, body = self.pick(
            [
                (
                    "messenger",
                    self.message(self.skewed([f"m{i}" for i in range(1599, 1449, -1)])),
                ),
                ("messenger", self.message(f"new{seq}")),
                ("messenger", self.pick(stored_messages)),
                ("status", self.status()),
                ("generator", self.genset(self.skewed(DEVICES))),
                (
                    self.pick(["user", "mongodb", "Status"]),
                    self.user(self.skewed(USERS)),
                ),
            ]
        )
        type_mismatches = [{"time": "1"}, {"data": "none", "type": 70000}, {"rpi": 7}]
        overrides = self.pick([{}] * 9 + type_mismatches)
        payload = json.dumps(body | overrides, ensure_ascii=self.pick([True, False]))
        received_ms = STOP + seq * 100_000
        return record(
            seq,
            topic,
            self.pick([payload] * 9 + [self.pick(INVALID_PAYLOADS)]),
            received_ms,
        )

    def measured(self) -> float | None:
        return self.pick(
            [self.random.gauss(50, 5)] * 30 + [None, float("nan"), float("inf"), 0.0]
        )

    def wide_row(self, msgid: str) -> dict:
        return {"id": msgid, **{name: self.measured() for name in WIDE_COLUMNS}}

    def legacy_row(self) -> dict:
        id_fields = {
            "id": self.skewed(["x", "y"]),
            "generator_id": self.skewed(DEVICES),
        }
        readings = {name: self.measured() for name in LEGACY_SENSORS}
        return {**id_fields, **readings, "created": self.or_null(self.time())}

    def activity(self) -> dict:
        fields = {
            "time": self.or_null(self.time()),
            "type": self.or_null(self.pick([True, False])),
        }
        return {
            "id": str(self.random.random()),
            "user_id": self.skewed(USERS),
            **fields,
        }

    def inspection(self, inspection_id: int) -> dict:
        fields = {
            "faulty": self.or_null(self.pick([True, False])),
            "inspected_ms": self.time(),
        }
        return {
            "inspection_id": inspection_id,
            "sessionid": f"s{self.random.randrange(45)}",
            **fields,
        }

    def map_lines(self) -> list[dict]:
        feature = {
            "type": "Feature",
            "properties": {"id": "X", "name": "Gål", "TYPE": 1},
        }
        lines = [
            json.dumps(feature),
            " \t",
            '{"properties": {"id": "cut',
            "",
            '{"properties": 3}',
        ]
        return [{"line_no": -i, "line": line} for i, line in enumerate(lines * 3)]
