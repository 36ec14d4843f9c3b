"""A synthetic test dataset dominated by edge cases: ties, duplicates, nulls, boundary values and malformed text."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ordermill.sources.dataset import TABLES
from tests.builders import NOW, arrow_table, time_at

ONE_MICROSECOND = timedelta(microseconds=1)
IDS = [-(2**63), -3, 0, *range(1, 40), 2**40, 2**63 - 1]
CUTOFFS = [NOW - timedelta(days=days) for days in (-1, 0, 1, 7, 7.5, 30)]
# The first two fall in New York's DST transitions: one is nonexistent and the other is ambiguous.
SALE_TIMES = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2024, 11, 3, 1, 30, 0, 120),
    datetime(2025, 1, 1),
    *CUTOFFS,
    *[cutoff - ONE_MICROSECOND for cutoff in CUTOFFS],
]
PIPELINE_TIMES = [
    *SALE_TIMES[:2],
    *[
        time_at(s)
        for s in (-1e-6, 0, 0.5, 59, 60, 120, 180.000001, 300, 300.000001, 900, 3700)
    ],
]

VALID_NUMBERS = ["1", "1", "1", "2", "2.0", '"2"', '" +2.00 "', "2e0", "-1", "0", "1E7"]
INVALID_NUMBERS = [
    "2.5",
    '"1E7"',
    "true",
    "null",
    '"two"',
    '""',
    "[1]",
    "9223372036854775808",
    "1e-9",
    "1e30",
    '"\\t1"',
]
VALID_PRICES = [
    "10",
    "10",
    "10",
    "1.005",
    '"-1.005"',
    "-0.004",
    '".5"',
    "99999999.99",
    "1.5e7",
    "1e-9",
]
INVALID_PRICES = [
    "99999999.995",
    "-123456789",
    '"12,50"',
    "false",
    "null",
    '"NaN"',
    "{}",
]
VALID_TIMES = ["2025-03-09T02:30:00Z"] * 3
VALID_TIMES += [
    "2025-03-09 02:30:00",
    "2025-03-09T08:00:00+05:30",
    "2024-02-29T23:59:59.5-00:30",
]
INVALID_TIMES = [
    "2025-02-29T00:00:00Z",
    "2025-01-01",
    "2025-01-01T24:00:00",
    "2025-01-01T00:00:00.1234567Z",
    "NaT",
    "",
]
EDGE_CASE_DOCUMENTS = [
    "",
    "hello",
    "null",
    "7",
    "{}",
    '[{"order": {}}]',
    '{"a": 1} trailing',
    '{"a": 1}, {"b": 2}',
    '{"a": 1}]',
    '{"a": 1,}',
    '{"a": NaN}',
    '{"order": {"id": 1, "id": 2}}',
    '{"order": null, "id": 1}',
    '{"order": "{\\"id\\": 1}", "timestamp": 5}',
    '{"Order": {"id": 1}, "order": {"ID": 1, "product_id": "null"}}',
    '{"event_type": null}',
    '{"event_type": 5}',
    '{"event_type": "' + "😀" * 50 + '"}',
    '{"event_type": "' + "x" * 51 + '"}',
    ' {"a.b": 1, "a": {"b": "x", "": {"c": {"d": {"e": [{"f": 1}], "g": {}}}}}}\n',
]


def write_empty_tables(folder: Path) -> None:
    for name, schema in TABLES.items():
        pq.write_table(arrow_table(schema, []), folder / f"{name}.parquet")


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    generator = _TableGenerator(seed)
    for name, schema in TABLES.items():
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        pq.write_table(arrow_table(schema, rows), folder / f"{name}.parquet")


class _TableGenerator(Random):
    """Generates random rows, with one method named after each table."""

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, common_values, rare_values):
        return self.choice(common_values if self.random() < 0.93 else rare_values)

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 5)

    def price(self):
        return Decimal(
            self.mostly(
                ["10.00", "10.00", "30.00", "30.01", "3.33"],
                ["0", "-5.50", "99999999.99", "1500"],
            )
        )

    def customers(self):
        names = [
            "Ann",
            "ann",
            "Annb",
            'Zoë "Z"',
            *[f"Person {number}" for number in range(12)],
        ]
        emails = [
            "none",
            "",
            " A@x.example ",
            *[f"{letter}@x.example" for letter in "Ééabcdefghijkl"],
        ]
        return [
            (
                key,
                self.choice(names),
                self.choice(emails),
                self.pick("Oslo", "bOslo", "unknown", None),
            )
            + (
                self.pick("online", "online", "Online", "ALL", None),
                self.pick(NOW, SALE_TIMES[0], None),
                None,
            )
            for key in IDS[::2] + IDS[1:20:2]
        ]

    def inventory(self):
        return [
            (
                key,
                self.pick("Mug", "Mug", "Tea, green", ""),
                self.pick("Home", "Home", "home", "unknown", "ALL", None),
            )
            + (
                self.price(),
                self.pick(None, -1, 0, 7, 2**62),
                self.pick(SALE_TIMES[0], None),
                None,
            )
            for key in IDS[:20]
        ]

    def order_values(self):
        if self.random() < 0.3:
            return (1, 1, 1, Decimal("10.00"), SALE_TIMES[0])
        quantity = self.mostly([1, 1, 2], [0, -2, 10**15])
        return (
            self.choice(IDS[:24]),
            self.choice(IDS),
            quantity,
            self.price(),
            self.choice(SALE_TIMES),
        )

    def prod_orders(self):
        ingestion_times = [None, *SALE_TIMES, *PIPELINE_TIMES]
        keys = [*IDS[::2], *self.choices(IDS[:12:2], k=150)]
        return self.with_repeats(
            [(key, *self.order_values(), self.choice(ingestion_times)) for key in keys]
        )

    def orders_analytics(self):
        rows = []
        for key in [*IDS[::3], *self.choices(IDS, k=40)]:
            product_id, customer_id, quantity, price, sold_at = self.order_values()
            row = (key, customer_id, product_id, quantity, price, price, sold_at)
            rows.append(tuple(self.mostly([value], [None]) for value in row))
        return self.with_repeats(rows)

    def document(self):
        fields = {
            "id": str(self.pick(1, self.choice(IDS))),
            "product_id": "1",
            "customer_id": "1",
            "quantity": "1",
        }
        fields |= {"unit_price": "10", "sold_at": f'"{VALID_TIMES[0]}"'}
        if self.random() < 0.5:
            fields |= {
                name: self.mostly(VALID_NUMBERS, INVALID_NUMBERS)
                for name in self.sample(list(fields)[:4], 2)
            }
            fields["unit_price"] = self.mostly(VALID_PRICES, INVALID_PRICES)
            fields["sold_at"] = f'"{self.mostly(VALID_TIMES, INVALID_TIMES)}"'
        record = ", ".join(
            f'"{name}": {text}' for name, text in fields.items() if self.random() < 0.98
        )
        if self.random() < 0.1:
            return f"{{{record}}}"
        return f'{{"event_type": "x", "timestamp": "{self.mostly(VALID_TIMES, INVALID_TIMES)}", "order": {{{record}}}}}'

    def documents(self, count):
        payloads = [*EDGE_CASE_DOCUMENTS, *[self.document() for _ in range(count)]]
        return self.sample(payloads, len(payloads))

    def topic_messages(self):
        values = [
            None,
            b'{"note": "caf\xe9"}',
            *[payload.encode() for payload in self.documents(200)],
        ]
        positions = [
            (partition, 3000 * step) for partition in (0, 1, 2, 5) for step in range(70)
        ]
        keys = ["1", "1", "1", "01", None, *"abcdefghijklmnopqrstuvwxyz"]
        messages = zip(self.sample(positions, len(values)), values)
        return [
            (*position, self.choice(keys), value, self.choice(PIPELINE_TIMES))
            for position, value in messages
        ]

    def consumer_commits(self):
        pairs = [
            ("archive", 0),
            ("archive", 1),
            ("archive", 9),
            ("Archive", 2),
            ("landing", 0),
            ("idle", 9),
        ]
        return [
            (*pair, 1500 * self.randrange(150), self.choice(PIPELINE_TIMES[-2:]))
            for pair in pairs
            for _ in range(4)
        ]

    def orders_events(self):
        rows = [
            (
                f"event-{self.randrange(300)}",
                self.pick("x", "y"),
                payload,
                self.mostly(PIPELINE_TIMES, [None]),
            )
            + (
                self.mostly([0, 1, 2], [None, 7]),
                self.mostly(range(0, 180_000, 3000), [None]),
            )
            for payload in self.documents(400)
        ]
        offset_collisions = [
            (*row[:2], self.document(), *row[3:]) for row in self.sample(rows, 80)
        ]
        return self.with_repeats(rows + offset_collisions)

    def orders_stream(self):
        actions = ["INSERT", "INSERT", "DELETE", "insert"]
        return [
            (*row, self.choice(actions), self.pick(True, False))
            for row in self.orders_events()
        ]

    def task_runs(self):
        states = ["SUCCEEDED", "FAILED", "FAILED", "SKIPPED"]
        rows = [
            (name, self.choice(states), self.choice(PIPELINE_TIMES))
            + (self.pick(None, NOW, time_at(0.5)), self.pick(None, "a\nb", "c"))
            for name in ("INGEST_ORDERS_TASK", "ingest_orders_task", "OTHER")
            for _ in range(25)
        ]
        return self.with_repeats([*rows, ("STUCK", "FAILED", time_at(60), None, None)])

    def field(self, valid_values, invalid_values):
        return self.mostly(valid_values, ["", "  ", *invalid_values]).replace('"', "")

    def orders_extract(self):
        return [
            (
                row_id,
                self.pick(-1, 2, 10),
                self.mostly(IDS, [None]),
                self.mostly(IDS, [None]),
                self.mostly(IDS, [None]),
            )
            + (
                self.field([*VALID_NUMBERS, "9" * 18], INVALID_NUMBERS),
                self.field(VALID_PRICES, INVALID_PRICES),
            )
            + (
                self.pick(None, None, "n/a", "9999999999.994", "5"),
                f" {self.field(VALID_TIMES, INVALID_TIMES)} ",
            )
            for row_id in range(150)
        ]

    def csv_record(self, entity):
        key = self.field([str(key) for key in IDS] + ["2.0", " 3 "], INVALID_NUMBERS)
        valid_texts = [" padded ", 'say "hi", twice', "back\\", "😀" * 50]
        texts = [self.mostly(valid_texts, ["", "x" * 101, "x" * 256]) for _ in range(4)]
        quantity = self.field(VALID_NUMBERS, INVALID_NUMBERS)
        price = self.field(VALID_PRICES, INVALID_PRICES)
        fields = {
            "customers": [key, *texts],
            "inventory": [key, *texts[:2], price, quantity][: self.pick(4, 5)],
            "orders": [
                key,
                "1",
                "2",
                quantity,
                price,
                f" {self.field(VALID_TIMES, INVALID_TIMES)}",
            ],
        }[entity]
        fields = self.mostly([fields], [fields[:-1], [*fields, ""], [], [" "]])
        return ",".join(map(self.maybe_quoted, fields))

    def maybe_quoted(self, text):
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or self.random() < 0.1
            else text
        )

    def csv_lines(self):
        return [
            (f"{entity}_{file_no}.csv", line_no, self.csv_record(entity), entity)
            for entity in ("customers", "inventory", "orders")
            for file_no in (1, 2)
            for line_no in range(1, 90)
        ]
