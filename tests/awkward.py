"""A random synthetic test dataset with deliberately malformed text and extreme values.

Values come from small pools so that ties are common. One hot trade key makes up a third of every
feed.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from bookwright.schema import TRADE_FIELDS
from bookwright.sources.dataset import TABLE_SCHEMAS
from tests.builders import TODAY, as_json, write_parquet

MAX_LONG = 2**63 - 1

_TRADE_IDS = [
    *(f"T{number}" for number in range(40)),
    "t1",
    "T1 ",
    " T2",
    "7",
    "",
    "é",
    "É",
    "😀",
    "ｚ",
]
_DIMENSION_VALUES = [
    "NORTH",
    "north",
    "SOUTH",
    "",
    "  ",
    'a "b"\\',
    "line\nbreak",
    "東京",
    "\N{NBSP}",
]
_DAY_START = datetime(2026, 5, 2, tzinfo=UTC)
_BEFORE_EPOCH = datetime(1969, 12, 31, 23, 57, tzinfo=UTC)


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def rarely(self, default: object, *edge_cases: object) -> object:
        return (
            self.random.choice(edge_cases) if self.random.random() < 0.06 else default
        )

    def moment(self, day_offset: int, num_days: int) -> datetime:
        """Return a timestamp near midnight or noon, often within a microsecond of a window edge."""
        choice = self.random.choice
        return _DAY_START + timedelta(
            days=day_offset + self.random.randrange(num_days),
            minutes=choice([0, 720]) + choice([-65, -15, -5, 0, 1, 2, 5, 15, 60]),
            microseconds=choice([0, 0, 0, -1, 1, 250_000]),
        )

    def trade(self) -> dict:
        choice = self.random.choice
        randint = self.random.randint
        row = {
            "trade_id": choice(["T0", choice(_TRADE_IDS), choice(_TRADE_IDS)]),
            "portfolio": choice(_DIMENSION_VALUES),
            "counterparty": choice(_DIMENSION_VALUES),
            "instrument": self.rarely(choice(["NOTE", "LOAN"]), *_DIMENSION_VALUES),
            "quantity": self.rarely(randint(1, 4), 0, -7, MAX_LONG, -MAX_LONG - 1),
            "price": self.rarely(
                choice([8.0, 16.0, 40.5]), 0.0, -1.5, math.nan, math.inf, -math.inf
            ),
            "version": randint(0, 6),
            "trade_date": self.rarely(
                TODAY - timedelta(randint(1, 2)), date(2025, 3, 1), date.max
            ),
            "maturity_date": self.rarely(
                TODAY + timedelta(randint(-3, 8)), date(2099, 12, 31)
            ),
            "updated_at": self.rarely(self.moment(-1, 2), _BEFORE_EPOCH),
            "status": choice(["VALID", "EXPIRED", "valid", "PENDING"]),
        }
        if row["trade_id"] == "T0":
            row["version"] = randint(0, 400)
        elif row["trade_id"] in ("T5", "T6"):
            row["version"] = choice([MAX_LONG, -MAX_LONG - 1, 0])
        return row | self.rarely({}, *[{name: None} for name in TRADE_FIELDS])

    def stored(self) -> dict:
        row = self.trade()
        return (
            row
            | {"trade_id": row["trade_id"] or ""}
            | self.rarely({}, {"version": None})
        )

    def line(self) -> str:
        row = self.trade()
        if row["price"] is not None and not math.isfinite(row["price"]):
            row["price"] = str(row["price"])
        row |= self.rarely(
            {}, {"trade_id": 7}, {"quantity": 3.9}, {"version": " 4 "}, {"x": [{}]}
        )
        row |= self.rarely(
            {}, {"quantity": "3.9"}, {"trade_date": "2026-02-30"}, {"Price": True}
        )
        row.pop(self.rarely(None, *TRADE_FIELDS), None)
        text = as_json(
            row, ensure_ascii=self.rarely(False, True), indent=self.rarely(None, 1)
        )
        return self.rarely(
            text, "", " \t", text[:-9], text + text, f"[{text}]", f" {text}\r", "{}"
        )

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return self.random.sample(rows, len(rows))

    def numbered(self, rows: list[dict]) -> list[dict]:
        seq_numbers = self.random.sample(range(-500, 5000), len(rows))
        return [row | {"seq": seq} for seq, row in zip(seq_numbers, rows, strict=True)]

    def file_line(self) -> dict:
        run_at = _DAY_START + timedelta(hours=self.random.choice([-1, 0, 0.50001, 25]))
        file_name = self.random.choice(["big", f"file {self.random.randrange(30)}"])
        return {"file_name": file_name, "run_at": run_at, "line_text": self.line()}

    def message(self, message_id: int) -> dict:
        body = self.line().encode()
        return {
            "message_id": message_id,
            "arrived_at": self.moment(0, 4),
            "trade_key": self.trade()["trade_id"],
            "body": self.rarely(body, body.replace(b"O", b"\xc9\xff"), b""),
        }

    def rejection(self) -> dict:
        payload = self.trade()
        reason = self.random.choice(["LOWER_VERSION", "INVALID_MATURITY_DATE"])
        return {
            "trade_id": self.rarely(payload["trade_id"] or "T1", "T3"),
            "version": self.rarely(payload["version"], None, 99),
            "reason": self.rarely(reason, None, reason.lower()),
            "rejected_at": self.rarely(self.moment(-12, 14), None),
            "payload": self.rarely(payload, None, dict.fromkeys(TRADE_FIELDS)),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows for every table in the dataset, keyed by table name."""
    generator = _RowGenerator(seed)

    def make_rows(count: int, row_factory) -> list[dict]:
        return generator.repeated([row_factory() for _ in range(count)])

    def make_event() -> dict:
        return generator.trade() | {
            "received_at": generator.moment(generator.random.choice([-7, -1]), 3)
        }

    def make_staged_row() -> dict:
        return generator.stored() | {"batch_id": generator.random.randint(-2, 30)}

    return {
        "trade_events": generator.numbered(make_rows(500, make_event)),
        "trade_lines": generator.numbered(make_rows(300, generator.file_line)),
        "trade_messages": generator.repeated(
            [generator.message(message_id) for message_id in range(500)]
        ),
        "snapshot_lines": generator.numbered(
            make_rows(60, lambda: {"line_text": generator.line()})
        ),
        "trade_book": list(
            {row["trade_id"]: row for row in make_rows(70, generator.stored)}.values()
        ),
        "trade_staging": generator.numbered(make_rows(200, make_staged_row)),
        "rejection_log": make_rows(400, generator.rejection),
    }


def write_edge_case_dataset(output_dir: Path, seed: int) -> None:
    """Write the dataset to ``output_dir``, one Parquet file per table."""
    for name, rows in generate_edge_case_tables(seed).items():
        write_parquet(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
