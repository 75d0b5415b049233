"""Tests for JSON decoding and encoding. All malformed inputs are synthetic."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from bookwright.functions import json_text
from bookwright.operators.decode import decode_trades, explode_members
from bookwright.queries.delivery import encode_json_payloads
from bookwright.schema import BINARY, STRING, TRADE, TRADE_FIELDS, build_schema
from bookwright.sources.dataset import TABLE_SCHEMAS
from tests.awkward import MAX_LONG
from tests.builders import as_json, frame, trade, write_parquet
from tests.compare import assert_same_rows, records

VALID_JSON = as_json(trade())
INVALID = object()


def json_with_field(name: str, json_value: str) -> str:
    return as_json(trade() | {name: "?"}).replace('"?"', json_value)


def json_without_fields(*names: str) -> str:
    return as_json(
        {name: value for name, value in trade().items() if name not in names}
    )


# Each case is (field name, raw JSON value, expected decoded value).
FIELD_VALUE_CASES = [
    ("trade_id", "7", "7"),
    ("trade_id", "1" * 50, "1" * 50),
    ("trade_id", '""', ""),
    ("trade_id", "null", INVALID),
    ("portfolio", "null", None),
    ("portfolio", '"null"', "null"),
    ("counterparty", json.dumps(' é"\n😀'), ' é"\n😀'),
    ("quantity", "10.9", 10),
    ("quantity", "-10.9", -10),
    ("quantity", "1e3", 1000),
    ("quantity", "1e-3", 0),
    ("quantity", "9007199254740993.7", 9007199254740993),
    ("quantity", '" 7 "', 7),
    ("quantity", '"-007"', -7),
    ("quantity", '"10.9"', INVALID),
    ("quantity", '"1e3"', INVALID),
    ("quantity", '""', INVALID),
    ("version", str(MAX_LONG), MAX_LONG),
    ("version", str(-MAX_LONG - 1), -MAX_LONG - 1),
    ("version", str(MAX_LONG + 1), INVALID),
    ("version", f'"{MAX_LONG + 1}"', INVALID),
    ("version", "9.223372036854775808e18", INVALID),
    ("version", "1e400", INVALID),
    ("version", '"v2"', INVALID),
    ("price", "3", 3.0),
    ("price", '" 1.5e2 "', 150.0),
    ("price", '".5"', 0.5),
    ("price", "0.1234567890123456789", 0.1234567890123456789),
    ("price", "1e400", INVALID),
    ("price", '"NaN"', INVALID),
    ("price", '"Infinity"', INVALID),
    ("price", '"1.5f"', INVALID),
    ("price", '"0x1p3"', INVALID),
    ("price", '"1,5"', INVALID),
    ("trade_date", '"2026-5-2"', date(2026, 5, 2)),
    ("trade_date", '"1582-10-10"', date(1582, 10, 10)),
    ("trade_date", '"2026-02-30"', INVALID),
    ("trade_date", '"0000-01-01"', INVALID),
    ("trade_date", '"2026"', INVALID),
    ("trade_date", "20260502", INVALID),
    ("maturity_date", r'"2026-05-02\n"', INVALID),
    ("maturity_date", '"2026-05-02T00:00:00Z"', INVALID),
    ("updated_at", '"2026-5-2T9:3:4Z"', datetime(2026, 5, 2, 9, 3, 4, tzinfo=UTC)),
    ("updated_at", '"2026-05-02T09:00:00.5Z"', INVALID),
    ("updated_at", '"2026-05-02T09:00:00+00:00"', INVALID),
    ("updated_at", '"2026-05-02T24:00:00Z"', INVALID),
    ("updated_at", '"2026-05-02T23:59:60Z"', INVALID),
    ("status", "null", "VALID"),
    ("status", '""', ""),
]

VALID_JSON_CASES = {
    "outer white space": f" \t{VALID_JSON}\r\n",
    "no status": json_without_fields("status"),
    "nested extras": json_with_field("extra", '{"version": 9, "list": [{}, "]}"]}'),
    "other case of a name": json_with_field("Version", "9"),
    "long remark": json_with_field("remark", json.dumps("é" * 60_000)),
    "escaped name": VALID_JSON.replace("price", r"\u0070rice"),
}

NON_OBJECT_CASES = {
    "empty": "",
    "cut off": VALID_JSON[:-1],
    "run together": VALID_JSON + VALID_JSON,
    "joined by a comma": f"{VALID_JSON},{VALID_JSON}",
    "trailing text": f"{VALID_JSON} x",
    "trailing brackets": f"{VALID_JSON}]}}",
    "second value and brackets": f"{VALID_JSON},{VALID_JSON}]}}",
    "imitated end mark": VALID_JSON + ',{"trade_id":"end of the line"}]} junk',
    "imitated end mark of a profile": VALID_JSON + ',{"end":"end of the line"}',
    "imitated wrapper": f'{VALID_JSON}],"values_of_one_line":[{VALID_JSON}',
    "array": f"[{VALID_JSON}]",
    "null": "null",
    "number": "17",
    "empty string": '""',
    "single quotes": VALID_JSON.replace('"', "'"),
    "trailing comma": VALID_JSON[:-1] + ",}",
    "bare NaN": json_with_field("price", "NaN"),
    "raw tab in a string": json_with_field("remark", '"a\tb"'),
    "bad escape in an extra": json_with_field("remark", r'"\x"'),
    "broken nested extra": json_with_field("extra", "[1,]"),
    "byte order mark": "\N{BOM}" + VALID_JSON,
}

INVALID_UTF8_CASES = [
    VALID_JSON.encode().replace(b"ACME", invalid_bytes)
    for invalid_bytes in (b"\xc9\xff", b"\xed\xa0\x80")
]
MISSING = {name: json_without_fields(name, "updated_at") for name in TRADE_FIELDS[:-1]}


@pytest.fixture(scope="module")
def decoded(spark) -> dict[bytes, dict]:
    payloads = [json_with_field(name, text) for name, text, _ in FIELD_VALUE_CASES]
    payloads += [
        *VALID_JSON_CASES.values(),
        *NON_OBJECT_CASES.values(),
        *MISSING.values(),
    ]
    input_rows = [
        {"body": body}
        for body in [text.encode() for text in payloads] + INVALID_UTF8_CASES
    ]
    rows = records(
        decode_trades(
            frame(spark, input_rows, build_schema(body=BINARY)).repartition(2), "body"
        )
    )
    return {row.pop("body"): row for row in rows}


def expected_error_row(bad_field: str | None, problem: str) -> dict:
    return dict.fromkeys(TRADE_FIELDS) | {"bad_field": bad_field, "problem": problem}


def expected_valid_row(**changes) -> dict:
    return trade() | changes | {"bad_field": None, "problem": None}


@pytest.mark.parametrize(
    ("name", "text", "value"),
    FIELD_VALUE_CASES,
    ids=[f"{n}={t}" for n, t, _ in FIELD_VALUE_CASES],
)
def test_parses_or_rejects_field_value(decoded, name, text, value):
    error_row = expected_error_row(name, f"{name} is null or unreadable")
    expected = error_row if value is INVALID else expected_valid_row(**{name: value})
    assert decoded[json_with_field(name, text).encode()] == expected


@pytest.mark.parametrize("case", VALID_JSON_CASES)
def test_accepts_valid_json_variants(decoded, case):
    assert decoded[VALID_JSON_CASES[case].encode()] == expected_valid_row()


@pytest.mark.parametrize("case", NON_OBJECT_CASES)
def test_requires_exactly_one_json_object(decoded, case):
    problem = "blank" if case == "empty" else "not exactly one JSON object"
    assert decoded[NON_OBJECT_CASES[case].encode()] == expected_error_row(None, problem)


@pytest.mark.parametrize("name", MISSING)
def test_reports_first_missing_field(decoded, name):
    assert decoded[MISSING[name].encode()] == expected_error_row(
        name, f"{name} is missing"
    )


def test_rejects_invalid_utf8(decoded):
    assert [decoded[body] for body in INVALID_UTF8_CASES] == [
        expected_error_row(None, "not valid UTF-8")
    ] * 2


def test_explode_members_returns_field_names_and_json_types(spark):
    mixed_types_json = r'{"a": "1", "b": 1e400, "c": null, "d": [], "e": {"f": 1}, "g": false, "": 2.5}'
    lines = [
        {"text": text} for text in (mixed_types_json, "{}", *NON_OBJECT_CASES.values())
    ]
    members = records(
        explode_members(frame(spark, lines, build_schema(text=STRING)), "text")
    )
    assert sorted((row["field_name"], row["json_kind"]) for row in members) == [
        ("", "number"),
        ("a", "string"),
        ("b", "number"),
        ("c", "null"),
        ("d", "array"),
        ("e", "object"),
        ("g", "boolean"),
    ]


def test_encoded_events_are_standard_json_and_round_trip(spark, tmp_path):
    events = [
        trade(
            counterparty='é "x"\n\x00\N{LINE SEPARATOR}',
            quantity=MAX_LONG,
            price=1e-300,
        ),
        dict.fromkeys(TRADE_FIELDS),
        trade(price=math.nan),
        trade(price=-math.inf),
    ]
    events_with_seq = [event | {"seq": seq} for seq, event in enumerate(events)]
    write_parquet(
        tmp_path / "trade_events.parquet",
        events_with_seq,
        TABLE_SCHEMAS["trade_events"],
    )
    encoded_df = encode_json_payloads(spark, str(tmp_path))

    json_by_seq = {row["seq"]: row["json_text"] for row in records(encoded_df)}
    for seq in (0, 1):
        actual = json.loads(json_by_seq[seq])
        expected = json.loads(as_json(events[seq]))
        assert list(actual.items()) == list(expected.items())
    decoded_df = encoded_df.select(
        json_text.decode(col("json_text"), TRADE).alias("event")
    )
    assert_same_rows(decoded_df.select("event.*"), events)
