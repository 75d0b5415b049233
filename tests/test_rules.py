"""Test the acceptance rules on named cases, and on random histories against a Python reference."""

from dataclasses import dataclass, field
from operator import itemgetter

import pytest

from bookwright.functions.rules import REQUIRED_FIELDS
from bookwright.operators.reconcile import audit_records, reconcile, valid_rows
from bookwright.reports.decisions import event_outcomes
from bookwright.schema import INVALID_MATURITY_DATE as MATURED
from bookwright.schema import LOWER_VERSION as TOO_LOW
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    NOON,
    TODAY,
    YESTERDAY,
    at_minute,
    make_events_df,
    select_trade_fields,
    frame,
    trade,
)
from tests.by_hand import apply_events, with_status
from tests.compare import assert_same_rows, records

STORED = "stored"


def trade_version(version: int | None, minute: int = 0, **changes) -> dict:
    return trade(version=version, updated_at=at_minute(minute), **changes)


def matured_trade(version: int, minute: int = 0) -> dict:
    return trade_version(version, minute, maturity_date=YESTERDAY)


@dataclass
class Case:
    """A trade's stored row and events, with the expected final row and rejection reasons."""

    stored: dict | None
    events: list[dict]
    winner: int | str | None
    rejected: dict[int, str] = field(default_factory=dict)
    status: str = "VALID"


CASES = {
    "lower version is rejected": Case(
        trade_version(3), [trade_version(2, 1)], STORED, {0: TOO_LOW}
    ),
    "same version replaces": Case(trade_version(3), [trade_version(3, 1)], 0),
    "higher version replaces": Case(trade_version(1), [trade_version(2, 1)], 0),
    "matured event leaves no row": Case(None, [matured_trade(1)], None, {0: MATURED}),
    "maturing today is accepted": Case(
        None, [trade_version(1, maturity_date=TODAY)], 0
    ),
    "time orders before version": Case(
        None, [trade_version(2, 1), trade_version(3, 0)], 1, {0: TOO_LOW}
    ),
    "version breaks a tie in time": Case(None, [trade_version(3), trade_version(2)], 0),
    "position breaks a full tie": Case(None, [trade_version(1), trade_version(1)], 1),
    "maturity is tested first": Case(
        trade_version(3), [matured_trade(1, 1)], STORED, {0: MATURED}
    ),
    "matured event sets no bar": Case(
        None, [matured_trade(9), trade_version(1, 1)], 1, {0: MATURED}
    ),
    "older event of same version wins": Case(
        trade_version(2, 5), [trade_version(2, 0)], 0
    ),
    "untouched trade is left out": Case(matured_trade(1), [], None),
    "expired row still sets the bar": Case(
        matured_trade(3), [trade_version(2, 1)], STORED, {0: TOO_LOW}, "EXPIRED"
    ),
    "expired row can be revived": Case(matured_trade(3), [trade_version(3, 1)], 0),
    "repeats are all rejected": Case(
        trade_version(3),
        [trade_version(2), trade_version(2)],
        STORED,
        {0: TOO_LOW, 1: TOO_LOW},
    ),
    "bar is the highest so far": Case(
        None,
        [trade_version(5), trade_version(2, 1), trade_version(3, 2)],
        0,
        {1: TOO_LOW, 2: TOO_LOW},
    ),
    "stored null version bars nothing": Case(
        trade_version(None), [trade_version(-4)], 0
    ),
    "stale status is refreshed": Case(
        trade_version(2, status="EXPIRED"), [trade_version(1)], STORED, {0: TOO_LOW}
    ),
    "null maturity stays valid": Case(
        trade_version(2, maturity_date=None), [trade_version(1)], STORED, {0: TOO_LOW}
    ),
    "status is kept only in payloads": Case(
        None,
        [trade_version(2, status="PENDING"), trade_version(1, 1, status="PENDING")],
        0,
        {1: TOO_LOW},
    ),
    "incomplete event touches nothing": Case(
        trade_version(1), [trade_version(None)], None
    ),
}


def make_case_row(name: str, row_id: int | str) -> dict:
    """Build a case row with the case name as `trade_id` and `row_id` as `portfolio`."""
    case = CASES[name]
    row = case.stored if row_id == STORED else case.events[row_id]
    return row | {"trade_id": name, "portfolio": str(row_id)}


@pytest.fixture(scope="module")
def outputs(spark) -> dict[str, list[dict]]:
    events = [
        make_case_row(name, index)
        for name in CASES
        for index in range(len(CASES[name].events))
    ]
    stored = [make_case_row(name, STORED) for name in CASES if CASES[name].stored]
    result = reconcile(
        make_events_df(spark, events), frame(spark, stored), run_date=TODAY
    )
    return {
        "aggregated": records(result.valid()),
        "routed": records(valid_rows(result.routed())),
        "audit": records(
            audit_records(result.routed(), NOON.replace(microsecond=999_999))
        ),
        "book": records(result.whole_book()),
    }


def filter_case_rows(rows: list[dict], name: str) -> list[dict]:
    return [row for row in rows if row["trade_id"] == name]


@pytest.mark.parametrize("name", CASES)
def test_case_produces_expected_valid_and_audit_rows(outputs, name):
    case = CASES[name]
    expected_valid = (
        []
        if case.winner is None
        else [make_case_row(name, case.winner) | {"status": case.status}]
    )
    assert filter_case_rows(outputs["aggregated"], name) == expected_valid
    assert filter_case_rows(outputs["routed"], name) == expected_valid
    expected_audit = [
        {
            "trade_id": name,
            "version": case.events[index]["version"],
            "reason": reason,
            "rejected_at": NOON,
            "payload": make_case_row(name, index),
        }
        for index, reason in case.rejected.items()
    ]
    assert_same_rows(filter_case_rows(outputs["audit"], name), expected_audit)


def test_whole_book_expires_a_trade_without_events(outputs):
    (row,) = filter_case_rows(outputs["book"], "untouched trade is left out")
    assert (row["status"], row["origin"]) == ("EXPIRED", "untouched")


@pytest.mark.parametrize(("seed", "sliced"), [(1, False), (2, True), (3, True)])
def test_random_histories_match_reference_implementation(
    spark, slicing_spark, seed, sliced
):
    session = slicing_spark if sliced else spark
    tables = generate_edge_case_tables(seed)
    events = tables["trade_events"]
    stored = tables["trade_book"]
    complete = [
        event for event in events if None not in itemgetter(*REQUIRED_FIELDS)(event)
    ]
    sorted_events = sorted(complete, key=itemgetter("updated_at", "version", "seq"))
    final_book, decisions = apply_events(sorted_events, stored, lambda event: TODAY)

    events_df = make_events_df(session, events).repartition(3)
    book_df = frame(session, stored)
    result = reconcile(events_df, book_df, run_date=TODAY)
    assert result.window.is_sliced == sliced
    affected_ids = final_book.keys() & {event["trade_id"] for event in complete}
    expected_valid = [
        with_status(final_book[trade_id], TODAY) for trade_id in affected_ids
    ]
    assert_same_rows(result.valid(), expected_valid)
    assert_same_rows(valid_rows(result.routed()), expected_valid)
    assert_same_rows(
        audit_records(result.rejected(), NOON).select("payload.*"),
        [select_trade_fields(d.event) for d in decisions if d.outcome != "ACCEPTED"],
    )
    assert_same_rows(
        event_outcomes(events_df, book_df, TODAY).select(
            "seq", "current_version", "outcome"
        ),
        [
            {
                "seq": d.event["seq"],
                "current_version": d.current_version,
                "outcome": d.outcome,
            }
            for d in decisions
        ],
    )
