"""Test each report on small edge-case inputs against hand-computed results."""

from collections.abc import Callable
from datetime import date, timedelta

import pytest

from bookwright.functions.times import DAY, HOUR, SECOND
from bookwright.queries import audit, book, feed, history, intake, reconciliation
from bookwright.sources.dataset import TABLE_SCHEMAS
from tests.builders import (
    NOON,
    TODAY,
    YESTERDAY,
    as_json,
    at_minute,
    trade,
    write_parquet,
)
from tests.compare import assert_same_rows

LOWER = "LOWER_VERSION"
MATURED = "INVALID_MATURITY_DATE"
NAN = float("nan")


class Dataset:
    """Parquet test tables where `seq` defaults to the 0-based index and `received_at` to noon."""

    def __init__(self, spark, folder, tables: dict[str, list[dict]]):
        self._spark, self._folder = spark, str(folder)
        for name, schema in TABLE_SCHEMAS.items():
            rows = enumerate(tables.get(name, []))
            numbered = [{"seq": seq, "received_at": NOON} | row for seq, row in rows]
            write_parquet(folder / f"{name}.parquet", numbered, schema)

    def expect(self, query: Callable, columns: str, *rows: tuple) -> None:
        names = columns.split()
        expected = [dict(zip(names, row, strict=True)) for row in rows]
        assert_same_rows(query(self._spark, self._folder).select(*names), expected)


@pytest.fixture
def given(spark, tmp_path) -> Callable[..., Dataset]:
    return lambda **tables: Dataset(spark, tmp_path, tables)


def make_amendments(key: str, *versions: int, **changes) -> list[dict]:
    """Build one event per version, with update times one minute apart."""
    return [
        trade(key, version, updated_at=at_minute(n), **changes)
        for n, version in enumerate(versions)
    ]


def make_audit_record(key: str = "A", version: int | None = 1, **changes) -> dict:
    record = {"trade_id": key, "version": version, "reason": LOWER, "rejected_at": NOON}
    return record | {"payload": trade(key, version)} | changes


def test_history_skips_rejections_and_keeps_zero_length_periods(given):
    events = [*make_amendments("A", 2, 1, 3), trade("A", 3, updated_at=at_minute(2))]
    given(trade_events=events, trade_book=[trade("A", None)]).expect(
        history.trade_version_history,
        "seq valid_from valid_to is_current",
        (0, at_minute(0), at_minute(2), False),
        (2, at_minute(2), at_minute(2), False),
        (3, at_minute(2), None, True),
    )


def test_book_as_of_includes_cutoff_and_expires_by_cutoff_date(given):
    cutoff = NOON - 5 * DAY
    events = [
        trade("A", 2, received_at=cutoff),
        trade("A", 3, received_at=cutoff + SECOND),
    ]
    stored = [
        trade(key, maturity_date=cutoff.date() - n * DAY) for n, key in enumerate("BC")
    ]
    given(trade_events=events, trade_book=stored).expect(
        history.book_as_of,
        "trade_id version status source_seq",
        ("A", 2, "VALID", 0),
        ("B", 1, "VALID", None),
        ("C", 1, "EXPIRED", None),
    )


def test_field_changes_compare_against_replaced_row(given):
    changes = {"price": NAN, "portfolio": None, "quantity": 6}
    events = [*make_amendments("A", 2, 3, **changes), trade("new")]
    given(trade_events=events, trade_book=[trade("A", price=NAN)]).expect(
        history.amendment_field_changes,
        "seq field_name old_text new_text old_number new_number",
        (0, "portfolio", "NORTH", None, None, None),
        (0, "quantity", None, None, 5.0, 6.0),
    )


def test_replacement_is_stale_only_if_strictly_older_with_same_version(given):
    stored = [trade(key, updated_at=at_minute(1)) for key in "ABC"] + [
        trade("D", None, updated_at=at_minute(1))
    ]
    events = [trade("A"), *make_amendments("B", 1, 1), trade("C", 2), trade("D")]
    given(trade_events=events, trade_book=stored).expect(
        history.stale_replacements,
        "trade_id event_seq stored_updated_at",
        ("A", 0, at_minute(1)),
    )


def test_revived_trades_report_first_accepted_event_and_final_row(given):
    maturities = {"A": YESTERDAY, "B": TODAY, "C": None}
    stored = [
        trade(key, None, maturity_date=maturity) for key, maturity in maturities.items()
    ]
    events = [*make_amendments("A", 1, 2, maturity_date=TODAY), trade("B"), trade("C")]
    given(trade_events=events, trade_book=stored).expect(
        history.revived_trades,
        "trade_id revived_by_seq stored_version new_version days_extended",
        ("A", 0, None, 2, 1),
    )


def test_version_order_rejects_only_events_below_stored_version(given):
    events = [
        *make_amendments("A", 4, 3, 1),
        *make_amendments("B", 2, 1),
        *make_amendments("C", 1, 2),
    ]
    given(trade_events=events, trade_book=[trade("A", 2), trade("B", None)]).expect(
        history.ordering_rule_impact,
        "trade_id event_count time_order_rejections version_order_rejections",
        ("A", 3, 2, 1),
        ("B", 2, 1, 0),
    )


def test_control_totals_and_exposure_carry_state_across_days(given):
    first_day = [
        trade(key, 2, maturity_date=YESTERDAY, received_at=NOON - DAY) for key in "AB"
    ]
    second_day = [
        *make_amendments("A", 1, 2, portfolio="SOUTH"),
        trade("B", 3, maturity_date=YESTERDAY),
        trade("stored", 1, price=40.0),
        trade(None),
    ]
    dataset = given(
        trade_events=first_day + second_day, trade_book=[trade("stored", None)]
    )
    dataset.expect(
        history.daily_control_totals,
        "received skipped invalid_maturity lower_version inserted replaced upgraded book_rows",
        (2, 0, 0, 0, 2, 0, 0, 3),
        (5, 1, 1, 1, 0, 1, 1, 3),
    )
    dataset.expect(
        book.end_of_day_exposure,
        "run_date portfolio trades notional",
        (YESTERDAY, "NORTH", 3, 300.0),
        (TODAY, "NORTH", 1, 200.0),
        (TODAY, "SOUTH", 1, 100.0),
    )


def test_tied_counterparties_share_a_rank(given):
    events = [
        *make_amendments("A", 2, 1, counterparty="X"),
        trade("B", counterparty=None, maturity_date=YESTERDAY),
        trade("C", counterparty="x"),
    ]
    given(trade_events=events).expect(
        history.counterparty_rejection_scorecard,
        "counterparty rejection_rate rejection_rank",
        ("X", 0.5, 1),
        (None, 1.0, 1),
        ("x", 0.0, 3),
    )


def test_accepted_event_resolves_all_prior_rejections(given):
    given(trade_events=make_amendments("A", 3, 1, 2, 3, 1)).expect(
        history.rejection_resolution_times,
        "seq resolved_by_seq seconds_to_resolve",
        (1, 3, 120.0),
        (2, 3, 60.0),
        (4, None, None),
    )


def test_snapshot_lookup_classifies_events_against_stored_version(given):
    events = [*make_amendments("A", 1, 2, 3), trade("B"), trade(None)]
    expected = enumerate(["LOWER", "SAME", "HIGHER", "UNKNOWN", "NEW"])
    given(trade_events=events, trade_book=[trade("A", 2), trade("B", None)]).expect(
        reconciliation.snapshot_lookup, "seq standing", *expected
    )


def test_version_path_lists_distinct_versions_in_first_seen_order(given):
    given(trade_events=make_amendments("A", 1, 3, 2, 3)).expect(
        feed.group_by_trade,
        "event_count last_seq max_version version_path",
        (4, 3, 3, "1,3,2"),
    )


def test_duplicates_and_conflicts_use_nan_and_null_safe_equality(given):
    duplicate = trade("A", price=NAN, portfolio=None)
    conflicting = [trade("B"), trade("B", price=1.0, updated_at=None)]
    dataset = given(
        trade_events=[duplicate, duplicate, duplicate | {"status": None}, *conflicting]
    )
    dataset.expect(
        feed.same_version_conflicts,
        "trade_id variant_count first_seq last_seq",
        ("B", 2, 4, 3),
    )
    dataset.expect(
        feed.drop_repeated_events, "first_seq copies", (0, 2), (2, 1), (3, 1), (4, 1)
    )


def test_version_gaps_start_at_stored_version_and_support_large_ranges(given):
    events = [*make_amendments("A", 1, 6, 8, 2**40), *make_amendments("B", 1, 3)]
    given(trade_events=events, trade_book=[trade("A", 5), trade("B", None)]).expect(
        feed.version_gaps,
        "trade_id first_missing last_missing",
        ("A", 7, 7),
        ("A", 9, 2**40 - 1),
        ("B", 2, 2),
    )


def test_event_tied_with_latest_timestamp_is_not_out_of_order(given):
    events = [trade(updated_at=at_minute(minute)) for minute in (5, 5, 3, 4)]
    given(trade_events=events).expect(
        feed.out_of_order_events, "seq seconds_behind", (2, 120.0), (3, 60.0)
    )


def test_lookalike_ids_differ_only_in_ascii_case_and_spaces(given):
    events = [trade(key) for key in (" tx1", " tx1", "tx1\t", "é", "É")]
    given(trade_events=events, trade_book=[trade("TX1")]).expect(
        feed.lookalike_trade_ids,
        "trade_id spellings event_count in_book",
        (" tx1", 2, 2, False),
        ("TX1", 2, 0, True),
    )


def test_price_at_twice_or_half_the_lower_median_is_not_off_market(given):
    prices = [4.9, 5.0, 10.0, 11.0, 20.0, 20.1, NAN, 0.0]
    too_few_peers = [
        trade(instrument="RARE", price=price) for price in (1.0, 1.0, 1.0, 99.0)
    ]
    given(trade_events=[trade(price=price) for price in prices] + too_few_peers).expect(
        feed.off_market_prices,
        "price median_price peer_count",
        (4.9, 10.0, 6),
        (20.1, 10.0, 6),
    )


def test_feed_health_includes_empty_hours_and_allows_five_minute_delay(given):
    events = [
        trade(received_at=at_minute(5)),
        trade(None, received_at=at_minute(5) + SECOND),
        trade(received_at=at_minute(120), updated_at=None),
    ]
    given(trade_events=events).expect(
        feed.hourly_feed_health,
        "hour_start event_count trades incomplete late silent",
        (at_minute(0), 2, 1, 1, 1, False),
        (at_minute(60), 0, 0, 0, 0, True),
        (at_minute(120), 1, 1, 1, 0, False),
    )


def test_lines_with_spoofed_end_sentinel_are_rejected_across_intake_reports(given):
    suffixes = [
        "",
        ',{"trade_id":"end of the line"}]} junk',
        ',{"end":"end of the line"}',
    ]
    texts = [as_json(trade()) + suffix for suffix in suffixes]
    lines = [
        {"file_name": str(n), "run_at": NOON, "line_text": t}
        for n, t in enumerate(texts)
    ]
    dataset = given(trade_lines=lines)
    dataset.expect(intake.quarantine_malformed_lines, "seq", (1,), (2,))
    dataset.expect(intake.input_file_gate, "passed", (True,), (False,), (False,))
    dataset.expect(intake.feed_schema_drift, "line_count", *[(1,)] * 11)


def test_rejection_trend_counts_distinct_trades_over_seven_days(given):
    log = [
        make_audit_record(key, rejected_at=NOON - n * DAY)
        for key, n in (("A", 0), ("A", 6), ("B", 7))
    ]
    given(rejection_log=[*log, make_audit_record(rejected_at=None)]).expect(
        audit.rejection_trend,
        "rejected_on rejections_7d trades_7d",
        (TODAY - 7 * DAY, 1, 1),
        (TODAY - 6 * DAY, 2, 2),
        (TODAY, 2, 1),
    )


def test_gap_of_exactly_an_hour_continues_a_burst(given):
    times = [NOON, NOON, NOON + HOUR, NOON + 2 * HOUR + SECOND, NOON + 3 * HOUR]
    log = [
        make_audit_record(version=n or None, rejected_at=ts)
        for n, ts in enumerate(times)
    ]
    given(rejection_log=log).expect(
        audit.rejection_bursts,
        "last_rejected_at rejections version_count",
        (NOON + HOUR, 3, 2),
    )


def test_audit_integrity_check_reports_every_violation(given):
    log = [
        make_audit_record("sound", None),
        make_audit_record(
            "bare", rejected_at=None, reason="lower_version", payload=None
        ),
        make_audit_record("other", payload=trade(None, None)),
        make_audit_record(
            "early", reason=MATURED, payload=trade("early", maturity_date=TODAY)
        ),
    ]
    given(rejection_log=log).expect(
        audit.audit_integrity_check,
        "trade_id finding",
        *[("bare", finding) for finding in ("NO_TIME", "UNKNOWN_REASON", "NO_PAYLOAD")],
        *[("other", finding) for finding in ("KEY_MISMATCH", "VERSION_MISMATCH")],
        ("early", "NOT_MATURED"),
    )


def test_payloads_are_replayed_independently(given):
    log = [
        make_audit_record("A", 1),
        make_audit_record("A", 1),
        make_audit_record("A", 9),
        make_audit_record("A", 2),
        make_audit_record("B", 0),
    ]
    log.append(make_audit_record(payload=trade("A", 3, maturity_date=YESTERDAY)))
    given(rejection_log=log, trade_book=[trade("A", 2), trade("B", None)]).expect(
        audit.replay_rejections,
        "version times_logged outcome",
        (1, 2, LOWER),
        *[(version, 1, "ACCEPTED") for version in (9, 2, 0)],
        (3, 1, MATURED),
    )


def test_each_field_has_at_most_one_finding(given):
    bad_values = {
        "portfolio": "  ",
        "counterparty": "\t",
        "quantity": 0,
        "price": float("-inf"),
    }
    bad_trade = trade(
        "B", None, trade_date=date(2030, 1, 1), status="valid", **bad_values
    )
    given(
        trade_book=[trade("A", trade_date=TODAY, maturity_date=TODAY), bad_trade]
    ).expect(
        book.book_quality_report,
        "field_name finding",
        ("portfolio", "BLANK"),
        ("quantity", "NOT_POSITIVE"),
        ("price", "NOT_FINITE"),
        ("version", "MISSING"),
        ("maturity_date", "BEFORE_TRADE_DATE"),
        ("status", "UNKNOWN"),
    )


def test_breaks_use_last_snapshot_line_and_ignore_status(given):
    snapshot = [
        trade("A", 2),
        trade("A", status="EXPIRED"),
        trade("B", portfolio=None),
        trade("D"),
    ]
    given(
        trade_book=[trade("A"), trade("B", None), trade("C")],
        snapshot_lines=[{"line_text": as_json(row)} for row in snapshot],
    ).expect(
        book.book_snapshot_breaks,
        "trade_id break_kind differing_fields",
        ("B", "DIFFERENT", "portfolio,version"),
        ("C", "ONLY_IN_BOOK", None),
        ("D", "ONLY_IN_SNAPSHOT", None),
    )


def test_cube_distinguishes_null_values_from_totals(given):
    stored = [trade("A", portfolio=None, maturity_date=None), trade("B", quantity=-1)]
    by_portfolio = [(True, None, 100.0), (True, "NORTH", 20.0)]
    total = [(False, None, 120.0)]
    given(trade_book=[*stored, trade("C", maturity_date=YESTERDAY)]).expect(
        book.exposure_cube,
        "by_portfolio portfolio notional",
        *4 * (by_portfolio + total),
    )


def test_maturity_ladder_bands_have_inclusive_upper_bounds(given):
    days = [-1, 0, 7, 8, 30, 31, 365, 366]
    stored = [trade(str(n), maturity_date=TODAY + timedelta(n)) for n in days]
    given(trade_book=[*stored, trade("open", maturity_date=None, price=NAN)]).expect(
        book.maturity_ladder,
        "band trades portfolio_share",
        *[(band, 2, 0.25) for band in ("WEEK", "MONTH", "YEAR")],
        *[(band, 1, 0.125) for band in ("MATURED", "LATER")],
        ("UNKNOWN", 1, 0.0),
    )


def test_top_counterparties_break_ties_by_code_point_and_use_portfolio_total(given):
    stored = [trade(name, counterparty=name) for name in "abcdeZ"]
    given(trade_book=[*stored, trade("big", counterparty="big", quantity=20)]).expect(
        book.top_counterparties,
        "place counterparty portfolio_share",
        (1, "big", 0.4),
        *[(rank, name, 0.1) for rank, name in enumerate("Zabc", 2)],
    )


def test_prices_are_weighted_by_absolute_quantity_and_skip_empty_days(given):
    trades = {"B": (-1, 10.0), "C": (3, 30.0), "D": (0, 99.0)}
    later = [
        trade(key, quantity=q, price=p, trade_date=TODAY)
        for key, (q, p) in trades.items()
    ]
    given(trade_book=[trade("A"), *later]).expect(
        book.daily_instrument_prices,
        "trades volume weighted_price high_price previous_weighted_price",
        (1, 5.0, 20.0, 20.0, None),
        (2, 4.0, 25.0, 30.0, 20.0),
    )


def test_trade_is_open_on_trade_date_and_maturity_date(given):
    jan_1, jan_2 = date(2026, 1, 1), date(2026, 1, 2)
    spans = {"A": (date(2025, 6, 1), jan_2), "B": (jan_2, jan_2), "C": (jan_2, jan_1)}
    stored = [
        trade(key, trade_date=start, maturity_date=end)
        for key, (start, end) in spans.items()
    ]
    given(trade_book=stored).expect(
        book.open_notional_by_day,
        "open_on trades notional maturing",
        (jan_1, 1, 100.0, 0),
        (jan_2, 2, 200.0, 2),
    )
