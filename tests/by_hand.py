"""An event-by-event Python reference implementation of the rules, to verify the set-based jobs."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from tests.builders import select_trade_fields


@dataclass(frozen=True)
class Decision:
    """The outcome of applying one event."""

    event: dict
    current_version: int | None
    outcome: str


def apply_events(
    events: Iterable[dict],
    stored_trades: Iterable[dict],
    get_run_date: Callable[[dict], date],
) -> tuple[dict[str, dict], list[Decision]]:
    """Apply ``events`` in order and return the final rows by trade id, plus every decision."""
    book = {row["trade_id"]: row for row in stored_trades}
    decisions = []
    for event in events:
        current_version = book.get(event["trade_id"], {}).get("version")
        rejection_checks = {
            "INVALID_MATURITY_DATE": event["maturity_date"] < get_run_date(event),
            "LOWER_VERSION": current_version is not None
            and event["version"] < current_version,
        }
        outcome = next(
            (reason for reason, failed in rejection_checks.items() if failed),
            "ACCEPTED",
        )
        decisions.append(Decision(event, current_version, outcome))
        if outcome == "ACCEPTED":
            book[event["trade_id"]] = event
    return book, decisions


def with_status(row: dict, as_of_date: date) -> dict:
    """Return the trade fields of ``row``, with its status computed for ``as_of_date``."""
    is_expired = row["maturity_date"] is not None and row["maturity_date"] < as_of_date
    return select_trade_fields(row) | {"status": "EXPIRED" if is_expired else "VALID"}
