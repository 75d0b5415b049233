"""Reconcile trade events with stored trades.

A trade's events are applied in order to its stored row. An event is rejected if it has matured or
its version is below the current one; otherwise it becomes the current row. No iteration is needed,
because an accepted event never lowers the version and a rejected one never raises it. Therefore:

* an event is checked against the running maximum version of the preceding unmatured rows, and
* the final row is the unmatured row with the highest version, with ties going to the later row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct, when

from bookwright.functions import rules
from bookwright.functions.rules import RunDate
from bookwright.functions.times import audit_timestamp, utc_date
from bookwright.operators.latest import greatest_per_key
from bookwright.operators.sliced_window import (
    Measure,
    SlicedWindow,
    max_before,
    max_overall,
)
from bookwright.schema import AUDIT, TRADE_FIELDS

# A trade's events are applied by source timestamp, then version, then input position.
PROCESSING_ORDER = ("updated_at", "version", "seq")


def tag_records(events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Union complete events with stored rows, adding an ``is_event`` flag."""
    records = events.filter(rules.is_complete()).withColumn("is_event", lit(True))
    if stored is None:
        return records
    return records.unionByName(
        stored.withColumn("is_event", lit(False)), allowMissingColumns=True
    )


def is_accepted() -> Column:
    """Return a predicate matching accepted events among classified records."""
    return col("is_event") & col("reason").isNull()


@dataclass(frozen=True, eq=False)
class Reconciliation:
    """Reconciliation rules applied to tagged ``records``, usually created by :func:`reconcile`.

    Attributes:
        records: Events and at most one stored row per key, as returned by :func:`tag_records`.
            Columns other than the trade fields are passed through.
        run_date: The date used for maturity checks, or a column if it varies by event.
        keys: The columns that identify an independent event history.
        order: The columns that order the events for a key. They must not have ties.
        event_count: An optional upper bound on the number of events, which avoids a count.
    """

    records: DataFrame
    run_date: RunDate
    keys: Sequence[str] = ("trade_id",)
    order: Sequence[str] = PROCESSING_ORDER
    event_count: int | None = None

    @property
    def eligible(self) -> Column:
        """Whether a record can be the current row. Stored rows are eligible even if matured."""
        return ~col("is_event") | ~rules.has_matured(self.run_date)

    @property
    def precedence(self) -> list[str]:
        """The columns that rank eligible records; higher values take precedence."""
        return [
            "version",
            "is_event",
            *[name for name in self.order if name != "version"],
        ]

    @cached_property
    def window(self) -> SlicedWindow:
        """The window over each key's records in processing order, with the stored row first."""
        events = self.records.filter("is_event")
        return SlicedWindow(
            events, self.keys, ["is_event", *self.order], self.event_count
        )

    def carrying(self, *fields: str) -> "Reconciliation":
        """Return a copy pruned to ``fields`` and the columns required for reconciliation.

        Catalyst does not prune columns from the full rows that :meth:`current` aggregates.
        """
        required_cols = {*rules.REQUIRED_FIELDS, *self.keys, *self.precedence, *fields}
        selected_cols = [name for name in self.records.columns if name in required_cols]
        return replace(self, records=self.records.select(*selected_cols))

    def contender(self, *fields: str) -> Column:
        """Build a sortable struct with ``fields`` whose maximum identifies the current record."""
        extra_cols = [name for name in fields if name not in self.precedence]
        return when(self.eligible, struct(*self.precedence, *extra_cols))

    def classified(self, **measures: Measure) -> DataFrame:
        """Return all records with the preceding ``current_version`` and any rejection ``reason``.

        Additional running ``measures`` are computed in the same pass.
        """
        prior_version = max_before(when(self.eligible, col("version")))
        scanned = self.window.scan(
            self.records, current_version=prior_version, **measures
        )
        reason = rules.rejection_reason(~self.eligible, col("current_version"))
        return scanned.withColumn("reason", when(col("is_event"), reason))

    def events(self, **measures: Measure) -> DataFrame:
        """Return the classified events, excluding stored rows."""
        return self.classified(**measures).filter("is_event")

    def rejected(self) -> DataFrame:
        """Return the classified events that were rejected."""
        return self.classified().filter(col("reason").isNotNull())

    def current(self, **aggs: Column) -> DataFrame:
        """Return the final row for each key that has one, without refreshing its status.

        ``touched`` indicates whether the key has any events, and ``aggs`` adds per-key aggregates.
        This is a plain aggregation, so it is cheaper than :meth:`classified`.
        """
        flagged = self.records.withColumn("eligible", self.eligible)
        latest = greatest_per_key(
            flagged,
            self.keys,
            ["eligible", *self.precedence],
            touched=F.max("is_event"),
            **aggs,
        )
        return latest.filter("eligible").drop("eligible")

    def valid(self) -> DataFrame:
        """Return the current row of each trade with events, even if it is still the stored row."""
        touched = self.carrying(*TRADE_FIELDS[:-1]).current().filter("touched")
        return refresh_status(touched, self.run_date).select(*TRADE_FIELDS)

    def whole_book(self) -> DataFrame:
        """Return all stored or accepted trades, applying expiry even to those without events.

        ``origin`` is ``event`` for an accepted event, ``kept`` for a stored row whose events were
        all rejected, and ``untouched`` otherwise.
        """
        origin = when(col("is_event"), "event").when(col("touched"), "kept")
        current = self.current().withColumn("origin", origin.otherwise("untouched"))
        return refresh_status(current, self.run_date).drop("is_event", "touched")

    def routed(self, include_untouched: bool = False, **measures: Measure) -> DataFrame:
        """Return rejected events and :meth:`valid` rows (null ``reason``) using a single shuffle.

        With ``include_untouched``, stored trades without events are also returned as valid rows.
        Persist the result, then split it with :func:`valid_rows` and :func:`audit_records`.
        """
        classified = self.classified(
            winner=max_overall(self.contender()),
            touched=max_overall(col("is_event")),
            **measures,
        )
        is_rejected = col("reason").isNotNull()
        is_final = (col("touched") | include_untouched) & (
            self.contender() == col("winner")
        )
        status = when(is_rejected, col("status")).otherwise(
            rules.status_on(self.run_date)
        )
        return (
            classified.filter(is_rejected | is_final)
            .withColumn("status", status)
            .select(*self.records.columns, "reason", *measures)
        )

    def daily_states(self) -> DataFrame:
        """Return the history of end-of-day trade states across consecutive daily runs.

        A row is current from the end of ``accepted_on`` (null for a stored row) until
        ``replaced_on`` (null for the latest). ``order`` must be consistent with the run dates.
        Events are first deduplicated per trade and day, so the window scans days, not events.
        """
        dated = self.records.filter(self.eligible).withColumn(
            "accepted_on", when(col("is_event"), self.run_date)
        )
        latest_per_day = greatest_per_key(
            dated, [*self.keys, "accepted_on"], self.precedence
        )
        daily_window = Window.partitionBy(*self.keys).orderBy("accepted_on")
        return (
            latest_per_day.withColumn("highest", F.max("version").over(daily_window))
            .filter(col("version").eqNullSafe(col("highest")))
            .withColumn("replaced_on", lead("accepted_on").over(daily_window))
            .drop("highest")
        )


def reconcile(
    events: DataFrame, stored: DataFrame | None = None, *, run_date: RunDate
) -> Reconciliation:
    """Reconcile one run of typed ``events``, whose input position is any orderable ``seq``."""
    return Reconciliation(tag_records(events, stored), run_date)


def reconcile_daily(events: DataFrame, stored: DataFrame) -> Reconciliation:
    """Reconcile one run per UTC day of ``received_at``, each starting from the previous result.

    All runs are computed in a single pass by prepending ``run_date`` to the processing order.
    """
    dated = events.withColumn("run_date", utc_date("received_at")).drop("received_at")
    return Reconciliation(
        tag_records(dated, stored),
        col("run_date"),
        order=("run_date", *PROCESSING_ORDER),
    )


def run_dates(events: DataFrame) -> list[date]:
    """Return the :func:`reconcile_daily` run dates, ascending. Collects only one row per day."""
    return sorted(
        day for (day,) in events.select(utc_date("received_at")).distinct().collect()
    )


def replicate_stored_per_run(
    events: DataFrame, stored: DataFrame, run_col: str
) -> DataFrame:
    """Replicate each stored trade for every ``run_col`` value that has events for it.

    Adding ``run_col`` to the keys then reconciles multiple independent runs in one pass.
    """
    return events.select(run_col, "trade_id").distinct().join(stored, "trade_id")


def refresh_status(trades: DataFrame, run_date: RunDate) -> DataFrame:
    """Recompute each trade's status as of ``run_date``."""
    return trades.withColumn("status", rules.status_on(run_date))


def valid_rows(routed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the current trades from routed records, appending ``extra_cols``."""
    return routed.filter(col("reason").isNull()).select(*TRADE_FIELDS, *extra_cols)


def audit_records(
    records: DataFrame, audit_time: datetime | None, *extra_cols: str
) -> DataFrame:
    """Build a compliance record per rejected event: key, version, reason, time and full payload."""
    rejected = records.filter(col("reason").isNotNull()).withColumns(
        {"rejected_at": audit_timestamp(audit_time), "payload": struct(*TRADE_FIELDS)}
    )
    return rejected.select(*AUDIT.names, *extra_cols)


def flatten_routed(routed: DataFrame, audit_time: datetime | None) -> DataFrame:
    """Flatten routed records into one table with ``route`` set to ``valid`` or ``rejected``."""
    is_rejected = col("reason").isNotNull()
    return routed.select(
        when(is_rejected, "rejected").otherwise("valid").alias("route"),
        *TRADE_FIELDS,
        "reason",
        when(is_rejected, audit_timestamp(audit_time)).alias("rejected_at"),
    )


def flatten_audit(audit: DataFrame) -> DataFrame:
    """Flatten the audit payload into columns, keeping the top-level key and version."""
    fields = [
        name if name in AUDIT.names else f"payload.{name}" for name in TRADE_FIELDS
    ]
    extra_cols = [
        name for name in audit.columns if name not in (*TRADE_FIELDS, "payload")
    ]
    return audit.select(*fields, *extra_cols)


def unnest_payload(audit: DataFrame) -> DataFrame:
    """Expand the audit payload into ``payload_*`` columns and add a ``has_payload`` flag."""
    payload = col("payload")
    fields = {f"payload_{name}": payload[name] for name in TRADE_FIELDS}
    return audit.withColumns({"has_payload": payload.isNotNull()} | fields).drop(
        "payload"
    )


def union_outputs(valid: DataFrame, audit: DataFrame) -> DataFrame:
    """Union a run's stored valid and audit outputs in the format of :func:`flatten_routed`."""
    return valid.select(lit("valid").alias("route"), "*").unionByName(
        flatten_audit(audit).withColumn("route", lit("rejected")),
        allowMissingColumns=True,
    )
