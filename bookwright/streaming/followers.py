"""Steps that maintain tables derived from a :class:`~bookwright.streaming.book.LiveBook`."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from bookwright.functions.rules import outcome
from bookwright.functions.times import DAY, midnight, floor_to_window
from bookwright.operators.reconcile import audit_records
from bookwright.reports.exposure import live_exposure
from bookwright.schema import AUDIT, DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from bookwright.session import cached
from bookwright.sinks.replaceable import ReplaceTable
from bookwright.streaming.book import BookState, LiveBook
from bookwright.streaming.corrections import ChangeLog, MessageLog
from bookwright.streaming.inbox import MicroBatch
from bookwright.streaming.stream import Step, Stream

_DECISION = build_schema(
    message_id=LONG, arrived_at=TIMESTAMP, window_start=TIMESTAMP, current_version=LONG
)
LIVE_AUDIT = build_schema(AUDIT, _DECISION)
VERDICT = build_schema(_DECISION, trade_id=STRING, version=LONG, outcome=STRING)
EXPOSURE = build_schema(portfolio=STRING, trades=LONG, notional=DOUBLE)
NOTICE = build_schema(
    trade_id=STRING, expired_on=DATE, version=LONG, portfolio=STRING, maturity_date=DATE
)

# Recompute a running total that falls below this fraction of its peak, to limit rounding error.
_PRECISION_THRESHOLD = 1e-4


def _log_decisions(
    log: MessageLog, df: DataFrame, is_new_entry: Column, batch: MicroBatch
) -> None:
    """Append new entries, plus corrections if the batch overlaps an earlier one in time."""
    previous = batch.previous
    if previous is None or previous.reached < floor_to_window(batch.progress.earliest):
        log.entries.append(df, batch.id)
        return
    with cached(df):
        log.entries.append(df.filter(is_new_entry), batch.id)
        log.corrections.append(df.filter(~is_new_entry), batch.id)


class AuditLogWriter(Step):
    """Appends each rejected message once, with its payload, to the table ``<name>_audit``.

    A rejection is never retracted. A late message can only increase its ``current_version``.
    """

    def __init__(self, stream: Stream, book: LiveBook):
        self._book = book
        self.log = MessageLog(stream, "audit", LIVE_AUDIT)

    def on_batch(self, batch: MicroBatch) -> None:
        decisions = self._book.decisions(batch)
        records = audit_records(
            decisions, batch.clock, *_DECISION.names, "is_new", "former_reason"
        )
        _log_decisions(
            self.log, records, col("is_new") | col("former_reason").isNull(), batch
        )

    def read(self) -> DataFrame:
        """Return one row per rejected message."""
        return self.log.read()


class OutcomeWriter(Step):
    """Appends the outcome of each well-formed message once to the table ``<name>_verdicts``."""

    def __init__(self, stream: Stream, book: LiveBook):
        self._book = book
        self.log = MessageLog(stream, "verdicts", VERDICT)

    def on_batch(self, batch: MicroBatch) -> None:
        decisions = self._book.decisions(batch).withColumn("outcome", outcome())
        _log_decisions(
            self.log, decisions.select(*VERDICT.names, "is_new"), col("is_new"), batch
        )

    def read(self) -> DataFrame:
        """Return one row per well-formed message."""
        return self.log.read().select(
            "message_id", "trade_id", "version", "current_version", "outcome"
        )


class LiveExposure(Step):
    """Maintains the live trade count and notional per portfolio in the table ``<name>_exposure``.

    Each batch subtracts the old values of its trades and adds the new ones. Totals are recomputed
    from the book after every full rewrite, which picks up expiries and writes by other jobs. They
    are also recomputed if a total drops enough for floating-point error to become significant.
    This step must be listed after the book step.
    """

    def __init__(self, stream: Stream, book: LiveBook):
        self._book = book
        name = stream.table_name("exposure")
        self._table = ReplaceTable(
            stream.spark, name, EXPOSURE, working=build_schema(peak=DOUBLE)
        )

    def on_batch(self, batch: MicroBatch) -> None:
        if self._table.notes.get("batch_id") == batch.id:
            return
        metadata = {"batch_id": batch.id, "book": self._book.last_rewrite}
        if self._table.notes.get("book") == metadata["book"]:
            is_precise = col("peak") * _PRECISION_THRESHOLD - col("notional") <= 0
            with cached(self._adjusted(batch)) as totals:
                if totals.filter(~is_precise).isEmpty():
                    self._table.replace(totals, metadata)
                    return
        recomputed_df = live_exposure(self._book.read(), batch.stream_date)
        self._table.replace(recomputed_df.withColumn("peak", col("notional")), metadata)

    def _adjusted(self, batch: MicroBatch) -> DataFrame:
        def compute_totals(state: BookState) -> DataFrame:
            current_df = (
                state.reconciliation()
                .carrying("portfolio", "quantity", "price")
                .current()
            )
            return live_exposure(current_df, batch.stream_date)

        after = self._book.state(batch)
        before = replace(after, events=after.events.filter(lit(False)))
        negated = {"trades": -col("trades"), "notional": -col("notional")}
        changes = compute_totals(after).unionByName(
            compute_totals(before).withColumns(negated)
        )
        return (
            self._table.read()
            .unionByName(changes.withColumn("peak", F.abs("notional")))
            .groupBy("portfolio")
            .agg(
                *[F.sum(name).alias(name) for name in negated],
                F.max("peak").alias("peak")
            )
            .filter(col("trades") > 0)
        )

    def read(self) -> DataFrame:
        """Return one row per portfolio with at least one live trade."""
        return self._table.read().select(*EXPOSURE.names)


class ExpiryNotices(Step):
    """Writes a notice to ``<name>_notices`` for each trade expiring as stream time passes midnight.

    A late message timestamped before an already processed midnight can add or retract a notice.
    """

    def __init__(self, stream: Stream, book: LiveBook):
        self._book = book
        self.log = ChangeLog(stream, "notices", NOTICE)

    def on_batch(self, batch: MicroBatch) -> None:
        start_date = batch.affects_from.date() + DAY
        if start_date > batch.stream_date:
            return
        earlier_batches = batch.back_to(midnight(start_date))[1:]
        if not earlier_batches:
            self.log.record(batch.id, self._due(batch, start_date), instead_of=None)
            return

        # A message older than all others moves the stream's start back, adding days to process.
        processed_from = start_date
        processed_through = earlier_batches[0].reached.date()
        if next(batch.inbox.before(earlier_batches[-1].batch_id), None) is None:
            processed_from = min(b.earliest for b in earlier_batches).date() + DAY
        notices = self._due(batch, start_date, rewind_all=start_date < processed_from)

        late_df = batch.events.filter(col("arrived_at") < midnight(processed_through))
        reopened_ids = late_df.select(
            "trade_id", lit(True).alias("reopened")
        ).distinct()
        was_processed = col("expired_on").between(processed_from, processed_through)
        was_emitted = (col("expired_on") >= start_date) & (col("batch_id") < batch.id)
        self.log.record(
            batch.id,
            notices.join(reopened_ids, "trade_id", "left").filter(
                ~was_processed | col("reopened")
            ),
            instead_of=self.log.read(was_emitted).join(
                reopened_ids, "trade_id", "left_semi"
            ),
        )

    def _due(
        self, batch: MicroBatch, start_date: date, rewind_all: bool = False
    ) -> DataFrame:
        """Return notices from ``start_date`` on; for processed dates, only rewound trades apply."""
        is_expiring = col("maturity_date").between(
            start_date - DAY, batch.stream_date - DAY
        )
        state = self._book.state(batch, midnight(start_date), rewind_all)
        affected_ids = state.events.select("trade_id").distinct()
        unaffected_df = (
            self._book.read()
            .filter(is_expiring)
            .join(affected_ids, "trade_id", "left_anti")
        )

        expired_on = date_add("maturity_date", 1)
        still_current = col("replaced_on").isNull() | (col("replaced_on") >= expired_on)
        replayed_df = (
            state.reconciliation().daily_states().filter(is_expiring & still_current)
        )
        return (
            replayed_df.select(*unaffected_df.columns)
            .union(unaffected_df)
            .withColumn("expired_on", expired_on)
        )

    def read(self) -> DataFrame:
        """Return one row per trade and expiry date."""
        return self.log.read()
