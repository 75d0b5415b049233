"""Incrementally update the curated book from the stream."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from bookwright.functions.rules import has_matured, rejection_reason
from bookwright.functions.times import WINDOW, floor_time, utc_date, floor_to_window
from bookwright.operators.latest import greatest_per_key
from bookwright.operators.reconcile import Reconciliation, refresh_status, tag_records
from bookwright.operators.skew import prune_to_keys, salted_join, split_by_keys
from bookwright.operators.sliced_window import max_before
from bookwright.schema import BOOK, BOOLEAN, PROVENANCE, TRADE_FIELDS, build_schema
from bookwright.sinks.replaceable import open_book
from bookwright.streaming.inbox import MESSAGE_KEY, MicroBatch, BatchProgress
from bookwright.streaming.stream import Step, Stream

# The two supported sort orders for applying a trade's messages.
WINDOW_ORDER = ("window_start", "updated_at", "version", "message_id", "arrived_at")
ARRIVAL_ORDER = ("arrived_at", "message_id")

# Each row records its source message so that late messages can be ordered against it.
LIVE_BOOK = build_schema(BOOK, PROVENANCE)

# One day of five-minute batches.
COMPACTION_INTERVAL = 288


@dataclass(frozen=True, eq=False)
class BookState:
    """Stored book rows and the subsequent events from ``batches`` (listed newest first)."""

    stored: DataFrame
    events: DataFrame
    batches: list[BatchProgress]
    order: Sequence[str]

    @property
    def event_count(self) -> int:
        """An upper bound on the number of events."""
        return sum(batch.deliveries for batch in self.batches)

    def reconciliation(self) -> Reconciliation:
        """Reconcile events with stored rows, using each event's arrival date as its run date."""
        events = self.events.select(*TRADE_FIELDS, *MESSAGE_KEY)
        combined_df = self.stored.unionByName(events, allowMissingColumns=True)
        tag_cols = {
            "is_event": col("arrived_at").isNotNull(),
            "window_start": floor_time("arrived_at", WINDOW),
        }
        return Reconciliation(
            combined_df.withColumns(tag_cols), utc_date("arrived_at"), order=self.order
        )

    def current(self) -> DataFrame:
        """Return the current row for each trade after applying its events."""
        return self.reconciliation().current().select(*LIVE_BOOK.names)


def _rewind_state(
    state: BookState, earlier_priors: DataFrame, earlier_events: DataFrame
) -> BookState:
    """Rewind each trade to its earliest before-image, but not past another job's last update.

    Rows without a source message were written by another job, and versions never decrease. The
    last external update is therefore at the first batch containing the highest such version.
    """
    priors = state.stored.unionByName(earlier_priors).withColumns(
        {
            "foreign_version": when(col("arrived_at").isNull(), col("version")),
            "age": -col("batch_id"),
        }
    )
    baseline_df = greatest_per_key(priors, ["trade_id"], ["foreign_version", "age"])
    start_batches = baseline_df.select("trade_id", col("batch_id").alias("since"))
    events = state.events.unionByName(earlier_events)
    joined_df = salted_join(
        events, start_batches, ["trade_id"], "message_id", row_count=state.event_count
    )
    replay_events = joined_df.filter(col("batch_id") >= col("since")).drop("since")
    return replace(state, stored=baseline_df, events=replay_events)


class LiveBook(Step):
    """Upserts accepted trades into the book, and expires stored trades as the date advances.

    Each batch writes only its own trades and is immediately visible to readers. These changes are
    compacted into a new snapshot when the date changes, after another job writes to the book, and
    at least once every ``fold_every`` batches. Compaction never affects query results.

    Each batch first saves its trades' before-images (priors) to ``<name>_priors``. When a message
    arrives out of order, the trade is replayed from these rather than from old book snapshots, so
    results are independent of batch boundaries and delivery order. Other jobs may write to the
    book between batches. An externally written row becomes a new baseline: messages delivered
    before it keep their outcomes, and messages delivered after it are validated against it.
    """

    def __init__(
        self,
        stream: Stream,
        book_table: str,
        order: Sequence[str] = WINDOW_ORDER,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        self._table = open_book(stream.spark, book_table)
        self._priors = stream.table(
            "priors", build_schema(LIVE_BOOK, was_stored=BOOLEAN)
        )
        self._note = f"stream {stream.name}"
        self._order, self._fold_every = order, fold_every
        self._prepared: MicroBatch | None = None

    @property
    def last_rewrite(self) -> str:
        """An identifier that changes whenever any job rewrites the whole book."""
        return self._table.base_path.rpartition("/")[2]

    def read(self) -> DataFrame:
        """Refresh and read the stored book."""
        self._table.refresh()
        return self._table.read().select(*TRADE_FIELDS)

    def _contains(self, batch: MicroBatch) -> bool:
        return self._table.notes.get(self._note, {}).get("batch_id", -1) >= batch.id

    def _prepare(self, batch: MicroBatch) -> None:
        """Save the before-images for ``batch``, unless it was already committed to the book."""
        if batch is self._prepared:
            return
        self._table.refresh()
        if not self._contains(batch):
            trade_ids = batch.events.select("trade_id").distinct()
            max_keys = batch.progress.deliveries
            stored_df = self._table.read(
                lambda df: prune_to_keys(df, trade_ids, ["trade_id"], max_keys)
            )
            priors = trade_ids.join(
                stored_df.withColumn("was_stored", lit(True)), "trade_id", "left"
            )
            self._priors.put(priors, batch.id)
        self._prepared = batch

    def state(
        self,
        batch: MicroBatch,
        rewind_to: datetime | None = None,
        rewind_all: bool = False,
    ) -> BookState:
        """Return the before-images and events for the trades in ``batch``.

        With ``rewind_to``, trades whose new events overlap earlier batches are rewound to before
        that timestamp. ``rewind_all`` extends this to every trade with an event since then.
        """
        self._prepare(batch)
        batches = batch.back_to(rewind_to) if rewind_to else [batch.progress]

        def read_priors(selected: list[BatchProgress]) -> DataFrame:
            return self._priors.read().filter(
                col("batch_id").isin([b.batch_id for b in selected])
            )

        state = BookState(read_priors(batches[:1]), batch.events, batches, self._order)
        if earlier_batches := batches[1:]:
            priors = read_priors(earlier_batches)
            events = batch.inbox.events(earlier_batches)
            if not rewind_all:
                late_df = batch.events.filter(
                    col("window_start") <= earlier_batches[0].reached
                )
                priors = prune_to_keys(
                    priors, late_df, ["trade_id"], batch.progress.deliveries
                )
                events = prune_to_keys(
                    events, late_df, ["trade_id"], batch.progress.deliveries
                )
            state = _rewind_state(state, priors, events)
        return replace(
            state, stored=state.stored.filter("was_stored").select(*LIVE_BOOK.names)
        )

    def decisions(self, batch: MicroBatch) -> DataFrame:
        """Classify the events in ``batch`` and any earlier events whose current version it changes.

        ``is_new`` flags this batch's events; ``former_reason`` is an earlier event's previous
        rejection reason.
        """
        first_window = floor_to_window(batch.progress.earliest)
        state = self.state(batch, first_window)
        versions = state.stored.select("trade_id", "version")
        is_affected = col("arrived_at") >= first_window
        run_date = utc_date("arrived_at")
        if len(state.batches) > 1:
            unaffected_df = state.events.filter(~is_affected & ~has_matured(run_date))
            known_versions = versions.unionByName(
                unaffected_df.select("trade_id", "version")
            )
            versions = known_versions.groupBy("trade_id").agg(
                F.max("version").alias("version")
            )
        reconciliation = Reconciliation(
            tag_records(state.events.filter(is_affected), versions),
            run_date,
            order=self._order,
            event_count=state.event_count,
        )
        is_new = col("batch_id").eqNullSafe(batch.id)
        former_version = col("former_version")
        events = reconciliation.events(
            former_version=max_before(
                when(reconciliation.eligible & ~is_new, col("version"))
            )
        )
        former_reason = rejection_reason(~reconciliation.eligible, former_version)
        changed_df = events.filter(
            is_new | ~former_version.eqNullSafe(col("current_version"))
        )
        return changed_df.withColumns(
            {"is_new": is_new, "former_reason": former_reason}
        )

    def on_batch(self, batch: MicroBatch) -> None:
        state = self.state(batch)
        if self._contains(batch):
            return
        table, day = self._table, batch.stream_date
        last_commit = table.notes.get(self._note)
        metadata = {
            self._note: {
                "batch_id": batch.id,
                "date": str(day),
                "over": table.edition.name,
            }
        }
        can_upsert = (
            last_commit
            and last_commit["over"] == table.notes["previous"]
            and last_commit["date"] == str(day)
        )
        if can_upsert and len(table.upserts) + 1 < self._fold_every:
            table.upsert(refresh_status(state.current(), day), metadata)
            return
        # Trades without events bypass the shuffle.
        matched_df, unmatched_df = split_by_keys(
            table.read(), batch.events, ["trade_id"], state.event_count
        )
        snapshot_df = (
            replace(state, stored=matched_df).current().unionByName(unmatched_df)
        )
        table.replace(refresh_status(snapshot_df, day), metadata)
