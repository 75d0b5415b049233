"""Shared entry point for batch and streaming reconciliation."""

from datetime import date

from pyspark.sql import SparkSession

from bookwright.plans.batch import BatchRun, run_batch
from bookwright.sinks.outputs import Outputs
from bookwright.sources.lines import read_lines
from bookwright.streaming.landing import QuarantineWriter
from bookwright.streaming.stream import Stream
from bookwright.streaming.windowed import WindowReconciler


def launch(
    spark: SparkSession,
    outputs: Outputs,
    *,
    input_path: str | None = None,
    stream: Stream | None = None,
    snapshot_path: str | None = None,
    run_date: date | None = None,
    end_of_input: bool = False,
    **batch_options,
) -> None:
    """Reconcile ``stream`` in five-minute windows if given, otherwise the files at ``input_path``.

    ``batch_options`` are forwarded to :class:`BatchRun`. Streaming ignores them: it uses its own
    clock and always quarantines malformed messages, which would otherwise block the stream.
    For ``end_of_input``, see :meth:`Stream.run`.
    """
    if stream is not None:
        snapshot_lines = read_lines(spark, snapshot_path) if snapshot_path else None
        reconciler = WindowReconciler(stream, outputs, snapshot_lines, run_date)
        stream.run(QuarantineWriter(stream), reconciler, end_of_input=end_of_input)
    elif input_path:
        run = BatchRun(input_path, snapshot_path, run_date=run_date, **batch_options)
        run_batch(spark, run, outputs)
    else:
        raise ValueError("Nothing to reconcile: give an input path or a stream.")
