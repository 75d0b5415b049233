"""Spark jobs that maintain a book of versioned trades and an audit trail of rejected events."""

from bookwright.operators.decode import decode_trades
from bookwright.operators.merge import merge_trades
from bookwright.operators.reconcile import Reconciliation, audit_records, reconcile
from bookwright.plans.batch import BatchRun, run_and_merge, run_batch
from bookwright.plans.launch import launch
from bookwright.session import build_session
from bookwright.sinks.outputs import Outputs
from bookwright.streaming.stream import Stream

__all__ = [
    "BatchRun",
    "Outputs",
    "Reconciliation",
    "Stream",
    "audit_records",
    "build_session",
    "decode_trades",
    "launch",
    "merge_trades",
    "reconcile",
    "run_and_merge",
    "run_batch",
]
