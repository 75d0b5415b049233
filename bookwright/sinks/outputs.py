"""Reconciliation output destinations, shared by batch and streaming runs."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Outputs:
    """Optional JSON Lines directories and catalog tables for valid and rejected records."""

    valid_folder: str | None = None
    rejected_folder: str | None = None
    valid_table: str | None = None
    rejected_table: str | None = None
