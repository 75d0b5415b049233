"""Business rules, defined once and shared by batch jobs, streams and reports."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from bookwright.schema import (
    ACCEPTED,
    EXPIRED,
    INVALID_MATURITY_DATE,
    LOWER_VERSION,
    VALID,
)

RunDate = date | Column

REQUIRED_FIELDS = ("trade_id", "version", "maturity_date", "updated_at")


def all_present(*column_names: str) -> Column:
    """Check that the columns are all non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(and_, [col(name).isNotNull() for name in column_names])


def is_complete() -> Column:
    """Check that an event has all the fields required to evaluate the rules."""
    return all_present(*REQUIRED_FIELDS)


def has_matured(run_date: RunDate) -> Column:
    """Check whether the maturity date is before ``run_date``. False if the maturity is null."""
    return col("maturity_date").isNotNull() & (col("maturity_date") < lit(run_date))


def status_on(run_date: RunDate) -> Column:
    """Derive a trade's status as of ``run_date``, ignoring its incoming status."""
    return when(has_matured(run_date), EXPIRED).otherwise(VALID)


def rejection_reason(is_matured: Column, current_version: Column) -> Column:
    """Why an event is rejected, or null if it is accepted. Maturity is tested first."""
    is_lower_version = col("version") < current_version
    return when(is_matured, INVALID_MATURITY_DATE).when(is_lower_version, LOWER_VERSION)


def outcome(reason: Column | str = "reason") -> Column:
    """Return the rejection reason, or ACCEPTED if it is null."""
    return coalesce(reason, lit(ACCEPTED))


def rejection_counts() -> list[Column]:
    """Return aggregates that count rejections: ``invalid_maturity`` and ``lower_version``."""
    return [
        count_if(col("reason") == INVALID_MATURITY_DATE).alias("invalid_maturity"),
        count_if(col("reason") == LOWER_VERSION).alias("lower_version"),
    ]


def may_overwrite(staged_version: Column, stored_version: Column) -> Column:
    """Check whether a staged row may overwrite a stored row. False if either version is null."""
    return coalesce(staged_version >= stored_version, lit(False))
