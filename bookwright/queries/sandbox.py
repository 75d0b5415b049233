"""Default query dates and isolated scratch storage for job output."""

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bookwright.operators.reconcile import Reconciliation, reconcile
from bookwright.session import new_scratch_path
from bookwright.sinks.catalog import register_table, to_sql_literal
from bookwright.sinks.tables import AppendTable
from bookwright.sources.dataset import TABLE_SCHEMAS, read_table, table_path
from bookwright.sources.messages import subscribe_folder
from bookwright.streaming.stream import Stream

RUN_DATE = date(2026, 5, 2)
CLOCK = datetime(2026, 5, 2, 12, tzinfo=UTC)


def load_events_and_book(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the dataset's typed events and curated book."""
    return read_table(spark, data_dir, "trade_events"), read_table(
        spark, data_dir, "trade_book"
    )


def reconcile_typed_events(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> Reconciliation:
    """Reconcile the dataset's typed events with its book."""
    return reconcile(*load_events_and_book(spark, data_dir), run_date=run_date)


class Sandbox:
    """An isolated directory and database in shared scratch storage, for one job on a dataset."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._root = new_scratch_path(spark, "sandbox")

    @cached_property
    def _database(self) -> str:
        name = self._root.rpartition("/")[2].replace("-", "_")
        self._spark.sql(
            f"CREATE DATABASE {name} LOCATION {to_sql_literal(self.path('tables'))}"
        )
        return name

    def path(self, name: str) -> str:
        """Return a path under the sandbox root."""
        return f"{self._root}/{name}"

    def table(self, name: str) -> str:
        """Return a table name qualified with the sandbox database."""
        return f"{self._database}.{name}"

    def view_of(self, table: str) -> str:
        """Register a catalog table over the dataset's existing files and return its name."""
        qualified_name = self.table(table)
        register_table(
            self._spark,
            qualified_name,
            TABLE_SCHEMAS[table],
            table_path(self._data_dir, table),
        )
        return qualified_name

    def copy_of_book(self) -> str:
        """Clone trade_book, sharing its files until the first write, and return the new name."""
        return self.view_of("trade_book")

    def plain_copy_of(self, table: str) -> str:
        """Copy a dataset table to a plain Spark-managed Parquet table and return its name."""
        qualified_name = self.table(table)
        read_table(self._spark, self._data_dir, table).write.saveAsTable(
            qualified_name, "parquet"
        )
        return qualified_name

    def copy_of(self, table: str) -> str:
        """Copy a dataset table to a table partitioned by run and return its name."""
        target = AppendTable(self._spark, self.table(table), TABLE_SCHEMAS[table])
        target.append(read_table(self._spark, self._data_dir, table), "opening")
        return target.name

    def stream(self) -> Stream:
        """Return a stream of the dataset's messages that stops once all are consumed."""
        messages = subscribe_folder(
            self._spark, table_path(self._data_dir, "trade_messages")
        )
        return Stream(
            messages, self.table("stream"), self.path("checkpoint"), clock=CLOCK
        )
