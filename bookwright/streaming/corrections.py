"""Append-only result tables that support corrections for out-of-order messages.

Each table ``<name>_<suffix>`` has a view ``<name>_<suffix>_current`` with corrections applied.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from bookwright.schema import LONG, build_schema
from bookwright.sinks.catalog import create_view
from bookwright.sinks.tables import BY_BATCH
from bookwright.streaming.inbox import MESSAGE_KEY
from bookwright.streaming.stream import Stream


class MessageLog:
    """A table with one row per message, plus a separate table of later corrections."""

    def __init__(self, stream: Stream, suffix: str, schema: StructType):
        self.entries = stream.table(suffix, schema)
        self.corrections = stream.table(f"{suffix}_corrections", schema)
        self._spark = stream.spark
        self._view = stream.table_name(f"{suffix}_current")
        columns = ", ".join(schema.names)
        key = ", ".join(MESSAGE_KEY)
        view_sql = f"""
            SELECT {columns}
            FROM {self.entries.name} LEFT ANTI JOIN {self.corrections.name} USING ({key})
            UNION ALL
            SELECT last.* FROM (
                SELECT max_by(struct({columns}), batch_id) AS last
                FROM {self.corrections.name} GROUP BY {key})"""
        create_view(self._spark, self._view, view_sql)

    def read(self) -> DataFrame:
        """Return one row per message, with its latest correction applied."""
        return self._spark.table(self._view)


class ChangeLog:
    """A set of rows stored as inserts (``change`` = 1) and retractions (``change`` = -1)."""

    def __init__(
        self,
        stream: Stream,
        suffix: str,
        schema: StructType,
        partition: StructField = BY_BATCH,
    ):
        self._columns = schema.names
        self.table = stream.table(suffix, build_schema(schema, change=LONG), partition)
        columns = ", ".join(self._columns)
        view_sql = f"SELECT {columns} FROM {self.table.name} GROUP BY ALL HAVING sum(change) > 0"
        create_view(stream.spark, stream.table_name(f"{suffix}_current"), view_sql)

    def _net(self, changes: DataFrame) -> DataFrame:
        net_changes = changes.groupBy(*self._columns).agg(
            F.sum("change").alias("change")
        )
        return net_changes.filter(col("change") != 0)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the rows that remain after netting the changes matching ``predicate``."""
        changes = self.table.read()
        return self._net(
            changes if predicate is None else changes.filter(predicate)
        ).drop("change")

    def record(
        self, run_id: object, df: DataFrame, instead_of: DataFrame | None
    ) -> None:
        """Insert ``df`` and retract ``instead_of``. Rows present in both are not rewritten."""
        changes = df.select(*self._columns, lit(1).alias("change"))
        if instead_of is not None:
            changes = self._net(
                changes.unionByName(instead_of.withColumn("change", lit(-1)))
            )
        self.table.append(changes, run_id)
