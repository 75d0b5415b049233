"""Spark catalog helpers for the table writers."""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructField, StructType

from bookwright.files import Location

# Placeholder location set before dropping a managed table, since DROP TABLE deletes its directory.
_DETACHED = "detached"


def to_sql_literal(value: object) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_table_dir(spark: SparkSession, name: str) -> str:
    """Return the directory for a table's commits, under its database location."""
    if not re.fullmatch(r"\w+(\.\w+)*", name):
        raise ValueError(f"Not a plain table name: {name!r}")
    database, _, table = name.lower().rpartition(".")
    uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    return f"{unquote(uri)}/{table}.editions"


def describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    """Return catalog metadata for a table or view, such as its ``Location`` or ``View Text``.

    The result is empty if it does not exist. A table left detached by an interrupted drop is
    dropped here and treated as missing.
    """
    if not spark.catalog.tableExists(name):
        return {}
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    metadata = {row["col_name"]: row["data_type"] for row in rows}
    if metadata.get("Location", "").endswith(f".editions/{_DETACHED}"):
        spark.sql(f"DROP TABLE {name}")
        return {}
    return metadata


def is_unpartitioned_table(metadata: dict[str, str]) -> bool:
    """Whether :func:`describe` found a table of files without partitions or buckets."""
    return (
        "Location" in metadata
        and not {"# Partition Information", "Num Buckets"} & metadata.keys()
    )


def enforce_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Conform ``df`` to ``schema``, enforcing NOT NULL at write time because Parquet does not."""

    def enforce_not_null(field: StructField) -> Column | str:
        if field.nullable:
            return field.name
        null_error = raise_error(f"{table_name} takes no row with a null {field.name}")
        return coalesce(field.name, null_error).alias(field.name)

    nullable_schema = StructType(
        [StructField(field.name, field.dataType) for field in schema]
    )
    return df.select(*map(enforce_not_null, schema)).to(nullable_schema)


def register_table(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register ``path`` as an external Parquet table. Replacing the table preserves its files."""
    location = to_sql_literal(Location(spark, path).qualified())
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet LOCATION {location}"
    )


def create_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view for ``query`` unless a table or view called ``name`` already exists."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE VIEW {name} AS {query}")


def switch_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace ``name`` as a view for ``query``, atomically if it is already a view.

    An existing table with that name is dropped from the catalog, but its files are preserved.
    """
    table_type = describe_table(spark, name).get("Type")
    if table_type == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")
        return
    if table_type == "MANAGED":
        detached_location = to_sql_literal(f"{get_table_dir(spark, name)}/{_DETACHED}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION {detached_location}")
    if table_type:
        spark.sql(f"DROP TABLE {name}")
    create_view(spark, name, query)
