"""Record schemas and their status and outcome constants."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Status of a stored trade.
VALID = "VALID"
EXPIRED = "EXPIRED"

# Outcome of an event; the last two are the rejection reasons.
ACCEPTED = "ACCEPTED"
INVALID_MATURITY_DATE = "INVALID_MATURITY_DATE"
LOWER_VERSION = "LOWER_VERSION"

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate the fields of ``schemas`` and append ``columns`` as nullable fields."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def require_trade_id(schema: StructType) -> StructType:
    """Return ``schema`` with only trade_id non-nullable. Table writes enforce the constraint."""
    return StructType(
        [
            StructField(field.name, field.dataType, field.name != "trade_id")
            for field in schema
        ]
    )


TRADE = build_schema(
    trade_id=STRING,
    portfolio=STRING,
    counterparty=STRING,
    instrument=STRING,
    quantity=LONG,
    price=DOUBLE,
    version=LONG,
    trade_date=DATE,
    maturity_date=DATE,
    updated_at=TIMESTAMP,
    status=STRING,
)
TRADE_FIELDS = tuple(TRADE.names)

# Dimension columns, and the columns that define a trade's economic terms.
DIMENSION_FIELDS = ("portfolio", "counterparty", "instrument")
TERM_FIELDS = (*DIMENSION_FIELDS, "quantity", "price", "trade_date", "maturity_date")

BOOK = require_trade_id(TRADE)
STAGING = build_schema(build_schema(seq=LONG, batch_id=LONG), BOOK)
AUDIT = require_trade_id(
    build_schema(
        trade_id=STRING,
        version=LONG,
        reason=STRING,
        rejected_at=TIMESTAMP,
        payload=TRADE,
    )
)
MESSAGE = build_schema(
    message_id=LONG, arrived_at=TIMESTAMP, trade_key=STRING, body=BINARY
)

# Source of a book row: a message, a backlog day or a merge. These internal columns are stored in
# the book's data files for jobs to use, but are not exposed in the catalog.
PROVENANCE = build_schema(
    message_id=LONG, arrived_at=TIMESTAMP, accepted_on=DATE, was_staged=BOOLEAN
)

# Why a line or message failed to parse.
PARSE_ERROR = build_schema(bad_field=STRING, problem=STRING)
