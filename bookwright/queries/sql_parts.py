"""DuckDB SQL fragments shared by the reference queries."""

from bookwright.queries.sandbox import CLOCK, RUN_DATE
from bookwright.schema import TRADE_FIELDS

FIELDS = ", ".join(TRADE_FIELDS)
FIELDS_WITHOUT_STATUS = ", ".join(TRADE_FIELDS[:-1])
RUN_DATE_SQL = f"DATE '{RUN_DATE}'"
CLOCK_SQL = f"TIMESTAMPTZ '{CLOCK}'"

RUN_ORDER_SQL = "updated_at, version, seq"

UNNESTED_PAYLOAD = "payload IS NOT NULL AS has_payload, " + ", ".join(
    f"payload.{name} AS payload_{name}" for name in TRADE_FIELDS
)

IS_COMPLETE_SQL = """trade_id IS NOT NULL AND version IS NOT NULL
    AND maturity_date IS NOT NULL AND updated_at IS NOT NULL"""

NOTIONAL = "CASE WHEN isfinite(quantity * price) THEN abs(quantity * price) ELSE 0 END"

REJECTION_COUNTS = """
    count(*) FILTER (reason = 'INVALID_MATURITY_DATE') AS invalid_maturity,
    count(*) FILTER (reason = 'LOWER_VERSION') AS lower_version"""


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def floor_time(timestamp: str, interval: str = "5 minutes") -> str:
    """Return SQL that floors a timestamp to the start of its UTC-aligned time bucket."""
    return f"(time_bucket(INTERVAL '{interval}', {timestamp} AT TIME ZONE 'UTC') AT TIME ZONE 'UTC')"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed seconds from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def trade_fields_as_of(day: str = RUN_DATE_SQL) -> str:
    """Return a select list of all trade fields, with status computed as of ``day``."""
    status = f"CASE WHEN maturity_date < {day} THEN 'EXPIRED' ELSE 'VALID' END"
    return f"{FIELDS_WITHOUT_STATUS}, {status} AS status"


def is_live(day: str = RUN_DATE_SQL) -> str:
    """Return a predicate matching trades that have not matured before ``day``."""
    return f"coalesce(maturity_date >= {day}, true)"


def with_session_number(source: str, key: str, timestamp: str, gap_seconds: int) -> str:
    """Return a subquery that sessionizes ``source`` by key, dropping null keys and timestamps."""
    window_spec = f"(PARTITION BY {key} ORDER BY {timestamp})"
    return f"""(
    SELECT *, count(*) FILTER (silence > {gap_seconds}) OVER {window_spec} AS session_no
    FROM (
        SELECT *, {seconds(f"lag({timestamp}) OVER {window_spec}", timestamp)} AS silence
        FROM {source} WHERE {key} IS NOT NULL AND {timestamp} IS NOT NULL))"""


def _parse_integer_sql(name: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(doc->>'{name}', '\s*[+-]?\d+\s*')
            THEN try_cast(doc->>'{name}' AS BIGINT)
        WHEN json_type(doc, '{name}') = 'DOUBLE'
            THEN try_cast(trunc(try_cast(doc->>'{name}' AS DOUBLE)) AS BIGINT)
        END AS {name}"""


def _parse_date_sql(name: str) -> str:
    return rf"""CASE WHEN regexp_full_match(doc->>'{name}', '\d{{4}}-\d\d?-\d\d?')
        THEN try_cast(doc->>'{name}' AS DATE) END AS {name}"""


def decoded(source: str, json_expr: str = "line_text") -> str:
    """Return a subquery that parses the JSON in ``source`` into typed trade fields.

    Also adds ``doc`` (null unless the text is a JSON object) and ``bad_field`` (the first
    missing or invalid field).
    """
    return rf"""(
    SELECT *, CASE
        WHEN doc IS NULL THEN NULL
        WHEN trade_id IS NULL THEN 'trade_id'
        WHEN NOT json_exists(doc, 'portfolio') THEN 'portfolio'
        WHEN NOT json_exists(doc, 'counterparty') THEN 'counterparty'
        WHEN NOT json_exists(doc, 'instrument') THEN 'instrument'
        WHEN quantity IS NULL THEN 'quantity'
        WHEN price IS NULL THEN 'price'
        WHEN version IS NULL THEN 'version'
        WHEN trade_date IS NULL THEN 'trade_date'
        WHEN maturity_date IS NULL THEN 'maturity_date'
        WHEN updated_at IS NULL THEN 'updated_at' END AS bad_field
    FROM (
        SELECT *, doc->>'trade_id' AS trade_id, doc->>'portfolio' AS portfolio,
            doc->>'counterparty' AS counterparty, doc->>'instrument' AS instrument,
            {_parse_integer_sql("quantity")},
            CASE WHEN isfinite(try_cast(doc->>'price' AS DOUBLE))
                THEN try_cast(doc->>'price' AS DOUBLE) END AS price,
            {_parse_integer_sql("version")}, {_parse_date_sql("trade_date")}, {_parse_date_sql("maturity_date")},
            try_strptime(doc->>'updated_at', '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' AS updated_at,
            coalesce(doc->>'status', 'VALID') AS status
        FROM (
            SELECT *, CASE WHEN json_type(try_cast({json_expr} AS JSON)) = 'OBJECT'
                THEN try_cast({json_expr} AS JSON) END AS doc
            FROM {source})))"""


def parse_trades_sql(source: str, json_expr: str = "line_text") -> str:
    """Return a subquery that parses trades from ``source``, dropping malformed rows."""
    return f"(SELECT * FROM {decoded(source, json_expr)} WHERE doc IS NOT NULL AND bad_field IS NULL)"


MESSAGES = f"""(
    SELECT DISTINCT *, try(decode(body)) AS body_text, {floor_time("arrived_at")} AS window_start
    FROM trade_messages)"""

LINE_EVENTS = parse_trades_sql("trade_lines")
MESSAGE_EVENTS = parse_trades_sql(MESSAGES, "body_text")

SNAPSHOT = f"""(
    SELECT {FIELDS}, count(*) OVER (PARTITION BY trade_id) AS line_count
    FROM {parse_trades_sql("snapshot_lines")}
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY seq DESC) = 1)"""


def reconcile_sql(
    events: str = "trade_events",
    stored: str = "trade_book",
    day: str = RUN_DATE_SQL,
    order: str = RUN_ORDER_SQL,
    partition_keys: str = "trade_id",
) -> str:
    """Return CTEs for ``classified`` events and each trade's ``states`` and ``latest`` state."""
    return f"""
    WITH events AS (SELECT *, {day} AS run_date FROM {events} WHERE {IS_COMPLETE_SQL}),
    records AS (
        SELECT *, true AS is_event FROM events
        UNION ALL BY NAME SELECT *, false AS is_event FROM {stored}),
    placed AS (
        SELECT *, count(*) FILTER (is_event) OVER history AS event_no,
            bool_or(is_event) OVER (PARTITION BY {partition_keys}) AS touched,
            max(version) FILTER (NOT is_event OR maturity_date >= run_date)
                OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS current_version
        FROM records WINDOW history AS (PARTITION BY {partition_keys} ORDER BY is_event, {order})),
    decided AS (
        SELECT *, CASE
            WHEN NOT is_event THEN NULL
            WHEN maturity_date < run_date THEN 'INVALID_MATURITY_DATE'
            WHEN version < current_version THEN 'LOWER_VERSION' END AS reason
        FROM placed),
    classified AS (SELECT * FROM decided WHERE is_event),
    states AS (SELECT * FROM decided WHERE reason IS NULL),
    latest AS (
        SELECT * FROM states
        QUALIFY row_number() OVER (PARTITION BY {partition_keys} ORDER BY event_no DESC) = 1)"""


def reconcile_per_run_sql(run_key: str, events: str, day: str, order: str) -> str:
    """Apply :func:`reconcile_sql` to each run independently, starting from the snapshot."""
    event_keys = f"(SELECT DISTINCT {run_key}, trade_id FROM events)"
    stored = f"(SELECT * FROM {event_keys} JOIN {SNAPSHOT} USING (trade_id))"
    return reconcile_sql(events, stored, day, order, f"{run_key}, trade_id")


TYPED_RUN = reconcile_sql()
LINES_RUN = reconcile_sql(LINE_EVENTS, SNAPSHOT)
DAILY_RUNS = reconcile_sql(
    day=utc_date("received_at"), order="run_date, updated_at, version, seq"
)

VALID_AND_REJECTED_SQL = f"""
    SELECT 'valid' AS route, {trade_fields_as_of()}, NULL AS reason, NULL AS rejected_at
    FROM latest WHERE touched
    UNION ALL SELECT 'rejected', {FIELDS}, reason, {CLOCK_SQL} FROM classified WHERE reason IS NOT NULL"""


def deduplicate_staging_sql(
    staging: str = "trade_staging", order: str = "batch_id DESC, seq DESC"
) -> str:
    """Return a subquery for each trade's highest-version staged row, breaking ties by ``order``."""
    return f"""(
    SELECT *, count(*) OVER (PARTITION BY trade_id) AS staged_rows FROM {staging}
    QUALIFY row_number() OVER (
        PARTITION BY trade_id ORDER BY version DESC NULLS LAST, {order}) = 1)"""


def merge_book_sql(staged: str) -> str:
    """Return a subquery for trade_book after upserting ``staged``.

    ``staged`` is expected to come from :func:`deduplicate_staging_sql`.
    """
    return f"""(
    WITH applied AS (
        SELECT s.* FROM {staged} s LEFT JOIN trade_book b ON s.trade_id = b.trade_id
        WHERE b.trade_id IS NULL OR s.version >= b.version)
    SELECT {FIELDS} FROM applied
    UNION ALL SELECT {FIELDS} FROM trade_book ANTI JOIN applied USING (trade_id))"""


STAGED_AND_MERGED = f""",
    staging AS (
        SELECT *, false AS is_new FROM trade_staging
        UNION ALL BY NAME SELECT {trade_fields_as_of()}, true AS is_new FROM latest WHERE touched)
    SELECT * FROM {merge_book_sql(deduplicate_staging_sql("staging", "is_new DESC, batch_id DESC, seq DESC"))}"""

FLAT_AUDIT_LOG = """(
    SELECT trade_id, payload.portfolio, payload.counterparty, payload.instrument, payload.quantity,
        payload.price, version, payload.trade_date, payload.maturity_date, payload.updated_at,
        payload.status, reason, rejected_at
    FROM rejection_log)"""
