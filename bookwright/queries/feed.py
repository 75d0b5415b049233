"""Data quality and volume queries for the trade event feed."""

from pyspark.sql import DataFrame, SparkSession

from bookwright.queries import sql_parts as sql
from bookwright.queries.sandbox import load_events_and_book
from bookwright.reports import feed, identity, prices, sequences
from bookwright.schema import TERM_FIELDS
from bookwright.sources.dataset import read_table


def group_by_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events per trade, listing versions in order of first occurrence."""
    return sequences.summarize_trades(read_table(spark, data_dir, "trade_events"))


GROUP_BY_TRADE_SQL = """
    SELECT trade_id, count(*) AS event_count, arg_min(seq, event_no) AS first_seq,
        arg_max(seq, event_no) AS last_seq, min(updated_at) AS first_updated_at,
        max(updated_at) AS last_updated_at, max(version) AS max_version,
        string_agg(version, ',' ORDER BY event_no) FILTER (copy_no = 1) AS version_path
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY trade_id ORDER BY updated_at, version, seq) AS event_no,
            row_number() OVER (PARTITION BY trade_id, version ORDER BY updated_at, seq) AS copy_no
        FROM trade_events
        WHERE trade_id IS NOT NULL AND version IS NOT NULL AND updated_at IS NOT NULL)
    GROUP BY trade_id"""


def same_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions sent with conflicting terms, which the same-version rule would overwrite."""
    return sequences.find_version_conflicts(read_table(spark, data_dir, "trade_events"))


SAME_VERSION_CONFLICTS_SQL = f"""
    SELECT trade_id, version, count(*) AS event_count,
        count(DISTINCT ({", ".join(TERM_FIELDS)})) AS variant_count,
        first(seq ORDER BY updated_at NULLS FIRST, seq) AS first_seq,
        last(seq ORDER BY updated_at NULLS FIRST, seq) AS last_seq
    FROM trade_events WHERE trade_id IS NOT NULL AND version IS NOT NULL
    GROUP BY trade_id, version HAVING variant_count > 1"""


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing version ranges, which may indicate lost amendments."""
    return sequences.find_missing_versions(*load_events_and_book(spark, data_dir))


VERSION_GAPS_SQL = """
    WITH versions AS (
        SELECT trade_id, e.version FROM trade_events e LEFT JOIN trade_book b USING (trade_id)
        WHERE trade_id IS NOT NULL AND e.version >= coalesce(b.version, e.version)
        UNION SELECT trade_id, version FROM trade_book WHERE version IS NOT NULL),
    steps AS (
        SELECT *, lead(version) OVER (PARTITION BY trade_id ORDER BY version) AS next_version
        FROM versions)
    SELECT trade_id, version + 1 AS first_missing, next_version - 1 AS last_missing
    FROM steps WHERE next_version::HUGEINT - version > 1"""


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that arrived after a newer update to the same trade."""
    return sequences.find_out_of_order_events(
        read_table(spark, data_dir, "trade_events")
    )


OUT_OF_ORDER_EVENTS_SQL = f"""
    SELECT seq, trade_id, version, updated_at,
        max(updated_at) OVER (PARTITION BY trade_id ORDER BY seq) AS newest_before,
        {sql.seconds("updated_at", "newest_before")} AS seconds_behind
    FROM trade_events WHERE trade_id IS NOT NULL QUALIFY updated_at < newest_before"""


def drop_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events and count how many times each was delivered."""
    return sequences.deduplicate_events(read_table(spark, data_dir, "trade_events"))


DROP_REPEATED_EVENTS_SQL = f"""
    SELECT min(seq) AS first_seq, {sql.FIELDS}, max(seq) AS last_seq,
        min(received_at) AS first_received_at, count(*) AS copies
    FROM trade_events GROUP BY ALL"""


def lookalike_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade IDs that differ only in case or padding but are treated as separate trades."""
    return identity.find_near_duplicate_ids(*load_events_and_book(spark, data_dir))


LOOKALIKE_TRADE_IDS_SQL = """
    SELECT trade_id,
        translate(trim(trade_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS plain_id,
        count(*) OVER (PARTITION BY plain_id) AS spellings,
        count(seq) AS event_count, count(seq) < count(*) AS in_book
    FROM (SELECT trade_id, seq FROM trade_events UNION ALL SELECT trade_id, NULL FROM trade_book)
    WHERE trade_id IS NOT NULL GROUP BY trade_id QUALIFY spellings > 1"""


def duplicate_booking_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trade IDs that are duplicate bookings of one deal, which version checks miss."""
    return identity.find_duplicate_bookings(read_table(spark, data_dir, "trade_events"))


DUPLICATE_BOOKING_CLUSTERS_SQL = f"""
    WITH RECURSIVE deals AS (
        SELECT DISTINCT trade_id, {", ".join(identity.DEAL_TERMS)}
        FROM trade_events WHERE isfinite(price)),
    links AS (
        SELECT DISTINCT a.trade_id, b.trade_id AS other
        FROM deals a JOIN deals b USING ({", ".join(identity.DEAL_TERMS)})
        WHERE a.trade_id <> b.trade_id),
    reach AS (
        SELECT * FROM links
        UNION SELECT r.trade_id, l.other FROM reach r JOIN links l ON r.other = l.trade_id)
    SELECT trade_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY trade_id"""


def off_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers against each instrument's daily median, such as misplaced decimals."""
    return prices.find_price_outliers(read_table(spark, data_dir, "trade_events"))


OFF_MARKET_PRICES_SQL = f"""
    SELECT seq, trade_id, instrument, {sql.utc_date("received_at")} AS received_on, price,
        quantile_disc(price, 0.5) OVER peers AS median_price, count(*) OVER peers AS peer_count
    FROM trade_events WHERE instrument IS NOT NULL AND isfinite(price) AND price > 0
    WINDOW peers AS (PARTITION BY instrument, received_on)
    QUALIFY peer_count >= 5 AND (price > 2 * median_price OR price < median_price / 2)"""


def hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed health: empty hours, incomplete events and late arrivals."""
    return feed.hourly_health(read_table(spark, data_dir, "trade_events"))


HOURLY_FEED_HEALTH_SQL = f"""
    WITH events AS (
        SELECT *, {sql.floor_time("received_at", "1 hour")} AS hour_start FROM trade_events),
    hours AS (
        SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR))
            AS hour_start
        FROM events)
    SELECT hour_start, count(seq) AS event_count, count(DISTINCT trade_id) AS trades,
        count(seq) FILTER (NOT ({sql.IS_COMPLETE_SQL})) AS incomplete,
        count(seq) FILTER ({sql.seconds("updated_at", "received_at")} > 300) AS late,
        count(seq) = 0 AS silent
    FROM hours LEFT JOIN events USING (hour_start) GROUP BY hour_start"""


def heavy_hitter_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that each account for at least 0.1% of the feed's events."""
    return feed.find_heavy_hitters(read_table(spark, data_dir, "trade_events"))


HEAVY_HITTER_TRADES_SQL = """
    SELECT trade_id, count(*) AS estimated_events, sum(count(*)) OVER ()::BIGINT AS total_events
    FROM trade_events WHERE trade_id IS NOT NULL
    GROUP BY trade_id QUALIFY 1000 * estimated_events >= total_events"""


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative distinct trade counts per portfolio."""
    return feed.estimate_distinct_trades(read_table(spark, data_dir, "trade_events"))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per counterparty, for tuning a stream's allowed lateness."""
    return feed.estimate_lag_quantiles(read_table(spark, data_dir, "trade_events"))
