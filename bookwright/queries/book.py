"""Dashboard queries and data quality checks for the curated trade book."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bookwright.queries import sql_parts as sql
from bookwright.queries.intake import snapshot_last_wins
from bookwright.queries.sandbox import RUN_DATE, load_events_and_book
from bookwright.reports import exposure, prices, quality
from bookwright.schema import TRADE_FIELDS
from bookwright.sources.dataset import read_table

YEAR_START = date(2026, 1, 1)
YEAR_END = date(2026, 12, 31)

_TOTALS = f"count(*) AS trades, sum({sql.NOTIONAL}) AS notional"


def book_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or implausible values in stored trades that acceptance rules do not check."""
    return quality.find_field_issues(read_table(spark, data_dir, "trade_book"))


_FAULTS = [
    *[(name, "MISSING", "IS NULL") for name in TRADE_FIELDS[1:]],
    ("portfolio", "BLANK", "SIMILAR TO ' *'"),
    ("counterparty", "BLANK", "SIMILAR TO ' *'"),
    ("instrument", "BLANK", "SIMILAR TO ' *'"),
    ("quantity", "NOT_POSITIVE", "<= 0"),
    ("price", "NOT_POSITIVE", "<= 0 AND isfinite(price)"),
    ("price", "NOT_FINITE", "IS NOT NULL AND NOT isfinite(price)"),
    ("maturity_date", "BEFORE_TRADE_DATE", "< trade_date"),
    ("status", "UNKNOWN", "NOT IN ('VALID', 'EXPIRED')"),
]
BOOK_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT trade_id, '{name}' AS field_name, '{finding}' AS finding "
    f"FROM trade_book WHERE {name} {predicate}"
    for name, finding, predicate in _FAULTS
)


def book_snapshot_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that differ between the snapshot file and the curated book."""
    book_df = read_table(spark, data_dir, "trade_book")
    return quality.find_snapshot_breaks(book_df, snapshot_last_wins(spark, data_dir))


_DIFFERING = ", ".join(
    f"if(b.{name} IS DISTINCT FROM s.{name}, '{name}', NULL)"
    for name in TRADE_FIELDS[1:-1]
)
BOOK_SNAPSHOT_BREAKS_SQL = f"""
    SELECT coalesce(b.trade_id, s.trade_id) AS trade_id,
        CASE WHEN s.trade_id IS NULL THEN 'ONLY_IN_BOOK'
            WHEN b.trade_id IS NULL THEN 'ONLY_IN_SNAPSHOT' ELSE 'DIFFERENT' END AS break_kind,
        if(break_kind = 'DIFFERENT', concat_ws(',', {_DIFFERING}), NULL) AS differing_fields,
        b.version AS book_version, s.version AS snapshot_version
    FROM trade_book b FULL JOIN {sql.SNAPSHOT} s ON b.trade_id = s.trade_id
    WHERE differing_fields IS DISTINCT FROM ''"""


def exposure_cube(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a cube of live trade counts and notional by portfolio, counterparty and instrument."""
    return exposure.live_exposure_cube(
        read_table(spark, data_dir, "trade_book"), run_date
    )


EXPOSURE_CUBE_SQL = f"""
    SELECT grouping(portfolio) = 0 AS by_portfolio, grouping(counterparty) = 0 AS by_counterparty,
        grouping(instrument) = 0 AS by_instrument, portfolio, counterparty, instrument, {_TOTALS}
    FROM trade_book WHERE {sql.is_live()}
    GROUP BY CUBE (portfolio, counterparty, instrument) HAVING count(*) > 0"""


def maturity_ladder(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """How much of each portfolio has matured, or will within a week, a month or a year."""
    return exposure.exposure_by_maturity_band(
        read_table(spark, data_dir, "trade_book"), run_date
    )


_PORTFOLIO_SHARE = "notional / nullif(sum(notional) OVER (PARTITION BY portfolio), 0)"
MATURITY_LADDER_SQL = f"""
    SELECT portfolio,
        CASE WHEN days < 0 THEN 'MATURED' WHEN days <= 7 THEN 'WEEK' WHEN days <= 30 THEN 'MONTH'
            WHEN days <= 365 THEN 'YEAR' WHEN days > 365 THEN 'LATER' ELSE 'UNKNOWN' END AS band,
        {_TOTALS}, {_PORTFOLIO_SHARE} AS portfolio_share
    FROM (SELECT *, maturity_date - {sql.RUN_DATE_SQL} AS days FROM trade_book) GROUP BY portfolio, band"""


def top_counterparties(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top five counterparties by live exposure in each portfolio."""
    return exposure.largest_counterparties(
        read_table(spark, data_dir, "trade_book"), run_date
    )


TOP_COUNTERPARTIES_SQL = f"""
    SELECT portfolio,
        row_number() OVER (PARTITION BY portfolio ORDER BY notional DESC, counterparty)::INTEGER
            AS place,
        counterparty, trades, notional, {_PORTFOLIO_SHARE} AS portfolio_share
    FROM (
        SELECT portfolio, counterparty, {_TOTALS} FROM trade_book
        WHERE {sql.is_live()} AND portfolio IS NOT NULL AND counterparty IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 5"""


def daily_instrument_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded volume and prices by instrument and trade date."""
    return prices.daily_prices(read_table(spark, data_dir, "trade_book"))


DAILY_INSTRUMENT_PRICES_SQL = """
    SELECT instrument, trade_date, count(*) AS trades, sum(abs(quantity::DOUBLE)) AS volume,
        sum(abs(quantity::DOUBLE) * price) / volume AS weighted_price,
        min(price) AS low_price, max(price) AS high_price,
        lag(weighted_price) OVER (PARTITION BY instrument ORDER BY trade_date)
            AS previous_weighted_price
    FROM trade_book
    WHERE instrument IS NOT NULL AND trade_date IS NOT NULL AND quantity <> 0
        AND isfinite(price) AND price > 0
    GROUP BY instrument, trade_date"""


def open_notional_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = YEAR_START,
    last_day: date = YEAR_END,
) -> DataFrame:
    """Return daily open trade counts and notional per portfolio for the reporting period."""
    return exposure.daily_open_trades(
        read_table(spark, data_dir, "trade_book"), first_day, last_day
    )


OPEN_NOTIONAL_BY_DAY_SQL = f"""
    WITH days AS (
        SELECT unnest(generate_series(DATE '{YEAR_START}', DATE '{YEAR_END}', INTERVAL 1 DAY))::DATE
            AS open_on)
    SELECT portfolio, open_on, {_TOTALS}, count(*) FILTER (maturity_date = open_on) AS maturing
    FROM trade_book JOIN days ON open_on BETWEEN trade_date AND maturity_date
    GROUP BY portfolio, open_on"""


def end_of_day_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live exposure per portfolio after each daily run, carrying state between runs."""
    return exposure.exposure_after_daily_runs(*load_events_and_book(spark, data_dir))


END_OF_DAY_EXPOSURE_SQL = f"""{sql.DAILY_RUNS},
    days AS (SELECT DISTINCT {sql.utc_date("received_at")} AS closing_day FROM trade_events),
    books AS (
        SELECT * FROM days JOIN states ON coalesce(run_date <= closing_day, true)
        QUALIFY row_number() OVER (PARTITION BY closing_day, trade_id ORDER BY event_no DESC) = 1)
    SELECT closing_day AS run_date, portfolio, {_TOTALS}
    FROM books WHERE {sql.is_live("closing_day")} GROUP BY closing_day, portfolio"""
