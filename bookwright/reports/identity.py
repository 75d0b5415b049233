"""Entity resolution for trade ids that refer to one deal but are versioned as separate trades."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, translate, trim

from bookwright.functions.amounts import is_finite
from bookwright.functions.rules import all_present
from bookwright.operators.components import connected_components
from bookwright.operators.skew import salted_join
from bookwright.operators.sliced_window import SlicedWindow, min_before, sum_overall

# Bookings that match on all of these fields are considered duplicates.
DEAL_TERMS = (
    "counterparty",
    "instrument",
    "quantity",
    "price",
    "trade_date",
    "maturity_date",
)


def find_near_duplicate_ids(events: DataFrame, book: DataFrame) -> DataFrame:
    """Find trade ids that differ from another only in ASCII case or leading and trailing spaces."""
    feed_ids = events.select("trade_id", lit(False).alias("in_book"))
    book_ids = book.select("trade_id", lit(True).alias("in_book"))
    all_ids = feed_ids.unionByName(book_ids).filter(col("trade_id").isNotNull())
    normalized_id = translate(trim("trade_id"), ascii_lowercase, ascii_uppercase)
    distinct_ids = all_ids.groupBy("trade_id").agg(
        count_if(~col("in_book")).alias("event_count"),
        F.max("in_book").alias("in_book"),
    )
    window = SlicedWindow(
        all_ids.withColumn("plain_id", normalized_id), ["plain_id"], ["trade_id"]
    )
    id_variants = window.scan(
        distinct_ids.withColumn("plain_id", normalized_id),
        spellings=sum_overall(lit(1)),
    )
    return id_variants.filter(col("spellings") > 1).select(
        "trade_id", "plain_id", "spellings", "event_count", "in_book"
    )


def find_duplicate_bookings(events: DataFrame) -> DataFrame:
    """Cluster trade ids that are linked, directly or transitively, by identical deal terms.

    Each id is linked only to the smallest id with the same terms. This yields the same connected
    components as linking every pair, with one edge per id.
    """
    deals = events.filter(
        all_present("trade_id", *DEAL_TERMS) & is_finite("price")
    ).select(*DEAL_TERMS, col("trade_id").alias("node"))
    with_parent = SlicedWindow(deals, DEAL_TERMS, ["node"]).scan(
        deals.distinct(), parent=min_before(col("node"))
    )
    edges = (
        with_parent.filter(col("parent").isNotNull())
        .select("node", "parent")
        .distinct()
    )
    cluster_members = connected_components(edges).toDF("trade_id", "cluster_id")
    cluster_sizes = cluster_members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    joined = salted_join(cluster_members, cluster_sizes, ["cluster_id"], "trade_id")
    return joined.select("trade_id", "cluster_id", "cluster_size")
