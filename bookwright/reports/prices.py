"""Traded prices per instrument, and events that are priced far from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, least

from bookwright.functions.amounts import has_valid_price
from bookwright.functions.rules import all_present
from bookwright.functions.times import utc_date
from bookwright.operators.ranking import lower_medians
from bookwright.operators.skew import salted_join
from bookwright.session import materialize


def daily_prices(book: DataFrame) -> DataFrame:
    """Volume, weighted price and range per instrument and trade date, with the price before."""
    size = F.abs(col("quantity").cast("double"))
    low, high = F.min("price"), F.max("price")
    mean = F.sum(size * col("price")) / F.sum(size)
    days = (
        book.filter(
            all_present("instrument", "trade_date") & has_valid_price() & (size > 0)
        )
        .groupBy("instrument", "trade_date")
        .agg(
            count("*").alias("trades"),
            F.sum(size).alias("volume"),
            # Floating-point error could put the mean of equal prices just outside them.
            greatest(low, least(high, mean)).alias("weighted_price"),
            low.alias("low_price"),
            high.alias("high_price"),
        )
    )
    calendar = Window.partitionBy("instrument").orderBy("trade_date")
    return days.withColumn(
        "previous_weighted_price", lag("weighted_price").over(calendar)
    )


def find_price_outliers(
    events: DataFrame, factor: float = 2.0, min_peers: int = 5
) -> DataFrame:
    """Events priced more than ``factor`` above or below their instrument's median of the day."""
    keys = ["instrument", "received_on"]
    priced = events.filter(col("instrument").isNotNull() & has_valid_price()).select(
        "seq",
        "trade_id",
        "instrument",
        utc_date("received_at").alias("received_on"),
        "price",
    )
    medians = lower_medians(priced, keys, "price").filter(col("size") >= min_peers)
    # Once written, the medians have a known size, and are broadcast if that allows it.
    peers = materialize(medians.toDF(*keys, "median_price", "peer_count"), "medians")
    price = col("price")
    median = col("median_price")
    compared = salted_join(priced, peers, keys, "seq")
    return compared.filter(
        (price > median * factor) | (price < median / factor)
    ).select(*priced.columns, median, "peer_count")
