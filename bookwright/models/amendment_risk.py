"""Predict the probability that a new trade is amended within a day, using only its first event."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    floor,
    lit,
    log10,
    signum,
    struct,
)

from bookwright.functions.rules import all_present
from bookwright.functions.times import (
    DAY,
    as_utc,
    micros,
    micros_between,
    seconds_between,
    utc_date,
)
from bookwright.operators.sliced_window import SlicedWindow, min_before
from bookwright.session import cached, materialize, new_scratch_path

HORIZON = DAY

_FEATURES = ["counterparty", "instrument", "delay", "term"]
_HASHED_FEATURES = 2**15

# Prior variance of each log-odds coefficient. Shrinks rare categories towards the average.
_PRIOR_VARIANCE = 0.4


def _magnitude(value: Column) -> Column:
    """Return the signed order of magnitude as a categorical feature."""
    return (signum(value) * floor(log10(F.abs(value) + 1))).cast("int").cast("string")


def _first_events(events: DataFrame) -> DataFrame:
    """Return each trade's first-event features and its ``amended`` label.

    A trade is amended if a higher version arrived within ``HORIZON`` of its first event.
    """
    features = {
        "counterparty": col("counterparty"),
        "instrument": col("instrument"),
        "delay": _magnitude(seconds_between("updated_at", "received_at")),
        "term": _magnitude(datediff("maturity_date", utc_date("received_at"))),
    }
    event_struct = struct(
        "received_at",
        "seq",
        "version",
        *[features[name].alias(name) for name in _FEATURES]
    )
    # Features and label only need the earliest event per version, which also shrinks hot keys.
    versions = events.groupBy("trade_id", "version").agg(
        F.min(event_struct).alias("event")
    )
    ordered = SlicedWindow(events, ["trade_id"], ["received_at", "seq"]).scan(
        versions.select(
            "trade_id", "event.received_at", "event.seq", "version", "event"
        ),
        opening=min_before(struct("received_at", "seq", "version")),
    )
    within_horizon = micros_between("opening.received_at", "received_at") <= micros(
        HORIZON
    )
    is_amendment = within_horizon & (col("version") > col("opening.version"))
    trades = ordered.groupBy("trade_id").agg(
        F.min("event").alias("first"), (count_if(is_amendment) > 0).alias("amended")
    )
    return trades.select("trade_id", "first.*", "amended")


def _with_risk(trades: DataFrame, training: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``training`` and add the predicted ``risk`` to ``trades``.

    Rows with identical features and label are aggregated into one weighted example, so each
    training iteration scans few rows.
    """
    label = col("amended").cast("double").alias("label")
    with cached(training.groupBy(*_FEATURES, label).count()) as examples:
        weight = col("count")
        total, positives = examples.agg(
            F.sum(weight), F.sum(weight * col("label"))
        ).first()
        if not total or positives in (0, total):
            return trades.withColumn(
                "risk", lit(((positives or 0) + 1) / ((total or 0) + 2))
            )
        hasher = FeatureHasher(
            inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / (_PRIOR_VARIANCE * total),
            standardization=False,
            tol=1e-4,
        )
        model_path = new_scratch_path(trades.sparkSession, "amendment-risk")
        regression.fit(hasher.transform(examples)).save(model_path)
    # Reload the model: a newly fitted one references the session, which is not always serializable.
    scored = LogisticRegressionModel.load(model_path).transform(
        hasher.transform(trades)
    )
    return scored.withColumn("risk", vector_to_array("probability")[1])


def amendment_risks(
    events: DataFrame, scored_from: datetime, scored_until: datetime
) -> DataFrame:
    """Return the ``risk`` of each trade first received in ``[scored_from, scored_until)``.

    The model is trained only on trades whose one-day horizon had elapsed by ``scored_from``.
    ``amended`` is the actual outcome, limited to the period covered by ``events``.
    """
    scored_from = as_utc(scored_from)
    scored_until = as_utc(scored_until)
    received_at = col("received_at")
    valid_events = events.filter(all_present("trade_id", "version"))
    valid_events = valid_events.filter(received_at < scored_until + HORIZON)
    trades = materialize(_first_events(valid_events), "first-events")
    scored = _with_risk(
        trades.filter((received_at >= scored_from) & (received_at < scored_until)),
        training=trades.filter(received_at < scored_from - HORIZON),
    )
    return scored.select("trade_id", col("seq").alias("first_seq"), "amended", "risk")
