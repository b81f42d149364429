"""Predicting purchase propensity and time to purchase from a session's first views."""

from pyspark.ml import Predictor
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p

from shoptrail.models.openings import session_openings, with_features
from shoptrail.schema import SESSION_KEY
from shoptrail.scratch import materialize

# Extreme durations come from clock errors and reused session ids, so training labels are clipped
# to these quantiles.
_LABEL_QUANTILES = [0.02, 0.95]


def _train_test_split(sessions: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Add features to labelled sessions and split them into train and test sets at ``cutoff``."""
    examples = materialize(with_features(sessions).drop("opening"))
    before_cutoff = col("started") < cutoff
    return examples.filter(before_cutoff).select("features", "label"), examples.filter(
        ~before_cutoff
    )


def _fit_predict(
    estimator: Predictor, train_df: DataFrame, test_df: DataFrame, guess: float
) -> DataFrame:
    """Fit on ``train_df`` and add ``prediction`` to ``test_df``.

    If all training labels are equal, predict that label; if there are none, predict ``guess``.
    """
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn(
            "prediction", lit(guess if min_label is None else min_label)
        )
    return estimator.fit(train_df).transform(test_df)


def purchase_propensity(views: DataFrame, trans: DataFrame, cutoff: int) -> DataFrame:
    """``user_id, session_id, purchased, probability`` for the sessions from ``cutoff`` on.

    The model is a logistic regression on the kinds of the first three pages, the pauses between
    them, and how often and how fast the user bought before.
    """
    purchased = col("first_trans_time").isNotNull()
    sessions = session_openings(views, trans).withColumn(
        "label", purchased.cast("double")
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.001, tol=0.01)
    return _fit_predict(
        estimator, *_train_test_split(sessions, cutoff), guess=0.5
    ).select(
        *SESSION_KEY,
        purchased.alias("purchased"),
        col("prediction").alias("probability"),
    )


def time_to_purchase_model(
    views: DataFrame, trans: DataFrame, cutoff: int
) -> DataFrame:
    """Return ``actual_seconds`` and ``predicted_seconds`` from first view to last transaction.

    Covers the sessions from ``cutoff`` on where that duration is non-null and non-negative. The
    model is a ridge regression of ``ln(1 + seconds)`` on the features of ``purchase_propensity``.
    """
    seconds = col("last_trans_time") - col("started")
    sessions = session_openings(views, trans).filter(seconds >= 0)
    train_df, test_df = _train_test_split(
        sessions.withColumn("label", log1p(seconds)), cutoff
    )
    if bounds := train_df.approxQuantile("label", _LABEL_QUANTILES, 0.001):
        low, high = map(lit, bounds)
        train_df = train_df.withColumn("label", least(greatest("label", low), high))

    estimator = LinearRegression(solver="normal", regParam=0.05)
    predicted = greatest(expm1("prediction"), lit(0.0))
    return _fit_predict(estimator, train_df, test_df, guess=0.0).select(
        *SESSION_KEY,
        seconds.alias("actual_seconds"),
        predicted.alias("predicted_seconds"),
    )
