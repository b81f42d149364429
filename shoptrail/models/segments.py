"""User segmentation by visit, browsing and purchase behaviour."""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, log, stddev_pop

from shoptrail.parallel import run_in_parallel
from shoptrail.scratch import materialize_counted, materialize_with_metrics
from shoptrail.sessions.summary import session_bounds

# k-means can converge to a poor local optimum, so keep the best of several restarts.
KMEANS_RUNS = 4


def user_behaviour_features(views: DataFrame, trans: DataFrame) -> DataFrame:
    """Return ``user_id, session_count, views_per_session, buying_share``.

    Only sessions with views are counted.
    """
    session_count = count("*")
    return (
        session_bounds(views, trans)
        .filter("view_count > 0")
        .groupBy("user_id")
        .agg(
            session_count.alias("session_count"),
            (F.sum("view_count") / session_count).alias("views_per_session"),
            (count_if(col("trans_count") > 0) / session_count).alias("buying_share"),
        )
    )


def _standardise(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev else lit(0.0)


def _fit_best_kmeans(points: DataFrame, k: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        # One initialisation step per cluster finds enough distinct centres even with few points.
        estimator = KMeans(k=k, initSteps=k, seed=seed, maxIter=100, tol=0.005)
        return estimator.setWeightCol("count").fit(points)

    models = run_in_parallel(points.sparkSession, fit, range(KMEANS_RUNS))
    return min(models, key=lambda model: model.summary.trainingCost)


def user_segments(views: DataFrame, trans: DataFrame, segments: int = 5) -> DataFrame:
    """Return ``user_behaviour_features`` with a ``segment``, numbered by ascending conversion rate.

    Users are clustered by k-means on their standardised features, with the two counts on a log
    scale. Users with identical features are merged into one weighted point first.
    """
    feature_exprs = {
        "visiting": log("session_count"),
        "browsing": log("views_per_session"),
        "buying": col("buying_share"),
    }
    user_features, moments = materialize_with_metrics(
        user_behaviour_features(views, trans),
        **{
            name: array(avg(expr), stddev_pop(expr))
            for name, expr in feature_exprs.items()
        },
    )
    point = array(
        *[_standardise(expr, *moments[name]) for name, expr in feature_exprs.items()]
    )
    standardised = user_features.withColumn("point", point)
    points, point_count = materialize_counted(standardised.groupBy("point").count())
    if point_count < 2:
        return user_features.withColumn("segment", lit(0))

    features = {"features": array_to_vector(col("point"))}
    model = _fit_best_kmeans(points.withColumns(features), min(segments, point_count))
    conversion_scores = [centre[-1] for centre in model.clusterCenters()]
    segment_ids = np.argsort(np.argsort(conversion_scores)).tolist()
    return model.transform(standardised.withColumns(features)).select(
        *user_features.columns, lit(segment_ids)[col("prediction")].alias("segment")
    )
