"""Behavioural segments: k-means on the log-transformed counts of the user mart.

Users with identical counts are aggregated first, so k-means iterates over distinct points, each weighted
by its user count. A final pass assigns every user to the nearest centroid.
"""

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmart.functions.identifiers import all_not_null
from reachmart.marts.users import build_user_mart
from reachmart.session import run_in_parallel, materialize
from reachmart.sources.feeds import USER_MART_FEEDS, Source, read_feeds

NUM_SEGMENTS = 5
TOLERANCE = 0.01

# k-means finds only a local optimum, so the lowest-cost model of several restarts is kept.
NUM_RESTARTS = 4


def segment_users(user_mart: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each non-null user's counts and ``segment``, numbered from 0 for the least active."""
    counts = [
        F.zeroifnull(feed.count_column).alias(feed.label) for feed in USER_MART_FEEDS
    ]
    users = materialize(
        user_mart.filter(all_not_null("user_id")).select("user_id", *counts)
    )
    features = [F.log1p(feed.label) for feed in USER_MART_FEEDS]
    centroids = sorted(_fit_centroids(users, features, num_segments), key=np.sum)
    distances = F.array(
        *(
            sum(
                (feature - float(coordinate)) ** 2
                for feature, coordinate in zip(features, centroid)
            )
            for centroid in centroids
        )
    )
    return users.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(
    users: DataFrame, features: list[Column], num_segments: int
) -> list[np.ndarray]:
    distinct_points = users.groupBy(*(feed.label for feed in USER_MART_FEEDS)).count()
    train_df = materialize(
        distinct_points.select(
            array_to_vector(F.array(*features)).alias("features"), "count"
        )
    )
    if len(first_rows := train_df.take(num_segments + 1)) <= num_segments:
        return [row.features.toArray() for row in first_rows] or [
            np.zeros(len(features))
        ]

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=TOLERANCE
        ).fit(train_df)

    best_model = min(
        run_in_parallel(users.sparkSession, fit_kmeans, range(NUM_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.clusterCenters()


def user_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster users into five behavioural segments based on the user mart's counts."""
    return segment_users(build_user_mart(read_feeds(spark, source, USER_MART_FEEDS)))
