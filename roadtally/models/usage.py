"""Cluster vehicles by usage pattern."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions import localtime
from roadtally.functions.units import MS_PER_DAY, MS_PER_MINUTE
from roadtally.operators.trips import with_trip_date
from roadtally.rules import DEFAULT_RULES, Rules
from roadtally.workspace import materialize_with_metrics, run_concurrently

FEATURES = ("mean_minutes", "trips_per_day", "night_share")
NIGHT_BEGINS, NIGHT_ENDS = 20, 5


def build_usage_profiles(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each vehicle's mean trip duration, trips per active day and share of night trips.

    Rows whose duration is not positive or exceeds one day are invalid and are filtered out.
    """
    duration = F.col("end_ms") - F.col("start_ms")
    hour = localtime.local_hour("start_ms", rules.zone)
    daily_usage = (
        with_trip_date(trips.filter(duration.between(1, MS_PER_DAY)), rules)
        .groupBy("vehicle_id", "trip_date")
        .agg(
            F.count("*").alias("trips"),
            F.sum(duration).alias("duration_ms"),
            F.count_if((hour >= NIGHT_BEGINS) | (hour < NIGHT_ENDS)).alias(
                "night_trips"
            ),
        )
    )
    return daily_usage.groupBy("vehicle_id").agg(
        (F.sum("duration_ms") / F.sum("trips") / MS_PER_MINUTE).alias("mean_minutes"),
        F.avg("trips").alias("trips_per_day"),
        (F.sum("night_trips") / F.sum("trips")).alias("night_share"),
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Assign each profile a `cluster` using k-means on the standardized features.

    K-means can converge to a poor local optimum, especially with outliers such as a shared vehicle id,
    so it runs with several seeds and the lowest-cost model is kept.
    """
    profiles, metrics = materialize_with_metrics(
        profiles,
        mean=F.struct(*(F.avg(name).alias(name) for name in FEATURES)),
        spread=F.struct(*(F.stddev_pop(name).alias(name) for name in FEATURES)),
    )
    mean, stddev = metrics["mean"], metrics["spread"]
    scaled_features = [
        (F.col(name) - mean[name]) / stddev[name] for name in FEATURES if stddev[name]
    ]
    if not scaled_features:
        return profiles.withColumn("cluster", F.lit(0))

    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
