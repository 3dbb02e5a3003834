"""Route segmentation with k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.concurrency import run_concurrently
from skytally.functions.amounts import ratio
from skytally.functions.times import in_months
from skytally.plans.fleet import count_seats_per_type
from skytally.plans.flights import ROUTE_KEY, arrived, with_known_route_length
from skytally.plans.legs import with_sales
from skytally.sources.scratch import checkpoint
from skytally.sources.tables import Source, Tables

FEATURE_COLUMNS = ("route_length", "load_factor", "winter_share")


def route_segments(
    spark: SparkSession, source: Source, *, segments: int = 5, attempts: int = 3
) -> DataFrame:
    """Cluster routes by length, load factor and winter share, so similar routes can be compared.

    Uses completed flights with a seat map and a known distance. The three features are scaled to
    unit variance. K-means runs ``attempts`` times and the model with the lowest cost is kept.
    """
    routes = checkpoint(build_route_features(Tables(spark, source)))
    k = min(segments, routes.select(*FEATURE_COLUMNS).distinct().count())
    if k < 2:
        return routes.withColumn("segment", F.lit(0))

    features_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="traits"
    ).transform(routes)
    scaled_df = (
        StandardScaler(inputCol="traits", outputCol="features")
        .fit(features_df)
        .transform(features_df)
    )
    # One initialisation step per centroid finds every cluster even when a few outliers dominate.
    estimators = (
        KMeans(
            k=k, initSteps=k, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
        )
        for seed in range(attempts)
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, scaled_df) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*routes.columns, "segment")


def build_route_features(tables: Tables) -> DataFrame:
    """Return one row of features per route, sorted so that clustering is reproducible."""
    per_route = (
        with_sales(arrived(tables.flights), tables.ticket_flights)
        .join(count_seats_per_type(tables.seats), "aircraft_code")
        .groupBy(*ROUTE_KEY)
        .agg(
            ratio(F.sum("sold"), F.sum("seats")).alias("load_factor"),
            F.avg(in_months("scheduled_departure").cast("int")).alias("winter_share"),
        )
    )
    return (
        with_known_route_length(per_route, tables.airports)
        .select(*ROUTE_KEY, *FEATURE_COLUMNS)
        .orderBy(*ROUTE_KEY)
    )
