"""Cluster patients by visit count, spending and age with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    log1p,
    stddev_pop,
    struct,
    year,
)

from clinicstar.concurrency import run_concurrently
from clinicstar.plans.linking import CleanFeeds
from clinicstar.plans.star import with_treatment_totals
from clinicstar.schema import APPOINTMENTS, TREATMENTS
from clinicstar.sources.scratch import stage

_NUM_RESTARTS = 4


def patient_usage(feeds: CleanFeeds) -> DataFrame:
    """Return ``visit_count``, ``total_cost`` and ``birth_year`` for each cleaned patient."""
    visit_costs = with_treatment_totals(
        feeds.unlinked(APPOINTMENTS), feeds.unlinked(TREATMENTS)
    )
    usage = visit_costs.groupBy("patient_id").agg(
        count("*").alias("visit_count"),
        F.sum("total_treatment_cost").alias("total_cost"),
    )
    birth_year = year("dob").cast("bigint").alias("birth_year")
    all_patients = feeds.patients.join(usage, "patient_id", "left")
    return all_patients.select(*usage.columns, birth_year).fillna(0)


def segment_patients(
    usage: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` column to the output of ``patient_usage``."""
    usage = stage(usage)
    features = _standard_scores(
        usage, [col("birth_year"), log1p("visit_count"), log1p("total_cost")]
    )
    points = usage.groupBy(array(features).alias("point")).agg(
        count("*").alias("weight")
    )
    centroids = _fit_kmeans(stage(points), num_segments, seed)

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - mean) ** 2
            for feature, mean in zip(features, centroid, strict=True)
        )

    distances = array([squared_distance(centroid) for centroid in centroids])
    return usage.withColumn(
        "segment", array_position(distances, array_min(distances)) - 1
    )


def _standard_scores(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Scale each column to mean 0 and standard deviation 1; constant columns become 0."""
    summary = df.agg(
        *(struct(avg(column), stddev_pop(column)) for column in columns)
    ).first()
    return [
        (column - (mean or 0.0)) * (1 / stddev if stddev else 0.0)
        for column, (mean, stddev) in zip(columns, summary, strict=True)
    ]


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> list[list[float]]:
    """Fit weighted k-means to distinct points with random restarts; return the best centroids."""
    k = min(num_segments, points.count())
    if k < 2:
        return [[0.0, 0.0, 0.0]]
    vectors = points.withColumn("features", array_to_vector("point"))
    make_kmeans = partial(
        KMeans, k=k, weightCol="weight", initMode="random", maxIter=30, tol=0.01
    )
    estimators = [make_kmeans(seed=seed + restart) for restart in range(_NUM_RESTARTS)]
    models = run_concurrently(
        points.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
