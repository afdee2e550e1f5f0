"""Segment students by the count, mean and standard deviation of their marks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
)

from cohortlens import records
from cohortlens.models.standardising import build_z_score_columns
from cohortlens.schemas import STUDENT_ID
from cohortlens.workspace import materialise_as_parquet

FEATURE_COLUMNS = ("marks", "mean_mark", "spread")


def cluster_students(
    submissions: DataFrame, num_clusters: int = 5, min_marks: int = 3, seed: int = 42
) -> DataFrame:
    """Return each student's features and k-means `profile`, numbered by ascending mean mark."""
    student_stats = materialise_as_parquet(
        records.marks(submissions)
        .groupBy(STUDENT_ID)
        .agg(
            count("*").alias("marks"),
            avg("mark").alias("mean_mark"),
            stddev_pop("mark").alias("spread"),
        )
        .filter(col("marks") >= min_marks)
    )
    if student_stats.isEmpty():
        return student_stats.withColumn("profile", lit(0))
    feature_vector = array_to_vector(
        array(*build_z_score_columns(student_stats, FEATURE_COLUMNS).values())
    )
    features = student_stats.withColumn("features", feature_vector)
    model = KMeans(k=num_clusters, seed=seed, maxIter=60, tol=0.005).fit(features)
    cluster_means = [
        centroid[FEATURE_COLUMNS.index("mean_mark")]
        for centroid in model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(
        range(len(cluster_means)), key=cluster_means.__getitem__
    )
    profile = array_position(lit(sorted_cluster_ids), col("prediction")) - 1
    return model.transform(features).select(
        STUDENT_ID, *FEATURE_COLUMNS, profile.cast("int").alias("profile")
    )
