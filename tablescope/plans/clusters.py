"""Reports that cluster the specimens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.clustering.centres import fit_kmeans, fit_kmodes, fit_kprototypes
from tablescope.clustering.dbscan import dbscan
from tablescope.clustering.hdbscan import DensitySettings, hdbscan
from tablescope.features.scaling import Scaler
from tablescope.features.vectors import Vectors
from tablescope.functions.numeric import all_finite
from tablescope.plans.features import CATEGORIES, SIZES
from tablescope.sources.tables import load_table


def _load_scaled_sizes(spark: SparkSession, folder: str) -> tuple[DataFrame, Vectors]:
    specimens = load_table(spark, folder, "specimens")
    df, features = Scaler.fit(specimens, list(SIZES)).transform(specimens)
    return df.select("specimen_id", features.name), features


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means (k=5) on standardised sizes and return each specimen's cluster and squared centroid distance."""
    df, features = _load_scaled_sizes(spark, folder)
    return (
        fit_kmeans(df, features)
        .assign(df)
        .selectExpr("specimen_id", "cluster", "cost AS squared_distance")
    )


def kmodes_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-modes (k=5) on material, finish and origin, counting each specimen's mismatches with its cluster mode."""
    specimens = load_table(spark, folder, "specimens")
    clustered = fit_kmodes(specimens, CATEGORIES).assign(specimens)
    return clustered.selectExpr(
        "specimen_id", "cluster", "centre_levels AS centre", "int(cost) AS mismatches"
    )


def kprototypes_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-prototypes (k=5) on the unscaled sizes and categories of specimens whose sizes are all finite."""
    valid_df = load_table(spark, folder, "specimens").filter(all_finite(SIZES))
    model = fit_kprototypes(valid_df, list(SIZES), CATEGORIES)
    clustered = model.assign(valid_df).withColumn("gamma", F.lit(model.gamma))
    return clustered.select("specimen_id", "cluster", "centre_levels", "cost", "gamma")


def dbscan_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster specimens by location using DBSCAN."""
    valid_df = load_table(spark, folder, "specimens").filter(
        all_finite(["pos_x", "pos_y"])
    )
    points = valid_df.select("specimen_id", F.array("pos_x", "pos_y").alias("position"))
    return dbscan(points, Vectors("position", 2), "specimen_id").select(
        "specimen_id", "cluster", "role"
    )


def hdbscan_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Run HDBSCAN on standardised sizes with cosine distance, returning clusters and membership probabilities."""
    df, features = _load_scaled_sizes(spark, folder)
    clustered = hdbscan(df, features, "specimen_id", DensitySettings(metric="cosine"))
    return clustered.select("specimen_id", "cluster", "cluster_prob")
