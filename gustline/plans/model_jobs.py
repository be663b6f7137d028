"""Model jobs over a folder of tables: features, scaling, clustering, scoring.

Each function takes ``(spark, tables_dir)``, reads ``turbine_readings`` from
that folder and returns a DataFrame.  Defaults come from
:class:`gustline.config.DetectionConfig`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.operators import anomalies as anom
from gustline.operators.features import assemble, fit_scaler, model_rows, scaled_names, scaled_vector
from gustline.operators.kmeans import fit_counts, hash_start
from gustline.operators.silhouette import silhouette
from gustline.plans.detection import FittedModels, fit_global, fit_per_entity
from gustline.session import written
from gustline.sources.tables import read_readings

CONFIG = DetectionConfig()


def _per_entity(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> FittedModels:
    return fit_per_entity(read_readings(spark, tables_dir), CONFIG, keep=keep)


def _global(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> FittedModels:
    return fit_global(read_readings(spark, tables_dir), CONFIG, keep=keep)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five model features of every usable reading as one ordered vector."""
    c = CONFIG
    rows = model_rows(read_readings(spark, tables_dir), c.features, keep=[c.id_col, c.entity_col])
    return assemble(rows, c.features).select(c.id_col, c.entity_col, "features")


def feature_std_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-turbine scaler: sample standard deviation of each feature."""
    c = CONFIG
    rows = model_rows(read_readings(spark, tables_dir), c.features, keep=[c.id_col, c.entity_col])
    return fit_scaler(rows, c.features, [c.entity_col]).long()


def _scaled(spark: SparkSession, tables_dir: str, by: list[str]) -> DataFrame:
    c = CONFIG
    rows = model_rows(read_readings(spark, tables_dir), c.features, keep=[c.id_col, c.entity_col])
    scaler = fit_scaler(rows, c.features, by)
    scaled = scaler.transform(rows, c.broadcast_rows)
    return scaled_vector(scaled, len(c.features)).select(c.id_col, c.entity_col, "scaled_features")


def scale_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's vectors divided by its own deviations (no centring)."""
    return _scaled(spark, tables_dir, [CONFIG.entity_col])


def scale_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector divided by fleet-wide deviations (no centring)."""
    return _scaled(spark, tables_dir, [])


def kmeans_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-cluster K-Means per turbine: centroids and final row counts."""
    return _per_entity(spark, tables_dir).centroids()


def kmeans_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fleet-wide three-cluster K-Means: centroids and final row counts."""
    return _global(spark, tables_dir).centroids()


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest per-turbine centroid of every usable reading."""
    c = CONFIG
    return _per_entity(spark, tables_dir).scored.select(c.id_col, c.entity_col, "cluster")


def centroid_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every usable reading to its assigned per-turbine centroid."""
    c = CONFIG
    return _per_entity(spark, tables_dir).scored.select(
        c.id_col, c.entity_col, "cluster", "distance_from_centroid"
    )


def silhouette_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of each turbine's clustering."""
    m = _per_entity(spark, tables_dir)
    return silhouette(m.scored, m.by, m.dims)


def cluster_count_sweep(spark: SparkSession, tables_dir: str, most: int = 8) -> DataFrame:
    """Cost and silhouette of each turbine's clustering into 2 to ``most``
    clusters, to check the number in use.  All turbines and cluster counts
    are fitted in the same passes over the readings."""
    c = CONFIG
    by = [c.entity_col]
    rows = model_rows(read_readings(spark, tables_dir), c.features, keep=[c.id_col, *by])
    dims = scaled_names(c.features)
    scaled = fit_scaler(rows, c.features, by).transform(rows, c.broadcast_rows)
    scaled = written(scaled.select(c.id_col, *by, *dims).sortWithinPartitions(*by), "scaled")
    start = hash_start(scaled, by, dims, c.id_col, most, c.seed)
    models = fit_counts(scaled, by, dims, c.id_col, range(2, most + 1), start, c.max_iter, c.tol, c.broadcast_rows)
    parts = []
    for k, model in models.items():
        assigned = model.assign(scaled)
        cost = assigned.groupBy(*by).agg(F.sum(F.pow("distance_from_centroid", F.lit(2))).alias("cost"))
        parts.append(cost.join(silhouette(assigned, by, dims, k), by).select(*by, F.lit(k).alias("k"), "cost", "silhouette"))
    return reduce(DataFrame.unionByName, parts)


def silhouette_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette of the fleet-wide clustering."""
    m = _global(spark, tables_dir)
    return silhouette(m.scored, m.by, m.dims)


def filter_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings farther than the threshold from their turbine's centroid."""
    c = CONFIG
    scored = _per_entity(spark, tables_dir).scored
    return anom.anomalies(scored, c.threshold).select(c.id_col, c.entity_col, "distance_from_centroid")


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five farthest anomalies of each turbine, ranked."""
    c = CONFIG
    scored = _per_entity(spark, tables_dir).scored
    flagged = anom.anomalies(scored, c.threshold)
    top = anom.top_anomalies(flagged, [c.entity_col], c.id_col, c.top_k)
    return top.select(c.entity_col, "rank", c.id_col, *c.features, "distance_from_centroid")


def score_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every usable reading to its nearest fleet-wide centroid."""
    c = CONFIG
    return _global(spark, tables_dir).scored.select(c.id_col, c.entity_col, "cluster", "distance_from_centroid")


def global_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose fleet-wide distance is above the threshold."""
    c = CONFIG
    scored = _global(spark, tables_dir).scored
    return anom.anomalies(scored, c.threshold).select(c.id_col, c.entity_col, "distance_from_centroid")


def label_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label 1 when the fleet-wide distance exceeds the threshold, else 0."""
    c = CONFIG
    scored = _global(spark, tables_dir).scored
    return anom.label_anomalies(scored, c.threshold).select(
        c.id_col, c.entity_col, "distance_from_centroid", "label"
    )


def anomaly_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine: anomalies of the per-turbine and fleet-wide models and both.

    Both scorings cover the same model rows, and copies of a record share
    their values, so the two flag sets are stacked and reduced per record
    (one shuffle) rather than joined.
    """
    c = CONFIG
    readings = read_readings(spark, tables_dir)
    local = fit_per_entity(readings, c).scored
    fleet = fit_global(readings, c).scored
    over = (F.col("distance_from_centroid") > c.threshold).cast("int")
    a = local.select(c.id_col, c.entity_col, F.lit(1).alias("_n"), over.alias("_local"), F.lit(None).cast("int").alias("_fleet"))
    b = fleet.select(c.id_col, c.entity_col, F.lit(0).alias("_n"), F.lit(None).cast("int").alias("_local"), over.alias("_fleet"))
    per_record = a.unionByName(b).groupBy(c.entity_col, c.id_col).agg(
        F.sum("_n").alias("_n"), F.max("_local").alias("_local"), F.max("_fleet").alias("_fleet")
    )
    out = per_record.groupBy(c.entity_col).agg(
        F.sum("_n").cast("bigint").alias("model_rows"),
        F.sum(F.col("_n") * F.col("_local")).cast("bigint").alias("per_entity_anomalies"),
        F.sum(F.col("_n") * F.col("_fleet")).cast("bigint").alias("global_anomalies"),
        F.sum(F.col("_n") * F.col("_local") * F.col("_fleet")).cast("bigint").alias("both"),
    )
    return out.withColumn("per_entity_rate", F.col("per_entity_anomalies") / F.col("model_rows"))


def anomaly_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reading flagged by its turbine's model: which feature
    drives its distance, and each feature's share of the squared distance."""
    c = CONFIG
    m = _per_entity(spark, tables_dir)
    flagged = anom.anomalies(m.scored, c.threshold).select(c.id_col, c.entity_col, *m.dims, "cluster", "distance_from_centroid")
    shared = anom.feature_shares(
        flagged, m.kmeans.centroids, m.by, m.dims, c.features, m.kmeans.groups * c.k, c.broadcast_rows
    )
    return shared.select(
        c.id_col, c.entity_col, "cluster", "distance_from_centroid", "top_feature", "top_share",
        *[f"share_{f}" for f in c.features],
    )
