"""Anomaly flags, labels and per-turbine rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def anomalies(scored: DataFrame, threshold: float, distance_col: str = "distance_from_centroid") -> DataFrame:
    """Rows whose distance is strictly above the threshold."""
    return scored.where(F.col(distance_col) > F.lit(threshold))


def label_anomalies(
    scored: DataFrame, threshold: float, distance_col: str = "distance_from_centroid", out: str = "label"
) -> DataFrame:
    """Add ``label``: 1 above the threshold (strictly), else 0; null gives 0."""
    return scored.withColumn(
        out, F.when(F.col(distance_col) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def top_k(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in the given order, with their rank.

    A rank filter: Spark plans it with a per-partition group limit before
    the shuffle, so a hot group ships at most ``k`` rows per partition.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_anomalies(
    flagged: DataFrame,
    by: Sequence[str],
    id_col: str,
    k: int = 5,
    distance_col: str = "distance_from_centroid",
) -> DataFrame:
    """Up to ``k`` farthest anomalies per group; ties broken by id."""
    return top_k(flagged, by, [F.col(distance_col).desc(), F.col(id_col).asc()], k)


def rank_predictions(
    predictions: DataFrame,
    by: Sequence[str],
    id_col: str,
    k: int = 5,
    most_likely: bool = True,
    score_col: str = "p_anomaly",
    label_col: str = "label",
) -> DataFrame:
    """Up to ``k`` rows labelled anomalous per group, ranked by probability.

    ``most_likely=True`` puts the highest probability first.  With
    ``False`` the lowest comes first, which is the order of a report that
    sorts the probability vector (whose first element is P(normal))
    descending.
    """
    score = F.col(score_col).desc() if most_likely else F.col(score_col).asc()
    candidates = predictions.where(F.col(label_col) == 1)
    return top_k(candidates, by, [score, F.col(id_col).asc()], k)


def union_reports(parts, schema, spark) -> DataFrame:
    """Stack separately computed reports by column name, keeping duplicates;
    no parts give an empty table with the report's columns."""
    out = spark.createDataFrame([], schema)
    for part in parts:
        out = out.unionByName(part.select(*schema.fieldNames()))
    return out


def feature_shares(
    scored: DataFrame,
    centroids: DataFrame,
    by: Sequence[str],
    dims: Sequence[str],
    features: Sequence[str],
    model_rows: int,
    broadcast_rows: int,
    cluster_col: str = "cluster",
) -> DataFrame:
    """Add each feature's share of the squared distance to the assigned
    centroid (``share_<feature>``), the largest share and its feature
    (``top_feature``, ties to the earlier feature, null at distance 0).

    ``centroids`` is the long model table (``by…``, cluster, ``c_0…``) of
    ``model_rows`` rows, joined broadcast within ``broadcast_rows``.
    """
    from gustline.session import join_model

    by = list(by)
    cents = centroids.select(*by, F.col(cluster_col).cast("int").alias(cluster_col), *[f"c_{i}" for i in range(len(dims))])
    joined = join_model(scored, cents, [*by, cluster_col], model_rows, broadcast_rows)
    parts = [(F.col(d) - F.col(f"c_{i}")) * (F.col(d) - F.col(f"c_{i}")) for i, d in enumerate(dims)]
    with_parts = joined.select(*scored.columns, *[p.alias(f"_p{i}") for i, p in enumerate(parts)])
    total = sum((F.col(f"_p{i}") for i in range(1, len(dims))), F.col("_p0"))
    best = F.greatest(*[F.col(f"_p{i}") for i in range(len(dims))]) if len(dims) > 1 else F.col("_p0")
    top = F.when(total > 0, F.coalesce(*[F.when(F.col(f"_p{i}") == best, F.lit(f)) for i, f in enumerate(features)]))
    shares = [F.when(total > 0, F.col(f"_p{i}") / total).alias(f"share_{f}") for i, f in enumerate(features)]
    return with_parts.select(
        *scored.columns,
        top.alias("top_feature"),
        F.when(total > 0, best / total).alias("top_share"),
        *shares,
    )
