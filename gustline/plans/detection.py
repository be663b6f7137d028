"""Fitting the scaler and K-Means models and scoring readings.

Per-turbine detection and fleet-wide scoring share this code; they differ
only in the grouping (``by=[entity]`` or ``by=[]``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from gustline.config import DetectionConfig
from gustline.operators.features import ScalerModel, fit_scaler, model_rows, scaled_names
from gustline.operators.kmeans import KMeansModel, fit_kmeans


@dataclass
class FittedModels:
    """Scaler and K-Means of one grouping, plus the scored model rows.

    ``scored`` holds the kept columns, the raw features, ``z_0…``,
    ``cluster`` and ``distance_from_centroid`` for every model row.
    """

    by: list[str]
    scaler: ScalerModel
    kmeans: KMeansModel
    scaled: DataFrame
    scored: DataFrame
    config: DetectionConfig

    @property
    def dims(self) -> list[str]:
        return scaled_names(self.config.features)

    def centroids(self) -> DataFrame:
        """One row per group and cluster: centroid and final row count."""
        return self.kmeans.centroid_table(self.scored)

    def release(self) -> None:
        """Drop the cached scaled rows once every result built on them has
        been written out (later use recomputes them from the scan)."""
        self.scaled.unpersist()


def fit_models(
    readings: DataFrame,
    config: DetectionConfig,
    by: Sequence[str],
    keep: Sequence[str] = (),
) -> FittedModels:
    """Scale, cluster and score the model rows of ``readings``.

    The narrow scaled table is persisted while the Lloyd rounds re-read it;
    a lost block is recomputed from the Parquet scan.
    """
    by = list(by)
    cols = list(dict.fromkeys([config.id_col, *by, *keep]))
    rows = model_rows(readings, config.features, keep=cols)
    scaler = fit_scaler(rows, config.features, by)
    scaled = scaler.transform(rows, config.broadcast_rows).persist(StorageLevel.MEMORY_AND_DISK)
    dims = scaled_names(config.features)
    kmeans = fit_kmeans(
        scaled,
        by=by,
        dims=dims,
        id_col=config.id_col,
        k=config.k,
        max_iter=config.max_iter,
        tol=config.tol,
        seed=config.seed,
        broadcast_rows=config.broadcast_rows,
        group_sizes=scaler.sizes,
        start=config.start,
    )
    scored = kmeans.assign(scaled)
    return FittedModels(by=by, scaler=scaler, kmeans=kmeans, scaled=scaled, scored=scored, config=config)


def fit_per_entity(readings: DataFrame, config: DetectionConfig, keep: Sequence[str] = ()) -> FittedModels:
    """One model per turbine, all turbines in the same jobs."""
    return fit_models(readings, config, [config.entity_col], keep)


def fit_global(readings: DataFrame, config: DetectionConfig, keep: Sequence[str] = ()) -> FittedModels:
    """One fleet-wide model over all model rows."""
    return fit_models(readings, config, [], [config.entity_col, *keep])
