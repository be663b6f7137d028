"""Shared parameters of the detection and validation jobs."""

from __future__ import annotations

from dataclasses import dataclass

# The five sensor columns the models use, in model order.
FEATURES: tuple[str, ...] = (
    "wind_speed_3_avg",
    "reactive_power_27_avg",
    "sensor_2_avg",
    "sensor_5_avg",
    "sensor_18_avg",
)

ENTITY_COL = "windmill_id"
ID_COL = "reading_id"
TIME_TEXT_COL = "time_stamp"

# Distance from the assigned centroid (scaled units) above which a reading is
# an anomaly, compared strictly.
ANOMALY_THRESHOLD = 5.25


@dataclass(frozen=True)
class DetectionConfig:
    """Every knob of detection and validation in one place.

    ``broadcast_rows`` bounds the size of model tables (one row per group)
    that are shipped to every task; larger model tables are joined with a
    shuffle join instead, which AQE splits when one group is hot.  ``start``
    chooses the starting centroids: ``hash`` order or ``parallel`` k-means++.
    """

    features: tuple[str, ...] = FEATURES
    entity_col: str = ENTITY_COL
    id_col: str = ID_COL
    time_col: str = TIME_TEXT_COL
    k: int = 3
    max_iter: int = 20
    tol: float = 1e-4
    seed: int = 42
    start: str = "hash"
    threshold: float = ANOMALY_THRESHOLD
    top_k: int = 5
    train_fraction: float = 0.7
    logreg_max_iter: int = 100
    broadcast_rows: int = 2_000_000
