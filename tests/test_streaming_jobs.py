"""Streaming jobs on made-up arrivals: late readings, emitted windows and
repeated deliveries across micro-batches."""

import datetime as dt
import tempfile

from gustline.config import DetectionConfig
from gustline.operators.features import ScalerModel, scaled_names
from gustline.operators.kmeans import KMeansModel
from gustline.streaming import readings as rs

C = DetectionConfig()
SCHEMA = (
    f"{C.id_col} long, farm string, {C.entity_col} string, {C.time_col} string, "
    + ", ".join(f"{f} double" for f in C.features)
    + ", ingested_at timestamp_ntz"
)
T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _reading(i, hours, first_feature, arrival):
    # Made-up reading of turbine "t1": all features 0 except the first.
    ts = (T0 + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
    return (i, "Farm", "t1", ts, float(first_feature), 0.0, 0.0, 0.0, 0.0, arrival)


def _land(spark, landing, batches):
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, SCHEMA).coalesce(1).write.parquet(f"{landing}/arrival_{n:04d}")


def _models(spark):
    # Unit deviations and three centroids: the origin and two far points,
    # so a reading's distance is its first feature.
    by = [C.entity_col]
    sd = spark.createDataFrame(
        [("t1", *[1.0] * len(C.features), 10)],
        f"{C.entity_col} string, " + ", ".join(f"sd_{i} double" for i in range(len(C.features))) + ", rows long",
    )
    cents = spark.createDataFrame(
        [("t1", j, float(x), 0.0, 0.0, 0.0, 0.0) for j, x in enumerate((0.0, 1000.0, -1000.0))],
        f"{C.entity_col} string, cluster int, " + ", ".join(f"c_{i} double" for i in range(len(C.features))),
    )
    scaler = ScalerModel(table=sd, by=by, features=list(C.features), groups=1)
    kmeans = KMeansModel(
        centroids=cents, by=by, dims=scaled_names(C.features), k=3, groups=1, rounds=0,
        broadcast_rows=C.broadcast_rows,
    )
    return scaler, kmeans


def test_windowed_counts_drop_late_readings_and_emit_closed_windows(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrive = dt.datetime(2024, 3, 10)
    scaler, kmeans = _models(spark)
    schema, late = spark.createDataFrame([], SCHEMA).schema, []
    deliveries = [
        [_reading(1, 0.1, 0, arrive), _reading(2, 0.2, 9, arrive), _reading(3, 1.5, 7, arrive)],
        [_reading(4, 50.0, 0, arrive)],
        [_reading(6, 49.5, 6, arrive)],
        # Later than the watermark (50 h - 2 days = 2 h), which Spark
        # applies to input from the batch after the one that set it:
        # dropped, and the window it belongs to was already emitted.
        [_reading(5, 0.3, 8, arrive)],
    ]
    for i, delivery in enumerate(deliveries):
        _land(spark, f"{base}/landing/{i}", [delivery])
        stream = rs.readings_stream(spark, f"{base}/landing/*/*", schema)
        counts = rs.windowed_anomaly_counts(stream, scaler, kmeans, C, lateness="2 days")
        late.append(rs.run_available(counts, f"{base}/out", f"{base}/checkpoint"))
    assert late == [0, 0, 0, 1]
    got = sorted(
        (r["window_start"].replace(tzinfo=None), r["readings"], r["anomalies"])
        for r in spark.read.parquet(f"{base}/out").collect()
    )
    assert got == [(T0, 2, 1), (T0 + dt.timedelta(hours=1), 1, 1)]


def test_flags_and_dedupe_across_batches(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = dt.datetime(2024, 3, 10, 0, 0), dt.datetime(2024, 3, 10, 0, 5)
    copy = _reading(2, 0.2, 9, first)
    _land(
        spark,
        f"{base}/landing",
        [[_reading(1, 0.1, 0, first), copy], [copy, _reading(3, 0.3, 6, second)], [copy]],
    )
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = rs.readings_stream(spark, f"{base}/landing/*", schema)
    deduped = rs.dedupe_stream(stream, C.id_col, "ingested_at").select(C.id_col)
    rs.run_available(deduped, f"{base}/dedupe", f"{base}/dedupe_checkpoint")
    assert sorted(r[0] for r in spark.read.parquet(f"{base}/dedupe").collect()) == [1, 2, 3]

    scaler, kmeans = _models(spark)
    flags = rs.flag_stream(rs.readings_stream(spark, f"{base}/landing/*", schema), scaler, kmeans, C)
    rs.run_available(flags, f"{base}/flags", f"{base}/flags_checkpoint")
    got = sorted((r[C.id_col], r["distance_from_centroid"]) for r in spark.read.parquet(f"{base}/flags").collect())
    assert got == [(2, 9.0), (2, 9.0), (2, 9.0), (3, 6.0)]
