"""Structured Streaming jobs over arriving readings and raw files.

Sources are folders that receive files (Parquet batches of readings, or
raw CSV exports).  Every job writes through a checkpointed sink, so after
a stop it resumes where it left off: each input file is processed once and
each output row is committed once.  State is bounded by watermarks on
event time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.config import DetectionConfig
from gustline.functions.time import parse_reading_time
from gustline.operators.anomalies import anomalies
from gustline.operators.features import ScalerModel, model_rows, scaled_names
from gustline.operators.kmeans import KMeansModel
from gustline.plans.detection import FittedModels


def readings_stream(spark: SparkSession, source_dir: str, schema: T.StructType) -> DataFrame:
    """Readings arriving as Parquet files in ``source_dir``.

    All files that have arrived form one batch: the files of one delivery
    carry no order among themselves, so splitting them over batches could
    move a watermark past rows that are still to be read.
    """
    return spark.readStream.schema(schema).parquet(source_dir)


def run_available(df: DataFrame, sink_dir: str, checkpoint_dir: str, mode: str = "append") -> int:
    """Process everything that has arrived, commit it to a Parquet sink and
    stop.  Rerunning with the same checkpoint picks up only new files.

    Returns the number of rows that came later than the watermark allows and
    were left out, and logs a warning if there are any.
    """
    query = (
        df.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    late = sum(int(s["numRowsDroppedByWatermark"]) for p in query.recentProgress for s in p["stateOperators"])
    if late:
        logging.getLogger(__name__).warning("%d rows arrived too late for %s", late, sink_dir)
    return late


def dedupe_stream(stream: DataFrame, id_col: str, arrival_col: str, lateness: str = "1 hour") -> DataFrame:
    """Pass each record on once.

    Copies of a record share its id and arrival time, so the arrival time is
    part of the key and the watermark on it lets Spark drop state for
    records older than ``lateness``; state stays bounded by arrival time.
    A wall-clock ``timestamp_ntz`` is read as UTC for the watermark.
    """
    timed = stream.withColumn("_arrival", F.col(arrival_col).cast("timestamp"))
    return timed.withWatermark("_arrival", lateness).dropDuplicates([id_col, "_arrival"]).drop("_arrival")


@dataclass
class SavedModels:
    """Per-turbine scaler and centroids, saved as tables before streaming."""

    scaler_path: str
    centroids_path: str
    config: DetectionConfig

    @staticmethod
    def save(models: FittedModels, base: str) -> SavedModels:
        """Write both tables below ``base``, which must not exist yet."""
        scaler_path, centroids_path = f"{base}/scaler", f"{base}/centroids"
        models.scaler.table.write.parquet(scaler_path)
        models.kmeans.centroids.write.parquet(centroids_path)
        return SavedModels(scaler_path, centroids_path, models.config)

    def load(self, spark: SparkSession) -> tuple[ScalerModel, KMeansModel]:
        c = self.config
        by = [c.entity_col]
        scaler_table = spark.read.parquet(self.scaler_path)
        centroids = spark.read.parquet(self.centroids_path)
        groups = scaler_table.count()
        scaler = ScalerModel(table=scaler_table, by=by, features=list(c.features), groups=groups)
        kmeans = KMeansModel(
            centroids=centroids,
            by=by,
            dims=scaled_names(c.features),
            k=c.k,
            groups=groups,
            rounds=0,
            broadcast_rows=c.broadcast_rows,
        )
        return scaler, kmeans


def score_stream(stream: DataFrame, scaler: ScalerModel, kmeans: KMeansModel, config: DetectionConfig) -> DataFrame:
    """Scale each arriving model row by its turbine's deviations and assign
    it to the nearest saved centroid (a stream-static join to small model
    tables)."""
    c = config
    rows = model_rows(stream, c.features, keep=[c.id_col, c.entity_col, c.time_col])
    scaled = scaler.transform(rows, c.broadcast_rows)
    return kmeans.assign(scaled)


def flag_stream(stream: DataFrame, scaler: ScalerModel, kmeans: KMeansModel, config: DetectionConfig) -> DataFrame:
    """Arriving readings whose distance to their centroid exceeds the threshold."""
    c = config
    scored = score_stream(stream, scaler, kmeans, config)
    return anomalies(scored, c.threshold).select(c.id_col, c.entity_col, "distance_from_centroid")


def windowed_anomaly_counts(
    stream: DataFrame,
    scaler: ScalerModel,
    kmeans: KMeansModel,
    config: DetectionConfig,
    window: str = "1 hour",
    lateness: str = "32 days",
) -> DataFrame:
    """Readings and anomalies per turbine and reading-time window.

    The watermark on reading time bounds how late a reading may arrive and
    still count; a window is emitted once the watermark passes its end.  A
    reading within ``lateness`` of the latest reading time always counts;
    a later one is dropped, judged (as Spark does) against the watermark of
    the micro-batch before the one it arrives in.
    """
    c = config
    scored = score_stream(stream, scaler, kmeans, config).withColumn("ts", parse_reading_time(c.time_col))
    timed = scored.where(F.col("ts").isNotNull()).withColumn("ts", F.col("ts").cast("timestamp"))
    counts = (
        timed.withWatermark("ts", lateness)
        .groupBy(c.entity_col, F.window("ts", window).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("distance_from_centroid") > c.threshold, 1)).alias("anomalies"),
        )
    )
    return counts.select(
        c.entity_col,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "readings",
        "anomalies",
    )
