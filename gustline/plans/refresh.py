"""Saved anomaly reports brought up to date turbine by turbine.

The report table keeps, beside its anomalies, how many readings of each
turbine it was made from and a checksum of their values.  A refresh redoes
only turbines whose readings differ; the others' rows are carried over.
With other settings every turbine is redone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.operators.anomalies import anomalies
from gustline.plans.detection import fit_per_entity
from gustline.plans.report_jobs import made_from
from gustline.session import written
from gustline.sources.saved import latest_complete, new_attempt, write_manifest


def refresh_reports(readings: DataFrame, path: str, config: DetectionConfig = DetectionConfig()) -> tuple[DataFrame, DataFrame]:
    """Bring the reports at ``path`` up to date with ``readings``.

    Returns the anomalies of all turbines (turbine, features, distance) and
    one row per turbine: ``rows``, ``rows_before`` (0 if new), ``redone`` and
    ``anomalies``.  Repeated readings count each time; turbines that no
    longer have readings leave the report.  Without any change nothing is
    written.
    """
    c, spark = config, readings.sparkSession
    entity, columns = c.entity_col, [c.entity_col, *c.features, "distance_from_centroid"]
    values = F.xxhash64(c.id_col, *c.features).cast("decimal(38,0)")
    present = readings.groupBy(entity).agg(F.count(F.lit(1)).alias("rows"), F.sum(values).cast("string").alias("checksum"))
    settings = made_from({}, c, "threshold")
    before = latest_complete(spark, path, settings)
    if before is None:
        turbines = present.select("*", F.lit(0).cast("long").alias("rows_before"), F.lit(True).alias("redone"))
    else:
        known = spark.read.parquet(f"{before}/part=turbines").select(
            entity, F.col("rows").alias("rows_before"), F.col("checksum").alias("checksum_before")
        )
        same = F.col("checksum").eqNullSafe(F.col("checksum_before")) & F.col("rows").eqNullSafe(F.col("rows_before"))
        turbines = present.join(known, entity, "full").select(
            entity, "rows", "checksum", F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"), (~same).alias("redone")
        )
    turbines = written(turbines, "turbines")
    changed = turbines.where("redone")
    if before is None or not changed.isEmpty():
        target = new_attempt(path)
        models = fit_per_entity(readings.join(changed.select(entity), entity, "left_semi"), c)
        rows = anomalies(models.scored, c.threshold).select(columns)
        if before is not None:
            earlier = spark.read.schema(rows.schema).parquet(f"{before}/part=anomalies")
            rows = rows.unionByName(earlier.join(turbines.where("not redone"), entity, "left_semi"))
        counts = turbines.where("rows is not null").select(entity, "rows", "checksum")
        both = rows.withColumn("part", F.lit("anomalies")).unionByName(counts.withColumn("part", F.lit("turbines")), allowMissingColumns=True)
        both.write.partitionBy("part").parquet(target)
        write_manifest(spark, target, settings)
        models.release()
        before = target
    report = spark.read.parquet(before).where("part = 'anomalies'").select(columns)
    found = report.groupBy(entity).agg(F.count(F.lit(1)).alias("anomalies"))
    summary = turbines.where("rows is not null").join(found, entity, "left").select(
        entity, "rows", "rows_before", "redone", F.coalesce("anomalies", F.lit(0)).cast("long").alias("anomalies")
    )
    return report, summary
