"""Jobs that tell usable records from others and find turbines out of condition.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame:

* ``clean_readings``: every record once, clean or with the reason it was held back.
* ``power_curve_deviation``: records with far less power than their turbine
  usually gives at that wind speed.
* ``gearbox_overheating``: records with a gearbox far hotter than wind, power
  and outside temperature explain.
* ``backtest_detection``: how many later readings the models of the earlier
  ones flag, to see whether detection holds on unseen data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.functions.time import parse_reading_time
from gustline.operators.cleaning import with_reason
from gustline.operators.expected import above_expected, below_curve
from gustline.operators.features import model_rows
from gustline.operators.sampling import time_at_share
from gustline.plans.detection import fit_per_entity
from gustline.plans.health_jobs import READING_TIME_SQL
from gustline.session import fresh_path, write_parts
from gustline.sources.tables import read_readings

CONFIG = DetectionConfig()
WIND, POWER, OUTSIDE, GEARBOX = "wind_speed_3_avg", "power_29_avg", "sensor_0_avg", "sensor_18_avg"


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table and the quarantine; list all records with their reason.

    Both are written in one pass: the folder ``part=clean`` has the columns of
    the readings and ``ts``, ``part=quarantine`` also says the reason (which is
    an empty column in the clean table).
    """
    c = CONFIG
    path = fresh_path(spark, "clean_readings")
    rows = with_reason(read_readings(spark, tables_dir), c.id_col, c.entity_col, c.time_col, "ingested_at", c.features)
    part = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    write_parts(rows.withColumn("part", part), path, "part", 2)
    return spark.read.schema(rows.schema).parquet(path).select(c.id_col, c.entity_col, "ts", "reason")


CLEAN_READINGS_SQL = f"""WITH r AS (SELECT DISTINCT ON (reading_id) *, {READING_TIME_SQL} AS ts FROM turbine_readings),
n AS (SELECT *, row_number() OVER (PARTITION BY windmill_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS place FROM r)
SELECT reading_id, windmill_id, ts, CASE WHEN ts IS NULL THEN 'invalid_time' WHEN place > 1 THEN 'superseded'
  WHEN NOT ({" AND ".join(f"coalesce(isfinite({f}), false)" for f in CONFIG.features)}) THEN 'invalid_feature' END AS reason
FROM n"""


def power_curve_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records far below their turbine's own power curve."""
    c = CONFIG
    rows = below_curve(read_readings(spark, tables_dir), c.entity_col, WIND, POWER, [c.id_col, c.time_col])
    return rows.select(
        c.id_col, c.entity_col, c.time_col, F.col("bin").alias("wind_bin"), POWER, F.col("curve").alias("curve_power"), "shortfall"
    )


POWER_CURVE_DEVIATION_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (reading_id) *, floor({WIND} * 2) / 2 AS wind_bin FROM turbine_readings
  WHERE isfinite({WIND}) AND isfinite({POWER})),
q AS (SELECT windmill_id, wind_bin, quantile_cont({POWER}, 0.25) AS q1, quantile_cont({POWER}, 0.5) AS curve_power,
             quantile_cont({POWER}, 0.75) AS q3 FROM r GROUP BY ALL)
SELECT reading_id, windmill_id, time_stamp, wind_bin, {POWER}, curve_power, curve_power - {POWER} AS shortfall
FROM r JOIN q USING (windmill_id, wind_bin) WHERE q1 - 3 * (q3 - q1) - {POWER} > 0.000001"""


def gearbox_overheating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose gearbox is far hotter than its turbine's own fit expects."""
    c = CONFIG
    readings = read_readings(spark, tables_dir)
    rows = above_expected(readings, c.entity_col, [WIND, POWER, OUTSIDE], GEARBOX, [c.id_col, c.time_col], c.threshold)
    return rows.select(
        c.id_col, c.entity_col, c.time_col, GEARBOX, F.col("expected").alias("expected_temperature"), "excess", "score"
    )


def backtest_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit each turbine on the first 70% of its readings and flag all of them."""
    c = CONFIG
    readings = read_readings(spark, tables_dir).withColumn("ts", parse_reading_time(c.time_col)).where("ts is not null")
    rows = model_rows(readings, c.features, keep=[c.id_col, c.entity_col, "ts"])
    rows = rows.join(time_at_share(rows, c.entity_col, "ts", 7, 10), c.entity_col).persist()
    old = F.col("ts") < F.col("cut_time")
    count = lambda cond, name: F.count_if(cond).alias(name)
    sizes = rows.groupBy(c.entity_col, "cut_time").agg(count(old, "history_rows"), count(~old, "new_rows"))
    models = fit_per_entity(rows.where(old), c)
    scored = models.kmeans.assign(models.scaler.transform(rows, c.broadcast_rows))
    far = F.col("distance_from_centroid") > c.threshold
    flagged = scored.groupBy(c.entity_col).agg(count(far & old, "history_anomalies"), count(far & ~old, "new_anomalies"))
    return sizes.join(flagged, c.entity_col, "left")
