"""Turbine health jobs over a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame:

* ``turbine_health_trend``: per turbine and week, how many records the
  per-turbine models flag, to spot turbines that degrade over time.
* ``sensor_drift``: per turbine and model feature, each month's mean
  against the turbine's first month, to spot slowly drifting sensors.
* ``anomaly_episodes``: consecutive flagged records of a turbine merged
  into one episode with start, end, length and peak distance.
* ``curtailed_days``: days on which a turbine's reactive power sat near
  zero for most of its high-wind records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gustline.config import DetectionConfig
from gustline.functions.time import parse_reading_time
from gustline.operators import health
from gustline.plans.detection import fit_per_entity
from gustline.sources.tables import read_readings

CONFIG = DetectionConfig()
WIND = "wind_speed_3_avg"
REACTIVE = "reactive_power_27_avg"
# A valid reading time in DuckDB: trimmed text of the exact shape, parsed
# strictly (try_strptime gives null for impossible dates).
READING_TIME_SQL = (
    "CASE WHEN regexp_full_match(trim(time_stamp), '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(replace(trim(time_stamp), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)


def scored_with_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model rows scored by their turbine's model, with the reading time."""
    c = CONFIG
    scored = fit_per_entity(read_readings(spark, tables_dir), c, keep=[c.time_col]).scored
    return scored.withColumn("ts", parse_reading_time(c.time_col))


def turbine_health_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly records, anomalies and anomaly rate per turbine."""
    c = CONFIG
    return health.weekly_anomaly_rate(scored_with_time(spark, tables_dir), c.entity_col, c.id_col, c.threshold)


def sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean of each model feature per turbine and its change
    against the turbine's first month."""
    c = CONFIG
    readings = read_readings(spark, tables_dir).select(
        c.id_col, c.entity_col, parse_reading_time(c.time_col).alias("ts"), *c.features
    )
    return health.monthly_drift(readings, c.entity_col, c.id_col, c.features)


SENSOR_DRIFT_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(time_stamp), '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}')
                   THEN try_strptime(replace(trim(time_stamp), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
    FROM turbine_readings) WHERE ts IS NOT NULL),
long AS ({" UNION ALL ".join(
    f"SELECT windmill_id, CAST(date_trunc('month', ts) AS DATE) AS month, '{f}' AS feature, "
    f"CASE WHEN isfinite({f}) THEN {f} END AS v FROM r"
    for f in CONFIG.features)}),
m AS (SELECT windmill_id, feature, month, count(v) AS n, avg(v) AS mean
      FROM long GROUP BY windmill_id, feature, month HAVING count(v) > 0),
f AS (SELECT *, first_value(month) OVER (PARTITION BY windmill_id, feature ORDER BY month) AS first_month,
             first_value(mean) OVER (PARTITION BY windmill_id, feature ORDER BY month) AS first_month_mean
      FROM m)
SELECT windmill_id, feature, month, n AS "values", mean, first_month, first_month_mean,
       mean - first_month_mean AS change,
       CASE WHEN first_month_mean <> 0 THEN (mean - first_month_mean) / abs(first_month_mean) END AS relative_change
FROM f"""


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive flagged records per turbine."""
    c = CONFIG
    return health.anomaly_episodes(scored_with_time(spark, tables_dir), c.entity_col, c.id_col, c.threshold)


def curtailed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turbine days with reactive power below 0.2 for at least half of at
    least six records at 11 to 24 m/s wind."""
    c = CONFIG
    readings = read_readings(spark, tables_dir).select(
        c.id_col, c.entity_col, parse_reading_time(c.time_col).alias("ts"), WIND, REACTIVE
    )
    return health.curtailed_days(readings, c.entity_col, c.id_col, WIND, REACTIVE).select(
        c.entity_col, "day", "high_wind_readings", "low_reactive_readings", "low_reactive_share"
    )


CURTAILED_DAYS_SQL = f"""WITH r AS (
  SELECT DISTINCT windmill_id, reading_id, ts, {WIND} AS w, {REACTIVE} AS q FROM (
    SELECT *, {READING_TIME_SQL} AS ts FROM turbine_readings) WHERE ts IS NOT NULL),
d AS (
  SELECT windmill_id, CAST(ts AS DATE) AS day, count(*) AS high_wind_readings,
         count(*) FILTER (WHERE q < 0.2) AS low_reactive_readings
  FROM r WHERE isfinite(w) AND isfinite(q) AND w >= 11 AND w <= 24
  GROUP BY windmill_id, CAST(ts AS DATE))
SELECT *, low_reactive_readings / high_wind_readings AS low_reactive_share FROM d
WHERE high_wind_readings >= 6 AND low_reactive_readings / high_wind_readings >= 0.5"""
