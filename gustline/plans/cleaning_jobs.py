"""Cleaning and profiling jobs over the readings of a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Where
a job's result can be stated in plain SQL, the statement sits beside it as
a constant (``*_SQL``) over a view named ``turbine_readings``; the tests run
it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.functions.numbers import is_missing
from gustline.functions.time import epoch_seconds, parse_reading_time
from gustline.operators import cleaning, profiles
from gustline.session import fresh_path
from gustline.sources.tables import read_readings

CONFIG = DetectionConfig()
ENTITY = CONFIG.entity_col
ID = CONFIG.id_col
WIND = "wind_speed_3_avg"
REACTIVE = "reactive_power_27_avg"
FILTER_ENTITY_VALUE = "comma_0"

# A valid reading time in DuckDB: trimmed text of the exact shape, parsed
# strictly (try_strptime gives null for impossible dates).
_TS_SQL = (
    "CASE WHEN regexp_full_match(trim(time_stamp), '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(replace(trim(time_stamp), 'T', ' '), '%Y-%m-%d %H:%M:%S') END"
)


def parse_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading-time text and its parsed time (null when invalid)."""
    r = read_readings(spark, tables_dir)
    return r.select(ID, "time_stamp", parse_reading_time("time_stamp").alias("ts"))


PARSE_TIMESTAMP_SQL = f"SELECT reading_id, time_stamp, {_TS_SQL} AS ts FROM turbine_readings"


def epoch_seconds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds since the Unix epoch of each reading's time (null when invalid)."""
    r = read_readings(spark, tables_dir)
    return r.select(ID, epoch_seconds(parse_reading_time("time_stamp")).alias("time_stamp_numeric"))


EPOCH_SECONDS_SQL = f"SELECT reading_id, CAST(epoch_us({_TS_SQL}) AS DOUBLE) / 1e6 AS time_stamp_numeric FROM turbine_readings"


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose wind speed and reactive power are both present."""
    r = read_readings(spark, tables_dir).select(ID, ENTITY, WIND, REACTIVE)
    return cleaning.drop_missing(r, [WIND, REACTIVE])


DROP_MISSING_SQL = f"""SELECT reading_id, windmill_id, {WIND}, {REACTIVE} FROM turbine_readings
WHERE {WIND} IS NOT NULL AND NOT isnan({WIND}) AND {REACTIVE} IS NOT NULL AND NOT isnan({REACTIVE})"""


def clean_trend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings fit for the time trend: valid time and both values present."""
    return cleaning.clean_trend_rows(read_readings(spark, tables_dir), ID, ENTITY, WIND, REACTIVE)


CLEAN_TREND_ROWS_SQL = f"""SELECT reading_id, windmill_id, ts, CAST(epoch_us(ts) AS DOUBLE) / 1e6 AS time_stamp_numeric,
       {WIND}, {REACTIVE}
FROM (SELECT *, {_TS_SQL} AS ts FROM turbine_readings)
WHERE ts IS NOT NULL AND {WIND} IS NOT NULL AND NOT isnan({WIND})
  AND {REACTIVE} IS NOT NULL AND NOT isnan({REACTIVE})"""


def project_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings projected to the report layout: turbine and five features."""
    return cleaning.project(read_readings(spark, tables_dir), [ENTITY, *CONFIG.features])


PROJECT_REPORT_SQL = f"SELECT windmill_id, {', '.join(CONFIG.features)} FROM turbine_readings"


def filter_entity(spark: SparkSession, tables_dir: str, value: str = FILTER_ENTITY_VALUE) -> DataFrame:
    """All readings of one turbine (by default the test turbine comma_0)."""
    r = read_readings(spark, tables_dir)
    cols = [ID, ENTITY, "time_stamp", *CONFIG.features, "ingested_at"]
    return cleaning.for_entity(r, ENTITY, value).select(*cols)


FILTER_ENTITY_SQL = f"""SELECT reading_id, windmill_id, time_stamp, {', '.join(CONFIG.features)}, ingested_at
FROM turbine_readings WHERE windmill_id = '{FILTER_ENTITY_VALUE}'"""


def distinct_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The turbines present in the readings."""
    return cleaning.entities(read_readings(spark, tables_dir), ENTITY)


DISTINCT_ENTITIES_SQL = "SELECT DISTINCT windmill_id FROM turbine_readings"


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered record: repeated deliveries removed."""
    return cleaning.dedupe_records(read_readings(spark, tables_dir), ID)


DEDUPE_READINGS_SQL = "SELECT DISTINCT * FROM turbine_readings"


def merge_late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the readings by (turbine, reading time): the latest arrival wins.

    The merged table is written to the shared work folder and read back, as
    a table a later batch would be merged into.
    """
    r = read_readings(spark, tables_dir)
    batch = r.withColumn("ts", parse_reading_time("time_stamp")).where(F.col("ts").isNotNull())
    merged = cleaning.upsert_latest(None, batch, [ENTITY, "ts"], ["ingested_at", ID])
    path = fresh_path(spark, "merge_late_readings")
    merged.write.parquet(path)
    return spark.read.parquet(path).select(*r.columns, "ts")


MERGE_LATE_READINGS_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY windmill_id, ts ORDER BY ingested_at DESC, reading_id DESC) AS rn
  FROM (SELECT *, {_TS_SQL} AS ts FROM turbine_readings) WHERE ts IS NOT NULL)
WHERE rn = 1"""


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and feature: rows and counts of null, NaN and infinite values."""
    return profiles.missing_profile(read_readings(spark, tables_dir), [ENTITY], CONFIG.features)


MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT windmill_id, '{f}' AS feature, count(*) AS rows,
       count(*) FILTER (WHERE {f} IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan({f})) AS nan_values,
       count(*) FILTER (WHERE isinf({f})) AS inf_values
FROM turbine_readings GROUP BY windmill_id"""
    for f in CONFIG.features
)


def entity_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and feature: finite count, mean, std, min and max."""
    return profiles.feature_summary(read_readings(spark, tables_dir), [ENTITY], CONFIG.features)


ENTITY_FEATURE_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT windmill_id, '{f}' AS feature,
       count(v) AS finite_values, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max
FROM (SELECT windmill_id, CASE WHEN isfinite({f}) THEN {f} END AS v FROM turbine_readings)
GROUP BY windmill_id"""
    for f in CONFIG.features
)


def daily_feature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and day: readings and mean wind speed and reactive power."""
    return profiles.daily_trend(read_readings(spark, tables_dir), ENTITY, WIND, REACTIVE)


DAILY_FEATURE_TREND_SQL = f"""SELECT windmill_id, CAST(ts AS DATE) AS day, count(*) AS readings,
       avg(CASE WHEN isfinite({WIND}) THEN {WIND} END) AS mean_wind_speed,
       avg(CASE WHEN isfinite({REACTIVE}) THEN {REACTIVE} END) AS mean_reactive_power
FROM (SELECT *, {_TS_SQL} AS ts FROM turbine_readings) WHERE ts IS NOT NULL
GROUP BY windmill_id, CAST(ts AS DATE)"""


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of more than ten minutes in which a turbine sent no reading."""
    return profiles.reporting_gaps(read_readings(spark, tables_dir), ENTITY, 600).select(
        ENTITY, "gap_start", "gap_end", "gap_seconds"
    )


REPORTING_GAPS_SQL = f"""SELECT windmill_id, gap_start, gap_end, gap_seconds FROM (
  SELECT windmill_id, lag(ts) OVER (PARTITION BY windmill_id ORDER BY ts) AS gap_start, ts AS gap_end,
         date_diff('second', lag(ts) OVER (PARTITION BY windmill_id ORDER BY ts), ts) AS gap_seconds
  FROM (SELECT DISTINCT windmill_id, {_TS_SQL} AS ts FROM turbine_readings) WHERE ts IS NOT NULL)
WHERE gap_seconds > 600"""


def operating_window_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with reactive power below 0.2 at wind speeds of 11 to 24 m/s."""
    r = read_readings(spark, tables_dir)
    w, q = F.col(WIND), F.col(REACTIVE)
    cond = ~is_missing(w) & ~is_missing(q) & (q < 0.2) & (w >= 11) & (w <= 24)
    return r.where(cond).select(ID, ENTITY, "time_stamp", WIND, REACTIVE)


OPERATING_WINDOW_VIOLATIONS_SQL = f"""SELECT reading_id, windmill_id, time_stamp, {WIND}, {REACTIVE}
FROM turbine_readings
WHERE NOT isnan({WIND}) AND NOT isnan({REACTIVE}) AND {REACTIVE} < 0.2 AND {WIND} >= 11 AND {WIND} <= 24"""
