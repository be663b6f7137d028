"""Profiling jobs: the tables behind the box plot, scatter plot and trend view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.operators import cleaning, profiles
from gustline.operators.sampling import positions, sample_n
from gustline.session import saved_path
from gustline.sources.saved import new_attempt
from gustline.sources.tables import read_readings

CONFIG = DetectionConfig()
ENTITY = CONFIG.entity_col
ID = CONFIG.id_col
BOX_COL = "sensor_2_avg"
WIND = "wind_speed_3_avg"
REACTIVE = "reactive_power_27_avg"
SAMPLE_SIZE = 500


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor 2 per turbine: n, exact quartiles, whiskers and outlier count."""
    return profiles.box_stats(read_readings(spark, tables_dir), BOX_COL, [ENTITY])


BOX_STATS_SQL = f"""WITH v AS (SELECT windmill_id, {BOX_COL} AS v FROM turbine_readings WHERE isfinite({BOX_COL})),
q AS (SELECT windmill_id, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY windmill_id),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.windmill_id, n, q1, median, q3,
       min(v) FILTER (WHERE v >= lf) AS whisker_low, max(v) FILTER (WHERE v <= uf) AS whisker_high,
       count(*) FILTER (WHERE v < lf OR v > uf) AS outliers
FROM f JOIN v USING (windmill_id) GROUP BY f.windmill_id, n, q1, median, q3"""


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor 2 readings beyond their turbine's box-plot fences."""
    return profiles.box_outliers(read_readings(spark, tables_dir), BOX_COL, [ENTITY], keep=[ID])


BOX_OUTLIERS_SQL = f"""WITH v AS (SELECT reading_id, windmill_id, {BOX_COL} FROM turbine_readings WHERE isfinite({BOX_COL})),
q AS (SELECT windmill_id, quantile_cont({BOX_COL}, 0.25) AS q1, quantile_cont({BOX_COL}, 0.75) AS q3
      FROM v GROUP BY windmill_id)
SELECT reading_id, windmill_id, {BOX_COL} FROM v JOIN q USING (windmill_id)
WHERE {BOX_COL} < q1 - 1.5 * (q3 - q1) OR {BOX_COL} > q3 + 1.5 * (q3 - q1)"""


def box_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate sensor 2 quartiles per turbine from a bounded-memory sketch."""
    return profiles.approx_quantiles(
        read_readings(spark, tables_dir), BOX_COL, [ENTITY], [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    )


def scatter_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts on a 50 x 50 grid of wind speed against reactive power."""
    return profiles.density_2d(read_readings(spark, tables_dir), WIND, REACTIVE, 50)


def trend_sample(readings: DataFrame, n: int = SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """Exactly ``n`` clean readings (distinct records), ordered by time."""
    pool = cleaning.clean_trend_rows(readings, ID, ENTITY, WIND, REACTIVE)
    picked = sample_n(pool, ID, n, seed, distinct_ids=True)
    return positions(picked, [F.col("ts"), F.col(ID)]).select(
        "position", ID, ENTITY, "ts", "time_stamp_numeric", WIND, REACTIVE
    )


def sample_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """500 clean readings drawn repeatably without replacement, by time."""
    return trend_sample(read_readings(spark, tables_dir))


def profile_farm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiling job: scatter grid, sensor 2 box table and trend sample,
    each saved under the shared work folder.  Returns one row per saved
    table with its path and row count."""
    readings = read_readings(spark, tables_dir)
    base = saved_path(spark, "profile_farm", tables_dir)
    outputs = {
        "scatter_density": profiles.density_2d(readings, WIND, REACTIVE, 50),
        "box_stats": profiles.box_stats(readings, BOX_COL, [ENTITY]),
        "sample_trend": trend_sample(readings),
    }
    rows = []
    for name, df in outputs.items():
        path = new_attempt(f"{base}/{name}")
        df.write.parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "output string, path string, rows bigint")
