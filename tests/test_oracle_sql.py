"""Jobs whose result plain SQL can state, compared with DuckDB."""

import os

import pytest

from gustline.plans import cleaning_jobs as cj
from gustline.plans import condition_jobs as dj
from gustline.plans import health_jobs as hj
from gustline.plans import profile_jobs as pj
from helpers import duck, duck_rows, spark_rows

CASES = [
    (cj.parse_timestamp, cj.PARSE_TIMESTAMP_SQL),
    (cj.epoch_seconds_job, cj.EPOCH_SECONDS_SQL),
    (cj.drop_missing, cj.DROP_MISSING_SQL),
    (cj.clean_trend_rows, cj.CLEAN_TREND_ROWS_SQL),
    (cj.project_report, cj.PROJECT_REPORT_SQL),
    (cj.filter_entity, cj.FILTER_ENTITY_SQL),
    (cj.distinct_entities, cj.DISTINCT_ENTITIES_SQL),
    (cj.dedupe_readings, cj.DEDUPE_READINGS_SQL),
    (cj.merge_late_readings, cj.MERGE_LATE_READINGS_SQL),
    (cj.missing_value_profile, cj.MISSING_VALUE_PROFILE_SQL),
    (cj.entity_feature_summary, cj.ENTITY_FEATURE_SUMMARY_SQL),
    (cj.daily_feature_trend, cj.DAILY_FEATURE_TREND_SQL),
    (cj.reporting_gaps, cj.REPORTING_GAPS_SQL),
    (cj.operating_window_violations, cj.OPERATING_WINDOW_VIOLATIONS_SQL),
    (pj.box_stats, pj.BOX_STATS_SQL),
    (pj.box_outliers, pj.BOX_OUTLIERS_SQL),
    (hj.sensor_drift, hj.SENSOR_DRIFT_SQL),
    (hj.curtailed_days, hj.CURTAILED_DAYS_SQL),
    (dj.clean_readings, dj.CLEAN_READINGS_SQL),
    (dj.power_curve_deviation, dj.POWER_CURVE_DEVIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    got = job(spark, tables)
    expected = duck_rows(duck(tables), sql)
    assert spark_rows(got) == expected
