"""Expected gearbox temperatures against NumPy's least squares."""

import datetime
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.errors import AnalysisException

from gustline.operators.expected import with_expected
from gustline.plans import condition_jobs as dj
from gustline.plans.file_jobs import ingest_folders
from gustline.plans.ingestion import NoInputFiles
from gustline.session import write_parts


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gearbox_overheating_matches_least_squares(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    cols = [dj.WIND, dj.POWER, dj.OUTSIDE, dj.GEARBOX]
    rows = duckdb.sql(
        f"SELECT DISTINCT ON (reading_id) reading_id, windmill_id, {', '.join(cols)} "
        f"FROM read_parquet('{tables}/turbine_readings.parquet') WHERE {' AND '.join(f'isfinite({c})' for c in cols)}"
    ).df()
    want = {}
    for _, g in rows.groupby("windmill_id"):
        x, y = g[cols[:3]].to_numpy(), g[dj.GEARBOX].to_numpy()
        x = np.column_stack((np.ones(len(x)), x - x.mean(axis=0)))
        excess = y - x @ np.linalg.lstsq(x, y, rcond=1e-9)[0]
        spread = excess.std(ddof=1) if len(y) > 1 else np.inf
        want |= {i: e / spread for i, e in zip(g["reading_id"], excess) if e > max(5.25 * spread, 1e-6)}
    got = {r["reading_id"]: r["score"] for r in dj.gearbox_overheating(spark, tables).collect()}
    assert got == pytest.approx(want)


def test_expected_value_with_constant_and_collinear_inputs(spark):
    rows = [("t", 4.0, float(i), 2.0 * i + 1, 3.0 * i - 7) for i in range(20)] + [("one", 1.0, 2.0, 3.0, 4.0)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, y double")
    got = with_expected(df, "g", ["a", "b", "c"], "y").collect()
    assert len(got) == 21
    assert [r["expected"] for r in got] == pytest.approx([r["y"] for r in got])


def test_backtest_cuts_each_turbine_at_seven_tenths(spark, small_dir):
    got = {r["windmill_id"]: r for r in dj.backtest_detection(spark, small_dir).collect()}
    finite = " AND ".join(f"isfinite({f})" for f in dj.CONFIG.features)
    times = duckdb.sql(
        f"SELECT windmill_id, list(ts ORDER BY ts) FROM (SELECT *, {dj.READING_TIME_SQL} AS ts "
        f"FROM read_parquet('{small_dir}/turbine_readings.parquet')) WHERE ts IS NOT NULL AND {finite} GROUP BY 1"
    ).fetchall()
    assert len(got) == len(times)
    for turbine, ts in times:
        r, cut = got[turbine], ts[7 * len(ts) // 10]
        old = sum(t < cut for t in ts)
        assert (r["cut_time"], r["history_rows"], r["new_rows"]) == (cut, old, len(ts) - old)
        assert (r["history_anomalies"] is None) == (old == 0)


def test_folder_ingest_reads_files_in_nested_farm_folders(spark, tmp_path):
    # Made-up exports: one good file, one in a subfolder and one with another name.
    folder = tmp_path / "north" / "data sets"
    (folder / "sub").mkdir(parents=True)
    farms = spark.createDataFrame([("N", "north/data sets", "comma_", ".csv")], "farm_name string, folder string, file_prefix string, file_suffix string")
    with pytest.raises(NoInputFiles):
        ingest_folders(spark, str(tmp_path), farms)
    for name in ("comma_1.csv", "sub/comma_2.csv", "Comma_3.csv"):
        (folder / name).write_text("time_stamp,sensor_0_avg\n2022-01-01 00:00:00,1.5\n")
    rows = ingest_folders(spark, str(tmp_path), farms).collect()
    assert [tuple(r) for r in rows] == [("N", "comma_1", "2022-01-01 00:00:00", 1.5)]


def _written_records(spark, tmp_path, rows):
    """Run clean_readings on made-up readings; give its result, by id, and the folder it wrote."""
    schema = "reading_id long, windmill_id string, time_stamp string, ingested_at timestamp_ntz, " + ", ".join(f"{f} double" for f in dj.CONFIG.features)
    day = datetime.datetime(2023, 1, 1)
    rows = [(i, turbine, time, day + datetime.timedelta(days=arrival), value, *[1.0] * 4) for i, turbine, time, arrival, value in rows]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "turbine_readings.parquet"))
    got = dj.clean_readings(spark, str(tmp_path))
    return sorted((r["reading_id"], r["reason"]) for r in got.collect()), {os.path.dirname(f) for f in got.inputFiles()}


def test_clean_readings_writes_both_tables_side_by_side(spark, tmp_path):
    noon, later = "2023-01-01 12:00:00", "2023-01-01 12:10:00"
    found, folders = _written_records(spark, tmp_path, [
        (1, "a", noon, 0, 1.0), (2, "a", noon, 1, 2.0), (2, "a", noon, 1, 2.0),
        (3, "a", later, 0, math.nan), (4, "a", later, 1, None),
        (5, None, noon, 0, 1.0), (6, None, noon, 0, 1.0), (7, "b", None, 0, 1.0), (7, "b", None, 0, 1.0), (8, "b", "bad", 0, math.inf),
    ])
    assert found == [
        (1, "superseded"), (2, None), (3, "superseded"), (4, "invalid_feature"),
        (5, "superseded"), (6, None), (7, "invalid_time"), (8, "invalid_time"),
    ]
    path, = {os.path.dirname(f) for f in folders}
    assert folders == {f"{path}/part=clean", f"{path}/part=quarantine"}
    clean, held = (spark.read.parquet(f"{path}/part={part}") for part in ("clean", "quarantine"))
    readings = spark.read.parquet(str(tmp_path / "turbine_readings.parquet"))
    assert clean.columns == held.columns == [*readings.columns, "ts", "reason"]
    assert sorted((r["reading_id"], r["reason"]) for r in clean.collect()) == [(2, None), (6, None)]
    assert held.count() == 6 and held.where("reason is null").isEmpty()


def test_clean_readings_of_an_empty_table(spark, tmp_path):
    assert _written_records(spark, tmp_path, []) == ([], set())


def test_parts_are_whole_and_the_setting_is_put_back(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "if(id % 3 = 0, null, id % 3) AS part")
    write_parts(rows, str(tmp_path / "parts"), "part", 3)
    assert spark.conf.get(setting) == before
    back = spark.read.parquet(str(tmp_path / "parts"))
    assert {r["part"]: r["count"] for r in back.groupBy("part").count().collect()} == {None: 334, 1: 333, 2: 333}
    with pytest.raises(AnalysisException):
        write_parts(rows, str(tmp_path / "parts"), "part", 3)
    assert spark.conf.get(setting) == before
