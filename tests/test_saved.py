"""Saved outputs: complete attempts are reused, partial ones ignored, and
nothing already written is deleted."""

import os
import tempfile

from helpers import spark_rows
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.operators.anomalies import anomalies
from gustline.plans.detection import fit_per_entity
from gustline.plans.refresh import refresh_reports
from gustline.sources.saved import complete_parts, is_complete, load_or_compute, new_attempt
from gustline.sources.tables import read_readings


def test_attempts_are_reused_ignored_or_superseded(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "v int")

    def run(refresh=False):
        return load_or_compute(spark, root, build, lambda df, p: df.write.parquet(p), spark.read.parquet, refresh)

    # A partial write of an interrupted run: no _SUCCESS mark.
    partial = new_attempt(root)
    os.makedirs(partial)
    assert not is_complete(spark, root)

    df, reused = run()
    assert (df.first()["v"], reused) == (1, False)
    df, reused = run()
    assert (df.first()["v"], reused) == (1, True)
    df, reused = run(refresh=True)
    assert (df.first()["v"], reused) == (2, False)
    df, reused = run()
    assert (df.first()["v"], reused) == (2, True)

    attempts = sorted(os.listdir(root))
    assert len(attempts) == 3 and os.path.basename(partial) in attempts


def test_complete_parts_take_each_parts_newest_complete_attempt(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    spark.createDataFrame([(1,)], "v int").write.parquet(new_attempt(f"{root}/batch_id=0"))
    newer = new_attempt(f"{root}/batch_id=0")
    spark.createDataFrame([(2,)], "v int").write.parquet(newer)
    os.makedirs(new_attempt(f"{root}/batch_id=1"))
    assert complete_parts(spark, root) == [newer]


def test_a_manifest_of_other_inputs_or_settings_is_not_reused(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"

    def run(made_from):
        build = lambda: spark.createDataFrame([(str(made_from),)], "v string")
        df, reused = load_or_compute(spark, root, build, lambda d, p: d.write.parquet(p), spark.read.parquet, made_from=made_from)
        return df.first()["v"] == str(made_from), reused

    first, other = {"inputs": {"t": "1"}, "settings": {"threshold": 5.25}}, {"inputs": {"t": "1"}, "settings": {"threshold": 4.0}}
    assert [run(m) for m in (first, first, other, other, first)] == [(True, False), (True, True), (True, False), (True, True), (True, True)]
    # An output whose manifest was cut off while it was written is built again.
    cut = new_attempt(root)
    spark.createDataFrame([("cut",)], "v string").write.parquet(cut)
    with open(f"{cut}/_made_from.json", "w") as f:
        f.write('{"inputs"')
    assert run(first) == (True, True)


def test_refresh_redoes_only_turbines_whose_readings_changed(spark, small_dir):
    readings = read_readings(spark, small_dir)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/refresh"
    names = sorted(r[0] for r in readings.select("windmill_id").distinct().collect())
    late, new = names[0], names[1]
    first = readings.where((F.col("windmill_id") != new) & ((F.col("windmill_id") != late) | (F.col("reading_id") % 3 > 0)))

    def run(rows, **settings):
        report, turbines = refresh_reports(rows, path, DetectionConfig(**settings))
        return spark_rows(report), {r["windmill_id"] for r in turbines.where("redone").collect()}

    assert run(first)[1] == set(names) - {new}
    rows, redone = run(readings)
    assert redone == {late, new}
    config = DetectionConfig()
    whole = anomalies(fit_per_entity(readings, config).scored, config.threshold)
    assert rows == spark_rows(whole.select("windmill_id", *config.features, "distance_from_centroid"))
    assert run(readings) == (rows, set())
    assert run(readings, threshold=4.5)[1] == set(names)
    gone = readings.where(F.col("windmill_id") != new)
    assert run(gone)[0] == [r for r in rows if r[0] != new]
