"""Weekly anomaly rates and anomaly episodes against brute-force walks."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.config import DetectionConfig
from gustline.operators import health
from gustline.plans import health_jobs as hj

C = DetectionConfig()


def _records(pdf):
    pdf = pdf[pdf["ts"].notna()].drop_duplicates(subset=[C.id_col])
    return pdf.sort_values([C.entity_col, "ts", C.id_col])


def brute_episodes(pdf, threshold):
    out = []
    for turbine, g in _records(pdf).groupby(C.entity_col, sort=False):
        run = []
        for r in list(g.itertuples(index=False)) + [None]:
            if r is not None and r.distance_from_centroid > threshold:
                run.append(r)
                continue
            if run:
                peak = max(run, key=lambda x: (x.distance_from_centroid, -x.reading_id))
                out.append(
                    (turbine, run[0].ts, run[-1].ts, len(run), round(peak.distance_from_centroid, 9), peak.reading_id)
                )
            run = []
    return sorted(out)


def spark_episodes(df):
    return sorted(
        (r[0], r[1], r[2], r[3], round(r[4], 9), r[5])
        for r in df.select(
            C.entity_col, "episode_start", "episode_end", "readings", "peak_distance", "peak_reading_id"
        ).collect()
    )


def _scored_pdf(scored):
    return scored.select(C.entity_col, C.id_col, "ts", "distance_from_centroid").toPandas()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("bucket_seconds", [86400, 1800])
def test_episodes_match_a_sequential_walk(spark, data_dir, folder, bucket_seconds):
    scored = hj.scored_with_time(spark, os.path.join(data_dir, folder)).persist()
    got = health.anomaly_episodes(scored, C.entity_col, C.id_col, C.threshold, bucket_seconds=bucket_seconds)
    assert spark_episodes(got) == brute_episodes(_scored_pdf(scored), C.threshold)
    scored.unpersist()


def test_episodes_on_made_up_rows(spark):
    # Made-up scores for two turbines: runs that cross hour buckets, a run
    # at the very start, copies of a record, a record without a time and a
    # tie on the peak distance.
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    pattern = [9, 9, 1, 9, 1, 1, 9, 9, 9, 9, 9, 9, 9, 1, 9, 7, 7]
    rows = [("a", i + 1, t0 + dt.timedelta(minutes=10 * i), float(d)) for i, d in enumerate(pattern)]
    rows += [rows[3], rows[7]]
    rows += [("a", 100, None, 9.0), ("b", 200, t0, 1.0), ("b", 201, t0 + dt.timedelta(hours=5), 8.0)]
    scored = spark.createDataFrame(rows, f"{C.entity_col} string, {C.id_col} long, ts timestamp_ntz, distance_from_centroid double")
    got = health.anomaly_episodes(scored, C.entity_col, C.id_col, 5.25, bucket_seconds=3600)
    expected = brute_episodes(pd.DataFrame(rows, columns=[C.entity_col, C.id_col, "ts", "distance_from_centroid"]), 5.25)
    assert spark_episodes(got) == expected
    assert [e[3] for e in expected if e[0] == "a"] == [2, 1, 7, 3]
    assert [e[5] for e in expected if e[0] == "a"][-1] == 15


def test_weekly_rates_match_pandas(spark, small_dir):
    scored = hj.scored_with_time(spark, small_dir)
    got = health.weekly_anomaly_rate(scored, C.entity_col, C.id_col, C.threshold)
    pdf = _records(_scored_pdf(scored))
    pdf["week_start"] = (pdf["ts"] - pd.to_timedelta(pdf["ts"].dt.weekday, unit="D")).dt.date
    g = pdf.groupby([C.entity_col, "week_start"])["distance_from_centroid"]
    expected = sorted(
        (k[0], k[1], len(v), int((v > C.threshold).sum()), round(v.mean(), 6), round(v.max(), 6)) for k, v in g
    )
    rows = got.select(C.entity_col, "week_start", "readings", "anomalies", "mean_distance", "max_distance").collect()
    assert sorted((r[0], r[1], r[2], r[3], round(r[4], 6), round(r[5], 6)) for r in rows) == expected
    assert got.where(F.abs(F.col("anomaly_rate") - F.col("anomalies") / F.col("readings")) > 1e-12).count() == 0
