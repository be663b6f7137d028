"""Jobs over a folder of tables, checked against NumPy and pandas versions,
exact round trips, or other jobs whose results they must equal."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import reference_models as ref
from gustline.config import DetectionConfig
from gustline.plans import cleaning_jobs, file_jobs, model_jobs, profile_jobs, validation_jobs

C = DetectionConfig()
FEATURES = list(C.features)


@pytest.fixture(scope="module")
def raw(small_dir):
    return pd.read_parquet(os.path.join(small_dir, "turbine_readings.parquet"))


@pytest.fixture(scope="module")
def rows(raw):
    return ref.model_rows(raw)


def _bag(df, cols, places=9):
    return Counter(
        tuple(round(v, places) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()
    )


def _np_bag(ids, values, places=9):
    return Counter((int(i), round(float(v), places)) for i, v in zip(ids, values))


def test_feature_jobs(spark, small_dir, rows):
    got = model_jobs.assemble_features(spark, small_dir)
    want = Counter((int(r.reading_id), tuple(getattr(r, f) for f in C.features)) for r in rows.itertuples())
    assert Counter((r[C.id_col], tuple(r["features"])) for r in got.collect()) == want

    std = {(r[C.entity_col], r["feature"]): r["std"] for r in model_jobs.feature_std_per_entity(spark, small_dir).collect()}
    for g, part in rows.groupby(C.entity_col):
        for f in C.features:
            want_sd = part[f].std(ddof=1)
            assert (std[(g, f)] is None) if np.isnan(want_sd) else std[(g, f)] == pytest.approx(want_sd, rel=1e-12)

    scaled = model_jobs.scale_per_entity(spark, small_dir)
    want_z = []
    for g, part in rows.groupby(C.entity_col):
        z = ref.scale(part[FEATURES].to_numpy(dtype="float64"))
        want_z += [(int(i), tuple(np.round(v, 9))) for i, v in zip(part[C.id_col], z)]
    got_z = [(r[C.id_col], tuple(np.round(r["scaled_features"], 9))) for r in scaled.collect()]
    assert Counter(got_z) == Counter(want_z)

    fleet = model_jobs.scale_global(spark, small_dir)
    z = ref.scale(rows[FEATURES].to_numpy(dtype="float64"))
    want_g = Counter((int(i), tuple(np.round(v, 9))) for i, v in zip(rows[C.id_col], z))
    assert Counter((r[C.id_col], tuple(np.round(r["scaled_features"], 9))) for r in fleet.collect()) == want_g


def test_per_entity_scoring_jobs(spark, small_dir, rows):
    clusters, distances = Counter(), Counter()
    for _, part in rows.groupby(C.entity_col):
        z = ref.scale(part[FEATURES].to_numpy(dtype="float64"))
        _, a, d = ref.kmeans(z, part[C.id_col].to_numpy())
        clusters += Counter((int(i), int(c)) for i, c in zip(part[C.id_col], a))
        distances += _np_bag(part[C.id_col], d)
    assert _bag(model_jobs.assign_clusters(spark, small_dir), [C.id_col, "cluster"]) == clusters
    assert _bag(model_jobs.centroid_distance(spark, small_dir), [C.id_col, "distance_from_centroid"]) == distances


def test_fleet_scoring_jobs(spark, small_dir, rows):
    z = ref.scale(rows[FEATURES].to_numpy(dtype="float64"))
    _, _, d = ref.kmeans(z, rows[C.id_col].to_numpy())
    ids = rows[C.id_col].to_numpy()
    assert _bag(model_jobs.score_global(spark, small_dir), [C.id_col, "distance_from_centroid"]) == _np_bag(ids, d)
    over = d > C.threshold
    assert _bag(model_jobs.global_anomalies(spark, small_dir), [C.id_col, "distance_from_centroid"]) == _np_bag(
        ids[over], d[over]
    )
    labels = Counter((int(i), int(v)) for i, v in zip(ids, over))
    assert _bag(model_jobs.label_anomalies(spark, small_dir), [C.id_col, "label"]) == labels
    agreement = model_jobs.anomaly_model_agreement(spark, small_dir).collect()
    assert sum(r["model_rows"] for r in agreement) == len(rows)
    assert sum(r["global_anomalies"] for r in agreement) == int(over.sum())
    assert all(r["both"] <= min(r["per_entity_anomalies"], r["global_anomalies"]) for r in agreement)


def test_validation_jobs(spark, small_dir, rows):
    ids = rows[C.id_col].to_numpy()
    u = np.array([int(ref.md5("split", 42, int(i))[:8], 16) / 2**32 for i in ids])
    split = Counter((int(i), "train" if x < 0.7 else "test") for i, x in zip(ids, u))
    assert _bag(validation_jobs.train_test_split(spark, small_dir), [C.id_col, "split"]) == split

    z = ref.scale(rows[FEATURES].to_numpy(dtype="float64"))
    _, _, d = ref.kmeans(z, ids)
    label = (d > C.threshold).astype(int)
    train = u < 0.7
    b = ref.logistic(z[train], label[train])
    fit = {r["term"]: r["coefficient"] for r in validation_jobs.logreg_fit(spark, small_dir).collect()}
    if b is None:
        assert all(v is None for v in fit.values())
        return
    assert [fit["intercept"], *[fit[f] for f in C.features]] == pytest.approx(list(b), rel=1e-7, abs=1e-7)

    margin = np.hstack([np.ones((len(z), 1)), z]) @ b
    p = 1 / (1 + np.exp(-margin))
    pred = validation_jobs.logreg_predict(spark, small_dir).toPandas()
    test = ~train
    assert len(pred) == int(test.sum())
    want = pd.DataFrame({C.id_col: ids[test], "p": p[test], "label": label[test]})
    merged = pred.sort_values([C.id_col, "p_anomaly"]).reset_index(drop=True)
    want = want.sort_values([C.id_col, "p"]).reset_index(drop=True)
    assert np.allclose(merged["p_anomaly"], want["p"], atol=1e-9)
    assert (merged["label"].to_numpy() == want["label"].to_numpy()).all()
    assert ((merged["p_anomaly"] > 0.5).astype(int) == merged["prediction"]).all()

    exact = validation_jobs.auc_roc(spark, small_dir).first()["auc"]
    want_auc = ref.auc(p[test], label[test])
    assert (exact is None) == (want_auc is None)
    if want_auc is not None:
        assert exact == pytest.approx(want_auc, abs=1e-9)
        assert validation_jobs.auc_roc_approx(spark, small_dir).first()["auc"] == pytest.approx(want_auc, abs=2e-3)

    cells = {(r["label"], r["prediction"]): r["rows"] for r in validation_jobs.confusion_matrix(spark, small_dir).collect()}
    for a in (0, 1):
        for c in (0, 1):
            assert cells[(a, c)] == int(((merged["label"] == a) & (merged["prediction"] == c)).sum())

    positives = merged[merged["label"] == 1]
    for most, job in ((True, validation_jobs.most_likely_anomalies), (False, validation_jobs.least_likely_anomalies)):
        ranked = job(spark, small_dir).toPandas()
        for g, part in positives.groupby(C.entity_col):
            order = part.assign(_s=-part["p_anomaly"] if most else part["p_anomaly"]).sort_values(["_s", C.id_col])
            got = ranked[ranked[C.entity_col] == g].sort_values("rank")
            assert list(got[C.id_col]) == list(order[C.id_col].head(C.top_k))
            assert list(got["rank"]) == list(range(1, len(got) + 1))


def test_csv_round_trips(spark, small_dir, raw):
    back = file_jobs.sink_combined_csv(spark, small_dir).toPandas()
    assert len(back) == len(raw)
    cols = list(raw.columns)
    key = lambda df: df[cols].astype(str).sort_values(cols).reset_index(drop=True)
    assert key(back).equals(key(raw))
    inferred = file_jobs.scan_csv_infer(spark, small_dir)
    assert inferred.count() == len(raw)
    for f in C.features:
        assert dict(inferred.dtypes)[f] == "double"
    got = np.sort(np.array([r[0] for r in inferred.select(f).collect()], dtype="float64"))
    want = np.sort(raw[f].to_numpy(dtype="float64"))
    assert np.array_equal(got, want, equal_nan=True)


def test_ingest_jobs_agree(spark, small_dir):
    all_farms = file_jobs.ingest_all_farms(spark, small_dir, refresh=True)
    scanned = file_jobs.coerce_numeric(spark, small_dir)
    assert all_farms.count() == scanned.count() == file_jobs.scan_csv_glob(spark, small_dir).count()
    report = file_jobs.scan_skip_bad_files(spark, small_dir).collect()
    assert sum(r["data_rows"] for r in report) == all_farms.count()
    assert all(r["data_rows"] == 0 for r in report if r["status"] == "rejected")
    farm = file_jobs.ingest_farm(spark, small_dir, refresh=True)
    assert farm.select("farm").distinct().count() == 1
    reused = file_jobs.load_or_compute_farm(spark, small_dir)
    assert reused.count() == farm.count()
    stacked = file_jobs.union_by_name(spark, small_dir)
    readings = spark.read.parquet(os.path.join(small_dir, "turbine_readings.parquet"))
    assert stacked.count() == readings.count() + all_farms.count()


def test_profile_jobs(spark, small_dir, raw):
    x, y = raw["wind_speed_3_avg"].to_numpy(float), raw["reactive_power_27_avg"].to_numpy(float)
    ok = np.isfinite(x) & np.isfinite(y)
    counts, _, _ = np.histogram2d(x[ok], y[ok], bins=50)
    want = {(int(i), int(j)): int(counts[i, j]) for i, j in zip(*np.nonzero(counts))}
    got = {(r["x_bin"], r["y_bin"]): r["rows"] for r in profile_jobs.scatter_density(spark, small_dir).collect()}
    assert got == want

    exact = {r[C.entity_col]: r for r in profile_jobs.box_stats(spark, small_dir).collect()}
    approx = {r[C.entity_col]: r for r in profile_jobs.box_stats_approx(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for g, r in approx.items():
        assert exact[g]["whisker_low"] <= r["median"] <= exact[g]["whisker_high"]

    sample = profile_jobs.sample_trend(spark, small_dir).toPandas()
    pool = cleaning_jobs.clean_trend_rows(spark, small_dir).select(C.id_col).distinct().count()
    assert len(sample) == min(500, pool) and sample[C.id_col].is_unique
    assert list(sample["position"]) == sorted(sample["position"])
    ordered = sample.sort_values("position")
    assert list(ordered[["ts", C.id_col]].itertuples(index=False)) == sorted(ordered[["ts", C.id_col]].itertuples(index=False))
    again = profile_jobs.sample_trend(spark, small_dir).toPandas()
    assert list(again[C.id_col]) == list(sample[C.id_col])


def test_anomaly_drivers_match_numpy(spark, small_dir, rows):
    want = Counter()
    for _, part in rows.groupby(C.entity_col):
        z = ref.scale(part[FEATURES].to_numpy(dtype="float64"))
        c, a, d = ref.kmeans(z, part[C.id_col].to_numpy())
        for i, zi, ai, di in zip(part[C.id_col], z, a, d):
            if di > C.threshold:
                p = (zi - c[ai]) ** 2
                s = p / p.sum()
                want[(int(i), FEATURES[int(np.argmax(p))], round(float(s.max()), 9), tuple(np.round(s, 9)))] += 1
    got = Counter(
        (r[C.id_col], r["top_feature"], round(r["top_share"], 9), tuple(round(r[f"share_{f}"], 9) for f in FEATURES))
        for r in model_jobs.anomaly_drivers(spark, small_dir).collect()
    )
    assert got == want
