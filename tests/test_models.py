"""K-Means, silhouette, classifier and AUC jobs against plain NumPy versions."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import reference_models as ref
from gustline.config import DetectionConfig
from gustline.operators.classifier import auc_exact
from gustline.plans.detection import fit_global, fit_per_entity
from gustline.plans.validation import validate
from gustline.sources.tables import read_readings

CONFIG = DetectionConfig()


@pytest.fixture(scope="module")
def pdf(small_dir):
    return ref.model_rows(pd.read_parquet(os.path.join(small_dir, "turbine_readings.parquet")))


@pytest.fixture(scope="module")
def per_entity(spark, small_dir):
    return fit_per_entity(read_readings(spark, small_dir), CONFIG)


@pytest.fixture(scope="module")
def fleet(spark, small_dir):
    return fit_global(read_readings(spark, small_dir), CONFIG)


def _expected_per_entity(pdf):
    out = {}
    for g, part in pdf.groupby("windmill_id"):
        z = ref.scale(part[ref.FEATURES].to_numpy(dtype="float64"))
        c, a, d = ref.kmeans(z, part["reading_id"].to_numpy())
        out[g] = (part["reading_id"].to_numpy(), z, c, a, d)
    return out


def test_per_entity_centroids_and_distances(per_entity, pdf):
    _check_per_entity(per_entity, pdf)


def test_models_on_odd_tables(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    pdf = ref.model_rows(pd.read_parquet(os.path.join(tables, "turbine_readings.parquet")))
    readings = read_readings(spark, tables)
    _check_per_entity(fit_per_entity(readings, CONFIG), pdf)
    test_global_model(fit_global(readings, CONFIG), pdf)


def _check_per_entity(per_entity, pdf):
    expected = _expected_per_entity(pdf)
    cents = per_entity.centroids().collect()
    assert len(cents) == sum(len(v[2]) for v in expected.values())
    for r in cents:
        _, _, c, a, _ = expected[r["windmill_id"]]
        assert np.allclose(r["centroid"], c[r["cluster"]], atol=1e-9)
        assert r["rows"] == int((a == r["cluster"]).sum())
    scored = per_entity.scored.select("windmill_id", "reading_id", "cluster", "distance_from_centroid").toPandas()
    for g, part in scored.groupby("windmill_id"):
        ids, _, _, a, d = expected[g]
        got = part.sort_values(["reading_id", "distance_from_centroid"])
        order = np.lexsort((d, ids))
        assert np.allclose(got["distance_from_centroid"].to_numpy(), d[order], atol=1e-9)


def test_global_model(fleet, pdf):
    z = ref.scale(pdf[ref.FEATURES].to_numpy(dtype="float64"))
    c, a, d = ref.kmeans(z, pdf["reading_id"].to_numpy())
    got = sorted(fleet.centroids().collect(), key=lambda r: r["cluster"])
    for r in got:
        assert np.allclose(r["centroid"], c[r["cluster"]], atol=1e-9)
        assert r["rows"] == int((a == r["cluster"]).sum())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_validation_matches_numpy(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    pdf = ref.model_rows(pd.read_parquet(os.path.join(tables, "turbine_readings.parquet")))
    v = validate(read_readings(spark, tables), CONFIG)
    z = ref.scale(pdf[ref.FEATURES].to_numpy(dtype="float64"))
    _, _, d = ref.kmeans(z, pdf["reading_id"].to_numpy())
    label = (d > CONFIG.threshold).astype(int)
    u = np.array([int(ref.md5("split", 42, int(i))[:8], 16) / 2**32 for i in pdf["reading_id"]])
    train = u < 0.7
    if label[train].min() == label[train].max():
        assert v.model.coefficients is None
        return
    b = ref.logistic(z[train], label[train])
    if b is None:
        assert v.model.coefficients is None
        return
    assert np.allclose(v.model.coefficients, b, rtol=1e-7, atol=1e-7)
    p = 1 / (1 + np.exp(-(np.hstack([np.ones((len(z), 1)), z]) @ b)))
    want = ref.auc(p[~train], label[~train])
    got = v.auc()
    assert (got is None) == (want is None)
    if want is not None:
        assert got == pytest.approx(want, abs=1e-9)


def test_auc_small_cases(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "p_anomaly double, label int")
    assert auc_exact(df) == pytest.approx(0.875)
    one = spark.createDataFrame([(0.1, 0), (0.4, 0)], "p_anomaly double, label int")
    assert auc_exact(one) is None


def test_auc_many_ties_matches_pairs(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(3000), 2)
    labels = (rng.random(3000) < 0.3).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "p_anomaly double, label int")
    assert auc_exact(df) == pytest.approx(ref.auc(scores, labels), abs=1e-12)


def test_distributed_kmeans_matches_the_driver_path(spark, small_dir):
    from gustline.operators.features import fit_scaler, model_rows, scaled_names
    from gustline.operators.kmeans import fit_kmeans

    by = [CONFIG.entity_col]
    rows = model_rows(read_readings(spark, small_dir), CONFIG.features, keep=[CONFIG.id_col, *by])
    scaled = fit_scaler(rows, CONFIG.features, by).transform(rows, CONFIG.broadcast_rows).persist()
    dims = scaled_names(CONFIG.features)
    local = fit_kmeans(scaled, by, dims, CONFIG.id_col)
    spread = fit_kmeans(scaled, by, dims, CONFIG.id_col, driver_model_rows=0, broadcast_rows=0)

    def table(model):
        return {
            (r[CONFIG.entity_col], r["cluster"]): (tuple(np.round(r["centroid"], 9)), r["rows"])
            for r in model.centroid_table(model.assign(scaled)).collect()
        }

    assert table(spread) == table(local)
    got = spread.assign(scaled).select(CONFIG.id_col, "cluster", "distance_from_centroid").collect()
    want = local.assign(scaled).select(CONFIG.id_col, "cluster", "distance_from_centroid").collect()
    key = lambda r: (r[0], r[1], round(r[2], 9))
    assert sorted(map(key, got)) == sorted(map(key, want))
    scaled.unpersist()


@pytest.mark.parametrize("driver_model_rows", [100_000, 0])
def test_kmeans_degenerate_groups(spark, driver_model_rows):
    from gustline.operators.kmeans import fit_kmeans

    # Made-up points: group "a" repeats one vector 100 times before three
    # others, so the start must look past the first rows; "b" has one row;
    # "c" has two distinct vectors only.
    rng = np.random.default_rng(11)
    pts = {
        "a": [(1.0, 1.0)] * 100 + [(5.0, 5.0), (9.0, 0.0), (0.0, 9.0)],
        "b": [(2.0, 3.0)],
        "c": [(0.0, 0.0), (4.0, 4.0)] * 5,
        "d": [tuple(v) for v in rng.normal(size=(60, 2)).round(3)],
    }
    rows, next_id = [], 1
    for g, vs in pts.items():
        for v in vs:
            rows.append((g, next_id, float(v[0]), float(v[1])))
            next_id += 1
    df = spark.createDataFrame(rows, "e string, id long, z_0 double, z_1 double")
    model = fit_kmeans(df, ["e"], ["z_0", "z_1"], "id", driver_model_rows=driver_model_rows, broadcast_rows=0)
    got = {(r["e"], r["cluster"]): tuple(r["centroid"]) for r in model.centroid_table().collect()}
    for g in pts:
        part = [r for r in rows if r[0] == g]
        z = np.array([[r[2], r[3]] for r in part])
        c, _, _ = ref.kmeans(z, np.array([r[1] for r in part]))
        assert sorted(k[1] for k in got if k[0] == g) == list(range(len(c)))
        for j, cent in enumerate(c):
            assert np.allclose(got[(g, j)], cent, atol=1e-12)


def test_start_of_a_stuck_turbine_ships_few_rows(spark, monkeypatch):
    """20,000 equal rows and two other vectors: three starts, small collects."""
    from gustline.operators import kmeans

    rows = spark.range(20_002).selectExpr(
        "'t' AS g", "id", "CASE WHEN id < 20000 THEN 1.0D WHEN id = 20000 THEN 2.0D ELSE 3.0D END AS x"
    ).repartition(4)
    shipped = []
    head = kmeans._head

    def counted(*args):
        found = head(*args)
        shipped.append(found.count())
        return found

    monkeypatch.setattr(kmeans, "_head", counted)
    start = kmeans._local_initial(rows, ["g"], ["x"], "id", 3, 1, {("t",): 20_002})
    assert sorted(start[("t",)]) == [[1.0], [2.0], [3.0]]
    assert len(shipped) <= 3 and max(shipped) <= 16
    table = kmeans.hash_start(rows, ["g"], ["x"], "id", 3, 1).orderBy("cluster").collect()
    assert [[r["c_0"]] for r in table] == start[("t",)]


def test_given_start_holds_in_both_kmeans_paths(spark):
    from gustline.operators.kmeans import fit_kmeans

    rows = spark.range(60).selectExpr("CAST(id % 3 AS STRING) AS g", "id", "CAST(id * id % 17 AS DOUBLE) AS x")
    initial = {(str(g),): [[0.0], [5.0], [30.0]] for g in range(3)}
    fits = [
        fit_kmeans(rows, ["g"], ["x"], "id", initial=initial, driver_model_rows=n, broadcast_rows=m) for n, m in ((1000, 10), (1, 1))
    ]
    assert [f.groups for f in fits] == [3, 3]
    near, far = (sorted((r["g"], r["cluster"], round(r["c_0"], 9)) for r in f.centroids.collect()) for f in fits)
    assert near == far


def _blobs(spark, groups: int):
    """Made-up points: three tight clusters a group, two of them small."""
    rng = np.random.default_rng(4)
    rows = []
    for g in range(groups):
        for centre, n in (((0, 0), 200), ((30, 0), 6), ((30, 40), 6)):
            rows += [(f"g{g}", len(rows) + i, *map(float, p)) for i, p in enumerate(rng.normal(centre, 0.3, (n, 2)))]
    return spark.createDataFrame(rows, "g string, id long, x double, y double")


def test_parallel_start_costs_less_and_is_repeatable(spark):
    from gustline.operators.kmeans import fit_kmeans

    rows = _blobs(spark, 8)

    def cost(**options):
        model = fit_kmeans(rows, ["g"], ["x", "y"], "id", **options)
        return dict(model.assign(rows).groupBy("g").agg(F.sum(F.col("distance_from_centroid") ** 2)).collect())

    by_hash, parallel = cost(), cost(start="parallel")
    assert max(parallel.values()) < 60  # every cluster found: 212 points at 2 * 0.3 ** 2
    assert sum(parallel.values()) < 0.1 * sum(by_hash.values())
    spread = cost(start="parallel", driver_model_rows=1, broadcast_rows=1)
    assert spread == pytest.approx(parallel)
    with pytest.raises(ValueError):
        cost(start="other")


def test_parallel_start_takes_as_many_jobs_for_any_number_of_groups(spark):
    from gustline.operators.kmeans_start import parallel_start

    jobs = []
    for groups in (2, 12):
        spark.sparkContext.setJobGroup(f"start-{groups}", "start")
        found = parallel_start(_blobs(spark, groups), ["g"], ["x", "y"], "id", 3)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"start-{groups}")))
        assert found.count() == 3 * groups
    spark.sparkContext.setJobGroup("", "")
    assert jobs[0] == jobs[1] > 0


def test_parallel_start_of_few_and_no_vectors(spark):
    from gustline.operators.kmeans_start import parallel_start

    rows = spark.createDataFrame([("a", 1, 2.0), ("a", 2, 2.0), ("b", 3, 1.0), ("b", 4, 5.0)], "g string, id long, x double")
    found = parallel_start(rows, ["g"], ["x"], "id", 3).collect()
    assert sorted((r["g"], r["c_0"]) for r in found) == [("a", 2.0), ("b", 1.0), ("b", 5.0)]
    assert sorted(r["c_0"] for r in parallel_start(rows, [], ["x"], "id", 3).collect()) == [1.0, 2.0, 5.0]
    assert parallel_start(rows.limit(0), ["g"], ["x"], "id", 3).count() == 0
