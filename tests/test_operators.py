"""Small cases that can be checked by hand, plus randomised checks."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gustline.operators.anomalies import label_anomalies, rank_predictions, top_anomalies
from gustline.operators.classifier import fit_logistic
from gustline.operators.cleaning import latest_per_key, upsert_latest
from gustline.operators.features import fit_scaler
from gustline.operators.kmeans import fit_kmeans
from gustline.operators.profiles import box_stats, histogram, reporting_gaps
from gustline.operators.quantiles import exact_quantiles, order_statistics
from gustline.operators.sampling import hash_split, sample_n


def test_scale_constant_and_single_row(spark):
    df = spark.createDataFrame([("g", 1.0, 7.0), ("g", 2.0, 7.0), ("g", 3.0, 7.0), ("h", 4.0, 5.0)], "e string, x double, y double")
    scaler = fit_scaler(df, ["x", "y"], ["e"])
    got = sorted(tuple(r) for r in scaler.transform(df, 10).select("e", "z_0", "z_1").collect())
    assert got == [("g", 1.0, 0.0), ("g", 2.0, 0.0), ("g", 3.0, 0.0), ("h", 0.0, 0.0)]


def test_kmeans_fewer_distinct_points(spark):
    df = spark.createDataFrame([("g", 1, 1.0), ("g", 2, 1.0), ("g", 3, 2.0)], "e string, id bigint, z_0 double")
    model = fit_kmeans(df, ["e"], ["z_0"], "id", k=3)
    cents = sorted(r["centroid"][0] for r in model.centroid_table().collect())
    assert cents == [1.0, 2.0]


def test_planted_anomaly_and_scale_invariance(spark):
    rows = []
    i = 0
    for entity, factor in (("a", 1.0), ("b", 1000.0)):
        for v in [0.0] * 100 + [1.0] * 100 + [2.0] * 100 + [10.0]:
            i += 1
            rows.append((entity, i, v * factor))
    df = spark.createDataFrame(rows, "e string, id bigint, x double")
    scaler = fit_scaler(df, ["x"], ["e"])
    scaled = scaler.transform(df, 10)
    sd = 0.967352
    start = {(e,): [[0.0], [1.0 / sd], [2.0 / sd]] for e in ("a", "b")}
    start = {(e,): [[v[0] / (0.96735220 / 0.967352)] for v in vs] for (e,), vs in start.items()}
    exact = {r["e"]: r["sd_0"] for r in scaler.table.collect()}
    start = {(e,): [[0.0], [1.0 / exact[e] * f], [2.0 / exact[e] * f]] for e, f in (("a", 1.0), ("b", 1000.0))}
    model = fit_kmeans(scaled, ["e"], ["z_0"], "id", k=3, initial=start)
    scored = model.assign(scaled.select("e", "id", "z_0"))
    flagged = scored.where(F.col("distance_from_centroid") > 5.25).collect()
    assert len(flagged) == 2
    assert all(r["distance_from_centroid"] == pytest.approx(8.188119, abs=1e-6) for r in flagged)
    third = {r["e"]: r["centroid"][0] * exact[r["e"]] for r in model.centroid_table().collect() if r["cluster"] == 2}
    assert third["a"] == pytest.approx(2.079208, abs=1e-6)
    assert exact["a"] == pytest.approx(sd, abs=1e-6)


def test_distance_example(spark):
    df = spark.createDataFrame([("g", 1, 3.0, 4.0)], "e string, id bigint, z_0 double, z_1 double")
    model = fit_kmeans(df, ["e"], ["z_0", "z_1"], "id", k=1, initial={("g",): [[0.0, 0.0]]}, max_iter=0)
    assert model.assign(df).first()["distance_from_centroid"] == 5.0


def test_labels(spark):
    df = spark.createDataFrame([(5.25,), (5.250001,), (None,)], "distance_from_centroid double")
    assert [r["label"] for r in label_anomalies(df, 5.25).collect()] == [0, 1, 0]


def test_logistic_example(spark):
    rows = [(0.0, 0), (0.0, 0), (0.0, 0), (0.0, 1), (1.0, 1), (1.0, 1), (1.0, 1), (1.0, 0)]
    df = spark.createDataFrame(rows, "x double, label int")
    model = fit_logistic(df, ["x"])
    assert model.coefficients[0] == pytest.approx(-math.log(3), abs=1e-9)
    assert model.coefficients[1] == pytest.approx(2 * math.log(3), abs=1e-9)


def test_logistic_separable_gives_null(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (2.0, 1), (3.0, 1)], "x double, label int")
    assert fit_logistic(df, ["x"]).coefficients is None
    one = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, label int")
    assert fit_logistic(one, ["x"]).coefficients is None


def _made_up_labels(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(400, 2))
    y = (draw.random(400) < 1 / (1 + np.exp(0.5 - x @ [1.0, -2.0]))).astype(int)
    rows = [(int(k), *map(float, v), 7.0, 0.0, float(v[0] - 3 * v[1])) for k, v in zip(y, x)]
    return x, y, spark.createDataFrame(rows, "label int, x double, z double, constant double, zero double, mixture double")


def test_dependent_features_get_no_weight(spark):
    _, _, df = _made_up_labels(spark)
    plain = fit_logistic(df, ["x", "z"])
    found = fit_logistic(df, ["constant", "x", "zero", "z", "mixture"])
    b0, b1, b2 = plain.coefficients
    assert found.coefficients == pytest.approx([b0, 0, b1, 0, b2, 0], abs=1e-8)


def test_penalised_fit_meets_its_conditions(spark):
    x, y, df = _made_up_labels(spark)
    beta = np.array(fit_logistic(df, ["x", "z"], reg_param=0.1).coefficients)
    rest = y - 1 / (1 + np.exp(-beta[0] - x @ beta[1:]))
    assert rest.sum() == pytest.approx(0, abs=1e-6)
    assert rest @ x / len(y) == pytest.approx(0.1 * beta[1:], abs=1e-8)
    apart = spark.createDataFrame([(int(i > 5), float(i)) for i in range(12)], "label int, x double")
    assert fit_logistic(apart, ["x"]).coefficients is None
    assert fit_logistic(apart, ["x"], reg_param=0.01).coefficients[1] > 0


def test_rankings(spark):
    df = spark.createDataFrame([("g", 1, 0.5, 1), ("g", 2, 0.9, 1), ("g", 3, 0.1, 1), ("g", 4, 0.99, 0)],
                               "e string, id bigint, p_anomaly double, label int")
    most = [r["p_anomaly"] for r in rank_predictions(df, ["e"], "id", 5, True).orderBy("rank").collect()]
    least = [r["p_anomaly"] for r in rank_predictions(df, ["e"], "id", 5, False).orderBy("rank").collect()]
    assert most == [0.9, 0.5, 0.1]
    assert least == [0.1, 0.5, 0.9]


def test_top_anomalies_keeps_copies_and_ties_by_id(spark):
    rows = [("g", 3, 9.0), ("g", 3, 9.0), ("g", 1, 9.0), ("g", 2, 6.0), ("g", 5, 7.0), ("g", 6, 5.5), ("g", 7, 5.3)]
    df = spark.createDataFrame(rows, "e string, id bigint, distance_from_centroid double")
    got = [(r["rank"], r["id"]) for r in top_anomalies(df, ["e"], "id", 5).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 3), (3, 3), (4, 5), (5, 2)]


def test_box_example(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 5, 100]], "e string, v double")
    r = box_stats(df, "v", ["e"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.25, 3.5, 4.75)
    assert (r["whisker_low"], r["whisker_high"], r["outliers"]) == (1.0, 5.0, 1)


def test_histograms(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "v double")
    assert [r["rows"] for r in histogram(df, "v", 4).orderBy("bin").collect()] == [1, 1, 1, 2]
    same = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = histogram(same, "v", 50).where("rows > 0").collect()
    assert [(r["bin"], r["rows"]) for r in rows] == [(25, 2)]
    empty = spark.createDataFrame([], "v double")
    assert histogram(empty, "v", 50).count() == 0


def test_exact_quantiles_narrowing_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=3000), np.full(500, 0.25), rng.integers(0, 4, 700).astype(float)])
    rows = [("hot", float(v)) for v in vals] + [("cold", float(v)) for v in vals[:7]]
    df = spark.createDataFrame(rows, "e string, v double")
    got = {r["e"]: r for r in exact_quantiles(df, ["e"], "v", [0.25, 0.5, 0.75, 0.999], ["a", "b", "c", "d"], local_rows=50).collect()}
    for e, src in (("hot", vals), ("cold", vals[:7])):
        want = np.quantile(src, [0.25, 0.5, 0.75, 0.999])
        assert [got[e][k] for k in "abcd"] == pytest.approx(list(want), abs=1e-12)


def test_exact_quantiles_without_groups_and_without_broadcast(spark):
    rng = np.random.default_rng(5)
    vals = np.concatenate([rng.normal(size=2000), np.full(300, -1.5)])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    want = list(np.quantile(vals, [0.1, 0.5, 0.9]))
    got = exact_quantiles(df, [], "v", [0.1, 0.5, 0.9], ["a", "b", "c"], local_rows=40).first()
    assert [got[k] for k in "abc"] == pytest.approx(want, abs=1e-12)
    wanted = spark.createDataFrame(
        [(len(vals), r, float(vals.min()), float(vals.max())) for r in (0, 1000)], "_n long, _r long, _lo double, _hi double"
    )
    found = order_statistics(df, [], "v", wanted, local_rows=40, broadcast_rows=0).collect()
    assert {r["_r"]: r["_v"] for r in found} == pytest.approx({r: float(np.sort(vals)[r]) for r in (0, 1000)}, abs=1e-12)


def test_exact_quantiles_of_many_large_groups_and_tiny_ranges(spark):
    rng = np.random.default_rng(8)
    groups = {f"g{i}": rng.normal(i, 1 + i, 300) for i in range(12)}
    groups["tiny"] = np.repeat([0.0, 5e-324, 1e-323], 40)
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "e string, v double")
    got = {r["e"]: r for r in exact_quantiles(df, ["e"], "v", [0.0, 0.3, 1.0], ["a", "b", "c"], local_rows=20).collect()}
    assert len(got) == len(groups)
    for g, vs in groups.items():
        assert got[g]["n"] == len(vs)
        assert [got[g][k] for k in "abc"] == pytest.approx(list(np.quantile(vs, [0.0, 0.3, 1.0])), abs=1e-12)


def test_reporting_gaps_across_buckets(spark):
    base = datetime.datetime(2024, 1, 1, 0, 0, 0)
    times = [base + datetime.timedelta(seconds=s) for s in (0, 300, 1200, 3500, 3700, 9000, 9000)]
    rows = [("g", t.strftime("%Y-%m-%d %H:%M:%S")) for t in times] + [("g", "bad")]
    df = spark.createDataFrame(rows, "windmill_id string, time_stamp string")
    got = sorted((r["gap_seconds"],) for r in reporting_gaps(df, "windmill_id", 600).collect())
    assert got == [(900,), (2300,), (5300,)]


def test_split_and_sample(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "rid")
    split = hash_split(df.unionAll(df), "rid")
    sides = split.groupBy("rid").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
    assert sides == 0
    assert 0.65 < split.where("split = 'train'").count() / 4000 < 0.75
    copies = df.unionAll(df).unionAll(df)
    picked = sample_n(copies, "rid", 500)
    assert picked.count() == 500 and picked.select("rid").distinct().count() == 500
    assert sample_n(df.limit(10), "rid", 500).count() == 10
    # One record holds most rows: it still counts once.
    hot = copies.unionAll(df.where("rid < 3").crossJoin(spark.range(3000).select()))
    assert sorted(r["rid"] for r in sample_n(hot, "rid", 500).collect()) == sorted(r["rid"] for r in picked.collect())
    assert sample_n(df.limit(0), "rid", 5).count() == 0


def test_upsert_latest_is_idempotent(spark):
    rows = [("g", 1, 10, 1.0), ("g", 1, 20, 2.0), ("g", 2, 5, 3.0), ("h", 1, 7, 4.0)]
    df = spark.createDataFrame(rows, "e string, t int, arrival int, v double")
    first = upsert_latest(None, df.where("arrival < 10"), ["e", "t"], ["arrival"])
    merged = upsert_latest(first, df.where("arrival >= 10"), ["e", "t"], ["arrival"])
    again = upsert_latest(merged, df.where("arrival >= 10"), ["e", "t"], ["arrival"])
    want = sorted(tuple(r) for r in latest_per_key(df, ["e", "t"], ["arrival"]).collect())
    assert sorted(tuple(r) for r in merged.collect()) == want
    assert sorted(tuple(r) for r in again.collect()) == want


def test_feature_shares_ties_and_zero_distance(spark):
    from gustline.operators.anomalies import feature_shares

    # Made-up scaled rows of one turbine: a tie between both features, one
    # row on its centroid and one driven by the second feature.
    scored = spark.createDataFrame(
        [("t", 1, 1.0, 1.0, 0), ("t", 2, 0.0, 0.0, 0), ("t", 3, 0.5, 2.0, 1)],
        "e string, id int, z_0 double, z_1 double, cluster int",
    )
    cents = spark.createDataFrame([("t", 0, 0.0, 0.0), ("t", 1, 0.0, 0.0)], "e string, cluster int, c_0 double, c_1 double")
    got = {
        r["id"]: (r["top_feature"], r["top_share"], r["share_a"], r["share_b"])
        for r in feature_shares(scored, cents, ["e"], ["z_0", "z_1"], ["a", "b"], 2, 0).collect()
    }
    assert got[1] == ("a", 0.5, 0.5, 0.5)
    assert got[2] == (None, None, None, None)
    assert got[3] == ("b", 4.0 / 4.25, 0.25 / 4.25, 4.0 / 4.25)


def test_exact_quantiles_small_ungrouped_and_empty(spark):
    vals = np.random.default_rng(1).normal(size=777)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = exact_quantiles(df, [], "v", [0.1, 0.5, 0.95], ["a", "b", "c"]).collect()
    assert len(got) == 1 and got[0]["n"] == 777
    assert [got[0][k] for k in "abc"] == pytest.approx(list(np.quantile(vals, [0.1, 0.5, 0.95])), abs=1e-12)
    assert exact_quantiles(spark.createDataFrame([], "v double"), [], "v", [0.5], ["m"]).count() == 0
    assert exact_quantiles(spark.createDataFrame([], "g string, v double"), ["g"], "v", [0.5], ["m"]).count() == 0
