"""Toxicity, vectors, web archives, URL rules and the pipeline."""

import dataclasses
import hashlib

import numpy as np
import pyarrow as pa

from gustline.llm import store, toxicity, url_filter, vector_dedup, web_archive


def test_gradient_matches_finite_differences():
    config = dataclasses.replace(toxicity.ToxicityConfig(), buckets=16, size=3, hidden=2, window=5, stride=3)
    batch = toxicity.Batch(pa.array([b"a bb ccc d e f g hh", b"", b"zz"], pa.binary()), config)
    model = {k: v.astype(float) * 3 for k, v in toxicity.new_model(config).items()}
    labels, random = np.array([1, 0, 0]), np.random.default_rng(1)
    _, grad = toxicity.loss_gradient(model, batch, labels)
    for name, values in model.items():
        at = tuple(random.integers(n) for n in values.shape)
        old, losses = values[at], []
        for step in (1e-5, -1e-5):
            values[at] = old + step
            losses.append(toxicity.loss_gradient(model, batch, labels)[0])
        values[at] = old
        assert abs((losses[0] - losses[1]) / 2e-5 - grad[name][at]) < 1e-6, name


def test_toxic_words_are_learned_and_found_anywhere(spark, prose):
    config = dataclasses.replace(toxicity.ToxicityConfig(), epochs=4)
    # Invented insults in otherwise random texts.
    texts = [prose(40, i) + (" you zzblorg" if i % 2 else "") for i in range(120)]
    model = toxicity.train([t.encode() for t in texts], np.arange(120) % 2, config)
    docs = spark.createDataFrame([(1, prose(900, 999) + " zzblorg " + prose(700, 998)), (2, prose(300, 997)), (3, None), (4, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.scored(docs, model, config).collect()}
    assert got[1] > 0.5 > got[2] and got[3] == got[4] == 0


def test_vector_links_match_brute_force(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(300, 16))
    rows = np.concatenate((base, base[:80] + random.normal(size=(80, 16)) * 0.12, base[5] + random.normal(size=(60, 16)) * 0.2, base[:10]))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    root = np.arange(len(rows))
    for a, b in zip(*np.nonzero(linked)):
        root[root == max(root[a], root[b])] = min(root[a], root[b])
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0, None] * 8), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    config = vector_dedup.VectorConfig(cell_rows=30, block_rows=20)
    got = {r["vec_id"]: r for r in vector_dedup.link_counts(table, config).collect()}
    assert len(got) == len(rows) + len(odd)
    assert [got[i]["n_links"] for i in range(len(rows))] == (linked.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(rows))] == root.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd)


def test_links_across_cell_borders_are_found_by_default(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(10_000, 32))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    # Each vector gets one partner just above the threshold, in any direction.
    side = random.normal(size=base.shape)
    side -= (side * base).sum(1)[:, None] * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    rows = np.concatenate((base, 0.951 * base + np.sqrt(1 - 0.951**2) * side))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows)}))
    got = sorted(vector_dedup.link_counts(table).collect())
    assert {r["n_links"] for r in got} == {1}
    assert [r["component_id"] for r in got] == list(range(len(base))) * 2


def test_vectors_of_every_length_link_with_their_own(spark):
    rows = [[1.0, 0.0, 0.0]] * 2 + [[0.0, 1.0, 0.0], [0.0, 1.0, 0.1], [1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [2.0], [3.0], [-1.0], [1.0] * 5]
    got = sorted(vector_dedup.link_counts(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect())
    assert [r["n_links"] for r in got] == [1, 1, 1, 1, 1, 1, 0, 1, 1, 0, 0]
    assert [r["component_id"] for r in got] == [0, 0, 2, 2, 4, 4, 6, 7, 7, 9, 10]


def test_archives_round_trip_and_merge_in_order(spark):
    html = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100
    pages = [(1, "http://b.org/x", html), (2, "http://A.org/", html), (7, "http://a.org/", html), (3, None, None), (4, "no url", "short"), (5, "x", "short"), (None, "http://c.org/\r\n", "z"), (7, "http://a.org/", html)]
    got = web_archive.capture_index(
        spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), web_archive.ArchiveConfig(records_per_file=2)
    ).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] or 0) for r in got) == sorted(
        (i or 0, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), *(("revisit", 7) if i in (1, 2) else ("response", 0))) for i, _, h in pages
    )
    order = [(r["url_key"], r["captured_at"], r["page_id"] or -1) for r in got]
    assert order == sorted(order)


def test_loser_tree_merges_any_number_of_runs():
    for n in range(7):
        runs = [sorted(np.random.default_rng(i).integers(0, 50, i * 3).tolist()) for i in range(n)]
        assert list(web_archive.LoserTree(runs, lambda x: x)) == sorted(sum(runs, []))


def test_longest_url_rule_wins_and_trees_judge_the_rest(spark):
    urls = [f"https://w{i}.example.net/{'en' if i % 3 else 'de'}/{i}" for i in range(60)] + [
        None, "mailto:x", "http://Example.COM/de/?q=1", "ftp://sub.example.org/fr/a#b", "http://org", "http://notexample.com/de/"
    ]
    rows = url_filter.judged(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    got = {r["page_id"]: r for r in rows}
    assert len(rows) == len(urls) and {r["verdict"] for r in rows} == {"allow", "block"}
    assert (got[0]["rule"], got[0]["verdict"]) == ("net/", "block") and got[1]["rule"] == "example.net/en/"
    assert tuple(got[62])[1:5] == ("example.com", "/de/", "example.com/de/", "block")
    assert got[63]["rule"] == "org/fr/" and got[64]["path"] == "" and got[65]["rule"] is None
    assert got[60]["host"] == got[61]["host"] == got[61]["path"] == ""


def test_pipeline_stages_keep_columns_and_drop_what_they_should(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        after = stage(spark, docs, small_dir)
        assert after.columns == docs.columns, name
        assert after.count() > 0.3 * docs.count(), name


def test_vectors_are_not_copied_for_each_pair_of_blocks(spark, monkeypatch):
    """What the pairing of blocks writes to disk grows with the vectors only."""
    plans = {}

    def saved(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return store.saved(df, label)

    monkeypatch.setattr(vector_dedup, "saved", saved)
    rows = [(i, [float(i % 7 - 3), float(i % 5 - 2), 1.0 + i]) for i in range(200)]
    config = vector_dedup.VectorConfig(cell_rows=30, block_rows=20)
    assert vector_dedup.link_counts(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), config).count() == 200
    above_the_join = plans["matches"].split("CartesianProduct")[0]
    assert "Exchange" not in above_the_join and "Join" not in above_the_join
