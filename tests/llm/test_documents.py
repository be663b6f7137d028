"""Operators on documents against brute force, round trips and known cases."""

import itertools
import os
import re
import time
import zlib

import numpy as np
import pytest

from gustline.llm import decontaminate, licenses, mixing, quality, shingle_join, token_files


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _changed(text, every, seed):
    words = text.split()
    return " ".join(f"x{seed}" if i % every == seed % every else w for i, w in enumerate(words))


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similarity_groups_match_brute_force(documents, prose, size, percent):
    line = "a common first line that very many of these texts share with each other. "
    rows = [(i, line + prose(8 + 13 * (i % 12), i), "s") for i in range(40)]
    rows += [(100 + i, _changed(rows[i][1], 29 + i, i), "s") for i in range(40)]
    rows += [(200 + i, _changed(rows[11][1], 60, i), "s") for i in range(30)]
    rows += [(300, None, "s"), (301, "", "s"), (302, " \n", "s"), (303, "One two", "s"), (304, "one  TWO", "s"), (305, rows[3][1], None), (3, rows[3][1], "s")]
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in shingle_join.similarity_groups(documents(rows), shingle_join.JaccardConfig(size, percent)).collect())
    sets, root = [_shingles(t, size) for _, t, _ in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    least = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    assert got == sorted((rows[i][0], len(sets[i]), least[root[i]]) for i in range(len(rows)))
    assert sum(c != d for d, _, c in got) > 20


def test_copies_changed_alike_are_not_all_compared_with_each_other(documents, prose, monkeypatch):
    # Made-up copies that replace words at some of the same places: too far from the original and each other.
    words, draw, compared = prose(150, 1).split(), np.random.default_rng(3), []
    rows = [(0, " ".join(words), "s")]
    for i in range(1, 400):
        places = set(draw.choice(150, 4 + i % 6, replace=False).tolist())
        rows.append((i, " ".join(f"new{i}" if n in places else w for n, w in enumerate(words)), "s"))
    links = shingle_join._links
    monkeypatch.setattr(shingle_join, "_links", lambda pairs, *more: compared.append(pairs.count()) or links(pairs, *more))
    shingle_join.similarity_groups(documents(rows), shingle_join.JaccardConfig(4, 85)).collect()
    assert sum(compared) < 5 * len(rows)


def test_keep_first_keeps_one_of_each_group_and_all_else(documents, prose):
    text = prose(80, 1)
    docs = documents([(5, text, "a"), (2, text, "b"), (2, text, "b"), (7, _changed(text, 79, 3), "c"), (2, prose(50, 9), "a"), (8, None, "a"), (8, None, "a"), (None, prose(40, 4), "a")])
    kept = shingle_join.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(2, text), (2, prose(50, 9)), (8, ""), (8, ""), (0, prose(40, 4))]
    )


def test_operators_take_empty_tables(spark, documents):
    docs = documents([(1, "a", "s")]).where("doc_id > 1")
    items = spark.createDataFrame([], "item_id long, text string")
    assert shingle_join.similarity_groups(docs).count() == 0
    assert mixing.take_counts(docs).count() == 0
    assert decontaminate.benchmark_overlaps(docs, items).count() == 0
    assert decontaminate.without_benchmark(docs, items).count() == 0
    assert quality.quality_scores(docs).count() == 0


def test_benchmark_overlaps_tolerate_substitutions(spark, documents, prose):
    item, clean = prose(40, 1), prose(200, 2)
    words = item.split()
    swapped = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words))
    docs = documents([(1, clean + " " + item.upper(), "s"), (2, swapped + " " + clean, "s"), (3, clean, "s"), (4, None, "s"), (5, " ".join(words[10:24]), "s"), (6, " ".join(words[:8]) + " " + clean, "s")])
    items = spark.createDataFrame([(9, item), (10, None), (11, "two words")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.benchmark_overlaps(docs, items).collect()}
    assert set(found) == {1, 2, 5}
    assert (found[1]["first_word"], found[1]["n_words"], found[1]["equal_words"]) == (200, 40, 40)
    assert found[2]["n_words"] >= 35
    assert {r["doc_id"] for r in decontaminate.without_benchmark(docs, items).collect()} == {3, 4, 6}


def test_mix_meets_targets_and_limits(documents, prose):
    rows = [(i, prose(20 + i % 50, i), f"s{i % 3}" if i % 40 else None) for i in range(600)] + [(700, None, "s0"), (701, "", "s0")]
    got = mixing.take_counts(documents(rows), mixing.MixConfig(group_rows=60)).collect()
    again = mixing.take_counts(documents(rows[::-1]).repartition(5), mixing.MixConfig(group_rows=60)).collect()
    assert sorted((r["doc_id"], r["taken"]) for r in got) == sorted((r["doc_id"], r["taken"]) for r in again)
    assert len(got) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in got)
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(total)
    # Shares are 1, 2, 3, 1 in order of the source's name, null last.
    own = {s: sum(r["size"] for r in got if r["source"] == s) for s in targets}
    assert targets[None] == 3 * own[None] and targets["s1"] == pytest.approx(2 * targets["s0"])
    for source, target in targets.items():
        assert sum(r["taken"] for r in got if r["source"] == source) == pytest.approx(target, abs=10)


def test_mixed_repeats_rows(documents):
    docs = documents([(1, "a b c", "x"), (2, "d e f", "x"), (3, "g h i j k l", "y")])
    assert {r["doc_id"] for r in mixing.mixed(docs).collect()} <= {1, 2, 3}
    assert mixing.mixed(docs).columns == docs.columns


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000])
def test_packed_ids_round_trip(n):
    ids = np.random.default_rng(n).integers(0, 50_000, n).astype(np.uint32)
    ids[::97] = 2**32 - 1
    data = token_files.pack_ids(ids, percentile=90)
    assert (token_files.unpack_ids(data) == ids).all()
    assert (token_files.unpack_ids(data, n // 3, n // 2) == ids[n // 3 : n // 2]).all()


def test_token_files_equal_the_tokenizer(documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's 3.5 km,\nsaid A.B.", None, "", "É́a ́ x y\tz .. a,. <|endoftext|>", "H̱ ẖ", "\x1cq  \r\n q."]
    got = token_files.tokenized(documents([(9 - i, t, "s") for i, t in enumerate(texts)]), path).collect()
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row, text in zip(sorted(got), texts[::-1]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_licences_are_stated_or_inherited(spark):
    files = [
        ("r/LICENSE", "Licensed under the Apache License, Version 2.0"), ("r/a.py", "x = 1"), ("r/sub/b.py", "# Released under the MIT License.\ny"),
        ("r/sub/c.py", None), ("r/sub/deep/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
        ("r/sub/deep/d.py", "the licence of a driver"), ("q/e.py", ""), (None, "Licensed under CC BY-NC 4.0."), ("r/a.py", "x = 1"),
    ]
    got = licenses.with_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(got) == len(files)
    assert {(r["path"], r["licence"], r["licensed_by"]) for r in got} == {
        ("r/LICENSE", "Apache-2.0", "statement"), ("r/a.py", "Apache-2.0", "/r/"), ("r/sub/b.py", "MIT", "statement"), ("r/sub/c.py", "Apache-2.0", "/r/"),
        ("r/sub/deep/COPYING.txt", "GPL-3.0", "statement"), ("r/sub/deep/d.py", "GPL-3.0", "/r/sub/deep/"), ("q/e.py", None, None), (None, "CC-BY-NC-4.0", "statement"),
    }


def test_standard_headers_tags_and_full_texts_are_found(spark, prose):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
    files = [
        ("a/LICENSE", f"Copyright (c) 2020 A. Body\n\n{mit}"), ("a/x.py", "x = 1"), ("b.py", f"{gpl}\n{prose(50, 1)}"), ("c.py", gpl.replace("version 3", "version 2")),
        ("d.c", "// SPDX-License-Identifier: MIT\nint x;"), ("e.c", "/* SPDX-License-Identifier: GPL-2.0-or-later */"), ("f", f"{prose(90, 2)}\n{bsd}"),
        ("g/COPYING", "        GNU GENERAL PUBLIC LICENSE\n          Version 3, 29 June 2007\n"), ("h", "MIT License\n\nCopyright (c) 2020"),
        ("i", f"{prose(30, 3)}. Released under the MIT License. {prose(30, 4)}"), ("j", "SPDX-License-Identifier: ISC"), ("k", "A free copy of the software, version 3."),
    ] + [(f"z/{i}", prose(60, 10 + i) + " the software is of a version to use or copy") for i in range(40)]
    got = {r["path"]: r["licence"] for r in licenses.with_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {k: v for k, v in got.items() if v} == {
        "a/LICENSE": "MIT", "a/x.py": "MIT", "b.py": "GPL-3.0", "c.py": "GPL-2.0", "d.c": "MIT", "e.c": "GPL-2.0", "f": "BSD-3-Clause", "g/COPYING": "GPL-3.0", "h": "MIT", "i": "MIT",
    }


def test_a_long_line_takes_time_in_proportion_to_its_words(spark):
    # Made-up line of 200,000 different words, with those of a statement far apart.
    line = " ".join(f"{w} " + " ".join(f"{w}{i}" for i in range(40_000)) for w in ("released", "under", "the", "mit", "license"))
    files = [("a", line), ("b", f"{line}\nReleased under the MIT License")]
    found = licenses.statements(spark.createDataFrame(files, "path string, text string"))
    start = time.monotonic()
    assert {r["path"]: r["stated"] for r in found.collect()} == {"a": None, "b": "MIT"}
    assert time.monotonic() - start < 60


def test_quality_agrees_with_held_back_labels(spark, small_dir):
    scores = quality.document_quality(spark, small_dir)
    rows = scores.join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id").collect()
    assert np.mean([r["keep"] == (r["quality"] == 1) for r in rows]) > 0.95


def test_differences_from_a_centre_overlap_for_similar_sets():
    rng = np.random.default_rng(5)
    centre = np.sort(rng.choice(10_000, 60, replace=False)).astype(np.uint64)

    def changed(own, edits):
        kept = rng.permutation(own)[edits:]
        return np.unique(np.concatenate((kept, rng.integers(10_000, 10_040, edits).astype(np.uint64))))

    far = across = 0
    for _ in range(1000):
        x = changed(centre, int(rng.integers(0, 15)))
        y = changed(x, int(rng.integers(0, 6)))[int(rng.integers(0, 4)) :]
        near = [shingle_join._similar(a, b, 80) for a, b in ((x, y), (x, centre), (y, centre))]
        if not near[0] or near[1] and near[2]:
            continue
        (x_few, x_many), (y_few, y_many) = (shingle_join.differences(own, centre, 80) for own in (x, y))
        if near[1] or near[2]:
            across += 1
            assert np.isin(*((x_few, y_many) if near[1] else (x_many, y_few))).any()
        else:
            far += 1
            assert np.isin(x_few, y_few).any()
    assert far > 20 and across > 20


def test_short_benchmark_items_are_found_word_for_word(spark, documents, prose):
    items = spark.createDataFrame([(1, "what is five plus six"), (2, "odd word"), (3, ""), (4, None), (5, prose(30, 9))], "item_id long, text string")
    rows = [
        (1, "they asked: What is five plus six exactly", "s"), (2, "what is five or six plus", "s"), (3, "an odd word", "s"),
        (4, "odd\n\tword", "s"), (5, "odd", "s"), (6, None, "s"), (7, "", "s"), (8, f"so {prose(30, 9)} it goes", "s"), (9, "word odd", "s"),
    ]
    found = decontaminate.benchmark_overlaps(documents(rows), items)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (3, 2), (4, 2), (8, 5)]
    kept = decontaminate.without_benchmark(documents(rows), items)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 6, 7, 9]


def test_columns_of_the_caller_come_back_unchanged(spark, prose):
    """Made-up columns with the names that the operators use inside."""
    text = prose(60, 1)
    names = ["_id", "_hash", "_doc", "_source", "_copies", "words", "folder", "best", "windows", "others", "a.b", "stated"]
    rows = [(i, t, "s", f"r/{i}", *[f"{n}{i}" for n in names]) for i, t in enumerate([text, text, prose(60, 2), None])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "path", *names])
    kept = shingle_join.keep_first(docs)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], *rows[2:]]
    taken = mixing.mixed(docs)
    assert taken.columns == docs.columns and {tuple(r) for r in taken.collect()} <= set(rows) and not taken.isEmpty()
    licensed = licenses.with_licences(docs)
    others = [c for c in docs.columns if c != "text"]
    assert licensed.columns == [*others, "licence", "cosine", "licensed_by"]
    assert sorted(tuple(r)[: len(others)] for r in licensed.collect()) == [(r[0], *r[2:]) for r in rows]


def test_a_notice_among_documents_licenses_its_folder(spark, tmp_path):
    # Made-up documents: 1 is hardly more than a notice, 2 and 3 lie beside it.
    long = "many words of prose " * 20
    rows = [
        (1, "Onan the.\nReleased under the MIT License.", "en", "a"), (2, long, "en", "a"),
        (3, long + "\nLicensed under CC BY 4.0.", "en", "a"), (4, long, "de", "a"), (5, None, "en", "b"),
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: (r["licence"], r["licensed_by"]) for r in licenses.document_licences(spark, str(tmp_path)).collect()}
    assert got == {1: ("MIT", "statement"), 2: ("MIT", "/a/en/"), 3: ("CC-BY-4.0", "statement"), 4: (None, None), 5: (None, None)}
