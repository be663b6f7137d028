import itertools
import random
import re
import time

import pytest

from gustline.llm import filter_audit


def failures(rows):
    """Names of the filters that each (doc_id, text, lang) fails."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        number = lambda i: float("inf") if i is None else i
        copy = any((t or "") == text and number(i) < number(doc_id) for i, t, _ in rows)
        checks = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy,
        }
        out.append({name for name, fails in checks.items() if fails})
    return out


def brute_force(rows, good, toxic):
    found, out = failures(rows), []
    for part in {lang or "" for _, _, lang in rows}:
        own = [(row[0], fails) for row, fails in zip(rows, found) if (row[2] or "") == part]
        first, steps = dict.fromkeys("ABCDE", 0), []
        for order in itertools.permutations("ABCDE"):
            for k, name in enumerate(order):
                before = set(order[:k])
                removed = [i for i, fails in own if name in fails and not fails & before]
                first[name] += len(removed)
                steps.append((name, (
                    part, "".join(order), k + 1, sum(not fails & (before | {name}) for _, fails in own), len(removed),
                    sum(name in fails and bool(fails & before) for _, fails in own), sum(fails == {name} for _, fails in own),
                    sum(i in good for i in removed), sum(i in toxic for i in removed),
                )))
        out += [(*row, first[name]) for name, row in steps]
    return sorted(out)


def made_up_rows():
    """Texts that fail various filters, many of them repeated, in several languages."""
    draw, texts = random.Random(8), [None, "", " \n", "few words", "Ünïcode ÀÉ", "a | b", "A B C"]
    for k in range(12):
        words = [f"w{draw.randrange(60 if k % 3 else 900)}" for _ in range(draw.choice([199, 200, 260]))]
        texts.append(" ".join(words) + ("#" if k % 4 == 0 else "") + (" LOUD" * 20 if k % 5 == 0 else ""))
    rows = [(i, draw.choice(texts), draw.choice(["en", "de", None, ""])) for i in range(300)]
    rows += [(i, texts[-1], "en") for i in range(300, 400)]  # one text holds a quarter of all rows
    return [*rows, (None, texts[-1], "en"), (None, "no id", "xx"), (7, "few words", "en"), (7, "few words", "de")]


def counted(frame):
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return sorted(map(tuple, frame.select(names).collect()))


@pytest.mark.parametrize("newest_first", [True, False])
def test_audit_equals_brute_force_in_any_order_of_arrival(spark, tmp_path, newest_first):
    rows = sorted(made_up_rows(), key=lambda r: -1 if r[0] is None else r[0], reverse=newest_first)
    for start in range(0, len(rows), 70):
        part = spark.createDataFrame([(*r, "kept") for r in rows[start : start + 70]], "doc_id long, text string, lang string, mask string")
        part.coalesce(2).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
        time.sleep(0.01)  # files arrive in the order of their times
    labels = [(i, i % 2, 0) for i in range(0, 200)] + [(i, None, 1) for i in range(5, 300, 9)] + [(None, 1, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counters = filter_audit.filter_counters(spark, str(tmp_path / "documents.parquet"), labels, batches=5, texts_per_bucket=50)
    assert counters.where("n < 0").count() > 0 or not newest_first  # earlier masks were taken back
    good, toxic = set(range(1, 200, 2)), set(range(5, 300, 9))
    assert counted(filter_audit.audited(counters)) == brute_force(rows, good, toxic)


def test_no_rows(spark, tmp_path):
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(path)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audited(filter_audit.filter_counters(spark, path, labels)).count() == 0
