import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gustline.llm import packing

BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def padding(sizes, size):
    return sum(0 if n & (n - 1) == 0 else size - n for n in sizes)


def test_knapsack_equals_brute_force():
    draw = np.random.default_rng(1)
    prices = np.where(draw.random(25) < 0.3, draw.random(25), -np.inf)
    prices[0] = -np.inf
    value, last = packing.best_fills(prices, 24)
    known = {0: 0.0}
    for total in range(1, 25):
        known[total] = max((prices[n] + known[total - n] for n in range(1, total + 1)), default=-np.inf)
        assert value[total] == known[total]
        assert np.isinf(value[total]) or value[total] == prices[last[total]] + value[total - last[total]]


@pytest.mark.parametrize("pieces", [0, 1, 30, 5000])
@pytest.mark.parametrize("hot", [False, True])
def test_every_piece_has_its_own_place(pieces, hot):
    size, draw = 64, np.random.default_rng(pieces)
    lengths = draw.integers(1, size + 1, pieces)
    if hot:
        lengths[: pieces // 3] = 41
    demand = np.bincount(lengths, minlength=size + 1)
    config = packing.PackingConfig(size=size)
    plan = packing.fill_patterns(demand, config)
    places, filled, parts = packing.Places(demand, plan, size), defaultdict(list), 0
    for n in range(1, size + 1):
        for rank in range(demand[n]):
            found = places.find(n, rank)
            assert sum(own for own, _, _ in found) == n
            parts += len(found)
            for own, sequence, offset in found:
                filled[sequence].append((offset, own))
    for own in filled.values():
        own.sort()
        assert [a for a, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
    sizes = [sum(n for _, n in own) for own in filled.values()]
    assert max(sizes, default=0) <= size and padding(sizes, size) == 0
    if pieces == 5000 and not hot:
        assert parts < 1.05 * pieces  # few pieces are cut once more


def test_planning_wastes_little_where_lengths_fit():
    demand = np.zeros(101, np.int64)
    demand[[44, 28, 14]] = 100, 100, 200  # 44 + 28 + 2 * 14 = 100
    plan = packing.fill_patterns(demand, packing.PackingConfig(size=100))
    assert sum(times * packing.total_length(p) for p, times in plan) > 0.97 * (demand @ np.arange(101))


def test_packed_documents_read_back(spark, documents, prose):
    rows = [(1, None), (2, ""), (3, "one two"), (3, "one two"), (None, "no id"), (4, prose(3000, 1))]
    rows += [(i, prose(10 + 37 * i % 400, i)) for i in range(5, 60)]
    found = packing.packed(documents([(*r, "s") for r in rows]), BYTE_FILE, packing.PackingConfig(size=256)).collect()
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    wanted = sorted((str(i), [*tokenizer.encode(t or "").ids, 0]) for i, t in rows)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_document[str(r["doc_id"])].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist(), r["doc_tokens"]))
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"]
    for doc_id in {i for i, _ in wanted} - {"3"}:
        parts = sorted(by_document[doc_id])
        ids = [x for _, own, _ in parts for x in own]
        assert (doc_id, ids) in wanted and {n for _, _, n in parts} == {len(ids)}
        assert [a for a, _, _ in parts] == np.cumsum([0, *(len(own) for _, own, _ in parts)])[:-1].tolist()
    assert sum(len(own) for _, own, _ in by_document["3"]) == 2 * len(tokenizer.encode("one two").ids) + 2
    for own in by_sequence.values():
        own.sort()
        assert [a for a, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
    assert padding([sum(n for _, n in own) for own in by_sequence.values()], 256) == 0


def test_no_rows(documents):
    assert packing.packed(documents([]), BYTE_FILE).count() == 0
