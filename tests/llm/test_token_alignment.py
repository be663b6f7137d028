import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from gustline.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up rows: odd spaces, special tokens, letters of several bytes, repeats.
TEXTS = [
    (1, "The turbine stopped, and the wind went on."), (2, "The turbine stopped, and the wind went on."), (3, None), (4, ""),
    (5, " "), (6, "  two  spaces \n\n and lines\t"), (7, "a <|endoftext|> b </s> <s> <unk> <0x41>"), (8, "▁low line"),
    (9, "中文字符和表情 👍🏽 café naïve ÅÅÅ"), (10, "=" * 700 + "-" * 333), (11, "nul \0 inside"), (12, "ab" * 2000),
    (12, "x"), (None, "no id 12345678901234567890"), (13, "किताब " * 40),
]


def brute_force(rows):
    a_model, b_model = Tokenizer.from_file(BYTE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    a_model.encode_special_tokens = True
    letters = {v: k for k, v in enumerate(bytes_of_letters())}
    links, holders, out = [], Counter(), []
    for doc_id, text in rows:
        spaced = " " + (text or "")
        a = a_model.encode(spaced, add_special_tokens=False) if text else None
        b = b_model.encode(text or "")
        a_bytes = [bytes(letters[c] for c in t) for t in a.tokens] if a else []
        pieces = [b_model.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:-1], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        if not text or b"".join(a_bytes) != spaced.encode() or b"".join(b_bytes) != spaced.encode():
            links.append(Counter())
            out.append([doc_id, 0, 0, 0, ""])
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, own = defaultdict(lambda: ([], [])), Counter()
        common = sorted(set(ends_a) & set(ends_b))
        for side, ids, ends in ((0, a.ids, ends_a), (1, b, ends_b)):
            for i, end in zip(ids, ends):
                groups[next(c for c in common[np.searchsorted(common, end) :])][side].append(i)
        groups = [groups[c] for c in common]
        for x, y in groups:
            own.update((i, j) for i in x for j in y)
        holders.update(own.keys())
        links.append(own)
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append([doc_id, len(a.ids), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest()])
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    return [
        (*row[:4], sum(own.values()), sum(n for p, n in own.items() if holders[p] == best[p[0]]), sum(n * holders[p] for p, n in own.items()), row[4])
        for row, own in zip(out, links)
    ]


def bytes_of_letters():
    """The letter that byte-level tokens write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(x) if x in plain else chr(next(rest)) for x in range(256)]


def test_letters_of_bytes_are_those_of_the_library():
    assert decoders.ByteLevel().decode([c for c in bytes_of_letters()[32:127]]) == bytes(range(32, 127)).decode()


@pytest.mark.parametrize("block_bytes", [1, 60, 1 << 20])
def test_alignment_equals_brute_force(spark, documents, prose, block_bytes):
    rows = TEXTS + [(100 + i, prose(40, i % 7)) for i in range(12)]
    found = token_alignment.aligned(documents([(*r, "s") for r in rows]), BYTE_FILE, PIECE_FILE, block_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(brute_force(rows), key=repr)


def test_groups_of_made_up_ends():
    draw = np.random.default_rng(5)
    for size in (1, 2, 5, 50, 3000):
        for share in (0.05, 0.5, 0.99):
            a, b = (np.append(np.flatnonzero(draw.random(size) < share), size) + 1 for _ in range(2))
            b = np.union1d(b, a[: len(a) // 2])
            common = np.intersect1d(a, b)
            ends = token_alignment.common_ends(a, b)
            assert ends[0].tolist() == (np.searchsorted(a, common) + 1).tolist()
            assert ends[1].tolist() == (np.searchsorted(b, common) + 1).tolist()


def test_no_rows(documents):
    assert token_alignment.aligned(documents([]), BYTE_FILE, PIECE_FILE).count() == 0
