import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gustline.llm import encoders
from gustline.llm.words import text_bytes

# Made-up pieces that meet at white space, marks, joining characters and special tokens.
PIECES = [
    "a", "the", "The", " ", " ", " ", "  ", "\n", "\t", " ", "　", " ", "\x85", "\x1c", "\x0b", "\0", ".", ",", "!!", "?", ")",
    "'s", "'ll", "é", "é", "́", "İ", "ß", "Σ", "1", "23", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>",
    "</w>", "中", "ह", "ि", "\U0001f44d\U0001f3fd", "﻿", "​", "Å", "ǅ",
]


def tokenizer_json(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoded(encoder, texts):
    ids, at = encoder.encode(*text_bytes(pa.array([t.encode() for t in texts], pa.binary())))
    return [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name, special_as_text):
    plain = Tokenizer.from_str(tokenizer_json(name))
    plain.encode_special_tokens = special_as_text
    encoder, draw = encoders.TextEncoder(tokenizer_json(name), special_as_text, most_known=500), random.Random(3)
    letters = [chr(c) for c in range(0x80, 0x3000) if chr(c).isalpha()]
    marked = ["BEN GİTTİ. SEN", "", *(f"a {c}. {c}, b{c}" for c in letters)]
    made_up = ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(3000)]
    for texts in (marked, made_up[:1500], made_up[1500:], [" ", ""], []):
        assert encoded(encoder, texts) == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_stretches_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(encoders, "_CODES", np.stack((np.zeros(256, np.uint64), encoders._CODES[1])))
    name = "byte_bpe_50k.json"
    texts = ["one two three", "three two", "four"]
    plain = Tokenizer.from_str(tokenizer_json(name))
    assert encoded(encoders.TextEncoder(tokenizer_json(name)), texts) == [plain.encode(t).ids for t in texts]


def test_the_tokenizer_gets_little_text_at_once():
    class Watched:
        def __init__(self, tokenizer):
            self.tokenizer, self.most = tokenizer, 0

        def __getattr__(self, name):
            return getattr(self.tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            self.most = max(self.most, sum(map(len, texts)))
            return self.tokenizer.encode_batch_fast(texts, **options)

    name = "word_bpe_49k.json"
    texts = [" ".join(f"w{i}x{j}" for j in range(1000)) for i in range(30)]
    encoder = encoders.TextEncoder(tokenizer_json(name))
    encoder.tokenizer = Watched(encoder.tokenizer)
    assert encoded(encoder, texts) == [Tokenizer.from_str(tokenizer_json(name)).encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.tokenizer.most < 150_000 < sum(map(len, texts))
