"""Text quality without hand-made labels.

Simple heuristics each vote good, bad or nothing on every text.  Expectation
maximisation over the counts of all vote patterns estimates how often each
heuristic is right, which gives every pattern a probability of being good.
These probabilities then train a linear scorer on hashed features of words,
and the scorer judges all texts.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.store import table, thinned
from gustline.llm.words import hash_words, mix, smaller, text_bytes, word_spans
from gustline.session import ship_by_value

# Each heuristic: name, bounds within which it calls a text good, and bounds
# outside which it calls it bad; between them it does not vote.
HEURISTICS = (
    ("capitals", (0.0, 0.2), (0.0, 0.4)),  # capitals among ASCII letters
    ("symbols", (0.0, 0.03), (0.0, 0.06)),  # bytes among #$%&*<>@[]^_`{|}~!
    ("repeats", (0.0, 0.08), (0.0, 0.15)),  # words equal to the word before
    ("plain_words", (0.9, 1.0), (0.75, 1.0)),  # words of letters or digits, perhaps with a punctuation mark
    ("variety", (0.3, 1.0), (0.2, 1.0)),  # distinct words, for the text's length
    ("sentence_ends", (0.02, 0.35), (0.002, 0.6)),  # full stops by words
)


@dataclass(frozen=True)
class QualityConfig:
    """``sample_texts`` texts train the scorer; vote counts, and so the
    accuracies of the heuristics, cover all texts."""

    sample_texts: int = 4000
    sample_bytes: int = 4000
    buckets: int = 1 << 16
    steps: int = 60
    seed: int = 9


def _share(flags: np.ndarray, offsets: np.ndarray, of: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return (total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(of, 1)


class Texts:
    """Word hashes, word shapes and shares of odd characters of some texts."""

    def __init__(self, column: pa.Array, buckets: int):
        data, offsets = text_bytes(column)
        starts, ends = word_spans(data, offsets) if len(data) else (np.empty(0, np.int64),) * 2
        words, self.at = hash_words(data, offsets, (starts, ends))
        self.n = np.diff(self.at)
        upper, lower = (data >= 65) & (data <= 90), (data >= 97) & (data <= 122)
        odd = np.zeros(256, bool)
        odd[list(b"#$%&*<>@[]^_`{|}~!")] = True
        symbol = odd[data]
        first, last = (data[starts], data[ends - 1]) if len(starts) else (np.empty(0, np.uint8),) * 2
        same = np.zeros(len(words), bool)
        same[1:] = words[1:] == words[:-1]
        same[self.at[:-1][self.n > 0]] = False
        letters = _share(upper | lower, offsets, np.ones(len(self.n)))
        row = np.repeat(np.arange(len(self.n)), self.n)
        order = np.lexsort((words, row))
        new = np.ones(len(words), bool)
        new[1:] = (words[order][1:] != words[order][:-1]) | (row[1:] != row[:-1])
        letter = upper | lower | (data >= 128) | ((data >= 48) & (data <= 57))
        inner = np.concatenate(([0], np.cumsum(letter)))
        letters_in = inner[ends] - inner[starts] if len(starts) else same
        plain = (letters_in > 0) & (ends - starts - letters_in <= 1)
        self.shares = np.stack(
            [
                _share(upper, offsets, letters), _share(symbol, offsets, np.diff(offsets)), _share(same, self.at, self.n),
                _share(plain, self.at, self.n),
                # Longer texts repeat more: compare with the square root of the length.
                np.minimum(1, _share(new, self.at, self.n) * np.maximum(1, np.sqrt(self.n / 100))),
                _share(last == 46, self.at, self.n),
            ],
            axis=1,
        )
        kind = np.zeros(256, np.uint64)
        kind[65:91], kind[97:123], kind[48:58], kind[128:] = 1, 2, 3, 4
        kind[list(b".,;:?'\"")] = 5
        kind[odd] = 6
        shape = kind[first] * np.uint64(7) + kind[last]
        second = kind[data[np.minimum(starts + 1, ends - 1)]] if len(starts) else kind[first]
        shape = (shape * np.uint64(7) + second) * np.uint64(32) + np.minimum(ends - starts, 31).astype(np.uint64)
        shape = mix(shape * np.uint64(2) + same.astype(np.uint64) + np.uint64(1))
        self.features = np.stack([words % np.uint64(buckets), shape % np.uint64(buckets) + np.uint64(buckets)], 1).astype(np.int64)

    def votes(self) -> np.ndarray:
        """1 good, 0 bad, -1 no vote; texts of under five words get no votes."""
        out = np.full(self.shares.shape, -1, np.int64)
        for k, (_, good, usual) in enumerate(HEURISTICS):
            share = self.shares[:, k]
            out[(share >= good[0]) & (share <= good[1]), k] = 1
            out[(share < usual[0]) | (share > usual[1]), k] = 0
        out[self.n < 5] = -1
        return out

    def linear(self, weights: np.ndarray) -> np.ndarray:
        """Mean weight of a text's features (0 without words)."""
        return _share(weights[self.features].sum(axis=1), self.at, self.n)


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray, float]:
    """Probability of good for each vote pattern, each heuristic's accuracy on
    (bad, good) texts, and the share of good texts, by expectation maximisation."""
    voted, good = patterns >= 0, patterns == 1
    right, share = np.stack([np.full(patterns.shape[1], x) for x in (0.5, 0.98)]), 0.8
    for _ in range(rounds):
        log_good = np.log(share) + np.where(voted, np.log(np.where(good, right[1], 1 - right[1])), 0).sum(1)
        log_bad = np.log(1 - share) + np.where(voted, np.log(np.where(good, 1 - right[0], right[0])), 0).sum(1)
        p = 1 / (1 + np.exp(np.clip(log_bad - log_good, -50, 50)))
        for side, weight in enumerate((1 - p, p)):
            own = (counts * weight)[:, None] * voted
            # One pseudo-vote keeps accuracies off 0 and 1.
            right[side] = ((own * (good == bool(side))).sum(0) + 0.8) / (own.sum(0) + 1)
        share = float(np.clip((counts * p).sum() / max(counts.sum(), 1), 0.01, 0.99))
    return p, right, share


def fit_scorer(texts: Texts, target: np.ndarray, config: QualityConfig) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on mean hashed features."""
    weights, bias = np.zeros(2 * config.buckets), 0.0
    squares = np.full(2 * config.buckets, 1e-8)
    row = np.repeat(np.arange(len(texts.n)), texts.n)
    # Good and bad texts weigh the same in total, whichever are more common.
    balance = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    for _ in range(config.steps):
        p = 1 / (1 + np.exp(-np.clip(texts.linear(weights) + bias, -30, 30)))
        slope = (p - target) * balance / 2
        per_word = (slope / np.maximum(texts.n, 1))[row]
        gradient = np.bincount(texts.features.ravel(), np.repeat(per_word, 2), 2 * config.buckets) + 1e-7 * weights
        squares += gradient**2
        weights -= 1.0 * gradient / np.sqrt(squares)
        bias -= slope.sum()
    return weights, bias


def quality_scores(docs: DataFrame, config: QualityConfig = QualityConfig()) -> DataFrame:
    """doc_id, score (0 to 1), keep, and the weak label p_good of every text.

    Texts without words have nothing to judge: score and p_good are 0 and
    they are not kept.  Repeated rows get the same scores.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    id_type = dict(docs.dtypes)["doc_id"]

    def vote(batches):
        for batch in smaller(batches):
            votes = Texts(batch.column("text"), config.buckets).votes()
            code = ((votes + 1) * 3 ** np.arange(votes.shape[1])).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(code)], ["votes"])

    # At most 3 ** len(HEURISTICS) patterns, whatever the number of texts.
    seen = sorted(texts.select("text").mapInArrow(vote, "votes long").groupBy("votes").count().collect())
    codes = np.array([r["votes"] for r in seen], np.int64)
    patterns = codes[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3 - 1
    p_good = label_model(patterns, np.array([r["count"] for r in seen], float))[0] if seen else np.empty(0)
    by_code = np.zeros(3 ** len(HEURISTICS))
    by_code[codes] = p_good

    short = texts.where(F.octet_length("text").between(1, config.sample_bytes)).select("text", F.xxhash64("doc_id", "text").alias("draw"))
    few = thinned(short, "draw", 2 * config.sample_texts, sum(r["count"] for r in seen))
    sample = [r["text"] for r in few.orderBy("draw").limit(config.sample_texts).collect()]
    weights, bias = np.zeros(2 * config.buckets), 0.0
    if sample:
        chosen = Texts(pa.array([bytes(x) for x in sample], pa.binary()), config.buckets)
        votes = ((chosen.votes() + 1) * 3 ** np.arange(len(HEURISTICS))).sum(1)
        weights, bias = fit_scorer(chosen, by_code[votes], config)
    shipped = docs.sparkSession.sparkContext.broadcast((weights, bias, by_code))

    def score(batches):
        weights, bias, by_code = shipped.value
        for batch in smaller(batches):
            own = Texts(batch.column("text"), config.buckets)
            p = np.where(own.n > 0, 1 / (1 + np.exp(-np.clip(own.linear(weights) + bias, -30, 30))), 0.0)
            weak = np.where(own.n > 0, by_code[((own.votes() + 1) * 3 ** np.arange(len(HEURISTICS))).sum(1)], 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p), pa.array(p >= 0.5), pa.array(weak)], ["doc_id", "score", "keep", "p_good"]
            )

    return texts.mapInArrow(score, f"doc_id {id_type}, score double, keep boolean, p_good double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    return quality_scores(table(spark, tables_dir, "documents"))


ship_by_value(sys.modules[__name__])
