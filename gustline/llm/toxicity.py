"""Toxicity of whole texts by a small recurrent network over windows of words.

Each word enters as the sum of a learned vector for the word and learned
vectors for its character n-grams.  A gated recurrent network reads every
window in both directions, attention pools its states and inputs, and one
output tells whether the window is toxic.  Windows overlap and cover the
whole text; a text is toxic if at least one window is, so its score is
1 - product(1 - window score).  The network is trained with NumPy on whole
texts through the same product, so only labels of texts are needed.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.store import table, thinned
from gustline.llm.words import CODES, hash_words, mix, smaller, text_bytes, word_spans
from gustline.session import ship_by_value


@dataclass(frozen=True)
class ToxicityConfig:
    """``sample_texts`` of each class with at most ``sample_words`` words are
    the labelled rows learned from; everything else sees all rows."""

    window: int = 32
    stride: int = 24
    buckets: int = 1 << 13
    size: int = 12
    hidden: int = 8
    gram_sizes: tuple[int, ...] = (3, 4, 5)
    sample_texts: int = 1500
    sample_words: int = 400
    epochs: int = 8
    batch: int = 32
    rate: float = 0.01
    seed: int = 11


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_features(data, starts, ends, hashes, config: ToxicityConfig) -> tuple[np.ndarray, np.ndarray]:
    """Flat embedding rows of each word (one word row, then its n-grams of
    characters with both word ends marked), and n + 1 offsets."""
    n = np.uint64(config.buckets)
    length = ends - starts + 2
    at = np.concatenate(([0], np.cumsum(length)))
    place = np.arange(at[-1]) - np.repeat(at[:-1], length)
    byte = np.repeat(starts - 1, length) + place
    last = np.repeat(length - 1, length)
    inner = (place > 0) & (place < last)
    codes = np.where(inner, CODES[data[np.clip(byte, 0, max(len(data) - 1, 0))]], np.where(place == 0, CODES[2], CODES[3]))
    owner = np.repeat(np.arange(len(length)), length)
    rows, owners = [(hashes % n).astype(np.int64)], [np.arange(len(length))]
    for size in config.gram_sizes:
        ok = np.flatnonzero(place + size - 1 <= last)
        total = np.full(len(ok), size, np.uint64)
        for k in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + codes[ok + k]
        rows.append((mix(total) % n).astype(np.int64) + config.buckets)
        owners.append(owner[ok])
    order = np.argsort(np.concatenate(owners), kind="stable")
    counts = np.bincount(np.concatenate(owners), minlength=len(length))
    return np.concatenate(rows)[order], np.concatenate(([0], np.cumsum(counts)))


def windows_of(counts: np.ndarray, window: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word within the text, words) of all windows; the last
    window of a text ends with it or is shorter than ``window``."""
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - window) // stride)), 0)
    text = np.repeat(np.arange(len(counts)), n)
    start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * stride
    return text, start, np.minimum(window, counts[text] - start)


class Batch:
    """Texts as distinct words and a window x word matrix into them."""

    def __init__(self, column: pa.Array, config: ToxicityConfig):
        data, offsets = text_bytes(column)
        if not len(data):
            starts = ends = np.empty(0, np.int64)
        else:
            starts, ends = word_spans(data, offsets)
        hashes, at = hash_words(data, offsets, (starts, ends))
        distinct, first, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        self.rows, self.row_at = word_features(data, starts[first], ends[first], distinct, config)
        self.texts, self.n_words = len(offsets) - 1, len(distinct)
        self.text, start, self.length = windows_of(np.diff(at), config.window, config.stride)
        begin = at[self.text] + start
        step = np.arange(config.window)
        self.mask = step[None] < self.length[:, None]
        place = np.where(self.mask, begin[:, None] + step, 0)
        self.words = np.where(self.mask, self.word[place] if len(self.word) else 0, self.n_words)


def new_model(config: ToxicityConfig) -> dict[str, np.ndarray]:
    random, d, h = np.random.default_rng(config.seed), config.size, config.hidden
    model = {"embed": random.normal(0, 0.1, (2 * config.buckets, d))}
    for way in "fb":
        model[f"{way}x"] = random.normal(0, d**-0.5, (d, 3 * h))
        model[f"{way}h"] = random.normal(0, h**-0.5, (h, 3 * h))
        model[f"{way}c"] = np.zeros(3 * h)
    model["look"] = random.normal(0, 0.1, 2 * h + d)
    model["out"] = random.normal(0, 0.1, 2 * h + d)
    model["bias"] = np.array([-3.0])
    return {k: v.astype(np.float32) for k, v in model.items()}


def embed_words(model: dict, batch: Batch) -> np.ndarray:
    """Input vector of each distinct word, and a zero row for padding."""
    out = np.zeros((batch.n_words + 1, model["embed"].shape[1]), model["embed"].dtype)
    if batch.n_words:
        out[:-1] = np.add.reduceat(model["embed"][batch.rows], batch.row_at[:-1], axis=0)
    return out


def _step(a: np.ndarray, h: np.ndarray, wh: np.ndarray):
    k = h.shape[1]
    g = h @ wh
    gates = sigmoid(a[:, : 2 * k] + g[:, : 2 * k])
    z, r = gates[:, :k], gates[:, k:]
    n = np.tanh(a[:, 2 * k :] + r * g[:, 2 * k :])
    return n + z * (h - n), z, r, n, g[:, 2 * k :]


def window_logits(model: dict, batch: Batch, chunk: int = 4096) -> np.ndarray:
    """Outputs of all windows, without keeping the states for training."""
    x, h = embed_words(model, batch), model["fh"].shape[0]
    parts = [("f", slice(0, h)), ("b", slice(h, 2 * h))]
    ends = np.stack((model["look"], model["out"]), 1)
    inputs = {way: x @ model[f"{way}x"] + model[f"{way}c"] for way, _ in parts}
    direct, out = x @ ends[2 * h :], np.empty(len(batch.text), np.float32)
    for a in range(0, len(out), chunk):
        words, mask = batch.words[a : a + chunk].T, batch.mask[a : a + chunk].T.astype(np.float32)
        total = direct[words]
        for way, part in parts:
            state = np.zeros((words.shape[1], h), np.float32)
            for t in range(len(words)) if way == "f" else reversed(range(len(words))):
                state = _step(inputs[way][words[t]], state, model[f"{way}h"])[0] * mask[t][:, None]
                total[t] += state @ ends[part]
        look = np.where(mask > 0, total[..., 0], -np.inf)
        weight = np.exp(look - look.max(axis=0))
        out[a : a + chunk] = (weight * total[..., 1]).sum(0) / weight.sum(0) + model["bias"][0]
    return out


def text_scores(logits: np.ndarray, batch: Batch) -> np.ndarray:
    """1 - product(1 - window score) for each text; 0 without words."""
    return 1 - np.exp(-np.bincount(batch.text, np.logaddexp(0, logits.astype(float)), batch.texts))


def loss_gradient(model: dict, batch: Batch, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean log loss of the text scores and its gradient, by backpropagation."""
    x, h = embed_words(model, batch), model["fh"].shape[0]
    words, mask = batch.words.T, batch.mask.T[..., None].astype(x.dtype)
    inputs, grad = x[words], {}
    states, kept = [], {}
    for way in "fb":
        a = inputs @ model[f"{way}x"] + model[f"{way}c"]
        state, out, steps = np.zeros((words.shape[1], h), x.dtype), np.empty((*words.shape, h), x.dtype), []
        order = range(len(words)) if way == "f" else range(len(words) - 1, -1, -1)
        for t in order:
            new, z, r, n, g = _step(a[t], state, model[f"{way}h"])
            steps.append((t, state, z, r, n, g))
            out[t] = state = new * mask[t]
        states.append(out)
        kept[way] = steps
    seen = np.concatenate((*states, inputs), axis=2)
    look = np.where(mask[..., 0] > 0, seen @ model["look"], -np.inf)
    weight = np.exp(look - look.max(axis=0))
    weight /= weight.sum(axis=0)
    value = seen @ model["out"]
    logits = (weight * value).sum(0) + model["bias"][0]

    total = np.bincount(batch.text, np.logaddexp(0, logits.astype(float)), batch.texts)
    hit = np.maximum(1 - np.exp(-total), 1e-9)
    loss = float(np.where(labels == 1, -np.log(hit), total).mean())
    slope = np.where(labels == 1, -np.exp(-total) / hit, 1.0) / batch.texts
    d_logit = (slope[batch.text] * sigmoid(logits)).astype(x.dtype)

    d_value = weight * d_logit
    d_look = weight * (value - (weight * value).sum(0)) * d_logit
    grad["bias"] = d_logit.sum(keepdims=True)
    grad["out"], grad["look"] = np.einsum("tn,tnd->d", d_value, seen), np.einsum("tn,tnd->d", d_look, seen)
    d_seen = d_value[..., None] * model["out"] + d_look[..., None] * model["look"]
    d_inputs = d_seen[..., 2 * h :].copy()
    for way, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
        d_out, wh = d_seen[..., part], model[f"{way}h"]
        d_a, d_wh = np.empty((*words.shape, 3 * h), x.dtype), np.zeros_like(wh)
        d_next = np.zeros((words.shape[1], h), x.dtype)
        for t, before, z, r, n, g in reversed(kept[way]):
            d = (d_out[t] + d_next) * mask[t]
            d_n = d * (1 - z) * (1 - n * n)
            d_z, d_r = d * (before - n) * z * (1 - z), d_n * g * r * (1 - r)
            d_g = np.concatenate((d_z, d_r, d_n * r), axis=1)
            d_a[t] = np.concatenate((d_z, d_r, d_n), axis=1)
            d_wh += before.T @ d_g
            d_next = d * z + d_g @ wh.T
        grad[f"{way}h"], grad[f"{way}c"] = d_wh, d_a.sum(axis=(0, 1))
        grad[f"{way}x"] = np.einsum("tnd,tng->dg", inputs, d_a, optimize=True)
        d_inputs += d_a @ model[f"{way}x"].T
    d_words = np.stack(
        [np.bincount(words.ravel(), d_inputs[..., k].ravel(), batch.n_words + 1)[:-1] for k in range(x.shape[1])], 1
    )
    per_row = np.repeat(d_words, np.diff(batch.row_at), axis=0)
    size = len(model["embed"])
    grad["embed"] = np.stack([np.bincount(batch.rows, per_row[:, k], size) for k in range(x.shape[1])], 1)
    return loss, grad


def train(texts: list[bytes], labels: np.ndarray, config: ToxicityConfig) -> dict[str, np.ndarray]:
    """Fit the network with Adam steps over small batches of texts."""
    model = new_model(config)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    random, step = np.random.default_rng(config.seed), 0
    # At least 400 steps, so that small samples are learned too.
    epochs = max(config.epochs, -(-400 * config.batch // max(len(texts), 1)))
    for _ in range(epochs if len(texts) else 0):
        order = random.permutation(len(texts))
        for a in range(0, len(order), config.batch):
            own = order[a : a + config.batch]
            batch = Batch(pa.array([texts[i] for i in own], pa.binary()), config)
            if not len(batch.text):
                continue
            _, grad = loss_gradient(model, batch, labels[own])
            step += 1
            for k, g in grad.items():
                m, v = moments[k]
                g = g.astype(np.float32)
                m += 0.1 * (g - m)
                v += 0.005 * (g * g - v)
                model[k] -= config.rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.995**step)) + 1e-6)
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, config: ToxicityConfig) -> tuple[list[bytes], np.ndarray]:
    """Labelled texts to learn from, leaving out the held-out fifth of ids.

    At most ``sample_texts`` of each class, those with the smallest hashes.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    short = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(
        F.length("text").between(1, config.sample_words * 8)
    )
    rows = short.join(known, "doc_id").withColumn("draw", F.xxhash64("doc_id", "text"))
    chosen = []
    for toxic, total in sorted((r["toxic"], r["count"]) for r in known.groupBy("toxic").count().collect()):
        few = thinned(rows.where(F.col("toxic") == toxic), "draw", 3 * config.sample_texts, total)
        chosen += few.orderBy("draw").limit(config.sample_texts).collect()
    return [r["text"].encode() for r in chosen], np.array([r["toxic"] for r in chosen], int)


def held_out(doc_id):
    """True for the fifth of all ids that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored(
    docs: DataFrame, model: dict[str, np.ndarray], config: ToxicityConfig = ToxicityConfig(), column: str = "toxicity"
) -> DataFrame:
    """``docs`` with another column, ``toxicity``, from 0 to 1; 0 for null or empty texts."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        found = []
        for part in smaller([texts], 1 << 19):  # a network's inner values take a hundred times a text's bytes
            batch = Batch(part, config)
            found.append(text_scores(window_logits(shipped.value, batch), batch))
        return pa.array(np.concatenate(found) if found else np.empty(0))

    return docs.withColumn(column, F.arrow_udf(score, "double")(F.col("text").cast("string").cast("binary")))


def fitted(docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()) -> dict[str, np.ndarray]:
    """A network fitted to the labelled texts; without labels it scores all texts low."""
    return train(*sample_labelled(docs, labels, config), config)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs = table(spark, tables_dir, "documents")
    rows = scored(docs.select("doc_id", "text"), fitted(docs, table(spark, tables_dir, "labels")))
    return rows.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


ship_by_value(sys.modules[__name__])
