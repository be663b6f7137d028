"""Benchmark passages in texts, found by spaced seeds.

A mask of ones and zeros slides over the words; the words under its ones are
hashed together, so a substituted word under a zero does not hide a match.
Texts and benchmark items are joined on these hashes, and around each hit the
two word sequences are laid side by side: they overlap if some stretch of at
least ``min_words`` words (or of the whole item, if shorter) agrees in at
least ``min_percent`` percent of its words.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.store import table
from gustline.llm.words import hash_words, mix, powers, smaller, text_bytes
from gustline.session import ship_by_value


@dataclass(frozen=True)
class SeedConfig:
    """``block_words`` bounds the benchmark words shipped to a task at once;
    a larger benchmark is searched in several passes over the texts."""

    masks: tuple[str, ...] = ("111111", "11101011", "1101100111")
    min_words: int = 13
    min_percent: int = 80
    block_words: int = 2_000_000


def seed_hashes(words: np.ndarray, offsets: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of all places where the mask fits within a row."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    total = np.full(n, len(mask) + mask.count("1") * 64, np.uint64)
    for k, weight in enumerate(powers(0xD1342543DE82EF95, len(mask) + 1)[1:]):
        if mask[k] == "1":
            total += words[k : k + n] * weight
    fits = np.ones(n, bool)
    for back in range(1, len(mask)):
        ends = offsets[1:] - back
        ends = ends[(ends >= offsets[:-1]) & (ends < n)]
        fits[ends] = False
    at = np.flatnonzero(fits)
    return at, mix(total[at])


class Passages:
    """The benchmark's words and their seed hashes, ready for lookups."""

    def __init__(self, ids: list, texts: list, config: SeedConfig):
        data, offsets = text_bytes(pa.array([(t or "").encode() for t in texts], pa.binary()))
        self.ids, self.config = ids, config
        self.words, self.offsets = hash_words(data, offsets)
        self.seeds = []
        # Items shorter than every mask are looked up by all their words.
        sizes, shortest = np.diff(self.offsets), min(map(len, config.masks))
        whole = ["1" * int(n) for n in np.unique(sizes) if 0 < n < shortest]
        for mask in (*config.masks, *whole):
            at, hashes = seed_hashes(self.words, self.offsets, mask)
            if len(mask) < shortest:
                own = sizes[np.searchsorted(self.offsets, at, "right") - 1] == len(mask)
                at, hashes = at[own], hashes[own]
            order = np.argsort(hashes, kind="stable")
            filled = np.zeros(1 << 22, bool)
            filled[(hashes >> np.uint64(42)).astype(np.int64)] = True
            self.seeds.append((mask, hashes[order], at[order], filled))

    def _stretch(self, same: np.ndarray) -> tuple[int, int]:
        """The longest stretch of positions with enough equal words."""
        limit = self.config.min_percent
        total = np.concatenate(([0], np.cumsum(np.where(same, 100 - limit, -limit))))
        lowest = np.minimum.accumulate(total)
        starts = np.searchsorted(-lowest, -total, side="left")
        end = int(np.argmax(np.arange(len(total)) - starts))
        return int(starts[end]), end

    def overlaps(self, words: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[int, int, int]]:
        """(row, item) -> (first word, words, equal words) of the longest overlap."""
        found: dict = {}
        hits = set()
        for mask, hashes, at, filled in self.seeds:
            position, own = seed_hashes(words, offsets, mask)
            maybe = np.flatnonzero(filled[(own >> np.uint64(42)).astype(np.int64)])
            position, own = position[maybe], own[maybe]
            low, high = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            real = np.flatnonzero(high > low)
            n = (high - low)[real]
            seed = np.repeat(low[real], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            place, position = at[seed], np.repeat(position[real], n)
            item = np.searchsorted(self.offsets, place, "right") - 1
            row = np.searchsorted(offsets, position, "right") - 1
            shift = (position - offsets[row]) - (place - self.offsets[item])
            if len(row):
                hits.update(map(tuple, np.unique(np.stack((row, item, shift), 1), axis=0).tolist()))
        for row, item, shift in hits:
            text = words[offsets[row] : offsets[row + 1]]
            passage = self.words[self.offsets[item] : self.offsets[item + 1]]
            a, b = max(0, -shift), min(len(passage), len(text) - shift)
            same = passage[a:b] == text[a + shift : b + shift]
            start, end = self._stretch(same)
            if end - start >= min(self.config.min_words, len(passage)):
                new = (a + shift + start, end - start, int(same[start:end].sum()))
                old = found.get((row, item))
                if old is None or (new[1], new[2], -new[0]) > (old[1], old[2], -old[0]):
                    found[row, item] = new
        return found


def _blocks(benchmark: DataFrame, config: SeedConfig):
    """For each block of the benchmark, of bounded size, a function that
    gives its Passages inside a task, built once per task."""
    sized = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    n = 1 + total // (config.block_words * 5)
    for k in range(n):
        rows = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        if rows:
            shipped = benchmark.sparkSession.sparkContext.broadcast([(r["item_id"], r["text"]) for r in rows])
            built: list = []

            def passages(shipped=shipped, built=built) -> Passages:
                if not built:
                    built.append(Passages(*zip(*shipped.value), config))
                return built[0]

            yield passages


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()) -> DataFrame:
    """One row per text and benchmark item that overlap: doc_id, item_id,
    first_word (0-based position in the text), n_words and equal_words of the
    longest overlap.

    Null and empty texts overlap with nothing; items of fewer words than the
    shortest mask are found where all their words stand in a row.  Repeated
    rows are reported each.
    """
    types = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, first_word long, n_words long, equal_words long"
    found = docs.sparkSession.createDataFrame([], types)
    texts = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"))
    for passages in _blocks(benchmark, config):

        def run(batches, passages=passages):
            for batch in smaller(batches):
                rows = passages().overlaps(*hash_words(*text_bytes(batch.column("text"))))
                keys = sorted(rows)
                columns = [pa.array([rows[k][i] for k in keys], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array([k[0] for k in keys], pa.int64())),
                        pa.array([passages().ids[k[1]] for k in keys], pa.int64()),
                        *columns,
                    ],
                    ["doc_id", "item_id", "first_word", "n_words", "equal_words"],
                )

        found = found.union(texts.mapInArrow(run, types))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, config: SeedConfig = SeedConfig()) -> DataFrame:
    """``docs`` without the rows whose text overlaps with a benchmark item.
    Null and empty texts stay, and so do repeated rows that overlap with none."""

    def cleaner(passages):
        def without(texts: pa.Array) -> pa.Array:
            clean = [np.empty(0, bool)]
            for part in smaller([texts], 1 << 20):
                clean.append(np.ones(len(part), bool))
                clean[-1][[row for row, _ in passages().overlaps(*hash_words(*text_bytes(part)))]] = False
            return pa.array(np.concatenate(clean))

        return F.arrow_udf(without, "boolean")

    for passages in _blocks(benchmark, config):
        docs = docs.where(cleaner(passages)(F.col("text").cast("string").cast("binary")))
    return docs


def leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain passages of benchmark items."""
    return benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


ship_by_value(sys.modules[__name__])
