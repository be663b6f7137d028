"""Packing of documents into training sequences of a fixed size.

Every document is cut into pieces of the full sequence length and one shorter
rest.  How many rests there are of each length is all that planning needs: a
linear program over patterns (lengths that fill a sequence together) is solved
by column generation, where a knapsack recurrence over the present prices of
the lengths finds the pattern that saves most.  Patterns that fill their
sequence are used as often as whole numbers allow.  The n-th rest of a length
then belongs in a certain place of a certain sequence, so pieces find their
places without being gathered.  The few rests that no pattern took are laid end
to end and cut where a sequence is full.

A sequence as long as a power of two needs no padding, so the last sequence is
cut into such sizes and nothing is padded at all.
"""

from __future__ import annotations

import os
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.encoders import TextEncoder, kept_by_worker
from gustline.llm.store import saved, table
from gustline.llm.words import smaller, text_bytes
from gustline.session import ship_by_value


@dataclass(frozen=True)
class PackingConfig:
    size: int = 1024
    end_id: int = 0
    #: Planning ends when patterns waste less than this share of all tokens, ...
    tolerance: float = 0.002
    #: ... or after this many changes of patterns.
    most_changes: int = 500


def padded_size(tokens: np.ndarray, size: int) -> np.ndarray:
    """Length of sequences after padding: powers of two stay as they are."""
    return np.where(tokens & (tokens - 1) == 0, tokens, size)


def best_fills(prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack recurrence: for each total from 0 to ``size``, the highest
    price of lengths that add up to it, and one of these lengths.

    ``prices`` has a place for each length from 0 to ``size``, minus infinity
    where there is none.
    """
    value, last = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64)
    value[0] = 0
    for total in range(1, size + 1):
        options = prices[1 : total + 1] + value[total - 1 :: -1]
        last[total] = options.argmax() + 1
        value[total] = options[last[total] - 1]
    return value, last


def total_length(pattern: dict[int, int]) -> int:
    return sum(n * copies for n, copies in pattern.items())


def first_patterns(left: np.ndarray, lengths: np.ndarray) -> tuple[list[dict[int, int]], np.ndarray]:
    """A pattern for each length and how often to use it, to start planning from.

    The longest length left, once or repeated, is joined by up to two others
    that fill the sequence, as often as all of them last.  The pattern belongs to the length
    that then runs out, so no pattern is a mixture of the others.
    """
    size = len(left) - 1
    patterns, used = {int(n): {int(n): 1} for n in lengths}, dict.fromkeys(lengths.tolist(), 0.0)
    for n in reversed(lengths.tolist()):
        while left[n] > 0:
            pattern = {n: 1}
            for copies in range(1, size // n + 1):
                rest = size - copies * n
                pairs = np.minimum(left[1 : rest // 2 + 1], left[rest - 1 : rest - rest // 2 - 1 : -1])
                if rest == 0 or left[rest] > 0:
                    more = [rest] if rest else []
                elif len(pairs) and pairs.max() > 0:
                    more = [int(pairs.argmax()) + 1, rest - int(pairs.argmax()) - 1]
                else:
                    continue
                pattern = {n: copies}
                for k in more:
                    pattern[k] = pattern.get(k, 0) + 1
                break
            times, out = min((left[k] / copies, k) for k, copies in pattern.items())
            for k, copies in pattern.items():
                left[k] -= times * copies
            left[out] = 0
            patterns[out], used[out] = pattern, times
    return list(patterns.values()), np.array(list(used.values()))


def fill_patterns(demand: np.ndarray, config: PackingConfig = PackingConfig()) -> list[tuple[dict[int, int], int]]:
    """Patterns without padding, each as {length: copies}, and how many
    sequences to fill by it.  ``demand[n]`` pieces have length ``n``."""
    size = config.size
    lengths = np.flatnonzero(demand[:size])
    place = np.zeros(size + 1, np.int64)
    place[lengths] = np.arange(len(lengths))
    patterns, used = first_patterns(demand.astype(float), lengths)
    cost = padded_size(np.array([total_length(p) for p in patterns], np.int64), size).astype(float)
    basis = np.zeros((len(lengths), len(lengths)))
    for k, pattern in enumerate(patterns):
        basis[place[list(pattern)], k] = list(pattern.values())
    inverse = np.linalg.inv(basis)
    ideal, changes = float(lengths @ demand[lengths]), 0
    while len(lengths) and changes < config.most_changes and cost @ used > ideal * (1 + config.tolerance):
        worth = np.full(size + 1, -np.inf)
        worth[lengths] = cost @ inverse
        value, last = best_fills(worth, size)
        # For each length, the best pattern that holds it, and every size of a power of two.
        first = np.append(lengths, np.zeros(size.bit_length(), np.int64))
        total = np.append(np.full(len(lengths), size), 1 << np.arange(size.bit_length()))
        saving = np.where(first > 0, worth[first], 0) + value[total - first] - padded_size(total, size)
        chosen = [k for k in np.argsort(-saving)[:64] if saving[k] > 1e-7]
        if not chosen:
            break
        for k in chosen:
            pattern, rest = ({int(first[k]): 1} if first[k] else {}), int(total[k] - first[k])
            while rest:
                n = int(last[rest])
                pattern[n] = pattern.get(n, 0) + 1
                rest -= n
            rows, copies = place[list(pattern)], np.array(list(pattern.values()), float)
            own_cost = float(padded_size(total[k], size))
            if (cost @ inverse[:, rows]) @ copies - own_cost <= 1e-7:
                continue  # an earlier change took the saving
            share = inverse[:, rows] @ copies
            falls = share > 1e-9
            steps = np.where(falls, used / np.where(falls, share, 1), np.inf)
            out = int(steps.argmin())
            used -= share * steps[out]
            used[out] = steps[out]
            inverse[out] /= share[out]
            share[out] = 0
            touched = np.flatnonzero(share)
            inverse[touched] -= share[touched, None] * inverse[out]
            patterns[out], cost[out] = pattern, own_cost
            changes += 1
    plan, left = [({size: 1}, int(demand[size]))], demand.copy()
    for pattern, times in zip(patterns, used):
        total = total_length(pattern)
        times = min(int(times), *(int(left[n]) // copies for n, copies in pattern.items()))
        if times > 0 and padded_size(np.int64(total), size) == total:
            plan.append((pattern, times))
            for n, copies in pattern.items():
                left[n] -= times * copies
    return plan


class Places:
    """Where the n-th piece of each length belongs."""

    def __init__(self, demand: np.ndarray, plan: list[tuple[dict[int, int], int]], size: int):
        taken, rows, self.sequences = np.zeros(size + 1, np.int64), [], 0
        for pattern, times in plan:
            offset = 0
            for n, copies in pattern.items():
                rows.append((n, taken[n], self.sequences, copies, offset))
                taken[n] += times * copies
                offset += n * copies
            self.sequences += times
        # Pieces that no pattern took lie end to end, ordered by length.
        self.size, self.taken = size, taken
        left = (demand - taken) * np.arange(size + 1)
        self.begin, total = np.cumsum(left) - left, int(left.sum())
        tail = [1 << k for k in range(size.bit_length() - 1, -1, -1) if (total % size) >> k & 1]
        self.tail = total - total % size + np.append(0, np.cumsum(tail, dtype=np.int64))
        rows = np.array(sorted(rows), np.int64)
        self.keys, self.rows = rows[:, 0] << 40 | rows[:, 1], rows

    def find(self, length: int, rank: int) -> list[tuple[int, int, int]]:
        """Parts of a piece: their length, sequence and offset there."""
        if rank < self.taken[length]:
            _, start, sequence, copies, offset = self.rows[np.searchsorted(self.keys, length << 40 | rank, side="right") - 1].tolist()
            return [(length, sequence + (rank - start) // copies, offset + (rank - start) % copies * length)]
        at, parts = int(self.begin[length]) + (rank - int(self.taken[length])) * length, []
        while length:
            if at < self.tail[0]:
                number, offset = divmod(at, self.size)
                stop = self.size - offset
            else:
                k = int(np.searchsorted(self.tail, at, side="right")) - 1
                number, offset, stop = int(self.tail[0]) // self.size + k, at - int(self.tail[k]), int(self.tail[k + 1]) - at
            own = min(length, stop)
            parts.append((own, self.sequences + number, offset))
            at, length = at + own, length - own
        return parts


def cut_pieces(docs: DataFrame, tokenizer_json: str, config: PackingConfig) -> DataFrame:
    """Token ids of all documents in pieces of at most ``config.size``, each
    with its task and its rank among that task's pieces of the same length."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encoder, task = kept_by_worker(TextEncoder, tokenizer.value), TaskContext.get().partitionId()
        seen = np.zeros(config.size + 1, np.int64)
        for batch in smaller(batches):
            ids, at = encoder.encode(*text_bytes(batch.column("text")))
            rows = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), at[:-1], at[1:]):
                own = np.append(ids[a:b], np.uint32(config.end_id)).astype("<u4")
                for start in range(0, len(own), config.size):
                    piece = own[start : start + config.size]
                    rows.append((doc_id, start, len(own), len(piece), task, int(seen[len(piece)]), piece.tobytes()))
                    seen[len(piece)] += 1
            types = (batch.column("doc_id").type, *[pa.int64()] * 5, pa.binary())
            names = ["doc_id", "start", "doc_tokens", "length", "task", "rank", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {id_type}, start long, doc_tokens long, length long, task long, rank long, ids binary"
    )


def packed(docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()) -> DataFrame:
    """Pieces of all documents and their places in sequences of ``config.size``.

    Columns: doc_id, start (its document's ids before it), length, ids (as
    little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset
    (there).  Null texts are empty; every row ends with ``end_id``, so it has at
    least one piece.  Repeated rows are packed as often as they occur; further
    columns are dropped.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        pieces = saved(cut_pieces(docs, file.read(), config), "pieces")
    counts = saved(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece_counts")
    demand = np.zeros(config.size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        demand[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(Places(demand, fill_patterns(demand, config), config.size))
    # Pieces of the same length in tasks before; a window holds one row per task.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(counts.select("length", "task", before.alias("before")), ["length", "task"])
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                start, ids = row["start"], row["ids"]
                for length, sequence, offset in places.value.find(row["length"], row["rank"]):
                    rows.append((row["doc_id"], start, length, ids[: 4 * length], row["doc_tokens"], sequence, offset))
                    start, ids = start + length, ids[4 * length :]
            types = (batch.column("doc_id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3)
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return ranked.select("doc_id", "start", "doc_tokens", "length", (F.col("rank") + F.col("before")).alias("rank"), "ids").mapInArrow(
        run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of
    each piece's ids; the tokenizer's file lies in the folder $TOKENIZER_DIR."""
    pieces = packed(table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


ship_by_value(sys.modules[__name__])
