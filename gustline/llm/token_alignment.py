"""Alignment of the token ids that two tokenizers give for the same texts.

Both tokenizations are held as the byte offsets where their tokens end.  Where
a token of each ends at the same byte, the text can be cut, so each document
falls into groups of tokens that cover the same bytes.  Most tokens match one
to one for long stretches; these are jumped by comparing ever longer parts of
the two lists of ends (at the present distance between their places), and only
the irregular groups between them are walked token by token.

A pair of ids is as good as the number of documents that link it.  Documents
are aligned in blocks of bounded size.  Each block counts its own pairs first,
and looks their corpus-wide counts up in one table of its distinct pairs, so
what is shuffled are the distinct pairs of blocks, not the links.
"""

from __future__ import annotations

import hashlib
import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.encoders import PieceEncoder, TextEncoder, kept_by_worker, spread
from gustline.llm.store import saved, table
from gustline.llm.words import smaller, text_bytes
from gustline.session import ship_by_value

BLOCK_BYTES = 1 << 23
#: Groups with more links than this are linked by their distinct ids.
_WIDE_GROUP = 64
#: After so many equal ends in a row, further ones are compared in parts.
_SHORT_RUN = 8


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of two tokenizations of one text, given where their tokens end:
    for each group, the number of tokens of ``a`` and of ``b`` up to its end.

    Both arrays rise and end with the same number.
    """
    # The last number of each differs, so no comparison runs past the ends.
    left, right = (np.append(x, last).astype("<u4").tobytes() for x, last in ((a, 2**32 - 1), (b, 2**32 - 2)))
    tokens_a, tokens_b = a.tolist(), b.tolist()
    i = j = run = 0
    ends, total = [], len(tokens_a)
    while i < total:
        x, y = tokens_a[i], tokens_b[j]
        if x == y:
            i += 1
            j += 1
            run += 1
            ends.append(i)
            if run == _SHORT_RUN:  # a long stretch: compare ever longer parts, then ever shorter ones
                start, shift, step, grows = i, 4 * (j - i), run, True
                while step:
                    if left[4 * i : 4 * (i + step)] == right[4 * i + shift : 4 * (i + step) + shift]:
                        i += step
                        step = 2 * step if grows else step // 2
                    else:
                        step, grows = step // 2, False
                ends += range(start + 1, i + 1)
                j, run = i + shift // 4, 0
        else:  # walk to the next common end, which sets a new shift
            run = 0
            if x < y:
                i += 1
            else:
                j += 1
    ends_a = np.array(ends)
    return ends_a, np.searchsorted(b, a[ends_a - 1]) + 1


def linked_pairs(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids (a << 32 | b) that share a group, and how often each does."""
    first_a, first_b = np.append(0, ends_a[:-1]), np.append(0, ends_b[:-1])
    size_a, size_b = ends_a - first_a, ends_b - first_b
    high, low = a.astype(np.uint64) << np.uint64(32), b.astype(np.uint64)
    few = size_a * size_b <= _WIDE_GROUP
    left = spread(first_a[few], size_a[few])  # each token of a meets all tokens of b in its group
    width = np.repeat(size_b[few], size_a[few])
    right = spread(np.repeat(first_b[few], size_a[few]), width)
    keys, times = np.unique(np.repeat(high[left], width) | low[right], return_counts=True)
    if few.all():
        return keys, times
    parts, weights = [keys], [times]
    for g in np.flatnonzero(~few):
        x, n = np.unique(high[first_a[g] : ends_a[g]], return_counts=True)
        y, m = np.unique(low[first_b[g] : ends_b[g]], return_counts=True)
        parts.append((x[:, None] | y).ravel())
        weights.append(np.outer(n, m).ravel())
    keys, at = np.unique(np.concatenate(parts), return_inverse=True)
    return keys, np.bincount(at, np.concatenate(weights)).astype(np.int64)


class GroupText:
    """Writes groups as text: ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, most_a: int, most_b: int):
        self.most_a, numbers = most_a, [b"%d" % i for i in range(max(most_a, most_b))]
        # Four tables in one: ids of a before "," and "|", ids of b before "," and ";".
        self.words = [n + mark for mark, most in ((b",", most_a), (b"|", most_a), (b",", most_b), (b";", most_b)) for n in numbers[:most]]
        self.shift_b, self.closed_b = 2 * most_a, most_b

    def digest(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> str:
        """SHA-256 of the groups in lower-case hexadecimal."""
        a, b = a.astype(np.int64), b.astype(np.int64) + self.shift_b
        a[ends_a - 1] += self.most_a
        b[ends_b - 1] += self.closed_b
        words = np.empty(len(a) + len(b), np.int64)
        group_a = np.repeat(np.arange(len(ends_a)), np.diff(ends_a, prepend=0))
        group_b = np.repeat(np.arange(len(ends_b)), np.diff(ends_b, prepend=0))
        words[np.arange(len(a)) + np.append(0, ends_b)[group_a]] = a
        words[np.arange(len(b)) + ends_a[group_b]] = b
        return hashlib.sha256(b"".join(map(self.words.__getitem__, words.tolist()))[:-1]).hexdigest()


class Aligner:
    """Token ids of whole texts by a byte-level tokenizer and by a SentencePiece model, aligned."""

    def __init__(self, byte_json: str, piece_model: bytes):
        self.a, self.b = TextEncoder(byte_json, special_as_text=True), PieceEncoder(piece_model)
        self.text = GroupText(len(self.a.token_bytes), self.b.missing)

    def align(self, texts: list[bytes]):
        """For each text, None if it is empty or its pieces do not spell out a
        space and the text; else ids of both and where their groups end.
        Byte-level tokens always spell out the text, for each byte has one."""
        data = text_bytes(pa.array([b" " + t if t else b"" for t in texts], pa.binary()))
        (ids_a, at_a), (ids_b, at_b) = self.a.encode(*data), self.b.encode(*data)
        for k in range(len(texts)):
            a, b = ids_a[at_a[k] : at_a[k + 1]], ids_b[at_b[k] : at_b[k + 1]]
            if not len(a) or (b == self.b.missing).any():
                yield None
            else:
                yield a, b, *common_ends(np.cumsum(self.a.token_bytes[a]), np.cumsum(self.b.token_bytes[b]))


def aligned_blocks(docs: DataFrame, byte_json: str, piece_model: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of documents: its documents' ids, counts and digests,
    its distinct pairs (``pairs``) with the number of its documents that link
    them (``holders``), and each document's pairs as places in that list."""
    context = docs.sparkSession.sparkContext
    files = context.broadcast((byte_json, piece_model))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        aligner, task, number = kept_by_worker(Aligner, *files.value), TaskContext.get().partitionId(), 0
        ids, rows, size = [], [], 0

        def block():
            keys = [r[5] for r in rows]
            pairs, places, holders = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            columns = (
                ("block", task << 32 | number, pa.int64()), ("doc_ids", ids, pa.list_(id_arrow)),
                *((name, [r[k] for r in rows], pa.list_(pa.int64())) for k, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))),
                ("digests", [r[4] for r in rows], pa.list_(pa.string())),
                ("sizes", [len(k) for k in keys], pa.list_(pa.int64())),
                ("places", places.astype("<u4").tobytes(), pa.binary()),
                ("times", np.concatenate([r[6] for r in rows]).astype("<u4").tobytes(), pa.binary()),
                ("pairs", pairs.astype(np.int64), pa.list_(pa.int64())), ("holders", holders, pa.list_(pa.int64())),
            )
            return pa.RecordBatch.from_arrays([pa.array([v], t) for _, v, t in columns], [name for name, _, _ in columns])

        for batch in smaller(batches, 1 << 20):
            id_arrow = batch.column("doc_id").type
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), texts, aligner.align(texts)):
                if found is None:
                    row = (0, 0, 0, 0, "", np.empty(0, np.uint64), np.empty(0, np.int64))
                else:
                    keys, times = linked_pairs(*found)
                    row = (len(found[0]), len(found[1]), len(found[2]), int(times.sum()), aligner.text.digest(*found), keys, times)
                ids.append(doc_id)
                rows.append(row)
                size += len(text)
                if size >= block_bytes:
                    yield block()
                    ids, rows, size, number = [], [], 0, number + 1
        if rows:
            yield block()

    lists = "n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, digests array<string>, sizes array<long>"
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        run, f"block long, doc_ids array<{id_type}>, {lists}, places binary, times binary, pairs array<long>, holders array<long>"
    )


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each linked pair of ids, the number of documents that link it:
    columns ``pair`` (a << 32 | b), ``documents`` and ``best`` (whether no
    other pair of the same ``a`` has more)."""
    own = blocks.select(F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("holders").alias("n"))))
    counts = saved(own.groupBy("pair").agg(F.sum("n").alias("documents")), "pair_counts")
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    # One row per id of the first vocabulary at most, so this table can be broadcast.
    return counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")
    )


def aligned(docs: DataFrame, byte_file: str, piece_file: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of two tokenizers align in every document.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens
    that share a group), n_best (links whose pair is the most frequent one of
    its first id, ties included), count_sum (documents that link each link's
    pair, summed) and groups_sha256.  Null and empty texts, and texts that a
    tokenizer does not reproduce, have zeros and an empty digest.  Every row
    counts as a document, also when rows repeat; further columns are dropped.
    """
    with open(byte_file, encoding="utf-8") as text, open(piece_file, "rb") as model:
        blocks = saved(aligned_blocks(docs, text.read(), model.read(), block_bytes), "aligned")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    wanted = blocks.select(F.col("block").alias("of"), F.posexplode("pairs").alias("place", "pair"))
    known = wanted.join(pair_counts(blocks), "pair").select("of", "place", "documents", "best")

    def finish(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        order = np.argsort(found["place"].to_numpy())
        documents, best = found["documents"].to_numpy()[order], found["best"].to_numpy()[order]
        places, times = np.frombuffer(row["places"], "<u4"), np.frombuffer(row["times"], "<u4").astype(np.int64)
        ends = np.cumsum(row["sizes"])
        sums = [np.diff(np.append(0, np.cumsum(times * of[places]))[ends], prepend=0) for of in (best, documents)]
        columns = [row["doc_ids"], row["n_a"], row["n_b"], row["n_groups"], row["n_links"], *sums, row["digests"]]
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
        types = [block.schema.field("doc_ids").type.value_type, *[pa.int64()] * 6, pa.string()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)

    return blocks.drop("pairs", "holders").groupBy("block").cogroup(known.groupBy("of")).applyInArrow(
        finish, f"doc_id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every document's byte-level and SentencePiece tokens; the
    tokenizers' files lie in the folder $TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned(
        table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    )


ship_by_value(sys.modules[__name__])
