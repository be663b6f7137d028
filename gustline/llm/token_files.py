"""Token ids written as patched frame-of-reference blocks.

A token file is a folder of Parquet files whose rows are segments: whole
documents in ascending order, with their ids, their lengths and one binary
value of packed token ids.  A packed value starts with a table of its
blocks of 128 ids: the smallest id, the bit width, and where the block's bits
and exceptions start, so any range can be decoded alone.  Ids are stored
as differences from the smallest; the width fits a chosen percentile of the
block, and the high bits of the few larger ones are kept as exceptions.
"""

from __future__ import annotations

import os
import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.encoders import TextEncoder, kept_by_worker
from gustline.llm.store import table
from gustline.llm.words import smaller, text_bytes
from gustline.session import fresh_path, local_table, ship_by_value

BLOCK = 128
_TABLE = np.dtype([("low", "<u4"), ("width", "u1"), ("bits_at", "<u4"), ("patches_at", "<u4")])
_PATCH = np.dtype([("at", "u1"), ("high", "<u4")])


@dataclass(frozen=True)
class TokenFileConfig:
    end_id: int = 2
    percentile: int = 98
    segment_tokens: int = 1 << 18


def pack_ids(ids: np.ndarray, percentile: int = 98) -> bytes:
    """Pack unsigned 32-bit ids."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    padded[:n] = ids
    values = padded.reshape(blocks, BLOCK)
    low = values.min(axis=1) if n else np.empty(0, np.uint32)
    values = values - low[:, None]
    rank = min(BLOCK - 1, BLOCK * percentile // 100)
    typical = np.partition(values, rank, axis=1)[:, rank]
    width = np.ceil(np.log2(typical.astype(float) + 1)).astype(np.uint8)
    high = (values.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    row, at = np.nonzero(high)
    patches = np.empty(len(row), _PATCH)
    patches["at"], patches["high"] = at, high[row, at]
    head = np.empty(blocks + 1, _TABLE)
    head["low"], head["width"] = np.append(low, 0), np.append(width, 0)
    head["bits_at"] = np.concatenate(([0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))))
    head["patches_at"] = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=blocks))))
    body = np.empty(int(head["bits_at"][-1]), np.uint8)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(values[own].astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :w].reshape(len(own), -1), axis=1, bitorder="little")
        body[head["bits_at"][own][:, None] + np.arange(packed.shape[1])] = packed
    return np.array([n], "<u8").tobytes() + head.tobytes() + patches.tobytes() + body.tobytes()


def unpack_ids(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed value; only their blocks are decoded."""
    n = int(np.frombuffer(data, "<u8", 1)[0])
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.empty(0, np.uint32)
    blocks = -(-n // BLOCK)
    head = np.frombuffer(data, _TABLE, blocks + 1, 8)
    at = 8 + head.nbytes
    patches = np.frombuffer(data, _PATCH, int(head["patches_at"][-1]), at)
    body = np.frombuffer(data, np.uint8, -1, at + patches.nbytes) if head["bits_at"][-1] else np.empty(0, np.uint8)
    first, last = start // BLOCK, -(-stop // BLOCK)
    head, width = head[first : last + 1], head["width"][first:last]
    values = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        packed = body[head["bits_at"][own][:, None] + np.arange(int(w) * BLOCK // 8)]
        bits = np.zeros((len(own), BLOCK, 32), np.uint8)
        bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        values[own] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    own = patches[head["patches_at"][0] : head["patches_at"][-1]]
    row = np.repeat(np.arange(last - first), np.diff(head["patches_at"].astype(np.int64)))
    values[row, own["at"]] |= (own["high"].astype(np.uint64) << width[row].astype(np.uint64)).astype(np.uint32)
    values += head["low"][:-1, None]
    return values.ravel()[start - first * BLOCK : stop - first * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, config: TokenFileConfig = TokenFileConfig()) -> None:
    """Tokenize the whole text of every row and write it below ``path``.

    Rows are ordered by doc_id (null first), then by a hash of the text;
    null texts are empty, and every row ends with ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        encoder, shard, before = kept_by_worker(TextEncoder, tokenizer.value), TaskContext.get().partitionId(), 0
        ids, rows, size, number = [], [], 0, 0

        def segment():
            nonlocal ids, rows, size, number, before
            lengths = [len(x) for x in rows]
            columns = [[shard], [number], [before], [size], [ids], [lengths], [pack_ids(np.concatenate(rows), config.percentile)]]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(id_arrow), pa.list_(pa.int64()), pa.binary()))],
                ["shard", "segment", "first_token", "n_tokens", "doc_ids", "lengths", "packed"],
            )
            before, number, ids, rows, size = before + size, number + 1, [], [], 0
            return batch

        for part in smaller(batches):
            id_arrow = part.column("doc_id").type
            found, at = encoder.encode(*text_bytes(part.column("text")))
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist()):
                ids.append(doc_id)
                rows.append(np.append(found[a:b], np.uint32(config.end_id)))
                size += len(rows[-1])
                if size >= config.segment_tokens:
                    yield segment()
        if rows:
            yield segment()

    ordered = (
        docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("text"), F.xxhash64("text").alias("h"))
        .repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h")
    )
    ordered.select("doc_id", "text").mapInArrow(
        run,
        f"shard int, segment int, first_token long, n_tokens long, doc_ids array<{id_type}>, lengths array<long>, packed binary",
    ).write.parquet(path)


def read_token_digest(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers)."""
    segments = spark.read.parquet(path)
    # One row per file, so at most as many as the writing job had tasks.
    totals = sorted(map(tuple, segments.groupBy("shard").agg(F.sum("n_tokens")).collect()))
    starts = np.cumsum([0, *(n for _, n in totals)]).tolist()
    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("shard_start", T.LongType())])
    placed = segments.join(local_table(spark, [(s, at) for (s, _), at in zip(totals, starts)], schema), "shard")
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack_ids(row["packed"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[e - n : e].astype("<u4").tobytes()) for e, n in zip(ends, lengths)]
                first = row["shard_start"] + row["first_token"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], batch.column("doc_ids").type.value_type), pa.array(first + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.select("doc_ids", "lengths", "packed", "first_token", "shard_start").mapInArrow(
        run, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long"
    )


def tokenized(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read their digest.
    The tokenizer defaults to word_bpe_49k.json in the folder $TOKENIZER_DIR."""
    path = fresh_path(docs.sparkSession, "llm", "tokens")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_digest(docs.sparkSession, path)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids."""
    return tokenized(table(spark, tables_dir, "documents"))


ship_by_value(sys.modules[__name__])
