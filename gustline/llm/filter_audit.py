"""How text filters act together: what each removes in every order of them.

A document's failures are a mask of five bits.  The result needs no more than
the number of documents with each mask in each part of the corpus (and how many
of them are labelled good or toxic), so these counters are kept up to date
while files arrive in micro-batches.

Four failures depend on the text alone.  The fifth, being a copy of a document
with a smaller id, can come true later: the state remembers the smallest id of
every text, and when a smaller one arrives, the earlier document's mask is taken
out of the counters and entered again as that of a copy.  Texts are kept in
buckets by their hash, so one update handles thousands of texts; documents that
repeat a text within their input split are counted before anything is shuffled.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import sys

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.store import table
from gustline.session import fresh_path, ship_by_value

FILTERS = "ABCDE"
_COPY = 1 << FILTERS.index("E")
_UPPER = bytes(range(65, 91))
_JOINING = bytes(range(128, 192))  # all but the first byte of a character
_SIGNS = b"#$%&*|"
_CELL = ["part", "mask", "good", "toxic"]


def text_failures(text: bytes) -> int:
    """Mask of the filters that a text fails by itself: A, under 200 words; B,
    fewer than half of its words are distinct; C, over 3% of its characters are
    upper-case letters; D, it holds one of ``#$%&*|``."""
    words, upper = text.split(), len(text) - len(text.translate(None, _UPPER))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * upper > 3 * len(text.translate(None, _JOINING))) << 2
        | (len(text.translate(None, _SIGNS)) < len(text)) << 3
    )


def _checked(texts: pa.Array) -> pa.Array:
    rows = [t or b"" for t in texts.to_pylist()]
    masks, keys = list(map(text_failures, rows)), [hashlib.blake2b(t, digest_size=16).digest() for t in rows]
    return pa.StructArray.from_arrays([pa.array(masks, pa.int32()), pa.array(keys, pa.binary())], ["mask", "text"])


def settle(rows: pd.DataFrame) -> tuple[pd.Series, pd.DataFrame]:
    """Which rows copy a smaller id's text, and the rows with that failure in their mask."""
    copies = rows["doc_id"] > rows.groupby("text")["doc_id"].transform("min")
    return copies, rows.assign(mask=rows["mask"] | copies * _COPY)


def _combine(batches):
    """Count the copies among the rows of a split; only rows with the smallest
    id of their text go on as candidates."""
    for rows in batches:
        copies, settled = settle(rows)
        counted = settled[copies].groupby(["bucket", *_CELL], as_index=False)["n"].sum()
        yield pd.concat([rows[~copies], counted.assign(text=None, doc_id=0)])[rows.columns]


def _update(key, batches, state):
    """Changes of the counters that the new rows of one bucket of texts cause."""
    rows = pd.concat(batches, ignore_index=True)
    changes = [rows[rows["text"].isna()]]  # copies whatever else arrives
    new = rows[rows["text"].notna()].assign(known=False)
    if state.exists:
        known = pd.read_feather(io.BytesIO(state.get[0])).assign(known=True)
        new = pd.concat([known, new], ignore_index=True)
    if len(new):
        copies, settled = settle(new)
        retracted = new[copies & new["known"]]
        changes += [settled[copies | ~new["known"]], retracted.assign(n=-retracted["n"])]
        kept = io.BytesIO()
        new[~copies].groupby(["text", "doc_id", *_CELL], as_index=False)["n"].sum().to_feather(kept)
        state.update((kept.getvalue(),))
    yield pd.concat(changes).groupby(_CELL, as_index=False)["n"].sum()


def counter_changes(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """Changes of the counters (part, mask, good, toxic, n) for a stream of documents."""
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    checked = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"),
        F.arrow_udf(_checked, "mask int, text binary")(F.col("text").cast("string").cast("binary")).alias("found"),
    )
    rows = checked.join(known, F.col("doc_id") == F.col("labelled"), "left").select(
        F.pmod(F.xxhash64("found.text"), F.lit(buckets)).alias("bucket"), "found.text",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "part", "found.mask",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"), F.lit(1).cast("long").alias("n"),
    )
    return rows.mapInPandas(_combine, rows.schema).groupBy("bucket").applyInPandasWithState(
        _update, "part string, mask int, good boolean, toxic boolean, n long", "texts binary", "append", "NoTimeout"
    )


def order_steps() -> list[tuple[str, int, int, int]]:
    """All orders of the filters, step by step: order, step, bit of the step's
    filter and bits of the filters before it."""
    bit = {name: 1 << k for k, name in enumerate(FILTERS)}
    return [
        ("".join(order), k + 1, bit[name], sum(bit[x] for x in order[:k]))
        for order in itertools.permutations(FILTERS) for k, name in enumerate(order)
    ]


def audited(counters: DataFrame) -> DataFrame:
    """What each filter does at its step of each order, in each part.

    Counts of documents: kept (after the step), removed (by it), redundant
    (failing its filter but removed before), unique_fails (failing its filter
    alone), good_lost and toxic_lost (removed, labelled good or toxic) and
    shapley (removed by its filter, summed over all orders).
    """
    steps = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("filter_order", "step", "own", "before"), s)]) for s in order_steps()])
    rows = counters.groupBy(*_CELL).agg(F.sum("n").alias("n")).select("*", F.inline(steps))
    fails, gone = F.col("mask").bitwiseAND(F.col("own")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    removed = fails & ~gone

    def documents(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    found = rows.groupBy("part", "filter_order", "step", "own").agg(
        documents(~fails & ~gone).alias("kept"), documents(removed).alias("removed"), documents(fails & gone).alias("redundant"),
        documents(F.col("mask") == F.col("own")).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"), documents(removed & F.col("toxic")).alias("toxic_lost"),
    )
    shares = found.groupBy(F.col("part").alias("p"), F.col("own").alias("o")).agg(F.sum("removed").alias("shapley"))
    return found.join(shares, (F.col("part") == F.col("p")) & (F.col("own") == F.col("o"))).drop("p", "o", "own")


def filter_counters(
    spark: SparkSession, path: str, labels: DataFrame, batches: int = 4, texts_per_bucket: int = 5000
) -> DataFrame:
    """Stream all files of the documents table at ``path`` in about ``batches``
    micro-batches and return all changes of the counters.

    Null texts and null parts are empty.  Rows with the same id never copy each
    other; rows without an id copy any row with one.  A document is labelled
    good or toxic if any of its labels says so.
    """
    docs, work = spark.read.parquet(path), fresh_path(spark, "filter_audit")
    pattern = f"{path[:-1]}[{path[-1]}]"  # only a pattern lets a stream read a single file as well as a folder
    stream = (
        spark.readStream.schema(docs.select("doc_id", "text", "lang").schema)
        .option("maxFilesPerTrigger", -(-len(docs.inputFiles()) // batches) or 1).parquet(pattern)
    )
    changes = counter_changes(stream, labels, docs.count() // texts_per_bucket + 1)
    query = (
        changes.writeStream.format("parquet").option("checkpointLocation", work + "/checkpoint")
        .trigger(availableNow=True).start(work + "/changes")
    )
    query.awaitTermination()
    return spark.read.schema(changes.schema).parquet(work + "/changes")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five filters over all documents, by language."""
    return audited(filter_counters(spark, f"{tables_dir.rstrip('/')}/documents.parquet", table(spark, tables_dir, "labels")))


ship_by_value(sys.modules[__name__])
