"""Balanced sampling that mixes sources to target weights.

Every source gets a target number of words.  A document is taken a whole
number of times plus, with a fractional probability, once more.  Which
documents get the extra copy is decided by the cube method: probabilities
move in directions that change neither the expected number of words nor of
documents of the source, until each is 0 or 1.  Groups of about
``group_rows`` documents are moved side by side; the few that each leaves
open meet in the next pass, and the last dozen of a source are settled by
trying all their subsets.
"""

from __future__ import annotations

import sys
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.store import free_names, saved, table
from gustline.session import local_table, ship_by_value

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """``weights`` repeat over the sources in code-point order, null last;
    ``most`` is how often a source may be repeated on average."""

    weights: tuple[float, ...] = (1, 2, 3)
    most: int = 3
    group_rows: int = 2000
    landing_rows: int = 12
    seed: int = 7


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Target words of each source (columns source, source_size, n_docs).

    Each gets its weight's share of all words, but at most ``most`` times its
    own; what is cut off goes to the others by weight until none is above.
    """
    rows = saved(sources.sort(F.asc_nulls_last("source")).withColumn("place", F.monotonically_increasing_id()), "sources")
    part, mask = F.shiftright("place", 33), (1 << 33) - 1
    counts = sorted(rows.groupBy(part.alias("part")).count().collect())
    firsts = np.concatenate(([0], np.cumsum([r["count"] for r in counts])))[:-1].tolist() if counts else []
    starts = local_table(
        sources.sparkSession,
        [(r["part"], f) for r, f in zip(counts, firsts)],
        T.StructType([T.StructField("part", T.LongType()), T.StructField("first", T.LongType())]),
    )
    weights = F.array(*[F.lit(float(w)) for w in config.weights])
    rank = F.col("first") + F.col("place").bitwiseAND(F.lit(mask))
    rows = rows.withColumn("part", part).join(starts, "part").withColumn(
        "weight", F.element_at(weights, (rank % len(config.weights) + 1).cast("int"))
    )
    cap, total = F.col("source_size") * F.lit(float(config.most)), rows.agg(F.sum("source_size")).first()[0] or 0
    share, before = 0.0, -1
    while True:
        full = cap <= F.lit(share) * F.col("weight")
        row = rows.agg(
            F.count(F.when(full, 1)).alias("n"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("given"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if row["n"] == before or not row["open"]:
            break
        share, before = (total - row["given"]) / row["open"], row["n"]
    return rows.select("source", "source_size", "n_docs", F.least(cap, F.lit(share) * F.col("weight")).alias("target"))


def fly(p: list[float], size: list[float], random) -> None:
    """Move the probabilities ``p`` in place until at most two are open,
    keeping sum(p) and sum(p * size)."""
    low, high = 1e-9, 1 - 1e-9
    active, coming = [], iter([i for i, x in enumerate(p) if low < x < high])
    while True:
        while len(active) < 3 and (i := next(coming, None)) is not None:
            active.append(i)
        if len(active) < 3:
            return
        a, b, c = (size[i] for i in active)
        way = (c - b, a - c, b - a)
        if not any(way):
            way = (1.0, -1.0, 0.0)
        up = min((1 - p[i]) / u if u > 0 else p[i] / -u for i, u in zip(active, way) if u)
        down = min(p[i] / u if u > 0 else (1 - p[i]) / -u for i, u in zip(active, way) if u)
        step = up if random() * (up + down) < down else -down
        for i, u in zip(active, way):
            p[i] += step * u
            if p[i] <= low or p[i] >= high:
                p[i] = float(round(p[i]))
        active = [i for i in active if 0 < p[i] < 1]


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The subset of these few rows whose words, then number, come nearest to expectation."""
    choices = (np.arange(1 << len(p))[:, None] >> np.arange(len(p))) & 1
    words = np.abs(choices @ size - p @ size)
    return choices[np.lexsort((np.abs(choices.sum(1) - p.sum()), words.round(6)))[0]].astype(float)


def take_counts(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (words wanted from the
    source), taken (size times copies), copies, source and text_hash.  Null
    texts have size 0; null is a source of its own, the last one; an empty
    table gives no rows.  Identical rows are separate rows with their own
    draws.  The result depends only on the rows, not on their order.
    """
    units = saved(
        docs.select("doc_id", "source", word_count(F.col("text").cast("string")).alias("size"), F.xxhash64("text").alias("text_hash"))
        .groupBy("doc_id", "source", "size", "text_hash").agg(F.count(F.lit(1)).alias("n")),
        "units",
    )
    sources = units.groupBy("source").agg(F.sum(F.expr("size * n")).alias("source_size"), F.sum("n").alias("n_docs"))
    targets = saved(source_targets(sources, config), "targets").withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(config.most)))).otherwise(0.0)
    whole = F.floor(rate + F.lit(1e-9))
    rows = (
        units.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
        .join(targets, F.col("source").eqNullSafe(F.col("of")))
        .select(
            "doc_id", "source", "size", "text_hash", "source_size", "target",
            whole.alias("whole"), F.greatest(rate - whole, F.lit(0.0)).alias("p"),
            F.xxhash64("doc_id", "text_hash", "copy", F.lit(config.seed)).alias("draw"),
            F.ceil(F.col("n_docs") / config.group_rows).alias("groups"),
        )
        .withColumn("bucket", F.pmod("draw", "groups"))
    )
    schema, done = rows.schema, []
    widest = targets.agg(F.max(F.ceil(F.col("n_docs") / config.group_rows))).first()[0] or 1
    while True:

        def move(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["draw", "size"], kind="stable")
            first = group.iloc[0]
            key = f"{config.seed} {first['source']!r} {first['bucket']} {first['groups']}"
            random = np.random.Generator(np.random.PCG64(zlib.crc32(key.encode()))).random
            p, size = group["p"].to_numpy(float).copy(), group["size"].to_numpy(float)
            last = first["groups"] == 1
            held = np.flatnonzero((p > 1e-9) & (p < 1 - 1e-9))[-(config.landing_rows - 2) :] if last else np.empty(0, int)
            flown = np.setdiff1d(np.arange(len(p)), held)
            moved = p[flown].tolist()
            fly(moved, size[flown].tolist(), random)
            p[flown] = moved
            if last:
                left = np.flatnonzero((p > 1e-9) & (p < 1 - 1e-9))
                p[left] = land(p[left], size[left]) if len(left) else p[left]
                p = p.round()
            return group.assign(p=p)

        moved = saved(rows.groupBy("source", "bucket").applyInPandas(move, schema), "moved")
        closed = (F.col("groups") == 1) | (F.col("p") <= 1e-9) | (F.col("p") >= 1 - 1e-9)
        done.append(moved.where(closed))
        if widest <= 1:
            break
        widest = -(-2 * widest // config.group_rows)
        rows = (
            moved.where(~closed)
            .withColumn("groups", F.ceil(F.col("groups") * 2 / config.group_rows))
            .withColumn("bucket", F.pmod("bucket", "groups"))
            .select(schema.names)
        )
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    copies = F.col("whole") + F.round("p").cast("long")
    return result.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"), "source", "text_hash"
    )


def mixed(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them.  Identical rows
    all get the largest number of copies drawn for one of them."""
    plan = take_counts(docs, config).groupBy("doc_id", "source", "text_hash").agg(F.max("copies").alias("copies"))
    doc, source, text_hash, copies = free_names(docs, "_doc", "_source", "_hash", "_copies")
    plan = saved(plan.where("copies > 0"), "plan").toDF(doc, source, text_hash, copies)
    same = (
        (F.xxhash64("text") == F.col(text_hash)) & F.col("doc_id").eqNullSafe(F.col(doc)) & F.col("source").eqNullSafe(F.col(source))
    )
    rows = docs.join(plan, same).withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return rows.select([f"`{c}`" for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return take_counts(table(spark, tables_dir, "documents"))


ship_by_value(sys.modules[__name__])
