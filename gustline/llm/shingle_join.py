"""Exact Jaccard join of texts on word n-grams by partition signatures.

Two shingle sets with Jaccard similarity of at least ``t`` differ in at most
(1 - t) / (1 + t) * (size a + size b) shingles.  Sets are put into size
bands; within a band the hash domain of the shingles is cut into partitions
and subsets of partitions are enumerated, so many that two similar sets must
agree in at least one subset.  Each subset's content is one signature, and
only sets that share a signature are compared.  Within a large group of
copies this is done through their central member: two copies that differ too
much from it can only be similar if they differ from it in the same shingles,
of which the rarest are looked at.  Shingles of passages that
very many texts share are left out of signatures where enough others remain;
two sets differ no more without them.  Every comparison counts the shared
shingles exactly, and no pair that could link is left out.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gustline.llm.links import components
from gustline.llm.store import free_names, saved, table
from gustline.llm.words import hash_grams, hash_words, mix, smaller, text_bytes
from gustline.session import ship_by_value


@dataclass(frozen=True)
class JaccardConfig:
    """``percent``: least similarity in hundredths; ``words``: shingle length.

    Sets in bands up to ``small_set`` always enumerate subsets of several
    partitions; larger ones mostly have enough shingles in single partitions.
    ``narrow_rounds`` bounds the rounds that split groups by the differences
    from a central member; pairs they leave open are then compared one by one.
    ``broadcast_sets`` is the most candidate ids shipped to every task.
    ``sample_texts`` texts tell which shingles are common; which ones are
    sampled affects the speed, not the result.
    """

    words: int = 5
    percent: int = 80
    small_set: int = 64
    narrow_rounds: int = 1
    broadcast_sets: int = 1_000_000
    sample_texts: int = 4000


def most_different(total: int, percent: int) -> int:
    """Most shingles in which two similar sets of ``total`` shingles differ."""
    return (100 - percent) * total // (100 + percent)


def bands_of(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(number, largest size) of the bands in which a set of this size meets
    its possible partners: its own, and the next if a partner may be there."""
    top, number = 6, 0
    while top < size:
        top, number = top * 3 // 2, number + 1
    found = [(number, top)]
    if size * 100 // percent > top:
        found.append((number + 1, top * 3 // 2))
    return tuple(found)


_TABLES: dict = {}  # partition bounds and subsets, built once per process


def _edges(parts: int) -> np.ndarray:
    if parts not in _TABLES:
        _TABLES[parts] = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    return _TABLES[parts]


def _subsets(parts: int, keep: int) -> np.ndarray:
    if (parts, keep) not in _TABLES:
        rows = list(combinations(range(parts), keep))
        chosen = np.zeros((len(rows), parts), np.uint64)
        for i, row in enumerate(rows):
            chosen[i, list(row)] = 1
        _TABLES[parts, keep] = chosen
    return _TABLES[parts, keep]


def _contents(grams: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum of the hashes in each partition, told apart by number, and their count."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(grams, dtype=np.uint64)))
    cut = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
    number = np.arange(1, len(cut), dtype=np.uint64)
    return total[cut[1:]] - total[cut[:-1]] + number * np.uint64(0x9E3779B97F4A7C15), np.diff(cut)


def _slot(grams: np.ndarray) -> np.ndarray:
    """Place of a shingle in the table of common ones."""
    return (grams & np.uint64((1 << 22) - 1)).astype(np.int64)


def signatures(grams: np.ndarray, common: np.ndarray, config: JaccardConfig) -> np.ndarray:
    """Signatures of one set (sorted distinct hashes)."""
    size, out, percent = len(grams), [], config.percent
    partner = size * 100 // percent
    if not most_different(size + partner, percent):
        return np.empty(0, np.uint64)  # only an equal set is similar
    for band, top in bands_of(size, percent):
        k = most_different(2 * top, percent)
        # Partitions of the rarer shingles, half as many again as needed.  Those
        # with at least two shingles are signatures: unrelated sets hardly ever
        # agree there, while a similar set must, unless too many fall short.
        parts = (k + 1) * 3 // 2 + 1
        sure = parts - most_different(size + min(partner, top * 3 // 2), percent)
        content, count = _contents(grams[~common[_slot(grams)]], _edges(parts))
        found = content[count >= 2]
        if top <= config.small_set or parts - len(found) >= sure:
            # Two such sets meet in subsets of partitions of all shingles: of
            # the groups of partitions, one has at most ``k // groups`` that differ.
            groups = -(-(k + 1) // 3)
            parts = k // groups + 3
            content = mix(_contents(grams, _edges(groups * parts))[0])
            subsets = _subsets(parts, 3)
            chosen = (content.reshape(groups, 1, parts) * subsets[None]).sum(axis=2, dtype=np.uint64)
            chosen = (chosen + np.arange(len(subsets), dtype=np.uint64)[None]).ravel()
            found = np.concatenate((found, mix(chosen)))
        out.append(mix(found + np.uint64((band + 1) * 0xA24BAED4963EE407 % 2**64)))
    return np.concatenate(out)


def _sets(batch: pa.RecordBatch, words: int):
    """(row, sorted distinct shingle hashes) of each text of a batch."""
    grams, at = hash_grams(*hash_words(*text_bytes(batch.column("text"))), words)
    for row in range(len(at) - 1):
        own = np.sort(grams[at[row] : at[row + 1]])
        yield row, own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) else own


def set_key(grams: np.ndarray) -> int:
    """Signed 64-bit id of a set."""
    h = mix(np.array([grams.sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64))
    return int(h.view(np.int64)[0])


def _texts(docs: DataFrame, *columns) -> DataFrame:
    return docs.select(*columns, F.col("text").cast("string").cast("binary").alias("text"))


def set_table(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and set id (null without words) of every row."""

    def run(batches):
        for batch in smaller(batches):
            sizes, keys = [], []
            for _, grams in _sets(batch, words):
                sizes.append(len(grams))
                keys.append(set_key(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "text_hash", "n_shingles", "key"],
            )

    id_type = dict(docs.dtypes)["doc_id"]
    rows = _texts(docs, "doc_id", F.xxhash64("text").alias("text_hash"))
    return rows.mapInArrow(run, f"doc_id {id_type}, text_hash long, n_shingles long, key long")


def common_shingles(docs: DataFrame, n_docs: int, config: JaccardConfig) -> np.ndarray:
    """Table of shingles that occur in several sampled texts which are not
    themselves copies, that is, not mostly made of such shingles."""
    text = F.col("text").cast("string").cast("binary")
    some = docs.select(text.alias("text")).where(F.octet_length("text") <= 20_000)
    rows = some.sample(min(1.0, config.sample_texts / max(n_docs, 1)), seed=1).collect()
    batch = pa.RecordBatch.from_arrays([pa.array([bytes(r["text"]) for r in rows], pa.binary())], ["text"])
    sets = list({g.tobytes(): g for _, g in _sets(batch, config.words) if len(g)}.values())
    for _ in range(2):
        seen, count = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        often = seen[count >= 4]
        sets = [g for g in sets if np.isin(g, often).mean() < 0.7]
    table = np.zeros(1 << 22, bool)
    table[_slot(often)] = True
    return table


def _signature_table(docs: DataFrame, common: np.ndarray, config: JaccardConfig) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(np.packbits(common))

    def run(batches):
        common = np.unpackbits(shipped.value).astype(bool)
        seen = set()  # a task sends each set once, however many copies it reads
        for batch in smaller(batches):
            keys, found = [], []
            for _, grams in _sets(batch, config.words):
                if len(grams) and (key := set_key(grams)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    found.append(signatures(grams, common, config))
            at = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            flat = np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(at), pa.array(flat))], ["key", "signs"]
            )

    return _texts(docs).mapInArrow(run, "key long, signs array<long>").select("key", F.explode("signs").alias("sign"))


def _candidate_groups(docs: DataFrame, common: np.ndarray, config: JaccardConfig) -> DataFrame:
    """(bucket, key, side): different sets that share a signature.

    Buckets with the same members are one bucket.
    """
    return _buckets(_signature_table(docs, common, config).withColumn("side", F.lit(0)))


def _buckets(signs: DataFrame) -> DataFrame:
    """(bucket, key, side) of the signatures (sign, key, side) that several sets have.

    Members on side 0 may be similar to each other, those on side 1 only to
    members on side 2.
    """
    same = Window.partitionBy("sign")
    rows = signs.select(
        "key",
        "side",
        F.min("key").over(same).alias("low"),
        F.max("key").over(same).alias("high"),
        (F.min("side").over(same) < F.max("side").over(same)).alias("facing"),
        F.bit_xor(F.xxhash64("key", "side")).over(same).alias("bucket"),
    )
    return rows.where("low < high and (side = 0 or facing)").select("bucket", "key", "side").distinct()


def _gram_table(docs: DataFrame, wanted: DataFrame, config: JaccardConfig) -> DataFrame:
    """The shingle hashes of the wanted sets, as bytes, and their outline."""

    def run(batches):
        seen = set()
        for batch in smaller(batches):
            keys, found = [], []
            for _, grams in _sets(batch, config.words):
                if len(grams) and (key := set_key(grams)) not in seen:
                    seen.add(key)
                    keys.append(key)
                    found.append(grams.tobytes())
            outlines = [outline(np.frombuffer(g, np.uint64)).tobytes() for g in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(found, pa.binary()), pa.array(outlines, pa.binary())], ["key", "grams", "outline"]
            )

    few = wanted.count() <= config.broadcast_sets
    rows = _texts(docs).mapInArrow(run, "key long, grams binary, outline binary")
    rows = rows.join(F.broadcast(wanted) if few else wanted, "key", "left_semi")
    return rows.groupBy("key").agg(F.first("grams").alias("grams"), F.first("outline").alias("outline"))


def outline(grams: np.ndarray) -> np.ndarray:
    """Size of a set and its shingles per 256th of the hash domain.  Two sets
    differ in at least as many shingles as their outlines' counts do."""
    counts = np.bincount((grams >> np.uint64(56)).astype(np.int64), minlength=256)
    return np.concatenate(([len(grams)], counts)).astype(np.uint32)


def _both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    first = pairs.join(values.select(F.col("key").alias("a"), F.col(column).alias("x")), "a")
    return first.join(values.select(F.col("key").alias("b"), F.col(column).alias("y")), "b").select("a", "b", "x", "y")


def _similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    x, y = (x, y) if len(x) <= len(y) else (y, x)
    at = np.searchsorted(y, x)
    shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _links(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar enough, counted exactly."""

    def possible(batches):
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, 257).astype(np.int64) for c in "xy")
            fits = np.abs(x[:, 1:] - y[:, 1:]).sum(axis=1) <= (100 - percent) * (x[:, 0] + y[:, 0]) // (100 + percent)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    def certain(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                keep.append(_similar(*(np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    some = _both(pairs, grams, "outline").mapInArrow(possible, "a long, b long")
    return _both(some, grams, "grams").mapInArrow(certain, "a long, b long")


def differences(own: np.ndarray, centre: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in which a set differs from a central one: as many as needed to
    meet a similar set that is not similar to the centre, and, if this set is
    not either, as many as needed to meet one that is.

    What tells two sets apart is what only one of their differences from the
    centre holds, at most ``k`` shingles if they are similar.  The first of each
    difference, in any one order for all, have a shingle in common once they are
    more than the other set can lack.  A partner far from the centre has more
    than ``k`` differences, so it lacks at most about half of this set's; one
    near the centre may lack ``k``.
    """
    both = np.setxor1d(own, centre, assume_unique=True)
    larger = -((100 - percent) * (len(centre) - len(own)) // (100 + percent))
    most = most_different(len(own) + len(own) * 100 // percent, percent)
    return both[: max(0, min((len(both) - 1 + larger) // 2, most) + 1)], both[: most + 1]


def _centres(rows: DataFrame, central: DataFrame) -> DataFrame:
    """bucket, b: the most central of all sets that share a bucket with a member.

    A bucket of copies that were changed alike lacks their original, but its
    members meet it in other buckets.  Compared with that, they differ in
    little that all of them have.
    """
    own = rows.join(central, "key").groupBy("bucket").agg(F.max(F.struct("central", "key")).alias("head"))
    met = rows.join(own, "bucket").groupBy("key").agg(F.max("head").alias("head"))
    return rows.join(met, "key").groupBy("bucket").agg(F.max("head").alias("head")).select("bucket", F.col("head.key").alias("b"))


def _narrowed(rows: DataFrame, central: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """a, b, linked, signs, few and many: each set compared with the central one
    (b) of its buckets, a signature for each difference, and how many of these it
    takes to meet every possible partner (the lengths of ``differences``)."""

    def run(batches):
        for batch in batches:
            linked, signs, few, many = [], [], [], []
            for centre, x, y in zip(batch.column("b").to_pylist(), batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                seed = mix(np.array([centre % 2**64], np.uint64))
                linked.append(_similar(x, y, percent))
                signs.append(mix(np.setxor1d(x, y, assume_unique=True) + seed).view(np.int64))
                needed = differences(x, y, percent)
                few.append(len(needed[0]))
                many.append(len(needed[1]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(signs, pa.list_(pa.int64())),
                    pa.array(few, pa.int32()), pa.array(many, pa.int32()),
                ],
                ["a", "b", "linked", "signs", "few", "many"],
            )

    pairs = rows.join(_centres(rows, central), "bucket").select(F.col("key").alias("a"), "b").where("a <> b")
    return _both(pairs.distinct(), grams, "grams").mapInArrow(
        run, "a long, b long, linked boolean, signs array<long>, few int, many int"
    )


def _narrower_groups(compared: DataFrame) -> DataFrame:
    """Buckets of the signatures that a comparison with central members gave.

    Each set keeps its rarest ones, so that what many copies have in common
    brings hardly any of them together.  Sets linked to the centre are
    connected, so they need no signatures for each other.
    """
    every = compared.select("a", "b", "linked", "few", "many", F.size("signs").alias("n"), F.explode("signs").alias("sign"))
    shared = every.withColumn("often", F.count(F.lit(1)).over(Window.partitionBy("sign"))).where("often > 1")
    # Those that no other set has come first; they are counted, not kept.
    own = Window.partitionBy("a", "b")
    before = F.col("n") - F.count(F.lit(1)).over(own)
    ranked = shared.withColumn("place", before + F.row_number().over(own.orderBy("often", "sign")))
    # Bits turned over tell partners on the other side of the centre's reach apart.
    places = F.array(
        F.when(F.expr("not linked and place <= few"), F.struct("sign", F.lit(0).alias("side"))),
        F.when(
            F.expr("place <= if(linked, few, many)"),
            F.struct(F.bitwise_not("sign").alias("sign"), F.when(F.col("linked"), 1).otherwise(2).alias("side")),
        ),
    )
    kept = ranked.select(F.col("a").alias("key"), F.explode(places).alias("at")).where("at is not null")
    return _buckets(kept.select("key", "at.sign", "at.side"))


def _open_groups(groups: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Rows of buckets whose members are not all connected yet."""
    if roots is None:
        return groups.withColumn("root", F.col("key"))
    rows = groups.join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        "bucket", "key", "side", F.coalesce("root", "key").alias("root")
    )
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return rows.join(mixed.select("bucket"), "bucket", "left_semi")


def _with_heads(rows: DataFrame, central: DataFrame) -> DataFrame:
    """Pairs of each set with up to three heads of its buckets: the most central
    one, often the original of many copies, and two random ones."""
    head = lambda order: F.max(F.struct(order.alias("o"), F.col("key").alias("b")))
    heads = rows.join(central, "key").groupBy("bucket").agg(
        head(F.col("central")).alias("h"), head(F.xxhash64("key")).alias("g")
    )
    other = lambda c: F.when(F.col("key") != F.col(f"{c}.b"), F.col(c))
    best = rows.join(heads, "bucket").groupBy(F.col("key").alias("a")).agg(
        F.array(F.max(other("h")), F.max(other("g")), F.min(other("g"))).alias("met")
    )
    return best.select("a", F.explode("met.b").alias("b")).where("b is not null").distinct()


def _open_pairs(rows: DataFrame) -> DataFrame:
    """Every pair of members of one bucket that may be similar and belong to
    different components."""
    members = rows.select("bucket", F.col("root").alias("other"), F.col("side").alias("facing"), F.col("key").alias("b"))
    return (
        rows.join(members.drop("b").distinct(), "bucket").where("root < other and (side = 0 or side <> facing)")
        .join(members, ["bucket", "other", "facing"])
        .select(F.col("key").alias("a"), "b").distinct()
    )


def similar_sets(docs: DataFrame, n_docs: int, config: JaccardConfig) -> DataFrame:
    """node, root: connected sets (by set id) that are similar to another set."""
    groups = saved(_candidate_groups(docs, common_shingles(docs, n_docs, config), config), "buckets")
    grams = saved(_gram_table(docs, groups.select("key").distinct(), config), "shingles")
    sizes = groups.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    central = saved(groups.join(sizes, "bucket").groupBy("key").agg(F.sum("n").alias("central")), "central")
    links, roots = None, None
    for step in range(config.narrow_rounds + 2):
        rows = saved(_open_groups(groups, roots), "open")
        if rows.isEmpty():
            break
        if step == 0:
            found = saved(_links(_with_heads(rows, central), grams, config.percent), "found")
        elif step <= config.narrow_rounds:
            compared = saved(_narrowed(rows, central, grams, config.percent), "differences")
            found = compared.where("linked").select("a", "b")
            groups = saved(_narrower_groups(compared), "buckets")
        else:
            found = saved(_links(_open_pairs(rows), grams, config.percent), "found")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            roots = saved(components(links), "roots")
    if roots is None:
        return docs.sparkSession.createDataFrame([], "node long, root long")
    return roots


def similarity_groups(docs: DataFrame, config: JaccardConfig = JaccardConfig()) -> DataFrame:
    """doc_id, n_shingles, component_id and text_hash of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    component_id is the smallest doc_id reachable by links.  Texts without
    words (or null) have no shingles and are their own component; rows with
    a null doc_id take part but never name a component unless alone.
    Repeated rows link like any other copies.
    """
    base = saved(set_table(docs, config.words), "sets")
    roots = similar_sets(docs, base.count(), config)
    rows = base.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"
    )


def keep_first(docs: DataFrame, config: JaccardConfig = JaccardConfig()) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the smallest
    doc_id.  Identical rows count as one; rows that share this id but not their
    text all stay, as do texts without words, which are copies of nothing.
    """
    groups = saved(similarity_groups(docs, config), "groups").where("n_shingles > 0")
    doc, text_hash = free_names(docs, "_id", "_hash")
    mark = lambda rows: rows.select(F.col("doc_id").alias(doc), F.col("text_hash").alias(text_hash)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(text_hash))
    copies = saved(mark(groups.where("not (doc_id <=> component_id)")), "copies")
    again = groups.where("doc_id <=> component_id").groupBy("doc_id", "text_hash").count().where("count > 1")
    again = saved(mark(again), "repeated")
    kept = docs.join(copies, same, "left_anti")
    if again.isEmpty():
        return kept
    return kept.join(again, same, "left_anti").union(kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similarity_groups(table(spark, tables_dir, "documents"), JaccardConfig(words=4, percent=85))


ship_by_value(sys.modules[__name__])
