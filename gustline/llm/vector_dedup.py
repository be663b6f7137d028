"""Near-duplicate vectors by an inverted index with product quantisation.

Unit vectors are dealt to the cells of coarse centroids; what is left of a
vector after its centroid is coded in a few subspaces, one code each.  Every
vector is looked up in its own cell and in all cells whose border is near
enough for a close vector to lie behind it, so no link is missed.  Table
lookups on the codes rule out far vectors without error (each code's own
rounding error is known), and the cosine of the rest is computed in double
precision.  Cells of any size are stored once, in blocks, and compared in
pairs of blocks, which return counts and a spanning set of links instead of
all pairs.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.llm.links import components
from gustline.llm.store import saved, table
from gustline.session import ship_by_value


@dataclass(frozen=True)
class VectorConfig:
    """``sample_rows`` vectors fit the index; all are indexed and looked up.

    ``task_pairs`` pairs of blocks are about what a task compares, which
    bounds its memory; a block has up to about ``block_rows`` vectors and
    ``block_values`` numbers.  No setting but ``cosine`` changes the links.
    """

    cosine: float = 0.95
    sample_rows: int = 20_000
    cell_rows: int = 4096
    most_cells: int = 1024
    subspaces: int = 8
    codes: int = 64
    rounds: int = 8
    block_rows: int = 4096
    block_values: int = 1 << 18
    task_pairs: int = 8
    seed: int = 5


def cluster(points: np.ndarray, k: int, rounds: int, random: np.random.Generator) -> np.ndarray:
    """k-means centroids (fewer if there are fewer distinct points)."""
    points = points[:, None] if points.ndim == 1 else points
    distinct = np.unique(points, axis=0)
    centres = distinct[random.permutation(len(distinct))[:k]]
    for _ in range(rounds):
        own = nearest(points, centres)[0]
        order = np.argsort(own, kind="stable")
        cells, first = np.unique(own[order], return_index=True)
        centres[cells] = np.add.reduceat(points[order], first, axis=0) / np.diff([*first, len(points)])[:, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point, and squared distances to all centres."""
    away = np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)
    return away.argmin(1), away


class VectorIndex:
    """Coarse centroids and subspace codes fitted to a sample of unit vectors."""

    def __init__(self, cells: np.ndarray, books: list[np.ndarray], config: VectorConfig):
        self.cells, self.books, self.config = cells, books, config
        self.parts = np.array_split(np.arange(cells.shape[1]), len(books))
        self.radius = np.sqrt(2 - 2 * config.cosine)

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, config: VectorConfig) -> VectorIndex:
        """Fit to a sample of the ``rows`` vectors that the index will hold."""
        random, width = np.random.default_rng(config.seed), sample.shape[1]
        cells = cluster(sample, int(np.clip(rows // config.cell_rows, 1, config.most_cells)), config.rounds, random)
        rest = sample - cells[nearest(sample, cells)[0]]
        parts = np.array_split(np.arange(width), min(config.subspaces, width))
        return cls(cells, [cluster(rest[:, p], config.codes, config.rounds, random) for p in parts], config)

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(cell, codes, rounding error) of unit vectors."""
        cell = nearest(units, self.cells)[0]
        rest = units - self.cells[cell]
        codes = np.stack([nearest(rest[:, p], b)[0] for p, b in zip(self.parts, self.books)], 1)
        back = np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], 1)
        return cell, codes.astype(np.uint8), np.linalg.norm(rest - back, axis=1)

    def probes(self, units: np.ndarray, cell: int) -> np.ndarray:
        """Which cells (columns) each unit vector of ``cell`` is looked up in:
        all whose border is no farther away than a linked vector can be."""
        away = nearest(units, self.cells)[1]
        apart = np.sqrt(np.maximum(((self.cells - self.cells[cell]) ** 2).sum(1), 1e-12))
        near = (away - away[:, [cell]]) / (2 * apart) <= self.radius + 1e-6
        near[:, cell] = True
        return near

    def table_distances(self, cell: int, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to coded vectors of one cell, by table lookup."""
        rest = queries - self.cells[cell]
        total = np.zeros((len(queries), len(codes)), np.float32)
        for i, (part, book) in enumerate(zip(self.parts, self.books)):
            total += nearest(rest[:, part], book)[1].astype(np.float32)[:, codes[:, i]]
        return np.sqrt(total)


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """(row, column) links that connect what the whole 0/1 matrix connects."""
    found, new_row, new_column = [], np.ones(linked.shape[0], bool), np.ones(linked.shape[1], bool)
    for start in np.flatnonzero(linked.any(axis=1)):
        rows = [start] if new_row[start] else []
        new_row[start] = False
        while rows:
            row = rows.pop()
            for column in np.flatnonzero(linked[row] & new_column):
                new_column[column] = False
                found.append((row, column))
                more = np.flatnonzero(linked[:, column] & new_row)
                new_row[more] = False
                found += [(r, column) for r in more]
                rows += more.tolist()
    return found


def _linked_weights(linked: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``linked @ weights``, a few rows at a time to keep the copies small."""
    return np.concatenate([linked[i : i + 256] @ weights for i in range(0, len(linked), 256)])


def _matrix(column, width: int, kind=np.float64) -> np.ndarray:
    return np.frombuffer(column, kind).reshape(-1, width)


def link_counts(vectors: DataFrame, config: VectorConfig = VectorConfig()) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and an array column ``embedding``; others are
    ignored.  Null, empty, zero and non-finite vectors link with nothing, and
    others only with vectors of their own length.  Equal vectors count as
    links of each other; rows that repeat a vec_id are separate vectors.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    kind = np.float32 if vectors.schema["embedding"].dataType.elementType == T.FloatType() else np.float64
    usable = (
        F.col("embedding").isNotNull()
        & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(value, lambda x: x != 0)
    )
    base = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), value).alias("v"))
    base = base.withColumn("key", F.when(F.col("v").isNotNull(), F.xxhash64("v")))
    # Equal vectors are one node with a weight, however many there are.
    nodes = saved(
        base.where("key is not null").groupBy("key").agg(F.first("v").alias("v"), F.count(F.lit(1)).alias("weight")), "vectors"
    )
    names = saved(base.select("vec_id", "key"), "vector_ids")
    # Vectors of different lengths never link: each length has its own index.
    found = spark.createDataFrame([], "a long, b long, n long")
    for width, count in nodes.groupBy(F.size("v")).count().where("count > 1").collect():
        alike = nodes.where(F.size("v") == width)
        sample = alike.orderBy("key").limit(config.sample_rows).select("v").collect()
        index = VectorIndex.fit(_units(np.array([r["v"] for r in sample])), count, config)
        found = found.union(saved(_search(alike, index, width, kind), "matches"))
    roots = components(found.where("b is not null").select("a", "b"))
    sums = found.where("b is null").groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    rows = (
        names.join(nodes.select("key", "weight"), "key", "left").join(sums, "key", "left")
        .join(roots.withColumnRenamed("node", "key"), "key", "left")
        .withColumn("root", F.coalesce("root", "key"))
    )
    first = names.join(roots.withColumnRenamed("node", "key"), "key", "left").where("key is not null")
    first = first.groupBy(F.coalesce("root", "key").alias("root")).agg(F.min("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(first, "root", "left").select(
        "vec_id",
        (F.coalesce("weight", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _units(points: np.ndarray) -> np.ndarray:
    points = points.astype(np.float64)
    points = points / np.abs(points).max(axis=1, keepdims=True)  # keeps squares finite
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _search(nodes: DataFrame, index: VectorIndex, width: int, kind: type) -> DataFrame:
    """Rows (a, null, n): linked weight of node a found in one pair of
    blocks; rows (a, b, null): links that connect all that is linked.
    ``kind`` is the number type that holds the vectors' values exactly."""
    config = index.config
    shipped = nodes.sparkSession.sparkContext.broadcast((index.cells, index.books))

    def place(batches):
        own = VectorIndex(*shipped.value, config)
        for batch in batches:
            if not len(batch):
                continue
            values = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            cell, codes, error = own.encode(_units(values))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cell.astype(np.int32)), batch.column("key"), batch.column("weight"),
                    pa.array([v.tobytes() for v in values.astype(kind)], pa.binary()),
                    pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                ],
                ["cell", "key", "weight", "vector", "codes", "error"],
            )

    placed = saved(
        nodes.select("key", "weight", "v").mapInArrow(place, "cell int, key long, weight long, vector binary, codes binary, error double"),
        "cells",
    )
    # Blocks of a bounded size, however large a cell is.
    block_rows = max(1, min(config.block_rows, config.block_values // width))
    sizes = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("blocks"))
    rows = placed.join(sizes, "cell").withColumn("block", F.pmod(F.xxhash64("key"), "blocks"))

    def pack(batch: pa.Table) -> pa.Table:
        own = VectorIndex(*shipped.value, config)
        join = lambda c: b"".join(batch.column(c).to_pylist())
        number = lambda c, kind: batch.column(c).to_numpy().astype(kind).tobytes()
        cell, vectors = batch.column("cell")[0].as_py(), join("vector")
        near = np.flatnonzero(own.probes(_units(_matrix(vectors, width, kind)), cell).any(0))
        values = {
            "cell": cell, "block": batch.column("block")[0].as_py(), "near": near[near >= cell].tolist(), "keys": number("key", np.int64),
            "weights": number("weight", np.int64), "vectors": vectors, "codes": join("codes"), "errors": number("error", np.float64),
        }
        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int32())] + [pa.binary()] * 5
        return pa.table([pa.array([v], k) for v, k in zip(values.values(), kinds)], names=list(values))

    blocks = saved(
        rows.groupBy("cell", "block").applyInArrow(
            pack, "cell int, block long, near array<int>, keys binary, weights binary, vectors binary, codes binary, errors binary"
        ),
        "blocks",
    )
    # Every two blocks meet once: the one of the lower cell is looked up in the
    # other.  Tasks read their blocks from one shuffled copy of each side, so
    # that disk use grows with the vectors and not with the pairs.
    parts = 1 + int(blocks.count() / (2 * config.task_pairs) ** 0.5)
    asked = blocks.select(
        F.col("cell").alias("from_cell"), F.col("block").alias("from_block"), "near",
        F.col("keys").alias("asked"), F.col("weights").alias("asked_weights"), F.col("vectors").alias("points"),
    )
    other = blocks.drop("near").repartition(parts).hint("shuffle_replicate_nl")
    meet = F.array_contains("near", F.col("cell")) & ((F.col("from_cell") < F.col("cell")) | (F.col("from_block") <= F.col("block")))
    pairs = asked.repartition(parts).join(other, meet).drop("near")

    def match(batches):
        own = VectorIndex(*shipped.value, config)
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1).to_pylist()[0]
                asked, keys = np.frombuffer(r["asked"], np.int64), np.frombuffer(r["keys"], np.int64)
                points, units = _units(_matrix(r["points"], width, kind)), _units(_matrix(r["vectors"], width, kind))
                asked_weights, weights = np.frombuffer(r["asked_weights"], np.int64), np.frombuffer(r["weights"], np.int64)
                errors, codes = np.frombuffer(r["errors"]), _matrix(r["codes"], len(own.parts), np.uint8)
                linked = np.zeros((len(asked), len(keys)), bool)
                looked_up = np.flatnonzero(own.probes(points, r["from_cell"])[:, r["cell"]])
                for a in range(0, len(looked_up), 256):
                    some = looked_up[a : a + 256]
                    maybe = own.table_distances(r["cell"], points[some], codes) <= own.radius + errors + 1e-4
                    row, column = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
                    if len(row):
                        linked[some[row][:, None], column] = points[some[row]] @ units[column].T >= own.config.cosine
                same = (r["from_cell"], r["from_block"]) == (r["cell"], r["block"])
                if same:
                    np.fill_diagonal(linked, False)
                counts = [(asked, _linked_weights(linked, weights))]
                if not same:
                    counts.append((keys, _linked_weights(linked.T, asked_weights)))
                links = spanning_links(linked)
                left = np.concatenate([k[n > 0] for k, n in counts] + [asked[[i for i, _ in links]]] * bool(links))
                count = np.concatenate([n[n > 0] for _, n in counts]).tolist()
                right = pa.array([None] * len(count) + [int(keys[j]) for _, j in links], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(left.astype(np.int64)), right, pa.array(count + [None] * len(links), pa.int64())], ["a", "b", "n"]
                )

    return pairs.mapInArrow(match, "a long, b long, n long")


def near_copy_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.95 or more."""
    return link_counts(table(spark, tables_dir, "embeddings"))


ship_by_value(sys.modules[__name__])
