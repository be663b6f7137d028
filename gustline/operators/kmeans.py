"""K-Means for many groups at once, as Lloyd rounds of DataFrame aggregations.

MLlib's ``KMeans`` fits one model per call, so one model per turbine would
need one set of jobs per turbine.  Here every group is fitted in the same
jobs: each round joins the scaled rows to a small table of current
centroids, assigns each row to its nearest centroid, and sums the rows per
(group, cluster) with a partial-plus-final aggregation.  A turbine that
holds most of the rows only adds map-side work; it never lands in one task.

Rules (fixed so that results are repeatable):

* Start: order a group's rows by the MD5 of ``init:<seed>:<id>``, then id;
  the first ``k`` distinct vectors become clusters ``0…k-1`` (fewer when
  fewer exist).
* Each round assigns rows (Euclidean, ties to the lower cluster number) and
  moves each centroid to its rows' mean; an empty cluster stays put.
* A group stops after a round that moves no centroid more than ``tol`` and
  is then frozen, so groups never influence each other; at most
  ``max_iter`` rounds.
* A final assignment follows the last update.

Each round is one Spark job.  When the centroid table is small (the usual
case: a few rows per turbine) it is collected after the aggregation and the
next round's table is built from it, so the plan never grows.  Several
cluster counts share each pass over the rows: the tasks compare whole batches
with the centroids of all counts and pass on one sum per centroid.  Beyond
``driver_model_rows`` rows the table stays distributed and is checkpointed
to the shared folder each round instead, which also cuts the lineage and
survives executor loss.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from gustline.functions.hashing import hash_key
from gustline.operators.kmeans_start import parallel_start
from gustline.session import join_model, local_table, ship_by_value

# With more coordinates than this in a group's model, the code that Spark
# generates for its distances is too long for the JVM to compile.
SHORT_MODEL = 20
# Runs of fewer rows of one group are not worth separate NumPy calls.
SHORT_RUN = 500


def sq_dist_sql(dims: Sequence[str], centroid: Sequence[str]) -> str:
    """SQL for the squared Euclidean distance between two column lists."""
    return " + ".join(f"(`{a}` - `{b}`) * (`{a}` - `{b}`)" for a, b in zip(dims, centroid))


def centroid_cols(j: int, n: int) -> list[str]:
    return [f"c{j}_{i}" for i in range(n)]


def distance_columns(dims: Sequence[str], k: int) -> list[Column]:
    """``_d0…_d{k-1}``: squared distance to each centroid (null if absent)."""
    n = len(dims)
    return [F.expr(sq_dist_sql(dims, centroid_cols(j, n))).alias(f"_d{j}") for j in range(k)]


def nearest_sql(k: int) -> tuple[str, str]:
    """SQL for (cluster, squared distance) from the ``_d*`` columns.

    ``least`` skips absent centroids; the first cluster equal to the
    minimum wins, so ties go to the lower number.
    """
    ds = ", ".join(f"_d{j}" for j in range(k))
    best = f"least({ds})" if k > 1 else "_d0"
    cases = " ".join(f"WHEN _d{j} = {best} THEN {j}" for j in range(k))
    return f"CAST(CASE {cases} END AS INT)", best


def widen(centroids: DataFrame, by: Sequence[str], k: int, n_dims: int) -> DataFrame:
    """Long centroid table (by…, cluster, c_0…) to one row per group."""
    aggs = [
        F.expr(f"max(CASE WHEN cluster = {j} THEN c_{i} END)").alias(f"c{j}_{i}")
        for j in range(k)
        for i in range(n_dims)
    ]
    return centroids.groupBy(*by).agg(*aggs) if by else centroids.agg(*aggs)


def _assign(joined: DataFrame, keep: Sequence[str], dims: Sequence[str], k: int) -> DataFrame:
    cluster, best = nearest_sql(k)
    with_d = joined.select(*keep, *distance_columns(dims, k))
    return with_d.select(
        *keep,
        F.expr(cluster).alias("cluster"),
        F.expr(f"sqrt({best})").alias("distance_from_centroid"),
    )


def numbered(rows: DataFrame, by: list[str], groups: list[tuple], broadcast_rows: int) -> DataFrame:
    """``rows`` with ``_group``, the place of their group in ``groups``."""
    if not by:
        return rows.withColumn("_group", F.lit(0))
    schema = T.StructType([*(rows.schema[b] for b in by), T.StructField("_group", T.IntegerType())])
    places = local_table(rows.sparkSession, [(*g, i) for i, g in enumerate(groups)], schema)
    return join_model(rows, places, by, len(groups), broadcast_rows)


def batch_parts(batch: pa.RecordBatch, dims: Sequence[str]) -> Iterator[tuple[slice, int | np.ndarray, list[np.ndarray]]]:
    """Parts of a batch: their place in it, group and one array per dimension.

    Rows sorted by group come as one part for each group, whose model then
    needs no lookup by row; short runs come together, with a group per row.
    """
    group = batch.column("_group").to_numpy().astype(np.intp)
    points = [batch.column(d).to_numpy(zero_copy_only=False) for d in dims]
    ends = [*(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    if len(ends) * SHORT_RUN > len(group):
        yield slice(0, len(group)), group, points
        return
    for start, end in zip([0, *ends], ends):
        yield slice(start, end), int(group[start]), [x[start:end] for x in points]


def centre_array(state: dict, groups: list[tuple], k: int, n: int) -> np.ndarray:
    """Centroids by cluster, dimension and group; infinite where absent."""
    out = np.full((k, n, len(groups)), np.inf)
    for place, g in enumerate(groups):
        for j, vector in enumerate(state[g]):
            out[j, :, place] = vector
    return out


def nearest(points: list[np.ndarray], group: int | np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid of its group, ties to the lower number,
    and the squared distance to it."""
    cluster = np.zeros(len(points[0]), np.intp)
    best = np.full(len(cluster), np.inf)
    for j, centre in enumerate(centres):
        distance = np.zeros(len(cluster))
        for x, c in zip(points, centre):
            step = x - c[group]
            step *= step
            distance += step
        np.copyto(cluster, j, where=distance < best)
        np.minimum(best, distance, out=best)
    return cluster, best


def _summing(
    dims: list[str], models: list[tuple[np.ndarray, np.ndarray]], schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums rows by model, group and nearest centroid.  Each model has its
    centroids and the groups that still move; rows of others are passed over."""

    def add(total: np.ndarray, group: int | np.ndarray, points: list[np.ndarray], centres: np.ndarray, moving: np.ndarray) -> None:
        k = len(centres)
        if isinstance(group, int):
            if not moving[group]:
                return
            total = total[:, group * k : (group + 1) * k]
            place = nearest(points, group, centres)[0]
        else:
            if not moving.all():
                kept = moving[group]
                group, points = group[kept], [x[kept] for x in points]
            place = group * k + nearest(points, group, centres)[0]
        total[0] += np.bincount(place, minlength=total.shape[1])
        for i, x in enumerate(points, 1):
            total[i] += np.bincount(place, x, total.shape[1])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((1 + len(dims), centres.shape[0] * centres.shape[2])) for centres, _ in models]
        for batch in batches:
            for _, group, points in batch_parts(batch, dims):
                for total, (centres, moving) in zip(totals, models):
                    add(total, group, points, centres, moving)
        for m, total in enumerate(totals):
            used = np.flatnonzero(total[0])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), m, np.int32)), pa.array(used), *(pa.array(t[used]) for t in total)], schema=schema
            )

    return sums


def _assigning(
    dims: list[str], centres: np.ndarray, schema: pa.Schema
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the nearest centroid and the distance to it to each row."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, squared = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for at, group, points in batch_parts(batch, dims):
                cluster[at], squared[at] = nearest(points, group, centres)
            kept = [batch.column(name) for name in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(cluster), pa.array(np.sqrt(squared))], schema=schema)

    return assign


@dataclass
class KMeansModel:
    """Fitted centroids of every group, held as a table.

    ``centroids``: ``by…``, ``cluster``, ``c_0…c_{d-1}`` in scaled units.
    """

    centroids: DataFrame
    by: list[str]
    dims: list[str]
    k: int
    groups: int
    rounds: int
    broadcast_rows: int
    wide_table: DataFrame | None = None
    state: dict | None = None

    def wide(self) -> DataFrame:
        """One row per group with every centroid's coordinates (built on
        the driver when the fit kept the model there)."""
        if self.wide_table is not None:
            return self.wide_table
        return widen(self.centroids, self.by, self.k, len(self.dims))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``distance_from_centroid`` to scaled rows."""
        if self.state is not None and self.k * len(self.dims) > SHORT_MODEL:
            groups = list(self.state)
            added = [T.StructField("cluster", T.IntegerType()), T.StructField("distance_from_centroid", T.DoubleType())]
            schema = T.StructType([*rows.schema.fields, *added])
            centres = centre_array(self.state, groups, self.k, len(self.dims))
            placed = numbered(rows, self.by, groups, self.broadcast_rows).select(*rows.columns, "_group")
            return placed.mapInArrow(_assigning(self.dims, centres, to_arrow_schema(schema)), schema)
        joined = join_model(rows, self.wide(), self.by, self.groups, self.broadcast_rows)
        return _assign(joined, rows.columns, self.dims, self.k)

    def centroid_table(self, assigned: DataFrame | None = None) -> DataFrame:
        """``by…``, ``cluster``, ``centroid array<double>`` and, given the
        assigned rows, ``rows`` (count at the final assignment)."""
        out = self.centroids.select(
            *self.by,
            F.col("cluster").cast("int").alias("cluster"),
            F.array(*[F.col(f"c_{i}") for i in range(len(self.dims))]).alias("centroid"),
        )
        if assigned is None:
            return out
        keys = [*self.by, "cluster"]
        counts = assigned.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
        return out.join(counts, keys, "left").withColumn(
            "rows", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
        )


def _key(row, by: Sequence[str]) -> tuple:
    return tuple(row[b] for b in by)


def _wide_schema(rows: DataFrame, by: Sequence[str], k: int, n: int) -> T.StructType:
    fields = [rows.schema[b] for b in by]
    fields += [T.StructField(c, T.DoubleType(), True) for j in range(k) for c in centroid_cols(j, n)]
    return T.StructType(fields)


def _long_schema(rows: DataFrame, by: Sequence[str], n: int) -> T.StructType:
    fields = [rows.schema[b] for b in by]
    fields.append(T.StructField("cluster", T.IntegerType(), False))
    fields += [T.StructField(f"c_{i}", T.DoubleType(), True) for i in range(n)]
    return T.StructType(fields)


def _head(pending: DataFrame, by: list[str], id_col: str, depth: int) -> DataFrame:
    """The first ``depth`` rows of each group in hash order.

    A rank filter, which Spark runs as a per-partition group limit before
    the shuffle, so a hot group ships at most ``depth`` rows per partition.
    """
    if by:
        w = Window.partitionBy(*by).orderBy("_h", id_col)
        return pending.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= depth)
    return pending.orderBy("_h", id_col).limit(depth).withColumn(
        "_rn", F.row_number().over(Window.orderBy("_h", id_col))
    )


def _not_found(pending: DataFrame, found: DataFrame, by: list[str], dims: list[str]) -> DataFrame:
    """Rows of the groups in ``found`` whose vector is not among theirs.

    ``found`` holds at most ``k`` vectors for each group (columns by, dims).
    """
    vectors = found.select(*by, *dims).withColumn("_model_key", F.lit(0))
    pending = pending.withColumn("_model_key", F.lit(0))
    if by:
        pending = pending.join(vectors.select(*by).distinct(), by, "left_semi")
    return pending.join(vectors, ["_model_key", *by, *dims], "left_anti").drop("_model_key")


def _local_initial(
    rows: DataFrame, by: list[str], dims: list[str], id_col: str, k: int, seed: int, sizes: dict
) -> dict:
    """Hash start when the model fits on the driver: {group: [vector…]}.

    The first ``k`` distinct vectors of each group in hash order.  Groups
    whose first rows repeat a vector so often that fewer appear are examined
    again without the vectors already found, which takes at most ``k`` passes
    and never ships more than a few rows per group and partition.
    """
    pending = rows.select(*by, id_col, *dims).withColumn("_h", hash_key("init", seed, id_col))
    depth = max(4 * k, 16)
    result: dict = {}
    schema = T.StructType([*(rows.schema[b] for b in by), *(T.StructField(d, T.DoubleType()) for d in dims)])
    while True:
        heads: dict = {}
        for r in _head(pending, by, id_col, depth).select(*by, "_h", id_col, *dims).collect():
            heads.setdefault(_key(r, by), []).append(r)
        short = []
        for g, rs in heads.items():
            rs.sort(key=lambda r: (r["_h"], r[id_col]))
            picked = result.setdefault(g, [])
            for r in rs:
                v = [float(r[d]) for d in dims]
                if len(picked) < k and v not in picked:
                    picked.append(v)
            if len(picked) < k and len(rs) == depth and sizes.get(g, 0) > depth:
                short.append(g)
        if not short:
            return result
        found = local_table(rows.sparkSession, [(*g, *v) for g in short for v in result[g]], schema)
        pending = _not_found(pending, found, by, dims)


def _fit_local(
    rows: DataFrame,
    by: list[str],
    dims: list[str],
    k: int,
    max_iter: int,
    tol: float,
    start: dict,
) -> tuple[dict, int]:
    """Lloyd rounds with the centroid table held on the driver.

    Column expressions are built once; each round only swaps in a new
    centroid table, joined broadcast (its size is the checked group count).
    """
    spark = rows.sparkSession
    n = len(dims)
    schema = _wide_schema(rows, by, k, n)
    state = {g: [list(v) for v in vs] for g, vs in start.items()}
    active = set(state)
    keys = [*by, "cluster"]
    on = by or ["_model_key"]
    left = rows if by else rows.withColumn("_model_key", F.lit(0))
    dist = distance_columns(dims, k)
    cluster_sql, _ = nearest_sql(k)
    cluster = F.expr(cluster_sql).alias("cluster")
    sums = [F.count(F.lit(1)).alias("_n"), *[F.sum(d).alias(f"_s{i}") for i, d in enumerate(dims)]]
    tol2 = tol * tol
    rounds = 0
    while rounds < max_iter and active:
        wide_rows = []
        for g in active:
            vals: list = []
            for j in range(k):
                vals += state[g][j] if j < len(state[g]) else [None] * n
            wide_rows.append((*g, *vals))
        wide = local_table(spark, wide_rows, schema)
        right = wide if by else wide.withColumn("_model_key", F.lit(0))
        joined = left.join(F.broadcast(right), on)
        assigned = joined.select(*by, *dims, *dist).select(*by, *dims, cluster)
        got = assigned.groupBy(*keys).agg(*sums).collect()
        means = {(_key(r, by), r["cluster"]): [r[f"_s{i}"] / r["_n"] for i in range(n)] for r in got}
        finished = set()
        for g in active:
            moved = False
            for j, c in enumerate(state[g]):
                m = means.get((g, j))
                if m is None:
                    continue
                if sum((a - b) * (a - b) for a, b in zip(m, c)) > tol2:
                    moved = True
                state[g][j] = m
            if not moved:
                finished.add(g)
        active -= finished
        rounds += 1
    return state, rounds


def _fit_batches(
    rows: DataFrame,
    by: list[str],
    dims: list[str],
    starts: dict[int, dict],
    max_iter: int,
    tol: float,
    broadcast_rows: int,
) -> tuple[dict[int, dict], int]:
    """Lloyd rounds for several cluster counts, with their centroids held on
    the driver.

    ``starts`` has the first centroids of every group for each cluster
    count; a round moves the centroids of all counts in one pass.
    """
    n = len(dims)
    groups = list(next(iter(starts.values())))
    states = {k: {g: [list(v) for v in start[g]] for g in groups} for k, start in starts.items()}
    active = {k: set(range(len(groups))) for k in starts}
    rows = numbered(rows, by, groups, broadcast_rows).select("_group", *dims)
    fields = [T.StructField("_model", T.IntegerType()), T.StructField("_place", T.LongType()), T.StructField("_n", T.DoubleType())]
    schema = T.StructType([*fields, *(T.StructField(f"_s{i}", T.DoubleType()) for i in range(n))])
    sums = [F.sum(name).alias(name) for name in schema.names[2:]]
    rounds = 0
    while rounds < max_iter and any(active.values()):
        counts = [k for k in states if active[k]]
        models = [(centre_array(states[k], groups, k, n), np.isin(np.arange(len(groups)), list(active[k]))) for k in counts]
        summed = rows.mapInArrow(_summing(dims, models, to_arrow_schema(schema)), schema)
        moved: dict = {k: set() for k in counts}
        for r in summed.groupBy("_model", "_place").agg(*sums).collect():
            k = counts[r["_model"]]
            place, j = divmod(r["_place"], k)
            centroids = states[k][groups[place]]
            mean = [r[f"_s{i}"] / r["_n"] for i in range(n)]
            if sum((a - b) * (a - b) for a, b in zip(mean, centroids[j])) > tol * tol:
                moved[k].add(place)
            centroids[j] = mean
        active.update(moved)
        rounds += 1
    return states, rounds


def _local_model(
    rows: DataFrame, by: list[str], dims: list[str], k: int, state: dict, rounds: int, broadcast_rows: int
) -> KMeansModel:
    """A model from centroids held on the driver."""
    n = len(dims)
    long_rows = [(*g, j, *vec) for g, vecs in state.items() for j, vec in enumerate(vecs)]
    wide_rows = [
        (*g, *[x for j in range(k) for x in (vecs[j] if j < len(vecs) else [None] * n)])
        for g, vecs in state.items()
    ]
    return KMeansModel(
        centroids=local_table(rows.sparkSession, long_rows, _long_schema(rows, by, n)),
        by=by,
        dims=dims,
        k=k,
        groups=len(state),
        rounds=rounds,
        broadcast_rows=broadcast_rows,
        wide_table=local_table(rows.sparkSession, wide_rows, _wide_schema(rows, by, k, n)),
        state=state,
    )


def hash_start(rows: DataFrame, by: list[str], dims: list[str], id_col: str, k: int, seed: int) -> DataFrame:
    """The same start as :func:`_local_initial`, as a table."""
    pending = rows.select(*by, id_col, *dims).withColumn("_h", hash_key("init", seed, id_col))
    centres = [F.col(d).alias(f"c_{i}") for i, d in enumerate(dims)]
    found: DataFrame | None = None
    while True:
        firsts = _head(pending, by, id_col, max(4 * k, 16)).groupBy(*by, *dims).agg(F.min("_rn").alias("_first"))
        place = F.row_number().over(Window.partitionBy(*by).orderBy("_first")) - 1
        if found is None:
            picked = firsts.withColumn("_before", F.lit(0))
        else:
            picked = firsts.join(found.groupBy(*by).agg(F.count(F.lit(1)).alias("_before")), by)
        picked = picked.withColumn("cluster", (place + F.col("_before")).cast("int")).where(F.col("cluster") < k)
        picked = picked.select(*by, "cluster", *centres).checkpoint()
        found = picked if found is None else found.unionByName(picked)
        # Groups that gave something new but still lack vectors go on.
        short = found.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") < k).join(picked, by, "left_semi")
        if short.isEmpty():
            return found
        vectors = found.join(short, by, "left_semi").select(*by, *[F.col(f"c_{i}").alias(d) for i, d in enumerate(dims)])
        pending = _not_found(pending, vectors, by, dims)


def _fit_distributed(
    rows: DataFrame,
    by: list[str],
    dims: list[str],
    id_col: str,
    k: int,
    max_iter: int,
    tol: float,
    seed: int,
    broadcast_rows: int,
    initial: dict | DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Lloyd rounds with the centroid table kept as a checkpointed DataFrame."""
    n = len(dims)
    keys = [*by, "cluster"]
    if isinstance(initial, DataFrame):
        found = initial
    elif initial:
        start = [(*g, j, *v) for g, vectors in initial.items() for j, v in enumerate(vectors)]
        found = local_table(rows.sparkSession, start, _long_schema(rows, by, n))
    else:
        found = hash_start(rows, by, dims, id_col, k, seed)
    state = found.withColumn("_done", F.lit(False)).persist()
    held, state = state, state.checkpoint()
    held.unpersist()
    cluster_sql, _ = nearest_sql(k)
    rounds = 0
    tol2 = tol * tol
    while rounds < max_iter:
        active = state.where(~F.col("_done")).drop("_done")
        active_groups = active.select(*by).distinct().count()
        if active_groups == 0:
            break
        joined = join_model(rows, widen(active, by, k, n), by, active_groups, broadcast_rows)
        assigned = joined.select(*by, *dims, *distance_columns(dims, k)).select(
            *by, *dims, F.expr(cluster_sql).alias("cluster")
        )
        means = assigned.groupBy(*keys).agg(*[F.avg(d).alias(f"m_{i}") for i, d in enumerate(dims)])
        shift2 = " + ".join(
            f"(coalesce(m_{i}, c_{i}) - c_{i}) * (coalesce(m_{i}, c_{i}) - c_{i})" for i in range(n)
        )
        updated = state.join(means, keys, "left").withColumn(
            "_moved", F.expr(f"CASE WHEN _done THEN false ELSE ({shift2}) > {tol2!r} END")
        )
        moved_any = F.max(F.col("_moved").cast("int")).over(Window.partitionBy(*by))
        updated = updated.select(
            *keys,
            *[
                F.expr(f"CASE WHEN _done THEN c_{i} ELSE coalesce(m_{i}, c_{i}) END").alias(f"c_{i}")
                for i in range(n)
            ],
            (F.col("_done") | (moved_any == 0)).alias("_done"),
        )
        updated = updated.persist()
        state = updated.checkpoint()
        updated.unpersist()
        rounds += 1
    return state.drop("_done"), rounds


def fit_kmeans(
    rows: DataFrame,
    by: Sequence[str],
    dims: Sequence[str],
    id_col: str,
    k: int = 3,
    max_iter: int = 20,
    tol: float = 1e-4,
    seed: int = 42,
    broadcast_rows: int = 2_000_000,
    driver_model_rows: int = 100_000,
    group_sizes: dict | None = None,
    initial: dict | DataFrame | None = None,
    start: str = "hash",
) -> KMeansModel:
    """Fit ``k`` centroids per group of ``rows`` on the ``dims`` columns.

    ``group_sizes`` ({group tuple: rows}) saves a pass when the caller
    already counted the groups (the scaler does).  ``initial`` supplies
    starting centroids ({group tuple: [vector…]}, or a table by…, cluster,
    c_0…); otherwise ``start`` chooses them: ``hash`` or ``parallel``.
    """
    if start not in ("hash", "parallel"):
        raise ValueError(f"unknown start {start!r}: use 'hash' or 'parallel'")
    by = list(by)
    dims = list(dims)
    n = len(dims)
    rows = rows.select(*by, id_col, *dims)
    if group_sizes is None:
        counted = (rows.groupBy(*by) if by else rows.groupBy()).agg(F.count(F.lit(1)).alias("rows"))
        group_sizes = {_key(r, by): r["rows"] for r in counted.limit(driver_model_rows + 1).collect()}
    groups = len(group_sizes)
    if groups > driver_model_rows:
        groups = rows.select(*by).distinct().count()
    if initial is None and start == "parallel":
        initial = parallel_start(rows, by, dims, id_col, k, seed, broadcast_rows=broadcast_rows)
    if groups * k <= driver_model_rows or not by:
        if isinstance(initial, DataFrame):
            given, initial = initial.orderBy("cluster").collect(), {}
            for r in given:
                initial.setdefault(_key(r, by), []).append([r[f"c_{i}"] for i in range(n)])
        first = initial or _local_initial(rows, by, dims, id_col, k, seed, group_sizes)
        state, rounds = _fit_local(rows, by, dims, k, max_iter, tol, first)
        return _local_model(rows, by, dims, k, state, rounds, broadcast_rows)
    centroids, rounds = _fit_distributed(rows, by, dims, id_col, k, max_iter, tol, seed, broadcast_rows, initial)
    return KMeansModel(
        centroids=centroids, by=by, dims=dims, k=k, groups=groups, rounds=rounds, broadcast_rows=broadcast_rows
    )


def fit_counts(
    rows: DataFrame,
    by: Sequence[str],
    dims: Sequence[str],
    id_col: str,
    counts: Sequence[int],
    initial: DataFrame,
    max_iter: int = 20,
    tol: float = 1e-4,
    broadcast_rows: int = 2_000_000,
    driver_model_rows: int = 100_000,
) -> dict[int, KMeansModel]:
    """The model of :func:`fit_kmeans` for each cluster count in ``counts``.

    Each starts from the first centroids of ``initial`` (by…, cluster,
    c_0…).  All counts are fitted in the same passes over the rows, or one
    after another when the models are too many for the driver.
    """
    by, dims = list(by), list(dims)
    given = initial.limit(driver_model_rows // len(counts) + 1).collect()
    if len(given) * len(counts) > driver_model_rows:
        options = {"max_iter": max_iter, "tol": tol, "broadcast_rows": broadcast_rows, "driver_model_rows": driver_model_rows}
        return {k: fit_kmeans(rows, by, dims, id_col, k, initial=initial.where(F.col("cluster") < k), **options) for k in counts}
    first: dict = {}
    for r in sorted(given, key=lambda r: r["cluster"]):
        first.setdefault(_key(r, by), []).append([r[f"c_{i}"] for i in range(len(dims))])
    starts = {k: {g: vectors[:k] for g, vectors in first.items()} for k in counts}
    states, rounds = _fit_batches(rows, by, dims, starts, max_iter, tol, broadcast_rows) if first else (starts, 0)
    return {k: _local_model(rows, by, dims, k, states[k], rounds, broadcast_rows) for k in counts}


ship_by_value(sys.modules[__name__])
