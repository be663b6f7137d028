"""Starting centroids by parallel k-means++ (k-means||), all groups at once.

Each group begins with one row.  In every round each group adds ``2 * k`` of
its rows, drawn with a chance in proportion to their squared distance from
the candidates found so far; then each candidate is weighted by the rows
nearest to it, and weighted k-means++ reduces the few candidates of a group
to ``k``.  The number of Spark jobs depends on ``rounds`` alone, not on the
number of groups.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.hashing import hash_key, hash_uniform
from gustline.session import join_model, ship_by_value, written


def weighted_centres(points: np.ndarray, weights: np.ndarray, k: int, random, moves: int = 30) -> np.ndarray:
    """At most ``k`` centres of a few weighted points: k-means++, then moves
    to the weighted means.  Fewer distinct points give fewer centres."""
    chosen = [random.choice(len(points), p=weights / weights.sum())]
    nearest = ((points - points[chosen[0]]) ** 2).sum(1)
    while len(chosen) < k and (nearest > 0).any():
        chance = nearest * weights
        chosen.append(random.choice(len(points), p=chance / chance.sum()))
        nearest = np.minimum(nearest, ((points - points[chosen[-1]]) ** 2).sum(1))
    centres = points[chosen].copy()
    for _ in range(moves):
        own = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        moved = np.array(
            [np.average(points[own == j], axis=0, weights=weights[own == j]) if (own == j).any() else c for j, c in enumerate(centres)]
        )
        if np.array_equal(moved, centres):
            break
        centres = moved
    return centres


def _distances(dims: Sequence[str]) -> Column:
    """Squared distance of a row to each vector of its group's ``_known``."""
    return F.transform("_known", lambda c: sum(((F.col(d) - c[i]) * (F.col(d) - c[i]) for i, d in enumerate(dims)), F.lit(0.0)))


def parallel_start(
    rows: DataFrame,
    by: Sequence[str],
    dims: Sequence[str],
    id_col: str,
    k: int,
    seed: int = 42,
    rounds: int = 2,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """``by…``, ``cluster`` and ``c_0…``: up to ``k`` starting centroids a group.

    Draws depend on row ids and ``seed`` only, so reruns agree.  Groups with
    fewer distinct vectors get fewer centroids; no rows give none.
    """
    by, dims = list(by), list(dims)
    keys = by or ["_all"]
    if not by:
        rows = rows.withColumn("_all", F.lit(0))
    vector = F.array(*dims)
    first = F.min_by(vector, F.struct(hash_key("start", seed, id_col), F.col(id_col)))
    found = written(rows.groupBy(*keys).agg(first.alias("_vector")), "start")
    groups = found.count()

    def compared(found: DataFrame) -> DataFrame:
        known = found.groupBy(*keys).agg(F.sort_array(F.collect_set("_vector")).alias("_known"))
        return join_model(rows, known, keys, groups, broadcast_rows).withColumn("_distances", _distances(dims))

    for step in range(rounds):
        # The smallest of -ln(u) / weight are a draw in proportion to weight.
        draw = hash_uniform(f"start{step}", seed, id_col)
        late = -F.ln(F.greatest(draw, F.lit(2.0**-33))) / F.col("_nearest")
        far = compared(found).withColumn("_nearest", F.array_min("_distances")).where("_nearest > 0").withColumn("_late", late)
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("_late", id_col))
        more = far.withColumn("_place", place).where(F.col("_place") <= 2 * k).select(*keys, vector.alias("_vector"))
        found = written(found.unionByName(more), "start")

    nearest = F.array_position("_distances", F.array_min("_distances")).cast("int")
    weighted = compared(found).select(*keys, F.element_at("_known", nearest).alias("_vector")).groupBy(*keys, "_vector").count()
    schema = T.StructType(
        [*(rows.schema[b] for b in keys), T.StructField("cluster", T.IntegerType())]
        + [T.StructField(f"c_{i}", T.DoubleType()) for i in range(len(dims))]
    )

    def reduce_group(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        points = np.array(part["_vector"].tolist(), float)
        order = np.lexsort(points.T)
        random = np.random.default_rng([seed, zlib.crc32(repr([str(x) for x in key]).encode())])
        centres = weighted_centres(points[order], part["count"].to_numpy(float)[order], k, random)
        out = pd.DataFrame(centres, columns=[f"c_{i}" for i in range(len(dims))])
        out.insert(0, "cluster", np.arange(len(out), dtype="int32"))
        for i, name in enumerate(keys):
            out.insert(i, name, key[i])
        return out

    return written(weighted.groupBy(*keys).applyInPandas(reduce_group, schema).select(*by, *schema.names[len(keys):]), "start")


ship_by_value(sys.modules[__name__])
