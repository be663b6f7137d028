"""Exact per-group quantiles without gathering a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a turbine holding a third of all readings would
land in one task's memory.  Here groups of at most ``local_rows`` values
are ranked directly with a window (one bounded task per group), and in
larger groups each wanted order statistic is located by narrowing a value
range:

1. Per group: count, minimum and maximum (one aggregation).
2. Each wanted rank starts with the range [min, max].  A pass splits every
   open range into ``buckets`` equal-width buckets and counts the values
   per bucket (a partial-plus-final aggregation), then keeps the bucket
   holding the rank.  Equal values always share a bucket, so the counts
   below a bucket are exact.
3. Once a range holds at most ``local_rows`` values (or a single distinct
   value) the values of that range are ranked directly; such a partition
   is bounded by ``local_rows``.

The ranges of all groups are a table in the shared folder, written anew by
each pass; the driver only learns how many are still open.

Quantiles interpolate linearly between the order statistics at zero-based
positions ``p * (n - 1)``, like Spark's ``percentile`` and NumPy's default.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.session import join_model, written


def order_statistics(
    values: DataFrame,
    by: Sequence[str],
    value_col: str,
    wanted: DataFrame,
    buckets: int = 1024,
    local_rows: int = 200_000,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Exact values at zero-based ranks: ``by…``, ``_n``, ``_r`` and ``_v``.

    ``wanted`` has one row per group and rank ``_r``, with the group's count
    ``_n``, minimum ``_lo`` and maximum ``_hi``.  Open ranges are broadcast
    while there are at most ``broadcast_rows``, else joined with a shuffle.
    """
    by = list(by)
    keys = [*by, "_n", "_r"]
    v = F.col(value_col)
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    is_wide = (F.col("_count") > local_rows) & (F.col("_lo") < F.col("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(buckets))
    # A range too narrow to divide is split into its minimum and the rest.
    bucket = F.when(width > 0, F.least(F.floor((v - F.col("_lo")) / F.nullif(width, F.lit(0.0))), F.lit(buckets - 1))).otherwise(
        (v > F.col("_lo")).cast("long")
    )
    ranges = written(wanted.select(*keys, "_lo", "_hi", F.lit(0).cast("long").alias("_below"), F.col("_n").alias("_count")), "ranges")
    settled = []
    while True:
        settled.append(ranges.where(~is_wide))
        wide = ranges.where(is_wide)
        n_wide = wide.count()
        if not n_wide:
            break
        counts = (
            join_model(values, wide, by, n_wide, broadcast_rows)
            .where(inside)
            .groupBy(*keys, "_below", bucket.alias("_b"))
            .agg(F.count(F.lit(1)).alias("_count"), F.min(v).alias("_lo"), F.max(v).alias("_hi"))
        )
        earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        located = counts.withColumn("_below", F.coalesce(F.sum("_count").over(earlier), F.lit(0)) + F.col("_below")).where(
            (F.col("_below") <= F.col("_r")) & (F.col("_r") < F.col("_below") + F.col("_count"))
        )
        ranges = written(located.select(ranges.columns), "ranges")
    found = written(reduce(DataFrame.unionByName, settled), "ranges")
    single = found.where(F.col("_lo") == F.col("_hi")).select(*keys, F.col("_lo").alias("_v"))
    narrow = found.where(F.col("_lo") < F.col("_hi"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(v)) - 1 + F.col("_below")
    ranked = join_model(values, narrow, by, narrow.count(), broadcast_rows).where(inside).withColumn("_place", place)
    return single.unionByName(ranked.where(F.col("_place") == F.col("_r")).select(*keys, v.alias("_v")))


def exact_quantiles(
    values: DataFrame,
    by: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    local_rows: int = 200_000,
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """``by…``, ``n`` and one column per probability (linear interpolation).

    Groups of at most ``local_rows`` values are ranked with a window, each
    in one task; in larger ones value ranges are narrowed (see
    :func:`order_statistics`).  Both are fully distributed.
    """
    by = list(by)
    values = values.select(*by, F.col(value_col).cast("double").alias("_value"))
    stats = (values.groupBy(*by) if by else values.groupBy()).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_value").alias("_lo"), F.max("_value").alias("_hi")
    )
    large = written(stats.where(F.col("_n") > local_rows), "large_groups")
    n_large = large.count()
    if not n_large:
        return _interpolated(_ranked(values, by), by, probs, names)
    spots = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[f(s).cast("long") for s in spots for f in (F.floor, F.ceil)]))
    wanted = large.withColumn("_r", F.explode(ranks))
    found = order_statistics(values, by, "_value", wanted, local_rows=local_rows, broadcast_rows=broadcast_rows)
    result = _interpolated(written(found, "order_statistics"), by, probs, names)
    if not by:
        return result
    small = join_model(values, large.select(*by), by, n_large, broadcast_rows, how="left_anti")
    return result.unionByName(_interpolated(_ranked(small, by), by, probs, names))


def _ranked(values: DataFrame, by: list[str]) -> DataFrame:
    """Every value of groups small enough to sort in one task, with its rank."""
    group = Window.partitionBy(*by)
    return values.select(
        *by,
        F.count(F.lit(1)).over(group).alias("_n"),
        (F.row_number().over(group.orderBy("_value")) - 1).alias("_r"),
        F.col("_value").alias("_v"),
    )


def _interpolated(ranked: DataFrame, by: list[str], probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Quantiles from rows (by…, ``_n``, ``_r``, ``_v``) that include each rank needed."""
    aggs = [F.max("_n").cast("long").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs.append(F.max(F.when(F.col("_r") == F.floor(pos), F.col("_v"))).alias(f"_a{i}"))
        aggs.append(F.max(F.when(F.col("_r") == F.ceil(pos), F.col("_v"))).alias(f"_b{i}"))
    picked = (ranked.groupBy(*by) if by else ranked.groupBy()).agg(*aggs).where(F.col("n").isNotNull())
    cols = []
    for i, (p, nm) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(pos)
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        cols.append(F.when(F.ceil(pos) == lo, a).otherwise(a + (pos - lo) * (b - a)).alias(nm))
    return picked.select(*by, "n", *cols)
