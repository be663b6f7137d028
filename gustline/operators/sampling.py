"""Repeatable splits and exact-size samples keyed by row id.

Both depend only on each row's id (through an MD5 draw), never on
partitioning or task order, and copies of a record always fall together.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.hashing import hash_key, hash_uniform
from gustline.session import ship_by_value


def hash_split(
    df: DataFrame, id_col: str, train_fraction: float = 0.7, seed: int = 42, out: str = "split"
) -> DataFrame:
    """Add ``split``: 'train' when the row's uniform draw is below the fraction."""
    u = hash_uniform("split", seed, id_col)
    return df.withColumn(out, F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test")))


def smallest_draws(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """One row for each of the ``n`` smallest distinct draws (column ``_h``)
    of a partition, holding little more than ``n`` rows at a time."""
    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if kept is not None:
            if len(kept) == n:
                rows = rows.filter(pc.less(rows["_h"], kept["_h"][-1]))
            if not len(rows):
                continue
            rows = pa.concat_tables([kept, rows])
        rows = rows.take(pc.sort_indices(rows["_h"])).combine_chunks()
        draws = rows["_h"]
        if len(rows) > 1:
            first = pc.not_equal(draws[1:].combine_chunks(), draws[:-1].combine_chunks())
            rows = rows.filter(pa.concat_arrays([pa.array([True]), first]))
        kept = rows.slice(0, n).combine_chunks()
    if kept is not None:
        yield from kept.to_batches()


def sample_n(
    df: DataFrame, id_col: str, n: int = 500, seed: int = 42, distinct_ids: bool = True
) -> DataFrame:
    """Exactly ``n`` rows (all when fewer), drawn without replacement.

    Rows are ranked by the MD5 of ``sample:<seed>:<id>``.  With
    ``distinct_ids`` copies of a record count once: copies share the draw,
    and each partition passes on one row for each of its ``n`` smallest
    draws, so a single scan suffices however often a record repeats.
    """
    keyed = df.withColumn("_h", hash_key("sample", seed, id_col))
    if distinct_ids:
        heads = keyed.mapInArrow(lambda batches: smallest_draws(batches, n), keyed.schema)
        keyed = heads.dropDuplicates(["_h"])
    return keyed.orderBy("_h", id_col).limit(n).drop("_h")


def positions(df: DataFrame, order: Sequence, out: str = "position") -> DataFrame:
    """Number a small result 1.. in the given order (single-partition window)."""
    return df.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("int"))


def time_at_share(df: DataFrame, by: str, ts: str, part: int, whole: int) -> DataFrame:
    """Per group, ``cut_time``: the time at position ``part * n // whole`` of its
    n rows in time order.  The day that holds it is found from daily counts, so
    only one day of a group is ever sorted in one task."""
    days = df.groupBy(by, F.to_date(ts).alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(by)
    days = days.select(
        by,
        "_day",
        "_n",
        (F.sum("_n").over(group.orderBy("_day")) - F.col("_n")).alias("_before"),
        F.floor(F.sum("_n").over(group) * part / whole).alias("_at"),
    ).where("_before <= _at and _at < _before + _n")
    inside = df.select(by, ts, F.to_date(ts).alias("_day")).join(days, [by, "_day"])
    place = F.row_number().over(Window.partitionBy(by).orderBy(ts)) - 1 + F.col("_before")
    return inside.withColumn("_place", place).where("_place = _at").select(by, F.col(ts).alias("cut_time"))


ship_by_value(sys.modules[__name__])
