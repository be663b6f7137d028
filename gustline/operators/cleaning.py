"""Cleaning readings: projections, missing values, copies and late corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.numbers import all_finite, is_missing
from gustline.functions.time import epoch_seconds, parse_reading_time


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in order (pruned at the scan)."""
    return df.select(*cols)


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any listed column; infinities stay."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & ~is_missing(c)
    return df.where(cond)


def for_entity(df: DataFrame, entity_col: str, value: str) -> DataFrame:
    """All rows of one entity, matched exactly (pushed down to the scan)."""
    return df.where(F.col(entity_col) == F.lit(value))


def entities(df: DataFrame, entity_col: str) -> DataFrame:
    """The distinct entity ids (a partial-plus-final aggregation)."""
    return df.select(entity_col).distinct()


def with_reading_time(df: DataFrame, text_col: str = "time_stamp", out: str = "ts") -> DataFrame:
    """Add the parsed reading time (null when the text is not a valid time)."""
    return df.withColumn(out, parse_reading_time(text_col))


def clean_trend_rows(
    df: DataFrame,
    id_col: str,
    entity_col: str,
    x: str = "wind_speed_3_avg",
    y: str = "reactive_power_27_avg",
    text_col: str = "time_stamp",
) -> DataFrame:
    """Rows with a valid time and both values present, time as epoch seconds."""
    rows = df.select(id_col, entity_col, parse_reading_time(text_col).alias("ts"), x, y)
    rows = drop_missing(rows.where(F.col("ts").isNotNull()), [x, y])
    return rows.select(id_col, entity_col, "ts", epoch_seconds("ts").alias("time_stamp_numeric"), x, y)


def dedupe_records(df: DataFrame, id_col: str) -> DataFrame:
    """One row per record id; copies of a record are identical.

    A hash aggregation keyed by id: copies meet after a map-side combine,
    and no single key can be hot because ids are per record.
    """
    return df.dropDuplicates([id_col])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str] | None = None
) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` (lexicographic).

    ``max_by`` over a struct runs as a hash aggregation with a map-side
    combine, so a key repeated many times never gathers its rows in one
    task (unlike a window with ``row_number``).
    """
    cols = list(cols or df.columns)
    rest = [c for c in cols if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    ordering = F.struct(*[F.col(c) for c in order])
    best = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)


def upsert_latest(
    current: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge a batch into a table so that the latest row per key wins.

    Idempotent: merging the same batch again, or the rows in other batches
    in arrival order, gives the same table.
    """
    stacked = batch if current is None else current.unionByName(batch.select(*current.columns))
    return latest_per_key(stacked, keys, order, stacked.columns)


def with_reason(df: DataFrame, id_col: str, entity_col: str, time_col: str, arrival_col: str, features: Sequence[str]) -> DataFrame:
    """Each record once, with its time ``ts`` and why it is not clean (else null).

    The first that applies: ``invalid_time``; ``superseded`` by a later arrival
    for the same entity and time; ``invalid_feature`` (null, NaN or infinite).
    Records without a time are kept apart, so they never gather in one task.
    """
    rows = with_reading_time(df.distinct(), time_col)
    same = Window.partitionBy(entity_col, "ts", F.when(F.col("ts").isNull(), F.col(id_col)))
    arrival = F.struct(arrival_col, id_col)
    return rows.withColumn("_last", F.max(arrival).over(same)).withColumn(
        "reason",
        F.when(F.col("ts").isNull(), "invalid_time")
        .when(arrival < F.col("_last"), "superseded")
        .when(~all_finite(features), "invalid_feature"),
    ).drop("_last")
