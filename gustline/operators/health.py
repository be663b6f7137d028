"""Turbine health over time: anomaly rates by week, sensor drift, episodes.

All three work on records, not deliveries: copies of a record (same id)
are identical, so they are reduced to one row first, by a hash aggregation
on the few needed columns (record id among them) in which no key can be
hot.  Rows without a valid reading time are left out, since they cannot be
placed in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.time import epoch_seconds


def _timed_records(df: DataFrame, cols: Sequence[str], ts_col: str) -> DataFrame:
    return df.where(F.col(ts_col).isNotNull()).select(*cols).distinct()


def weekly_anomaly_rate(
    scored: DataFrame,
    entity_col: str,
    id_col: str,
    threshold: float,
    ts_col: str = "ts",
    distance_col: str = "distance_from_centroid",
) -> DataFrame:
    """Per entity and week (Monday start): scored records, anomalies, rate,
    mean and largest distance.  One partial-plus-final aggregation."""
    rows = _timed_records(scored, [entity_col, id_col, ts_col, distance_col], ts_col)
    week = F.to_date(F.date_trunc("week", F.col(ts_col))).alias("week_start")
    d = F.col(distance_col)
    out = rows.groupBy(entity_col, week).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(d > F.lit(threshold), 1)).alias("anomalies"),
        F.avg(d).alias("mean_distance"),
        F.max(d).alias("max_distance"),
    )
    return out.select(
        entity_col,
        "week_start",
        "readings",
        "anomalies",
        (F.col("anomalies") / F.col("readings")).alias("anomaly_rate"),
        "mean_distance",
        "max_distance",
    )


def monthly_drift(
    readings: DataFrame,
    entity_col: str,
    id_col: str,
    features: Sequence[str],
    ts_col: str = "ts",
) -> DataFrame:
    """Per entity, feature and month: the monthly mean of the finite values
    and its change against the entity's first month with finite values.

    The monthly sums are one aggregation over all features at once; only
    the small (entity, month) result is unpivoted and windowed per entity.
    """
    rows = _timed_records(readings, [entity_col, id_col, ts_col, *features], ts_col)
    month = F.to_date(F.date_trunc("month", F.col(ts_col))).alias("month")
    aggs = []
    for i, f in enumerate(features):
        finite = F.when(~F.isnan(f) & (F.abs(F.col(f)) != F.lit(float("inf"))), F.col(f))
        aggs += [F.count(finite).alias(f"_n{i}"), F.avg(finite).alias(f"_m{i}")]
    monthly = rows.groupBy(entity_col, month).agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f"_n{i}").alias("values"), F.col(f"_m{i}").alias("mean"))
                for i, f in enumerate(features)
            ]
        )
    ).alias("_s")
    long = monthly.select(entity_col, "month", stacked).select(entity_col, "month", "_s.*")
    present = long.where(F.col("values") > 0)
    w = Window.partitionBy(entity_col, "feature").orderBy("month")
    first = present.withColumn("_first", F.first("mean").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    first = first.withColumn("first_month", F.first("month").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    change = F.col("mean") - F.col("_first")
    return first.select(
        entity_col,
        "feature",
        "month",
        "values",
        "mean",
        "first_month",
        F.col("_first").alias("first_month_mean"),
        change.alias("change"),
        F.when(F.col("_first") != 0, change / F.abs(F.col("_first"))).alias("relative_change"),
    )


def anomaly_episodes(
    scored: DataFrame,
    entity_col: str,
    id_col: str,
    threshold: float,
    ts_col: str = "ts",
    distance_col: str = "distance_from_centroid",
    bucket_seconds: int = 86400,
) -> DataFrame:
    """Runs of consecutive flagged records of an entity, one row per run.

    Records of an entity are ordered by (time, id); a run ends at the next
    record that is not flagged, however much time lies between.  Each
    flagged record is keyed by the last unflagged record before it, which
    all records of one run share.

    A window over all of a hot turbine's records would put them in one
    task, so the order is taken within (entity, day) buckets, bounded by
    the logging rate.  A run that began in an earlier bucket is keyed by
    the last unflagged record of the nearest earlier bucket that has one,
    found by a window over the small per-bucket table.  The per-run
    aggregation combines map-side, so a long run is not gathered in one
    task either.
    """
    flag = F.col(distance_col) > F.lit(threshold)
    rows = (
        _timed_records(scored, [entity_col, id_col, ts_col, distance_col], ts_col)
        .withColumn("_flag", flag)
        .withColumn("_bucket", F.floor(epoch_seconds(ts_col) / F.lit(float(bucket_seconds))).cast("long"))
    )
    position = F.struct(F.col(ts_col).alias("t"), F.col(id_col).alias("i"))
    normal_position = F.when(~F.col("_flag"), position)
    in_bucket = Window.partitionBy(entity_col, "_bucket").orderBy(ts_col, id_col).rowsBetween(
        Window.unboundedPreceding, 0
    )
    keyed = rows.withColumn("_key", F.max(normal_position).over(in_bucket))
    # The running maximum's largest value is the bucket's last unflagged
    # record; the rows are already partitioned by bucket, so no new shuffle.
    last_normal = keyed.groupBy(entity_col, "_bucket").agg(F.max("_key").alias("_last_normal"))
    earlier = Window.partitionBy(entity_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_normal.select(entity_col, "_bucket", F.max("_last_normal").over(earlier).alias("_carry"))
    flagged = keyed.where(F.col("_flag")).join(carry, [entity_col, "_bucket"], "left")
    run_key = F.coalesce(F.col("_key"), F.col("_carry"))
    runs = flagged.groupBy(entity_col, run_key.alias("_run")).agg(
        F.min(ts_col).alias("episode_start"),
        F.max(ts_col).alias("episode_end"),
        F.count(F.lit(1)).alias("readings"),
        F.max(distance_col).alias("peak_distance"),
        F.max_by(id_col, F.struct(F.col(distance_col), -F.col(id_col))).alias("peak_reading_id"),
    )
    return runs.select(entity_col, "episode_start", "episode_end", "readings", "peak_distance", "peak_reading_id")


def curtailed_days(
    readings: DataFrame,
    entity_col: str,
    id_col: str,
    wind_col: str,
    reactive_col: str,
    ts_col: str = "ts",
    wind_low: float = 11.0,
    wind_high: float = 24.0,
    reactive_below: float = 0.2,
    min_share: float = 0.5,
    min_readings: int = 6,
) -> DataFrame:
    """Days on which a turbine spent most of its high-wind records with
    reactive power near zero, the pattern of a curtailed turbine.

    Per entity and day: records with finite wind speed in
    [``wind_low``, ``wind_high``] and finite reactive power, how many of
    them have reactive power below ``reactive_below``, and their share.
    Days with at least ``min_readings`` such records and a share of at
    least ``min_share`` are kept.  One partial-plus-final aggregation.
    """
    rows = _timed_records(readings, [entity_col, id_col, ts_col, wind_col, reactive_col], ts_col)
    w, q = F.col(wind_col), F.col(reactive_col)
    finite = ~F.isnan(w) & ~F.isnan(q) & (F.abs(w) != F.lit(float("inf"))) & (F.abs(q) != F.lit(float("inf")))
    high = rows.where(finite & (w >= F.lit(wind_low)) & (w <= F.lit(wind_high)))
    days = high.groupBy(entity_col, F.to_date(F.col(ts_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("high_wind_readings"),
        F.count(F.when(q < F.lit(reactive_below), 1)).alias("low_reactive_readings"),
    )
    share = F.col("low_reactive_readings") / F.col("high_wind_readings")
    return days.withColumn("low_reactive_share", share).where(
        (F.col("high_wind_readings") >= F.lit(min_readings)) & (F.col("low_reactive_share") >= F.lit(min_share))
    )
