"""Profiles of the readings: the tables behind box plots, histograms,
scatter plots and time trends, computed on the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.numbers import is_finite
from gustline.functions.time import epoch_seconds, parse_reading_time
from gustline.operators.quantiles import exact_quantiles
from gustline.session import join_model

HISTOGRAM_SCHEMA = T.StructType(
    [
        T.StructField("bin", T.IntegerType(), False),
        T.StructField("bin_start", T.DoubleType(), False),
        T.StructField("bin_end", T.DoubleType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def _range(lo: float, hi: float) -> tuple[float, float]:
    """Bin range; a single value is widened by 0.5 each way (as NumPy does)."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def _bin(col: str, lo: float, hi: float, bins: int):
    """Zero-based equal-width bin; half-open except the last."""
    scale = bins / (hi - lo)
    raw = F.floor((F.col(col) - F.lit(lo)) * F.lit(scale)).cast("int")
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))


def histogram(df: DataFrame, col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram from the minimum to the maximum of ``col``.

    Finite values only.  Every bin is returned, empty ones with 0; no
    values give no rows.  The range is one small aggregate; the counts are
    one partial-plus-final aggregation.
    """
    spark = df.sparkSession
    vals = df.select(F.col(col).alias("v")).where(is_finite("v"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    lo, hi = _range(stats["lo"], stats["hi"])
    width = (hi - lo) / bins
    counts = vals.groupBy(_bin("v", lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    edges = spark.createDataFrame(
        [(b, lo + b * width, hi if b == bins - 1 else lo + (b + 1) * width) for b in range(bins)],
        "bin int, bin_start double, bin_end double",
    )
    out = edges.join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    return out


def density_2d(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Counts on a ``bins`` x ``bins`` grid of two columns; empty cells omitted."""
    pts = df.select(F.col(x).alias("x"), F.col(y).alias("y")).where(is_finite("x") & is_finite("y"))
    s = pts.agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    if not s["n"]:
        return df.sparkSession.createDataFrame([], "x_bin int, y_bin int, rows bigint")
    x0, x1 = _range(s["x0"], s["x1"])
    y0, y1 = _range(s["y0"], s["y1"])
    return pts.groupBy(
        _bin("x", x0, x1, bins).alias("x_bin"), _bin("y", y0, y1, bins).alias("y_bin")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def box_stats(df: DataFrame, value_col: str, by: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Per group: n, quartiles, whiskers and the number of outliers.

    Finite values only.  Quartiles are exact (see ``quantiles``); whiskers
    are the most extreme values within the fences; outliers lie strictly
    outside them.
    """
    by = list(by)
    vals = df.select(*by, F.col(value_col).alias("v")).where(is_finite("v"))
    q = exact_quantiles(vals, by, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = _fences(q, whis)
    groups = fences.count()
    joined = join_model(vals, fences.select(*by, "_lf", "_uf"), by, groups, 2_000_000)
    extra = joined.groupBy(*by).agg(
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).alias("whisker_high"),
        F.count(F.when((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf")), 1)).cast("bigint").alias("outliers"),
    )
    return fences.join(extra, by, "left").select(
        *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


def _fences(q: DataFrame, whis: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.withColumn("_lf", F.col("q1") - F.lit(whis) * iqr).withColumn("_uf", F.col("q3") + F.lit(whis) * iqr)


def box_outliers(
    df: DataFrame, value_col: str, by: Sequence[str], keep: Sequence[str] = (), whis: float = 1.5
) -> DataFrame:
    """The rows whose value lies strictly outside their group's fences."""
    by = list(by)
    vals = df.select(*keep, *by, F.col(value_col).alias("v")).where(is_finite("v"))
    q = exact_quantiles(vals.select(*by, "v"), by, "v", [0.25, 0.75], ["q1", "q3"])
    fences = _fences(q, whis)
    joined = join_model(vals, fences.select(*by, "_lf", "_uf"), by, fences.count(), 2_000_000)
    out = joined.where((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf")))
    return out.select(*keep, *by, F.col("v").alias(value_col))


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per-group quantiles from a mergeable sketch (bounded memory per group).

    The rank error is at most ``1 / accuracy`` of the group size.
    """
    by = list(by)
    vals = df.select(*by, F.col(value_col).alias("v")).where(is_finite("v"))
    q = F.percentile_approx("v", list(probs), accuracy).alias("_q")
    agg = vals.groupBy(*by).agg(q) if by else vals.agg(q)
    return agg.select(*by, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def feature_summary(df: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per (group, feature): finite count, mean, sample std, min and max.

    Aggregated wide (one pass, one shuffle of partial results), then the
    small result is unpivoted.
    """
    by = list(by)
    aggs = []
    for i, f in enumerate(features):
        fin = F.when(is_finite(f), F.col(f))
        aggs += [
            F.count(fin).alias(f"n{i}"),
            F.avg(fin).alias(f"mean{i}"),
            F.stddev_samp(fin).alias(f"std{i}"),
            F.min(fin).alias(f"min{i}"),
            F.max(fin).alias(f"max{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    pairs = ", ".join(f"'{f}', n{i}, mean{i}, std{i}, min{i}, max{i}" for i, f in enumerate(features))
    return wide.select(
        *by,
        F.expr(f"stack({len(features)}, {pairs}) as (feature, finite_values, mean, std, min, max)"),
    ).withColumn("finite_values", F.col("finite_values").cast("bigint"))


def missing_profile(df: DataFrame, by: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Per (group, feature): rows, and rows with null, NaN or infinite values."""
    by = list(by)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(features):
        c = F.col(f)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"null{i}"),
            F.count(F.when(F.isnan(c), 1)).alias(f"nan{i}"),
            F.count(F.when(F.abs(c) == F.lit(float("inf")), 1)).alias(f"inf{i}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    pairs = ", ".join(f"'{f}', null{i}, nan{i}, inf{i}" for i, f in enumerate(features))
    out = wide.select(
        *by, "rows", F.expr(f"stack({len(features)}, {pairs}) as (feature, null_values, nan_values, inf_values)")
    )
    return out.select(
        *by,
        "feature",
        F.col("rows").cast("bigint"),
        *[F.col(c).cast("bigint") for c in ("null_values", "nan_values", "inf_values")],
    )


def daily_trend(
    df: DataFrame, entity_col: str, x: str, y: str, text_col: str = "time_stamp"
) -> DataFrame:
    """Per (entity, day): readings and the means of the finite x and y."""
    rows = df.select(entity_col, parse_reading_time(text_col).alias("ts"), x, y).where(F.col("ts").isNotNull())
    return rows.groupBy(entity_col, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg(F.when(is_finite(x), F.col(x))).alias("mean_wind_speed"),
        F.avg(F.when(is_finite(y), F.col(y))).alias("mean_reactive_power"),
    )


def reporting_gaps(
    df: DataFrame,
    entity_col: str,
    max_gap_seconds: int = 600,
    text_col: str = "time_stamp",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Consecutive distinct valid times of an entity more than the limit apart.

    A window over all of a hot turbine's readings would put them in one
    task.  Instead times are ordered within (entity, hour) buckets, whose
    size is bounded by the logging rate, and the pairs that straddle two
    buckets come from a second, small window over per-bucket first and last
    times.
    """
    times = (
        df.select(entity_col, parse_reading_time(text_col).alias("ts"))
        .where(F.col("ts").isNotNull())
        .distinct()
        .withColumn("_bucket", F.floor(epoch_seconds("ts") / F.lit(float(bucket_seconds))).cast("long"))
    )
    w = Window.partitionBy(entity_col, "_bucket").orderBy("ts")
    inner = times.withColumn("gap_start", F.lag("ts").over(w)).select(
        entity_col, "gap_start", F.col("ts").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    edges = times.groupBy(entity_col, "_bucket").agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    w2 = Window.partitionBy(entity_col).orderBy("_bucket")
    across = edges.withColumn("gap_start", F.lag("_last").over(w2)).select(
        entity_col, "gap_start", F.col("_first").alias("gap_end")
    ).where(F.col("gap_start").isNotNull())
    pairs = inner.unionByName(across)
    secs = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end"))
    return pairs.withColumn("gap_seconds", secs.cast("bigint")).where(F.col("gap_seconds") > max_gap_seconds)
