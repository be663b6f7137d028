"""What a turbine's own record leads one to expect, and readings far from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import all_finite
from gustline.operators.quantiles import exact_quantiles

# Share of an input's variance below which it is taken to follow from the others.
COLLINEAR = 1e-10


def below_curve(
    df: DataFrame, by: str, x: str, y: str, keep: Sequence[str], width: float = 0.5, fences: float = 3.0, least: float = 1e-6
) -> DataFrame:
    """Rows whose ``y`` is far below the median of their group and ``x`` bin.

    Adds ``bin``, ``curve`` (the median) and ``shortfall``.  Far means more than
    ``fences`` interquartile ranges (and ``least``) below the first quartile.
    Copies of a row count once; rows without finite values are left out.
    """
    rows = df.where(all_finite([x, y])).select(by, x, y, *keep).distinct()
    rows = rows.withColumn("bin", F.floor(F.col(x) / width) * F.lit(width))
    curve = exact_quantiles(rows.select(by, "bin", y), [by, "bin"], y, [0.25, 0.5, 0.75], ["q1", "curve", "q3"])
    far = F.col("q1") - F.lit(fences) * (F.col("q3") - F.col("q1")) - F.col(y) > least
    return rows.join(curve, [by, "bin"]).where(far).withColumn("shortfall", F.col("curve") - F.col(y))


def with_expected(df: DataFrame, by: str, inputs: Sequence[str], target: str) -> DataFrame:
    """Add ``expected``: the least-squares fit of ``target`` on the inputs, per group.

    One aggregation gives each group's means and covariances.  The inputs are
    then freed of each other in turn, so constant or collinear ones (which add
    nothing to what the earlier ones explain) drop out.  Values must be finite.
    """
    cols, n = [*inputs, target], len(inputs)
    pairs = [(i, j) for i in range(n) for j in range(i, n + 1)]
    fit = df.groupBy(by).agg(
        *[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.covar_pop(cols[i], cols[j]).alias(f"_c{i}{j}") for i, j in pairs],
    )
    fit = fit.withColumns({f"_v{i}": F.col(f"_c{i}{i}") for i in range(n)})
    for i in range(n):
        own = F.col(f"_c{i}{i}")
        fit = fit.withColumns(
            {f"_f{i}{j}": F.when(own > COLLINEAR * F.col(f"_v{i}"), F.col(f"_c{i}{j}") / own).otherwise(0.0) for j in range(i + 1, n + 1)}
        )
        fit = fit.withColumns({f"_c{j}{k}": F.col(f"_c{j}{k}") - F.col(f"_f{i}{j}") * F.col(f"_c{i}{k}") for j, k in pairs if j > i})
    factors = [f"_f{i}{j}" for i in range(n) for j in range(i + 1, n + 1)]
    rows = df.join(fit.select(by, *[f"_m{i}" for i in range(n + 1)], *factors), by)
    expected = F.col(f"_m{n}")
    for j in range(n):
        free = F.col(cols[j]) - F.col(f"_m{j}")
        for i in range(j):
            free = free - F.col(f"_f{i}{j}") * F.col(f"_u{i}")
        rows = rows.withColumn(f"_u{j}", free)
        expected = expected + F.col(f"_f{j}{n}") * F.col(f"_u{j}")
    return rows.select(*df.columns, expected.alias("expected"))


def above_expected(
    df: DataFrame, by: str, inputs: Sequence[str], target: str, keep: Sequence[str], threshold: float, least: float = 1e-6
) -> DataFrame:
    """Rows whose ``target`` exceeds its fit by over ``threshold`` standard
    deviations of their group's excesses: adds expected, excess and score."""
    rows = df.where(all_finite([*inputs, target])).select(by, *inputs, target, *keep).distinct()
    rows = with_expected(rows, by, inputs, target).withColumn("excess", F.col(target) - F.col("expected"))
    spread = rows.groupBy(by).agg(F.stddev_samp("excess").alias("_spread")).where("_spread > 0")
    scored = rows.join(spread, by).withColumn("score", F.col("excess") / F.col("_spread")).drop("_spread")
    return scored.where((F.col("score") > threshold) & (F.col("excess") > least))
