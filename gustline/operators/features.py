"""Model rows, feature vectors and the scale-only standard scaler.

Model rows are readings whose model features are all finite; repeated rows
count each time.  Scaling divides each feature by its sample standard
deviation over a group's model rows, without centring, so a zero or
undefined deviation (a constant feature, a one-row group) gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import all_finite
from gustline.session import join_model, local_table


def scaled_names(features: Sequence[str]) -> list[str]:
    return [f"z_{i}" for i in range(len(features))]


def model_rows(readings: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Readings usable by the models: every feature finite.

    Rows with a null, NaN or infinite feature are left out rather than
    failing the job.  ``keep`` lists extra columns to carry along; they are
    projected before anything else so the scan reads only those columns.
    """
    cols = list(dict.fromkeys([*keep, *features]))
    return readings.select(*cols).where(all_finite(features))


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the features, in order, into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(f).cast("double") for f in features]))


@dataclass
class ScalerModel:
    """Per-group standard deviations: columns ``by…``, ``sd_0…``, ``rows``."""

    table: DataFrame
    by: list[str]
    features: list[str]
    groups: int
    sizes: dict | None = None

    def long(self) -> DataFrame:
        """One row per (group, feature): the fitted deviation."""
        pairs = ", ".join(f"'{f}', sd_{i}" for i, f in enumerate(self.features))
        stacked = self.table.select(
            *self.by, F.expr(f"stack({len(self.features)}, {pairs}) as (feature, std)")
        )
        return stacked

    def transform(self, rows: DataFrame, broadcast_rows: int, keep_raw: bool = True) -> DataFrame:
        """Add ``z_i`` = feature_i / sd_i (0 when sd_i is zero or null)."""
        model = self.table.drop("rows")
        joined = join_model(rows, model, self.by, self.groups, broadcast_rows)
        zs = []
        for i, f in enumerate(self.features):
            sd = F.col(f"sd_{i}")
            zs.append(
                F.when(sd.isNotNull() & (sd > 0), F.col(f) / sd).otherwise(F.lit(0.0)).alias(f"z_{i}")
            )
        out = joined.select(*[c for c in rows.columns], *zs)
        if not keep_raw:
            out = out.drop(*self.features)
        return out


def fit_scaler(
    rows: DataFrame, features: Sequence[str], by: Sequence[str], driver_model_rows: int = 100_000
) -> ScalerModel:
    """Fit per-group sample standard deviations of the features.

    One partial-plus-final aggregation for all groups.  A small result (one
    row per group, at most ``driver_model_rows``) is held as a local table
    that later joins broadcast for free; a larger one is persisted and
    counted so the join can choose its strategy.
    """
    by = list(by)
    aggs = [F.stddev_samp(F.col(f)).alias(f"sd_{i}") for i, f in enumerate(features)]
    aggs.append(F.count(F.lit(1)).alias("rows"))
    table = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    got = table.limit(driver_model_rows + 1).collect()
    if len(got) <= driver_model_rows:
        local = local_table(rows.sparkSession, got, table.schema)
        sizes = {tuple(r[b] for b in by): r["rows"] for r in got}
        return ScalerModel(table=local, by=by, features=list(features), groups=len(got), sizes=sizes)
    table = table.persist()
    return ScalerModel(table=table, by=by, features=list(features), groups=table.count())


def scaled_vector(df: DataFrame, n: int, out: str = "scaled_features") -> DataFrame:
    """Pack the ``z_i`` columns into one ``array<double>`` column."""
    return df.withColumn(out, F.array(*[F.col(f"z_{i}") for i in range(n)]))
