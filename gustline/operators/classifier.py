"""Binary logistic regression, its predictions and their evaluation.

The fit maximises the unpenalised binomial log-likelihood with Newton's
method.  Each Newton step is one aggregation over the training rows
(gradient, Hessian and log-likelihood summed in a single pass with a
map-side combine); only the 6x6 system is solved on the driver.  When no
finite maximiser exists (one class, or separable classes) the fit reports
null coefficients instead of an arbitrarily large answer.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.session import ship_by_value


def _margin_sql(dims: Sequence[str], beta: Sequence[float]) -> str:
    terms = [repr(float(beta[0]))] + [f"{float(b)!r} * `{d}`" for b, d in zip(beta[1:], dims)]
    return " + ".join(terms)


@dataclass
class LogisticModel:
    """Intercept and weights over ``dims``; ``None`` when no finite fit exists."""

    dims: list[str]
    terms: list[str]
    coefficients: list[float] | None
    iterations: int
    converged: bool

    def table(self, spark) -> DataFrame:
        """One row per term ('intercept' then the features): coefficient."""
        values = self.coefficients or [None] * (len(self.dims) + 1)
        rows = list(zip(["intercept", *self.terms], [None if v is None else float(v) for v in values]))
        return spark.createDataFrame(rows, "term string, coefficient double")

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``p_anomaly`` and ``prediction`` (1 when p > 0.5)."""
        if self.coefficients is None:
            margin = F.lit(None).cast("double")
        else:
            margin = F.expr(_margin_sql(self.dims, self.coefficients))
        out = df.withColumn("margin", margin)
        out = out.withColumn("p_anomaly", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
        return out.withColumn("prediction", (F.col("p_anomaly") > F.lit(0.5)).cast("int"))


def _step_rows(rows: DataFrame, dims: Sequence[str], beta: np.ndarray, label_col: str) -> DataFrame:
    """Per row at ``beta``: features, residual ``_r`` = y - p, weight
    ``_w`` = p (1 - p) and log-likelihood term ``_ll``.

    The coefficients appear once, in this projection, so the generated
    code of each Newton step stays small.
    """
    y = F.col(label_col).cast("double")
    m = F.expr(_margin_sql(dims, beta)).alias("_m")
    with_m = rows.select(y.alias("_y"), *[F.col(d) for d in dims], m)
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_m")))
    softplus = F.when(F.col("_m") > 0, F.col("_m") + F.log1p(F.exp(-F.col("_m")))).otherwise(
        F.log1p(F.exp(F.col("_m")))
    )
    return with_m.select(
        *[F.col(d) for d in dims],
        (F.col("_y") - p).alias("_r"),
        (p * (F.lit(1.0) - p)).alias("_w"),
        (F.col("_y") * F.col("_m") - softplus).alias("_ll"),
    )


def _step_aggregates(dims: Sequence[str]):
    """Sums of log-likelihood, gradient and Hessian entries."""
    xs = [F.lit(1.0), *[F.col(d) for d in dims]]
    aggs = [F.sum("_ll").alias("ll")]
    for i, x in enumerate(xs):
        aggs.append(F.sum(F.col("_r") * x).alias(f"g{i}"))
    for i in range(len(xs)):
        for j in range(i, len(xs)):
            aggs.append(F.sum(F.col("_w") * xs[i] * xs[j]).alias(f"h{i}_{j}"))
    return aggs


def independent_terms(hessian: np.ndarray, tolerance: float = 1e-9) -> list[int]:
    """Places of the terms that are no mixture of the terms before them.

    Each term is reduced by those already taken; one that keeps next to
    nothing, such as a constant feature beside the intercept, is left out.
    """
    scale = np.sqrt(np.maximum(np.diag(hessian), 0))
    rest = hessian / np.outer(np.where(scale > 0, scale, 1), np.where(scale > 0, scale, 1))
    taken = []
    for k in range(len(rest)):
        if rest[k, k] > tolerance:
            taken.append(k)
            rest = rest - np.outer(rest[:, k], rest[k]) / rest[k, k]
    return taken


def fit_logistic(
    train: DataFrame,
    dims: Sequence[str],
    label_col: str = "label",
    terms: Sequence[str] | None = None,
    max_iter: int = 100,
    tol: float = 1e-10,
    reg_param: float = 0.0,
) -> LogisticModel:
    """Maximum-likelihood logistic regression with an intercept.

    A feature that is constant or a mixture of the features before it adds
    nothing; its weight is 0 and the others are fitted without it.  With
    ``reg_param``, half of it times the squared weights (not the intercept)
    is taken off the mean log-likelihood, which also bounds the weights of
    classes that a plane separates.
    """
    dims = list(dims)
    terms = list(terms or dims)
    d = len(dims) + 1
    counts = train.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label_col).cast("long")).alias("pos")
    ).first()
    n, pos = counts["n"], counts["pos"] or 0
    if n == 0 or pos == 0 or pos == n:
        return LogisticModel(dims, terms, None, 0, False)
    beta = np.zeros(d)
    prev_beta = None
    prev_ll = -np.inf
    rows = train.select(label_col, *dims)
    aggs = _step_aggregates(dims)
    penalty = n * reg_param * np.append(0.0, np.ones(d - 1))
    taken = None
    for it in range(1, max_iter + 1):
        r = _step_rows(rows, dims, beta, label_col).agg(*aggs).first()
        ll = r["ll"] - (penalty * beta * beta).sum() / 2
        if prev_beta is not None and ll < prev_ll - 1e-12 * abs(prev_ll):
            beta = (beta + prev_beta) / 2.0
            continue
        g = np.array([r[f"g{i}"] for i in range(d)]) - penalty * beta
        h = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                h[i, j] = h[j, i] = r[f"h{i}_{j}"]
        if taken is None:  # the first step weighs all rows alike
            taken = independent_terms(h)
        h += np.diag(penalty)
        delta = np.zeros(d)
        try:
            delta[taken] = np.linalg.solve(h[np.ix_(taken, taken)], g[taken])
        except np.linalg.LinAlgError:
            return LogisticModel(dims, terms, None, it, False)
        if not np.all(np.isfinite(delta)):
            return LogisticModel(dims, terms, None, it, False)
        prev_beta, prev_ll = beta, ll
        beta = beta + delta
        if np.max(np.abs(delta)) <= tol * (1.0 + np.max(np.abs(beta))):
            return LogisticModel(dims, terms, [float(b) for b in beta], it, True)
    return LogisticModel(dims, terms, None, max_iter, False)


def _summaries_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("smin", T.DoubleType()),
            T.StructField("pos", T.DoubleType()),
            T.StructField("neg", T.DoubleType()),
            T.StructField("u", T.DoubleType()),
        ]
    )


def _partition_rank_sums(batches):
    """Per range partition (sorted by score): positives, negatives and the
    within-partition count of (positive, negative) pairs ordered correctly."""
    import pandas as pd

    smin = None
    pos_total = neg_total = u = 0.0
    for b in batches:
        if b.empty:
            continue
        neg = b["neg"].to_numpy(dtype="float64")
        pos = b["pos"].to_numpy(dtype="float64")
        below = neg_total + (neg.cumsum() - neg)
        u += float((pos * (below + 0.5 * neg)).sum())
        pos_total += float(pos.sum())
        neg_total += float(neg.sum())
        if smin is None:
            smin = float(b["s"].iloc[0])
    if smin is not None:
        yield pd.DataFrame({"smin": [smin], "pos": [pos_total], "neg": [neg_total], "u": [u]})


ship_by_value(sys.modules[__name__])


def auc_exact(pred: DataFrame, score_col: str = "p_anomaly", label_col: str = "label") -> float | None:
    """Exact area under the ROC curve (ties count one half); None for one class.

    Rows are first reduced to one row per distinct score (ties collapse in
    a map-side combine, so a heavily repeated score is no hot key), then
    range-partitioned and sorted by score.  Each partition yields its own
    rank sum; the few partition summaries are combined in score order.
    """
    y = F.col(label_col)
    per_score = pred.groupBy(F.col(score_col).alias("s")).agg(
        F.sum(F.when(y == 1, 1).otherwise(0)).cast("double").alias("pos"),
        F.sum(F.when(y == 1, 0).otherwise(1)).cast("double").alias("neg"),
    )
    parts = int(pred.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summaries = (
        per_score.repartitionByRange(parts, "s")
        .sortWithinPartitions("s")
        .mapInPandas(_partition_rank_sums, _summaries_schema())
        .collect()
    )
    summaries = sorted(summaries, key=lambda r: r["smin"])
    pos_all = sum(r["pos"] for r in summaries)
    neg_all = sum(r["neg"] for r in summaries)
    if pos_all == 0 or neg_all == 0:
        return None
    total = 0.0
    neg_before = 0.0
    for r in summaries:
        total += r["u"] + r["pos"] * neg_before
        neg_before += r["neg"]
    return total / (pos_all * neg_all)


def auc_binned(pred: DataFrame, score_col: str = "p_anomaly", label_col: str = "label", bins: int = 1000):
    """Approximate AUC from MLlib's binned ROC curve; None for one class."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    counts = pred.agg(
        F.count(F.when(F.col(label_col) == 1, 1)).alias("p"), F.count(F.when(F.col(label_col) != 1, 1)).alias("n")
    ).first()
    if not counts["p"] or not counts["n"]:
        return None
    scored = pred.select(F.col(score_col).cast("double").alias("_score"), F.col(label_col).cast("double").alias("_y"))
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol="_y", metricName="areaUnderROC", numBins=bins
    )
    return float(ev.evaluate(scored))


def confusion(pred: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Counts for all four (label, prediction) pairs, empty pairs with 0."""
    spark = pred.sparkSession
    counts = pred.groupBy(
        F.col(label_col).cast("int").alias("label"), F.col(prediction_col).cast("int").alias("prediction")
    ).agg(F.count(F.lit(1)).alias("rows"))
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], "label int, prediction int")
    return cells.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
