"""Intermediate tables written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.session import fresh_path


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    This cuts the lineage with files every executor can read, so a lost
    executor costs only its running tasks, and gives Spark the table's real
    size for choosing joins.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def thinned(rows: DataFrame, draw: str, wanted: int, total: int) -> DataFrame:
    """About ``wanted`` of ``total`` rows, chosen by the hash column ``draw``,
    so that picking a bounded sample moves few rows however many there are."""
    return rows.where(F.pmod(F.col(draw), F.lit(1 << 40)) < int((1 << 40) * min(1.0, wanted / max(total, 1))))


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores added as it takes to differ
    from every column of ``df``, whatever its case."""
    taken = {c.lower() for c in df.columns}
    longest = max((len(c) for c in taken), default=0)
    return [n if n.lower() not in taken else n + "_" * (longest + 1 - len(n)) for n in names]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
