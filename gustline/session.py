"""Session-level helpers: the shared work folder and size-checked joins."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    This is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs write checkpoints, model
    tables and reports below it, so every executor can read them back.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the shared root for one job's saved outputs."""
    return "/".join([shared_root(spark), "gustline", *parts])


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a folder of input tables, used in the paths
    of saved outputs so that results of different inputs never mix."""
    return hashlib.md5(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]


def input_version(spark: SparkSession, tables_dir: str, tables: tuple[str, ...]) -> str:
    """A short name for the present files of some tables: it changes when a
    file is added, removed or rewritten.  Only the file listing is read."""
    files = spark.read.format("binaryFile").load([f"{tables_dir.rstrip('/')}/{t}.parquet" for t in tables])
    row = files.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64(F.regexp_extract("path", "([^/]*/[^/]*)$", 1), "length", "modificationTime"))
    ).first()
    return hashlib.md5(repr(tuple(row)).encode("utf-8")).hexdigest()[:16]


def saved_path(spark: SparkSession, job: str, tables_dir: str, tables: tuple[str, ...] = ("turbine_readings",)) -> str:
    """Where a resumable job keeps its saved outputs for the present state of
    its input tables."""
    return work_path(spark, job, dataset_key(tables_dir), input_version(spark, tables_dir, tables))


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared root."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written into a new shared folder and read back: computed once,
    like a cached table, but no later job can meet it by accident."""
    path = fresh_path(df.sparkSession, "tables", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parts(df: DataFrame, path: str, by: str, most: int) -> None:
    """Write ``df`` in one pass, each value of column ``by`` into a folder of its own.

    A task keeps one file open per value (``most`` is how many there can be), so
    use it for two or three values: every open file has its own buffers.  Without
    that, Spark first sorts the rows by ``by`` and holds them in memory once more.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, most + 1)  # Spark starts to sort as soon as this many are open
    try:
        df.write.partitionBy(by).parquet(path)
    finally:
        conf.set(name, before)


def local_table(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A small table built on the driver (model state, search ranges).

    Passed through Arrow it becomes a local relation in the plan, so
    broadcasting it needs no Spark job; a list of rows would become an RDD
    that a job must compute first, once per use.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) if rows else [() for _ in schema.fields]
    arrays = [pa.array(list(c), type=f.type) for c, f in zip(columns, arrow_schema)]
    return spark.createDataFrame(pa.Table.from_arrays(arrays, schema=arrow_schema), schema)


def join_model(
    rows: DataFrame,
    model: DataFrame,
    on: list[str],
    model_rows: int,
    broadcast_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join a small per-group model table to the readings.

    The model is broadcast only when its counted size ``model_rows`` is
    within ``broadcast_rows``; otherwise a shuffle join is used, which AQE's
    skew-join handling splits when one group holds most rows.
    """
    if not on:
        # A single global model: join on a constant instead of a cross join.
        rows = rows.withColumn("_model_key", F.lit(0))
        model = model.withColumn("_model_key", F.lit(0))
        on = ["_model_key"]
        joined = rows.join(F.broadcast(model) if model_rows <= broadcast_rows else model, on, how)
        return joined.drop("_model_key")
    side = F.broadcast(model) if model_rows <= broadcast_rows else model
    return rows.join(side, on, how)


def ship_by_value(module) -> None:
    """Send a module's functions to Python workers by value.

    Functions run by ``mapInPandas`` are pickled; by default a function is
    pickled as a reference to its module, which then must be installed on
    every executor.  Registering the module makes the functions travel
    with the task, so the package need not be deployed to the cluster.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
