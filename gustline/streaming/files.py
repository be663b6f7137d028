"""Continuous ingest of raw turbine CSV exports as they land in farm folders.

One file source per farm folder picks the farm's files by name (prefix and
suffix, case-sensitive, no subfolders), exactly as the batch ingest does.
Each micro-batch is parsed, checked, tagged and converted with the batch
code, then appended to the combined table under its batch id: a replayed
batch whose part is complete is skipped, one whose part was cut short is
written again as a new attempt, and readers take each batch's newest
complete attempt, so after a restart every accepted file's rows appear
exactly once and nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.plans.ingestion import TEXT_COLS
from gustline.sources.saved import complete_parts, is_complete, new_attempt
from gustline.sources.sensor_files import coerce_numeric, header_columns, parse_files, tag_source, text_rows


# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def raw_files_stream(spark: SparkSession, root: str, farms: list[dict], files_per_batch: int = 1000) -> DataFrame:
    """Arriving files of every farm folder below ``root``, one row per file
    with ``file_path`` relative to ``root``, ``size_bytes`` and ``content``."""
    streams = []
    for farm in farms:
        folder = farm["folder"]
        s = (
            spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", f"{farm['file_prefix']}*{farm['file_suffix']}")
            .option("maxFilesPerTrigger", files_per_batch)
            .load(f"{root.rstrip('/')}/{folder}")
        )
        streams.append(
            s.select(
                F.concat(F.lit(folder + "/"), F.regexp_extract("path", r"([^/]*)$", 1)).alias("file_path"),
                F.col("length").alias("size_bytes"),
                F.col("modificationTime").alias("modified_at"),
                F.col("content").cast("string").alias("content"),
                F.lit(farm["farm_name"]).alias("farm"),
            )
        )
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _append_batch(batch: DataFrame, batch_id: int, table_dir: str, rejected_dir: str) -> None:
    spark = batch.sparkSession
    rows_part, rejected_part = f"{table_dir}/batch_id={batch_id}", f"{rejected_dir}/batch_id={batch_id}"
    if is_complete(spark, rows_part) and is_complete(spark, rejected_part):
        return
    parsed = tag_source(parse_files(batch)).persist()
    parsed.where(F.col("rejected")).select("farm", "file_path").write.parquet(new_attempt(rejected_part))
    names = header_columns(parsed)
    sensors = [n for n in names if n not in TEXT_COLS]
    rows = coerce_numeric(text_rows(parsed, ["time_stamp", *sensors], keep=["farm", "windmill_id"]), TEXT_COLS)
    rows.write.parquet(new_attempt(rows_part))
    parsed.unpersist()


def ingest_stream(stream: DataFrame, table_dir: str, rejected_dir: str, checkpoint_dir: str) -> None:
    """Process every file that has arrived, append its rows, then stop."""
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: _append_batch(df, bid, table_dir, rejected_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_combined(spark: SparkSession, table_dir: str) -> DataFrame:
    """The combined table appended by :func:`ingest_stream`, columns merged
    by name across batches (farm, turbine, time text, then sensors).  Each
    batch contributes its newest complete attempt only."""
    parts = complete_parts(spark, table_dir)
    if not parts:
        raise ValueError(f"no completed batch below {table_dir}")
    df = spark.read.option("mergeSchema", "true").parquet(*parts)
    sensors = [c for c in df.columns if c not in TEXT_COLS]
    return df.select(*TEXT_COLS, *sensors)
