"""Jobs over raw sensor exports and saved CSV copies of the readings.

Each function takes ``(spark, tables_dir)``; ``sensor_files`` and ``farms``
come from that folder.  Saved outputs go below the shared work folder
(``spark.checkpoint.dir``), under a key derived from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.plans.ingestion import TEXT_COLS, ingest, parsed_files
from gustline.session import dataset_key, fresh_path, saved_path, work_path, written
from gustline.sources import csv_tables
from gustline.sources.saved import load_or_compute, new_attempt
from gustline.sources import sensor_files as raw
from gustline.sources.folders import scan_folders
from gustline.sources.tables import read_farms, read_readings, read_sensor_files

DEFAULT_FARM = "Wind Farm A"
RAW_TABLES = ("sensor_files", "farms")


def _slug(text: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in text.lower())


def _parsed(spark: SparkSession, tables_dir: str):
    return parsed_files(read_sensor_files(spark, tables_dir), read_farms(spark, tables_dir))


def scan_csv_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of every accepted picked file, columns aligned by header name."""
    parsed = written(_parsed(spark, tables_dir), "parsed_files")
    return raw.text_rows(parsed, raw.header_columns(parsed), keep=["file_path"])


def scan_skip_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every picked file: accepted or rejected as a whole, and its data rows."""
    return raw.file_report(_parsed(spark, tables_dir))


def tag_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Farm name and turbine id of each accepted picked file."""
    return _parsed(spark, tables_dir).where(~F.col("rejected")).select("file_path", "farm", "windmill_id")


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned text rows with every sensor column converted to double."""
    parsed = written(_parsed(spark, tables_dir), "parsed_files")
    rows = raw.text_rows(parsed, raw.header_columns(parsed), keep=["file_path"])
    return raw.coerce_numeric(rows, ["file_path", "time_stamp"])


def _saved_ingest(spark: SparkSession, tables_dir: str, farm_names, base: str, refresh: bool = False):
    """Ingest, save the combined table and the rejected-file report below
    ``base``, and reuse both on a rerun; only building opens the inputs."""

    def build() -> DataFrame:
        result = ingest(read_sensor_files(spark, tables_dir), read_farms(spark, tables_dir), farm_names)
        rejected = result.report.where(F.col("rejected"))
        csv_tables.write_csv(rejected, new_attempt(base + "/rejected_files"), single_file=True)
        return result.rows

    rows, reused = load_or_compute(
        spark,
        base + "/combined",
        build,
        lambda df, p: csv_tables.write_csv(df, p),
        lambda p: csv_tables.read_text_table(spark, p, TEXT_COLS),
        refresh=refresh,
    )
    return rows, base


def ingest_farm(spark: SparkSession, tables_dir: str, farm: str = DEFAULT_FARM, refresh: bool = False) -> DataFrame:
    """One farm's raw files combined into one saved readings table."""
    base = saved_path(spark, "ingest_farm/" + _slug(farm), tables_dir, RAW_TABLES)
    rows, _ = _saved_ingest(spark, tables_dir, [farm], base, refresh)
    return rows


def ingest_all_farms(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """Every farm of the settings table combined into one saved readings table."""
    base = saved_path(spark, "ingest_all_farms", tables_dir, RAW_TABLES)
    rows, _ = _saved_ingest(spark, tables_dir, None, base, refresh)
    return rows


def ingest_folders(spark: SparkSession, root: str, farms: DataFrame) -> DataFrame:
    """The CSV exports in the farm folders below ``root``, combined and saved,
    with the list of rejected files beside them.  Fails when no file matches."""
    path = fresh_path(spark, "ingest_folders")
    scan = scan_folders(spark, root, farms)
    csv_tables.write_csv(scan.report.where("rejected"), path + "/rejected_files", single_file=True)
    sensors = [n for n in scan.columns if n not in TEXT_COLS]
    typed = raw.coerce_numeric(scan.rows.select(*TEXT_COLS, *sensors), TEXT_COLS)
    csv_tables.write_csv(typed, path + "/combined")
    return csv_tables.read_text_table(spark, path + "/combined", TEXT_COLS)


def load_or_compute_farm(spark: SparkSession, tables_dir: str, refresh: bool = False) -> DataFrame:
    """A farm's combined table: the saved copy when complete, whatever has
    become of its inputs, else (or with ``refresh``) built now."""
    base = work_path(spark, "load_or_compute", _slug(DEFAULT_FARM), dataset_key(tables_dir))
    rows, _ = _saved_ingest(spark, tables_dir, [DEFAULT_FARM], base, refresh)
    return rows


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table with newly ingested file rows appended by name."""
    readings = read_readings(spark, tables_dir)
    files = ingest(read_sensor_files(spark, tables_dir), read_farms(spark, tables_dir)).rows
    return readings.unionByName(files, allowMissingColumns=True)


def sink_combined_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the readings as a headed CSV folder and read them back."""
    readings = read_readings(spark, tables_dir)
    path = fresh_path(spark, "sink_combined_csv")
    csv_tables.write_csv(readings, path)
    return csv_tables.read_csv(spark, path, readings.schema)


def scan_csv_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read a saved CSV copy of the readings back with inferred types."""
    readings = read_readings(spark, tables_dir)
    path = fresh_path(spark, "scan_csv_infer")
    csv_tables.write_csv(readings, path)
    return csv_tables.read_csv_inferred(spark, path, text_cols=TEXT_COLS)
