"""Access to a folder of Parquet tables (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "turbine_readings"
SENSOR_FILES = "sensor_files"
FARMS = "farms"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined readings: one row per delivered record."""
    return read_table(spark, tables_dir, READINGS)


def read_sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw per-turbine CSV exports, one row per file with its whole text."""
    return read_table(spark, tables_dir, SENSOR_FILES)


def read_farms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest settings per farm: name, folder, file prefix and suffix."""
    return read_table(spark, tables_dir, FARMS)
