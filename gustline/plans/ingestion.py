"""Ingest: raw per-turbine CSV exports to one tagged, typed readings table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.session import written
from gustline.sources.folders import NoInputFiles
from gustline.sources.sensor_files import (
    coerce_numeric,
    header_columns,
    parse_files,
    pick_files,
    tag_source,
    text_rows,
)

TEXT_COLS = ("farm", "windmill_id", "time_stamp")


@dataclass
class Ingested:
    """Combined rows and the per-file report (accepted or rejected)."""

    rows: DataFrame
    report: DataFrame
    columns: list[str]


def parsed_files(files: DataFrame, farms: DataFrame, farm_names: Sequence[str] | None = None) -> DataFrame:
    """Picked files of the given farms (all when None), parsed and tagged."""
    if farm_names is not None:
        farms = farms.where(F.col("farm_name").isin(*farm_names))
    return tag_source(parse_files(pick_files(files, farms))).drop("content")


def ingest(
    files: DataFrame, farms: DataFrame, farm_names: Sequence[str] | None = None, time_col: str = "time_stamp"
) -> Ingested:
    """Combine the picked files of the farms into one readings table.

    Columns: farm, windmill_id, time text and every sensor column of the
    accepted headers (as doubles), null where a file lacks it.  Repeated
    lines and several files of one turbine are all kept.
    """
    # Not cached: a later ingest must see the files there are then.
    parsed = written(parsed_files(files, farms, farm_names), "parsed_files")
    if parsed.isEmpty():
        names = "all farms" if farm_names is None else ", ".join(farm_names)
        raise NoInputFiles(f"no raw file matches the settings of {names}")
    names = header_columns(parsed)
    sensors = [n for n in names if n not in TEXT_COLS and n != time_col]
    text = text_rows(parsed, [time_col, *sensors], keep=["farm", "windmill_id"])
    typed = coerce_numeric(text, ["farm", "windmill_id", time_col])
    rows = typed.select("farm", "windmill_id", time_col, *sensors)
    report = parsed.select("farm", "file_path", "rejected", "data_rows")
    return Ingested(rows=rows, report=report, columns=["farm", "windmill_id", time_col, *sensors])
