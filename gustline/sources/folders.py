"""Raw CSV exports read from the farm folders they lie in.

Files of any size are read by as many tasks as they have splits, and no file is
held in memory.  One scan of all lines finds each file's header, its longest
line and how many bytes could be read; comparing these with the file listing
tells which files are rejected as a whole.  The accepted files are then read
with one scan per distinct header, whose columns have fixed places.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from urllib.parse import unquote as unquote_path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.session import join_model
from gustline.sources.saved import hadoop_path
from gustline.sources.sensor_files import MISSING_TOKENS, pick_files, tag_source, unquote

#: No line holds this, so the CSV reader gives whole lines.
_WHOLE_LINE = "\x01\x02\x01"
#: Lines without such a character are blank, as the CSV reader sees it.
_FILLED = r"[^\x00-\x20]"


class NoInputFiles(FileNotFoundError):
    """Raised when a farm folder holds no file to ingest."""


@dataclass
class FolderScan:
    """Text rows of the accepted files, and one row per picked file: farm,
    file_path, rejected, reason (empty, unreadable or long line) and data_rows."""

    rows: DataFrame
    report: DataFrame
    columns: list[str]


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """All files below ``root``: path relative to it (file_path), size_bytes,
    path and its encoded form (source), as scans name it."""
    folder, fs = hadoop_path(spark, root.rstrip("/"))
    start = len(urlsplit(fs.makeQualified(folder).toUri().toString()).path) + 1
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    # The rows leave out empty files, which the listing has.
    sources = [re.sub("^([a-z0-9]+):///", r"\1:/", s) for s in files.inputFiles()]  # as scans write it
    names = [(unquote_path(urlsplit(s).path[start:]), unquote_path(s), s) for s in sources]
    sizes = files.select(F.col("_metadata.file_path").alias("source"), F.col("length"))
    return spark.createDataFrame(names, "file_path string, path string, source string").join(sizes, "source", "left").select(
        "file_path", F.coalesce("length", F.lit(0)).alias("size_bytes"), "path", "source"
    )


def _plain(path: str) -> str:
    """A path whose special characters are not read as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _fields(line: str):
    return F.transform(F.split(F.regexp_replace(line, "\r$", ""), ","), unquote)


def check_files(spark: SparkSession, picked: DataFrame, paths: list[str]) -> DataFrame:
    """The picked files with their header, the number of data lines and why
    they are rejected, if they are.

    A file is unreadable when fewer bytes arrive than the listing promises; it
    is left out as a whole, and the others are still read.
    """
    reader = spark.read.option("lineSep", "\n").option("ignoreCorruptFiles", "true").option("ignoreMissingFiles", "true")
    lines = reader.text(paths).select(
        "value", F.col("_metadata.file_path").alias("source"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"),
    )
    filled = F.col("value").rlike(_FILLED)
    found = lines.groupBy("source").agg(
        F.min(F.when(filled & (F.col("start") == 0), F.struct("line", "value"))).alias("first"),
        F.max(F.when(filled, F.size(F.split("value", ",")))).alias("widest"),
        F.count(F.when(filled, 1)).alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    )
    files = picked.join(found, "source", "left").withColumn("header", _fields("first.value"))
    reason = (
        F.when(F.col("size_bytes") == 0, "empty")
        .when(F.coalesce("bytes", F.lit(0)) < F.col("size_bytes"), "unreadable")
        .when(F.col("widest") > F.size("header"), "long line")
    )
    return files.withColumn("reason", reason).select(
        "farm", "windmill_id", "file_path", "path", "source", "header", "reason", F.col("reason").isNotNull().alias("rejected"),
        F.when(F.col("reason").isNull(), F.greatest(F.col("lines") - 1, F.lit(0))).otherwise(0).cast("bigint").alias("data_rows"),
    )


def _header_rows(spark: SparkSession, paths: list[str], header: tuple[str, ...]) -> DataFrame:
    """Data lines of files with the same header, one text column per name."""
    reader = spark.read.schema("line string").options(header=True, sep=_WHOLE_LINE, quote="", escape="", lineSep="\n")
    rows = reader.csv([_plain(p) for p in paths]).select(F.col("_metadata.file_path").alias("source"), _fields("line").alias("fields"))
    columns = []
    for name in dict.fromkeys(header):
        value = F.try_element_at("fields", F.lit(header.index(name) + 1))
        columns.append(F.when(~value.isin(*MISSING_TOKENS), value).alias(name))
    return rows.select("source", *columns)


def scan_folders(spark: SparkSession, root: str, farms: DataFrame, broadcast_rows: int = 100_000) -> FolderScan:
    """Read every picked CSV file below ``root``.

    ``farms`` names each farm's folder and the prefix and suffix of its files.
    The first line with text is a file's header; columns are matched by name,
    and are null where a file lacks them.  Rows carry farm and windmill_id.
    """
    picked = tag_source(pick_files(list_files(spark, root), farms))
    # The driver holds these paths anyway, as Spark's listing of the files to read.
    paths = [_plain(r["path"]) for r in picked.select("path").collect()]
    if not paths:
        raise NoInputFiles(f"no file below {root} matches the settings of the farms")
    checked = check_files(spark, picked, paths).collect()
    files = spark.createDataFrame(
        [(r["farm"], r["windmill_id"], r["file_path"], r["source"], r["rejected"], r["reason"], r["data_rows"]) for r in checked],
        "farm string, windmill_id string, file_path string, source string, rejected boolean, reason string, data_rows bigint",
    )
    by_header = defaultdict(list)
    for row in sorted(checked, key=lambda r: r["file_path"]):
        if not row["rejected"] and row["data_rows"]:
            by_header[tuple(row["header"])].append(row["path"])
    names = list(dict.fromkeys(n for r in sorted(checked, key=lambda r: r["file_path"]) if not r["rejected"] for n in r["header"] or []))
    rows = spark.createDataFrame([], ", ".join(["source string", *(f"`{n}` string" for n in names)]))
    for header, own in by_header.items():
        rows = rows.unionByName(_header_rows(spark, own, header), allowMissingColumns=True)
    tags = files.select("source", "farm", "windmill_id")
    rows = join_model(rows, tags, ["source"], len(checked), broadcast_rows).select("farm", "windmill_id", *names)
    return FolderScan(rows, files.drop("source", "windmill_id"), names)
