"""Raw per-turbine CSV exports held as a table of files.

Each row of the files table is one file: ``file_path`` (``<folder>/<name>``),
``size_bytes``, ``modified_at`` and its whole text in ``content``.  A farm's
settings name its folder and the prefix and suffix of the files to pick.

Every per-file decision (header, rejection, row count) is an expression over
that file's own row, using array functions on its lines, so picking,
checking and tagging need no shuffle; only accepted files are exploded into
one row per data line.

Format rules: the first line is the header; lines end with LF or CR LF and
a final line break is optional; blank lines are skipped; fields split on
commas and double quotes around a field are removed.  A file is rejected as
a whole when it is empty (zero bytes) or any data line has more fields than
its header; a header-only file is accepted with no rows.  Columns are
matched by header name; a column a file lacks, a missing trailing field, an
empty field and the token ``NA`` give null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.numbers import parse_number
from gustline.session import join_model

# Field text that means "no value" in the exports.
MISSING_TOKENS = ("", "NA")


def unquote(c: Column) -> Column:
    """A field without the double quotes around it."""
    return F.regexp_replace(c, r'^"(.*)"$', "$1")


def pick_files(files: DataFrame, farms: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """Files directly inside a farm folder whose name has the farm's prefix
    and suffix (case-sensitive); subfolders are not searched.

    The farms table holds settings rows; it is counted and broadcast when it
    has at most ``broadcast_rows`` rows, else joined with a shuffle.
    """
    named = files.withColumn("_folder", F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)).withColumn(
        "_name", F.regexp_extract("file_path", r"([^/]*)$", 1)
    )
    settings = farms.select(
        F.col("farm_name").alias("farm"), F.col("folder").alias("_folder"), "file_prefix", "file_suffix"
    )
    joined = join_model(named, settings, ["_folder"], settings.count(), broadcast_rows)
    picked = joined.where(
        F.col("_name").startswith(F.col("file_prefix")) & F.col("_name").endswith(F.col("file_suffix"))
    )
    return picked.drop("file_prefix", "file_suffix")


def parse_files(picked: DataFrame) -> DataFrame:
    """Add ``_header``, ``_data`` (non-blank data lines), ``rejected`` and
    ``data_rows`` to each picked file, all computed within the file's row."""
    lines = F.transform(F.split(F.col("content"), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    parsed = picked.withColumn("_lines", lines)
    header = F.transform(F.split(F.element_at("_lines", 1), ","), unquote)
    data = F.filter(
        F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0))), lambda l: F.trim(l) != ""
    )
    parsed = parsed.withColumn("_header", header).withColumn("_data", data)
    # The header stays out of the function of a line: there, its text would be
    # split again for every line.
    longest = F.aggregate("_data", F.lit(0), lambda n, l: F.greatest(n, F.size(F.split(l, ","))))
    too_long = longest > F.size("_header")
    rejected = (F.col("size_bytes") == 0) | (F.col("content") == "") | too_long
    return (
        parsed.withColumn("rejected", rejected)
        .withColumn("data_rows", F.when(F.col("rejected"), F.lit(0)).otherwise(F.size("_data")).cast("bigint"))
        .drop("_lines")
    )


def file_report(parsed: DataFrame) -> DataFrame:
    """One row per picked file: status 'accepted' or 'rejected' and its rows."""
    status = F.when(F.col("rejected"), F.lit("rejected")).otherwise(F.lit("accepted"))
    return parsed.select("file_path", status.alias("status"), "data_rows")


def header_columns(parsed: DataFrame) -> list[str]:
    """Every header name of the accepted files, in order of first appearance
    (files by path, then position).  Distinct headers are few; only they
    reach the driver."""
    headers = (
        parsed.where(~F.col("rejected"))
        .groupBy("_header")
        .agg(F.min("file_path").alias("_first"))
        .orderBy("_first")
        .collect()
    )
    names: list[str] = []
    for row in headers:
        for name in row["_header"]:
            if name not in names:
                names.append(name)
    return names


def text_rows(parsed: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """One row per data line of the accepted files; header columns as text.

    A file arrives as one row, so its lines are split out in one task; the
    lines are then rebalanced (AQE splits a large file's lines over many
    tasks) before the per-line work of splitting fields and parsing.
    """
    accepted = (
        parsed.where(~F.col("rejected"))
        .select(*keep, "_header", F.explode("_data").alias("_line"))
        .hint("rebalance")
    )
    fields = accepted.withColumn("_fields", F.transform(F.split("_line", ","), unquote))
    out = []
    for name in columns:
        idx = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        raw = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx))
        out.append(F.when(raw.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(raw).alias(name))
    return fields.select(*keep, *out)


def tag_source(parsed: DataFrame, entity_col: str = "windmill_id") -> DataFrame:
    """Farm name and turbine id (file name up to its first dot) per file."""
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    return parsed.withColumn(entity_col, F.substring_index(name, ".", 1))


def coerce_numeric(rows: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Convert every column not in ``text_cols`` from text to double."""
    return rows.select(
        *[F.col(c) if c in text_cols else parse_number(c).alias(c) for c in rows.columns]
    )
