"""Headed CSV folders that read back exactly what was written.

Writer and reader options are paired so that a table survives a round
trip: null stays null and distinct from empty text (null is written as an
empty field, empty text as ``""``), NaN and both infinities survive, text
with commas, quotes, line breaks or outer spaces survives, and timestamps
keep microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.functions.numbers import parse_number

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Unquoted empty fields are read as this marker, which the reader turns
# into null; a quoted empty field reads as empty text.
_NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
WRITE_OPTIONS = dict(_COMMON)
READ_OPTIONS = {**_COMMON, "nullValue": _NULL_MARKER, "emptyValue": ""}


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write a headed CSV folder.  ``single_file`` gathers the rows into one
    part file with a final one-partition shuffle, keeping upstream work
    parallel (``coalesce(1)`` would pull it into one task); use it only for
    small reports."""
    out = df.repartition(1) if single_file else df
    out.write.options(**WRITE_OPTIONS).mode(mode).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with a known schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, text_cols: Sequence[str] = ()) -> DataFrame:
    """Read a headed CSV folder with column types inferred from the text.

    A first pass infers the types; the folder is then read with that
    schema adjusted: integer columns widen to ``bigint``, ``text_cols``
    stay text, and a column with no value at all (which inference cannot
    type) becomes ``double``.
    """
    inferred = spark.read.options(**READ_OPTIONS).option("inferSchema", "true").csv(path)
    strings = [f.name for f in inferred.schema if isinstance(f.dataType, T.StringType) and f.name not in text_cols]
    empty: set[str] = set()
    if strings:
        counts = inferred.agg(*[F.count(F.col(c)).alias(c) for c in strings]).first()
        empty = {c for c in strings if counts[c] == 0}
    fields = []
    for f in inferred.schema:
        if f.name in text_cols:
            kind = T.StringType()
        elif isinstance(f.dataType, T.IntegerType):
            kind = T.LongType()
        elif f.name in empty:
            kind = T.DoubleType()
        else:
            kind = f.dataType
        fields.append(T.StructField(f.name, kind, True))
    return spark.read.options(**READ_OPTIONS).schema(T.StructType(fields)).csv(path)


def read_text_table(spark: SparkSession, path: str, text_cols: Sequence[str]) -> DataFrame:
    """Read a headed CSV folder of text and numbers without inference:
    ``text_cols`` stay text and every other column is parsed as a double
    (NaN and infinities included)."""
    df = spark.read.options(**READ_OPTIONS).csv(path)
    return df.select(*[F.col(c) if c in text_cols else parse_number(c).alias(c) for c in df.columns])
