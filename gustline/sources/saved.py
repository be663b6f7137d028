"""Saved outputs that a rerun can reuse, written without deleting anything.

An output at ``path`` is written into a new attempt folder below it
(``attempt-<time>-<id>``).  An attempt counts as complete only when its
writer finished and left the ``_SUCCESS`` mark (Spark's output committer
writes it last); the output is the newest complete attempt.  An attempt
without the mark is a partial write from an interrupted run: it is ignored,
never removed, and the output is written again into a new attempt.  Older
attempts stay until an operator clears them, so a rerun never deletes a
folder that an earlier run made.

An output may carry a manifest: the versions of its inputs and the settings
it was made from, in a file ``_made_from.json`` beside its data.  Asked for
with other inputs or settings, the output counts as missing.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_PREFIX = "attempt-"
MANIFEST = "_made_from.json"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def has_success_mark(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished write (its ``_SUCCESS`` mark)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def _manifest_text(made_from: dict) -> str:
    return json.dumps(made_from, sort_keys=True)


def write_manifest(spark: SparkSession, path: str, made_from: dict) -> None:
    """Note beside the finished output ``path`` what it was made from."""
    p, fs = hadoop_path(spark, f"{path.rstrip('/')}/{MANIFEST}")
    out = fs.create(p, False)
    out.write(bytearray(_manifest_text(made_from).encode("utf-8")))
    out.close()


def is_made_from(spark: SparkSession, path: str, made_from: dict) -> bool:
    """True when the manifest at ``path`` is whole and says ``made_from``."""
    p, fs = hadoop_path(spark, f"{path.rstrip('/')}/{MANIFEST}")
    if not fs.exists(p):
        return False
    stream = fs.open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text == _manifest_text(made_from)


def latest_complete(spark: SparkSession, path: str, made_from: dict | None = None) -> str | None:
    """The newest complete attempt below ``path`` (made from ``made_from``,
    if given), or None."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
        reverse=True,
    )
    for name in names:
        attempt = f"{path.rstrip('/')}/{name}"
        if name.startswith(ATTEMPT_PREFIX) and has_success_mark(spark, attempt):
            if made_from is None or is_made_from(spark, attempt, made_from):
                return attempt
    return None


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when some attempt of the output at ``path`` finished."""
    return latest_complete(spark, path) is not None


def complete_parts(spark: SparkSession, path: str) -> list[str]:
    """For each subfolder of ``path`` (one per part, such as a micro-batch),
    its newest complete attempt; parts without one are left out."""
    p, fs = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    parts = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    found = (latest_complete(spark, f"{path.rstrip('/')}/{name}") for name in parts)
    return [f for f in found if f is not None]


def new_attempt(path: str) -> str:
    """A new attempt folder below ``path``; names sort by creation time."""
    return f"{path.rstrip('/')}/{ATTEMPT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def load_or_compute(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], None],
    read: Callable[[str], DataFrame],
    refresh: bool = False,
    made_from: dict | None = None,
) -> tuple[DataFrame, bool]:
    """Return the saved result at ``path`` if complete, else build it, save
    it as a new attempt and return it.  The second value tells whether a
    saved copy was reused.  ``refresh`` writes a new attempt regardless,
    which then supersedes the earlier ones.  With ``made_from`` (inputs and
    settings, as plain JSON values) only a copy made from the same is reused.

    The result is always read back from the saved copy, so a first run and
    a rerun return the same rows.
    """
    if not refresh:
        done = latest_complete(spark, path, made_from)
        if done is not None:
            return read(done), True
    target = new_attempt(path)
    write(build(), target)
    if made_from is not None:
        write_manifest(spark, target, made_from)
    return read(target), False
