"""Repeatable pseudo-random draws keyed by row id.

A draw for a purpose (``init``, ``split``, ``sample``) hashes
``'<purpose>:<seed>:<id>'`` with MD5.  The result depends only on the row,
never on partitioning or task order, and copies of one record always draw
the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(purpose: str, seed: int, id_col: Column | str) -> Column:
    """Lowercase hex MD5 of ``purpose:seed:id``; orders rows repeatably."""
    return F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), _col(id_col).cast("string")))


def hash_uniform(purpose: str, seed: int, id_col: Column | str) -> Column:
    """A uniform number in [0, 1): the first 8 hex digits of the key / 2^32."""
    head = F.substring(hash_key(purpose, seed, id_col), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(float(2**32))
