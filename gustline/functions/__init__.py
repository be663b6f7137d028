"""Column expressions shared by the operators; all run inside the JVM."""

from gustline.functions.hashing import hash_key, hash_uniform
from gustline.functions.numbers import all_finite, is_finite, is_missing, parse_number
from gustline.functions.time import epoch_seconds, parse_reading_time

__all__ = [
    "all_finite",
    "epoch_seconds",
    "hash_key",
    "hash_uniform",
    "is_finite",
    "is_missing",
    "parse_number",
    "parse_reading_time",
]
