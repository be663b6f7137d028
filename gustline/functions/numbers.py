"""Numeric predicates and text-to-number conversion."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")

# Decimal text: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Spellings of infinity accepted in sensor exports (compared in lower case).
POSITIVE_INFINITY_TOKENS = ("inf", "+inf", "infinity", "+infinity")
NEGATIVE_INFINITY_TOKENS = ("-inf", "-infinity")
NAN_TOKENS = ("nan",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """Null or NaN (infinities count as present)."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def is_finite(c: Column | str) -> Column:
    """Not null, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(_INF))


def all_finite(cols: Iterable[Column | str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_finite(c)
    return cond


def parse_number(text: Column | str) -> Column:
    """Text to double: decimals, NaN and infinities; anything else is null."""
    t = F.trim(_col(text))
    low = F.lower(t)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(low.isin(*NAN_TOKENS), F.lit(float("nan")))
        .when(low.isin(*POSITIVE_INFINITY_TOKENS), F.lit(_INF))
        .when(low.isin(*NEGATIVE_INFINITY_TOKENS), F.lit(-_INF))
    )
