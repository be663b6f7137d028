"""Reading-time parsing.

Loggers write the reading time as text without a zone.  A valid time is,
after trimming spaces, exactly ``YYYY-MM-DD HH:MM:SS`` or
``YYYY-MM-DDTHH:MM:SS`` naming a real calendar date and time.  Anything else
(``bad``, ``NaT``, ``31/12/2022 23:50``, ``2022-02-30 10:00:00``) is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
READING_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(text: Column | str, fmt: str = READING_TIME_FORMAT) -> Column:
    """Parse reading-time text into ``timestamp_ntz``; null when invalid.

    ``try_to_timestamp`` checks the calendar (it yields null for
    February 30th); only then is the wall-clock value parsed again as
    ``timestamp_ntz``, so the result never depends on the session time zone.
    """
    trimmed = F.trim(_col(text))
    shaped = trimmed.rlike(READING_TIME_PATTERN)
    normal = F.regexp_replace(trimmed, "T", " ")
    valid = shaped & F.try_to_timestamp(normal, F.lit(fmt)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(normal, F.lit(fmt)))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a ``timestamp_ntz`` as a double.

    Built from the wall-clock fields (days since the epoch, hour, minute,
    second with fraction), so the session time zone never shifts it.
    """
    t = _col(ts)
    days = F.unix_date(F.to_date(t)).cast("double")
    secs = F.date_part(F.lit("SECOND"), t).cast("double")
    return days * F.lit(86400.0) + F.hour(t) * F.lit(3600.0) + F.minute(t) * F.lit(60.0) + secs
