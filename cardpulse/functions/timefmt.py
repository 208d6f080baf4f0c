"""Strict ISO-8601 instants and UTC instant text.

A Spark cast from string accepts bare dates, missing zones, spaces for 'T'
and compact offsets; an instant here must have all of: a four-digit year, a
real calendar date, 'T', hh:mm:ss, an optional fraction of up to nine digits
and 'Z' or a +hh:mm[:ss] / -hh:mm[:ss] offset, letters in either case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape; a cast then checks the calendar date and clock values.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{0,9})?(Z|[+-]\d{2}:\d{2}(:\d{2})?)\z"


def iso_instant_millis(text: Column) -> Column:
    """Epoch milliseconds of a strict ISO-8601 instant; null when the text is
    not one. The fraction is truncated to whole milliseconds.

    The regex fixes the shape (after upper-casing 't' and 'z'); Spark's cast
    then rejects impossible dates and clock values (Feb 30, 24:00, 23:59:60)
    and offsets beyond ±18:00, and applies the offset.
    """
    upper = F.upper(text)
    return F.when(upper.rlike(ISO_INSTANT), F.unix_millis(upper.try_cast("timestamp")))


def instant_text(epoch_ms: Column) -> Column:
    """UTC text of an instant, as 2026-07-16T06:00:01Z, with milliseconds only
    when they are not zero (2026-07-16T06:00:01.512Z)."""
    ts = F.timestamp_millis(epoch_ms)
    ms = F.pmod(epoch_ms, F.lit(1000))
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        epoch_ms.isNotNull(),
        F.concat(base, F.when(ms != 0, F.concat(F.lit("."), F.lpad(ms.cast("string"), 3, "0"))).otherwise(F.lit("")), F.lit("Z")),
    )


def ts_text(ts: Column) -> Column:
    """UTC instant text of a timestamp column (milliseconds precision)."""
    return instant_text(F.unix_millis(ts))
