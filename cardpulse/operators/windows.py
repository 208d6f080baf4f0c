"""Tumbling windows on record time, stream time and late records.

The stream time of a row is the largest record time among the rows of its
topic partition at or before its offset; a row is late, and skipped by a
windowed rule, when its window's end plus the grace is at or before that
stream time. A window is emitted only once closed: its end plus the grace is
at or before the largest record time of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators.scan import Running, running


def window_start_ms(ms: Column, size_ms: int) -> Column:
    return ms - F.pmod(ms, F.lit(size_ms))


def with_stream_time(df: DataFrame, rules: Rules = DEFAULT_RULES, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``_ms`` (record time in ms) and ``_stream_ms`` (running max of
    record time over the row's partition, offsets up to its own). ``earlier``
    (partition, clock_ms) is what each partition reached before these rows."""
    d = df.withColumn("_ms", F.unix_millis("record_ts"))
    d = running(
        d, ["partition"], "offset", [Running("_stream_ms", "max", F.col("_ms"))],
        inclusive=True, chunk_rows=rules.scan_chunk_rows,
    )
    if earlier is None:
        return d
    return d.join(earlier, "partition", "left").withColumn("_stream_ms", F.greatest("_stream_ms", "clock_ms")).drop("clock_ms")


def with_lateness(
    df: DataFrame, size_ms: int, rules: Rules = DEFAULT_RULES, earlier: DataFrame | None = None
) -> DataFrame:
    """Add window bounds (``_ws``, ``_we`` in ms) and ``_late``."""
    d = with_stream_time(df, rules, earlier)
    ws = window_start_ms(F.col("_ms"), size_ms)
    return d.withColumn("_ws", ws).withColumn("_we", ws + size_ms).withColumn(
        "_late", F.col("_we") + rules.grace_ms <= F.col("_stream_ms")
    )


def max_record_ms(df: DataFrame) -> Column:
    """The largest record time of a frame, as a scalar subquery (ms)."""
    return df.select(F.max(F.unix_millis("record_ts"))).scalar()


def card_window_counts(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """De-duplicated payments per card and tumbling minute, no lateness rule."""
    size = 60_000
    ms = F.unix_millis("record_ts")
    ws = window_start_ms(ms, size)
    return (
        dedup.groupBy("card_id", ws.alias("_ws"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "card_id",
            F.timestamp_millis("_ws").alias("window_start"),
            F.timestamp_millis(F.col("_ws") + size).alias("window_end"),
            "count",
        )
    )


def late_rows(df: DataFrame, family: str, size_ms: int, rules: Rules = DEFAULT_RULES) -> DataFrame:
    d = with_lateness(df, size_ms, rules)
    return d.where("_late").select(
        F.lit(family).alias("family"), "partition", "offset", "card_id", "record_ts",
        F.timestamp_millis("_we").alias("window_end"),
        F.timestamp_millis("_stream_ms").alias("stream_ts"),
    )


def late_transactions(dedup: DataFrame, valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows the windowed rules skip: 'velocity' (de-duplicated rows, one-minute
    windows) and 'merchant' (valid rows, five-minute windows)."""
    return late_rows(dedup, "velocity", 60_000, rules).unionByName(
        late_rows(valid, "merchant", rules.merchant_window_ms, rules)
    )
