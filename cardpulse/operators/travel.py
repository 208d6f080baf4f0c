"""Impossible-travel rule and the card position track behind it.

Per card, in arrival order, a payment is *accepted* when no earlier payment
of the card has a later payload time; accepted payments move the card's
stored position, the others are neither compared nor stored. The stored
position before a payment is the last accepted one before it, which is the
earlier payment with the largest (payload time, offset): that payment is
accepted, and any accepted payment after it would need a payload time at
least as large. So one running maximum of a struct gives both the
acceptance test and the stored position, computed by the chunked scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.functions.mathx import haversine_km, round_half_up
from cardpulse.functions.timefmt import instant_text
from cardpulse.operators.scan import Running, running


def _position() -> Column:
    return F.struct(
        F.unix_millis("event_ts").alias("ms"),
        F.col("offset").alias("o"),
        F.col("partition").alias("p"),
        F.col("city").alias("city"),
        F.col("lat").alias("lat"),
        F.col("lon").alias("lon"),
    )


def tracked(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid rows with ``_ms`` (payload time), ``_prev`` (stored position
    before the row) and ``accepted``."""
    d = valid.withColumn("_ms", F.unix_millis("event_ts"))
    d = running(
        d, ["card_id"], "offset", [Running("_prev", "max", _position())],
        inclusive=False, chunk_rows=rules.scan_chunk_rows, tiebreak=["partition"],
    )
    return d.withColumn("accepted", F.col("_prev").isNull() | (F.col("_ms") >= F.col("_prev.ms")))


def card_position_track(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = tracked(valid, rules)
    return t.select(
        "partition", "offset", "card_id", "accepted",
        F.col("_prev.city").alias("prev_city"),
        F.col("_prev.lat").alias("prev_lat"),
        F.col("_prev.lon").alias("prev_lon"),
        F.timestamp_millis(F.col("_prev.ms")).alias("prev_event_ts"),
    )


def hops(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Consecutive accepted positions: every hop with its distance, elapsed
    payload time and the rule's verdict, plus internal columns."""
    return hops_from_track(tracked(valid, rules), rules)


def hops_from_track(track: DataFrame, rules: Rules = DEFAULT_RULES, *more: Column) -> DataFrame:
    """Hops from rows carrying ``_ms``, ``_prev`` and ``accepted`` (the batch
    scan or the streaming state function), with ``more`` columns of them."""
    t = track.where(F.col("accepted") & F.col("_prev").isNotNull())
    dist = haversine_km(F.col("_prev.lat"), F.col("_prev.lon"), F.col("lat"), F.col("lon"))
    elapsed = F.col("_ms") - F.col("_prev.ms")
    return t.select(
        "partition", "offset", "card_id",
        F.col("_prev.city").alias("from_city"),
        F.col("city").alias("to_city"),
        dist.alias("distance_km"),
        elapsed.alias("elapsed_ms"),
        ((dist > rules.travel_max_km) & (elapsed >= 0) & (elapsed < rules.travel_max_ms)).alias("alert"),
        F.col("_prev.ms").alias("_from_ms"),
        F.col("_ms").alias("_to_ms"),
        F.col("timestamp").alias("_to_text"),
        *more,
    )


def card_travel_hops(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return hops(valid, rules).select(
        "partition", "offset", "card_id", "from_city", "to_city", "distance_km", "elapsed_ms", "alert"
    )


def impossible_travel_alerts(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return travel_alerts_from_hops(hops(valid, rules))


def travel_alerts_from_hops(h: DataFrame) -> DataFrame:
    h = h.where("alert")
    return h.select(
        F.lit("impossible_travel").alias("type"),
        "card_id", "from_city", "to_city",
        round_half_up(F.col("distance_km"), 1).alias("distance_km"),
        round_half_up(F.col("elapsed_ms") / 60000.0, 1).alias("minutes"),
        instant_text(F.col("_from_ms")).alias("from_ts"),
        F.col("_to_text").alias("to_ts"),
    )


def out_of_order_payloads(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Payments whose payload time is older than one the card already sent."""
    t = tracked(valid, rules).where(~F.col("accepted"))
    return t.select(
        "partition", "offset", "card_id", "event_ts",
        F.timestamp_millis(F.col("_prev.ms")).alias("latest_event_ts"),
        (F.col("_prev.ms") - F.col("_ms")).alias("behind_ms"),
    )


def city_pair_travel_matrix(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    h = hops(valid, rules)
    return h.groupBy("from_city", "to_city").agg(
        F.count(F.lit(1)).alias("hops"),
        F.count_if("alert").alias("alerts"),
        F.count_distinct("card_id").alias("cards"),
    )


# Speed buckets in km/h: label and lower bound (inclusive).
SPEED_BUCKETS = [("0-100", 0.0), ("100-300", 100.0), ("300-1000", 300.0), ("1000-3000", 1000.0), ("3000+", 3000.0)]


def travel_speed_histogram(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    h = hops(valid, rules)
    speed = F.col("distance_km") / (F.col("elapsed_ms") / 3600000.0)
    label = F.when(F.col("elapsed_ms") == 0, F.lit("same_instant"))
    for name, low in reversed(SPEED_BUCKETS):
        label = label.when(speed >= low, F.lit(name))
    return h.groupBy(label.alias("bucket")).agg(
        F.count(F.lit(1)).alias("hops"), F.count_distinct("card_id").alias("cards")
    )
