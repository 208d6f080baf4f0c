"""The alert feed and the reports built on it.

All four rule outputs meet in one bag union tagged by type; counts per type
are the monitor's live summary. Merchant windows count as alerts only when
suspect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.functions.timefmt import iso_instant_millis

CARD_TYPES = ["velocity_attack", "impossible_travel", "big_ticket"]


def _instant(text_col: str):
    return F.timestamp_millis(iso_instant_millis(F.col(text_col)))


def alert_feed(velocity: DataFrame, travel: DataFrame, amount: DataFrame, merchant: DataFrame) -> DataFrame:
    """type, subject_id, alert_time for every alert of the four families."""
    return (
        velocity.select("type", F.col("card_id").alias("subject_id"), _instant("window_start").alias("alert_time"))
        .unionByName(travel.select("type", F.col("card_id").alias("subject_id"), _instant("to_ts").alias("alert_time")))
        .unionByName(amount.select("type", F.col("card_id").alias("subject_id"), _instant("timestamp").alias("alert_time")))
        .unionByName(
            merchant.where("suspect").select(
                F.lit("merchant_outage").alias("type"),
                F.col("merchant_id").alias("subject_id"),
                _instant("window_start").alias("alert_time"),
            )
        )
    )


def alert_summary(feed: DataFrame) -> DataFrame:
    """All-time count per alert type; types without alerts are absent."""
    return feed.groupBy("type").agg(F.count(F.lit(1)).alias("count"))


def card_risk_profile(feed: DataFrame) -> DataFrame:
    f = feed.where(F.col("type").isin(*CARD_TYPES))
    return f.groupBy(F.col("subject_id").alias("card_id")).agg(
        F.count_if(F.col("type") == "velocity_attack").alias("velocity_alerts"),
        F.count_if(F.col("type") == "impossible_travel").alias("travel_alerts"),
        F.count_if(F.col("type") == "big_ticket").alias("amount_alerts"),
        F.min("alert_time").alias("first_alert"),
        F.max("alert_time").alias("last_alert"),
    )


def top_alerted_cards(feed: DataFrame, n: int = 20) -> DataFrame:
    """The n cards with the most card-level alerts (ties by card_id). The
    top-n is taken per partition and merged, never by sorting everything."""
    counts = feed.where(F.col("type").isin(*CARD_TYPES)).groupBy(F.col("subject_id").alias("card_id")).agg(
        F.count(F.lit(1)).alias("alerts")
    )
    top = counts.orderBy(F.col("alerts").desc(), F.col("card_id").asc()).limit(n)
    w = Window.orderBy(F.col("alerts").desc(), F.col("card_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "card_id", "alerts")


def hourly_fraud_report(checked: DataFrame, feed: DataFrame) -> DataFrame:
    msgs = checked.groupBy(F.date_trunc("hour", "record_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("reason").alias("rejected"),
    )
    alerts = feed.groupBy(F.date_trunc("hour", "alert_time").alias("hour_start")).agg(
        F.count_if(F.col("type") == "velocity_attack").alias("velocity_alerts"),
        F.count_if(F.col("type") == "impossible_travel").alias("travel_alerts"),
        F.count_if(F.col("type") == "big_ticket").alias("amount_alerts"),
        F.count_if(F.col("type") == "merchant_outage").alias("outage_alerts"),
    )
    j = msgs.join(alerts, on="hour_start", how="full_outer")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return j.select(
        "hour_start", z("messages").alias("messages"), z("rejected").alias("rejected"),
        (z("messages") - z("rejected")).alias("valid"),
        z("velocity_alerts").alias("velocity_alerts"), z("travel_alerts").alias("travel_alerts"),
        z("amount_alerts").alias("amount_alerts"), z("outage_alerts").alias("outage_alerts"),
    )


def incident_times(incidents: DataFrame, valid: DataFrame) -> DataFrame:
    """Incidents with their instant ``t``: the clock on the UTC date of the
    earliest payload time of the valid payments."""
    day = valid.select(F.min(F.to_date("event_ts"))).scalar()
    t = F.try_to_timestamp(F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), F.col("clock")), F.lit("yyyy-MM-dd HH:mm:ss"))
    return incidents.withColumn("t", t)


def incident_detection_report(incidents: DataFrame, valid: DataFrame, feed: DataFrame) -> DataFrame:
    """Was each injected incident detected, and when was the first matching
    alert: same type and subject, alert time in [t - 5 min, t + 15 min]."""
    inc = incident_times(incidents, valid).select("incident", "subject", "clock", "t").distinct()
    m = inc.join(
        feed,
        on=(inc["incident"] == feed["type"]) & (inc["subject"] == feed["subject_id"])
        & (feed["alert_time"] >= inc["t"] - F.expr("INTERVAL 5 MINUTES"))
        & (feed["alert_time"] <= inc["t"] + F.expr("INTERVAL 15 MINUTES")),
        how="left",
    )
    return m.groupBy("incident", "subject", "clock").agg(
        (F.count("alert_time") > 0).alias("detected"), F.min("alert_time").alias("first_alert")
    )
