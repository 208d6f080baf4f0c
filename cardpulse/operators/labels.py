"""Payments labelled with the injected incidents they belong to, and reports
that hold alerts and merchants against these labels.

Copies of a payment (same card and id) share one label, found for the first
copy. Incidents meet payments through an equi-join on subject and time bucket,
followed by the exact interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.operators.alerts import incident_times
from cardpulse.operators.dedup import PAIR

# How long each kind of incident lasts, in milliseconds.
DURATIONS_MS = {"velocity_attack": 50_000, "impossible_travel": 301_000, "big_ticket": 1_000, "merchant_outage": 91_000}
CARD_INCIDENTS = ["velocity_attack", "impossible_travel", "big_ticket"]
BUCKET_MS = 300_000


def _incident_buckets(incidents: DataFrame, valid: DataFrame) -> DataFrame:
    """Distinct incidents with their interval, one row per time bucket."""
    length = F.create_map(*[F.lit(x) for pair in DURATIONS_MS.items() for x in pair])
    timed = (
        incident_times(incidents, valid).select("incident", "subject", "clock", "detail", F.unix_millis("t").alias("start")).distinct()
        .withColumn("end", F.col("start") + F.try_element_at(length, F.col("incident"))).where("end is not null")
    )
    buckets = F.sequence(F.expr(f"start div {BUCKET_MS}"), F.expr(f"(end - 1) div {BUCKET_MS}"))
    return timed.withColumn("bucket", F.explode(buckets))


def labelled(valid: DataFrame, incidents: DataFrame) -> DataFrame:
    """Valid payments with ``incident`` and ``clock``, null where none applies."""
    names = ["partition", "offset", "record_ts", "merchant_id", "city"]
    first = valid.groupBy(*PAIR).agg(F.min(F.struct("offset", *[c for c in names if c != "offset"])).alias("p"))
    payments = first.select(*PAIR, "p.*").withColumn("ms", F.unix_millis("record_ts")).withColumn("bucket", F.expr(f"ms div {BUCKET_MS}"))
    spans = _incident_buckets(incidents, valid)
    within = "ms >= start and ms < end"

    def hit(subject: str, which: DataFrame) -> DataFrame:
        return payments.join(which.withColumnRenamed("subject", subject), [subject, "bucket"]).where(within)

    trips = (
        hit("card_id", spans.where("incident = 'impossible_travel'")).withColumn("place", F.lower(F.trim("city")))
        .where((F.col("place") != "") & F.lower("detail").contains(F.col("place")))
        .groupBy("incident", "clock", "start", "detail", "card_id", "place")
        .agg(F.min(F.struct("ms", "offset", "partition", "tx_id")).alias("p"))
    )
    found = ["card_id", "tx_id", "incident", "clock", "start"]
    hits = (
        hit("merchant_id", spans.where("incident = 'merchant_outage'")).select(*found)
        .union(hit("card_id", spans.where("incident in ('velocity_attack', 'big_ticket')")).select(*found))
        .union(trips.select("card_id", "p.tx_id", "incident", "clock", "start"))
    )
    # the latest incident, of several the first by name
    label = hits.groupBy(*PAIR).agg(F.min(F.struct(-F.col("start"), "incident", "clock")).alias("l"))
    return valid.join(label, PAIR, "left").select(*valid.columns, "l.incident", "l.clock")


def card_fraud_labels(valid: DataFrame, incidents: DataFrame) -> DataFrame:
    return labelled(valid, incidents).select("partition", "offset", "card_id", "tx_id", "incident", "clock")


def common_purchase_points(labels: DataFrame) -> DataFrame:
    """Per merchant: the cards that paid there, and those that did so before
    fraud first hit them. One row per merchant and card comes first, so a busy
    merchant is counted by many tasks."""
    hit = labels.where(F.col("incident").isin(CARD_INCIDENTS)).groupBy("card_id").agg(F.min("record_ts").alias("hit_ts"))
    visits = labels.groupBy("merchant_id", "card_id").agg(F.min("record_ts").alias("first_ts"))
    return visits.join(hit, "card_id", "left").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("first_ts") < F.col("hit_ts")).alias("hit_cards")
    ).withColumn("share", F.col("hit_cards") / F.col("cards"))


def rule_quality_report(evidence: DataFrame, labels: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per rule: how many of its alerts rest on an incident of its kind, and
    how many of these incidents its alerts rest on."""
    spark = evidence.sparkSession
    marks = labels.where("incident is not null").select("partition", "offset", "incident", "clock").distinct()
    rows = evidence.select("type", "subject_id", "alert_ref", "partition", "offset", "card_id", "merchant_id").join(
        marks, ["partition", "offset"], "left"
    ).withColumn("own", F.coalesce(F.col("incident") == F.col("type"), F.lit(False)))
    alerts = rows.groupBy("type", "subject_id", "alert_ref").agg(F.max("own").alias("own")).groupBy("type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if("own").alias("true_alerts")
    )
    subject = F.when(F.col("type") == "merchant_outage", F.col("merchant_id")).otherwise(F.col("card_id"))
    seen = rows.where("own").select("incident", subject.alias("subject"), "clock").distinct().withColumn("seen", F.lit(True))
    logged = incidents.select("incident", "subject", "clock").distinct().join(seen, ["incident", "subject", "clock"], "left")
    found = logged.groupBy(F.col("incident").alias("type")).agg(
        F.count(F.lit(1)).alias("incidents"), F.count("seen").alias("found")
    )
    types = spark.createDataFrame([(name,) for name in DURATIONS_MS], "type string")
    counts = types.join(alerts, "type", "left").join(found, "type", "left").na.fill(0)
    return counts.select(
        "type", "alerts", "true_alerts", F.try_divide("true_alerts", "alerts").alias("precision"),
        "incidents", "found", F.try_divide("found", "incidents").alias("recall"),
    )
