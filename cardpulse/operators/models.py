"""Learned views of the monitor's data: calibration grids, usual places,
merchant decline baselines and a trained fraud score.

All features come from the same skew-safe scans as the rules; training uses
Spark ML, so data never leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.functions.mathx import haversine_km
from cardpulse.operators import alerts as A
from cardpulse.operators import amount as AM
from cardpulse.operators import merchants as M
from cardpulse.operators import travel as T
from cardpulse.operators.scan import Running, running

# Threshold grid of the travel calibration: distances in km, times in minutes.
TRAVEL_DISTANCES_KM = [300, 500, 800, 1500]
TRAVEL_MINUTES = [5, 10, 20, 60]


def travel_threshold_calibration(valid: DataFrame, incidents: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each (distance, time) threshold: alert hops, alerted cards, and how
    many injected travel incidents an alert hop catches within
    [t - 60 s, t + 15 min]."""
    spark = valid.sparkSession
    grid = [F.struct(F.lit(d).alias("d"), F.lit(m).alias("m")) for d in TRAVEL_DISTANCES_KM for m in TRAVEL_MINUTES]
    h = T.hops(valid, rules)
    # each hop goes to the grid points whose rule it breaks (no join needed)
    hit = h.select(
        "card_id", F.col("_to_ms").alias("to_ms"),
        F.explode(F.filter(F.array(*grid), lambda g: (F.col("distance_km") > g["d"]) & (F.col("elapsed_ms") < g["m"] * 60000))).alias("g"),
    ).select("card_id", "to_ms", F.col("g.d").alias("distance_km"), F.col("g.m").alias("minutes"))
    alerts = hit.groupBy("distance_km", "minutes").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("card_id").alias("cards")
    )
    inc = A.incident_times(incidents.where(F.col("incident") == "impossible_travel"), valid).select(
        "subject", "clock", F.unix_millis("t").alias("t_ms")
    ).distinct()
    n_inc = inc.select(F.count(F.lit(1))).scalar()
    caught = inc.join(hit, on=(inc["subject"] == hit["card_id"]) & (hit["to_ms"] >= inc["t_ms"] - 60_000)
                      & (hit["to_ms"] <= inc["t_ms"] + 900_000))
    detected = caught.select("distance_km", "minutes", "subject", "clock").distinct().groupBy("distance_km", "minutes").agg(
        F.count(F.lit(1)).alias("detected")
    )
    points = spark.createDataFrame([(d, m) for d in TRAVEL_DISTANCES_KM for m in TRAVEL_MINUTES], "distance_km int, minutes int")
    out = points.join(alerts, ["distance_km", "minutes"], "left").join(detected, ["distance_km", "minutes"], "left")
    return out.select(
        "distance_km", "minutes",
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
        F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        n_inc.cast("long").alias("incidents"),
        F.coalesce("detected", F.lit(0)).cast("long").alias("detected"),
    )


def card_usual_location_model(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Score each payment against its card's earlier payments: the share of
    them made in the same city, and the distance from their centroid (mean of
    unit vectors on the sphere, so it is right across the date line)."""
    lat, lon = F.radians("lat"), F.radians("lon")
    d = dedup.select(
        "partition", "offset", "card_id", "city", "lat", "lon",
        (F.cos(lat) * F.cos(lon)).alias("_x"), (F.cos(lat) * F.sin(lon)).alias("_y"), F.sin(lat).alias("_z"),
    )
    d = running(
        d, ["card_id"], "offset",
        [Running("prior_payments", "count"), Running("_sx", "sum", F.col("_x")),
         Running("_sy", "sum", F.col("_y")), Running("_sz", "sum", F.col("_z"))],
        inclusive=False, chunk_rows=rules.scan_chunk_rows, tiebreak=["partition"],
    )
    d = running(
        d, ["card_id", "city"], "offset", [Running("prior_city_payments", "count")],
        inclusive=False, chunk_rows=rules.scan_chunk_rows, tiebreak=["partition"],
    )
    clat = F.degrees(F.atan2(F.col("_sz"), F.sqrt(F.col("_sx") * F.col("_sx") + F.col("_sy") * F.col("_sy"))))
    clon = F.degrees(F.atan2(F.col("_sy"), F.col("_sx")))
    has_history = F.col("prior_payments") > 0
    share = F.when(has_history, F.col("prior_city_payments") / F.col("prior_payments"))
    dist = F.when(has_history, haversine_km(clat, clon, F.col("lat"), F.col("lon")))
    return d.select(
        "partition", "offset", "card_id", "city",
        F.col("prior_payments").cast("long"), F.col("prior_city_payments").cast("long"),
        share.alias("city_share"), dist.alias("centroid_km"),
        # unusual: never or rarely paid in this city, far from the usual area
        F.when(has_history, (1 - share) * (1 - F.exp(-dist / 500.0))).alias("unusual_score"),
    )


def merchant_decline_baseline(valid: DataFrame, rules: Rules = DEFAULT_RULES, z_limit: float = 3.0, min_windows: int = 3) -> DataFrame:
    """Each closed merchant window against the merchant's own decline rate in
    its earlier windows: a binomial z-score of the declines, flagged above
    ``z_limit`` once the merchant has ``min_windows`` earlier windows."""
    w = M.closed_merchant_windows(valid, rules)
    order = Window.partitionBy("merchant_id").orderBy("_ws").rowsBetween(Window.unboundedPreceding, -1)
    h = w.select(
        "merchant_id", "_ws", "_we", "volume", "declined",
        F.sum("volume").over(order).alias("_pv"), F.sum("declined").over(order).alias("_pd"),
        F.count(F.lit(1)).over(order).alias("_pw"),
    )
    p = F.least(F.greatest(F.col("_pd") / F.col("_pv"), F.lit(0.01)), F.lit(0.99))
    z = (F.col("declined") - F.col("volume") * p) / F.sqrt(F.col("volume") * p * (1 - p))
    return h.select(
        "merchant_id",
        F.timestamp_millis("_ws").alias("window_start"), F.timestamp_millis("_we").alias("window_end"),
        "volume", "declined", (F.col("declined") / F.col("volume")).alias("rate"),
        (F.col("_pd") / F.col("_pv")).alias("baseline_rate"),
        F.when(F.col("_pv") > 0, z).alias("z_score"),
        (F.coalesce(F.col("_pw") >= min_windows, F.lit(False)) & F.coalesce(z > z_limit, F.lit(False))).alias("flagged"),
    )


CARD_INCIDENTS = ["velocity_attack", "impossible_travel", "big_ticket"]
# a payment belongs to an injected incident when its payload time lies in
# [t - LABEL_BEFORE_S, t + LABEL_AFTER_S] of the incident's start t
LABEL_BEFORE_S = 30
LABEL_AFTER_S = 300


def payment_features(valid: DataFrame, dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per valid payment: amount against the card's earlier mean, implied
    speed from the stored position, payments of the card in the same minute,
    and status."""
    hist = AM.history(valid, rules).select(
        "partition", "offset", "card_id", "event_ts", "record_ts", "amount", "status", "prior_count", "prior_mean"
    )
    track = T.tracked(valid, rules).select(
        "partition", "offset",
        F.when(F.col("accepted") & F.col("_prev").isNotNull(),
               haversine_km(F.col("_prev.lat"), F.col("_prev.lon"), F.col("lat"), F.col("lon"))).alias("_km"),
        F.when(F.col("accepted") & F.col("_prev").isNotNull(), F.col("_ms") - F.col("_prev.ms")).alias("_dt"),
    )
    minute = dedup.groupBy("card_id", F.date_trunc("minute", "record_ts").alias("_min")).agg(F.count(F.lit(1)).alias("_per_min"))
    f = hist.join(track, ["partition", "offset"]).withColumn("_min", F.date_trunc("minute", "record_ts")).join(
        minute, ["card_id", "_min"], "left"
    )
    return f.select(
        "partition", "offset", "card_id", "event_ts",
        F.log1p(F.coalesce(F.col("amount") / F.col("prior_mean"), F.lit(1.0))).alias("f_amount_ratio"),
        F.log1p(F.coalesce(F.col("_km") / (F.greatest(F.col("_dt"), F.lit(1000)) / 3600000.0), F.lit(0.0))).alias("f_speed"),
        F.coalesce(F.col("_per_min"), F.lit(0)).cast("double").alias("f_per_minute"),
        F.log1p(F.col("prior_count")).alias("f_history"),
        (F.col("status") == "DECLINED").cast("double").alias("f_declined"),
        # the rules' own verdicts, which a linear model cannot rebuild
        F.coalesce((F.col("_per_min") >= rules.velocity_min_count).cast("double"), F.lit(0.0)).alias("f_burst"),
        F.coalesce(((F.col("_km") > rules.travel_max_km) & (F.col("_dt") < rules.travel_max_ms)).cast("double"),
                   F.lit(0.0)).alias("f_far"),
        F.coalesce(((F.col("prior_count") >= rules.amount_min_history)
                    & (F.col("amount") > rules.amount_factor * F.col("prior_mean"))).cast("double"), F.lit(0.0)).alias("f_big"),
    )


FEATURES = ["f_amount_ratio", "f_speed", "f_per_minute", "f_history", "f_declined", "f_burst", "f_far", "f_big"]


def label_payments(features: DataFrame, incidents: DataFrame, valid: DataFrame) -> DataFrame:
    """label 1 when the payment's card has an injected card incident starting
    at t and the payment's payload time is within [t - 30 s, t + 5 min]: the
    injected payments follow the incident's start (a burst within a minute,
    a travel pair a few minutes apart, one large payment)."""
    inc = A.incident_times(incidents.where(F.col("incident").isin(*CARD_INCIDENTS)), valid).select(
        F.col("subject").alias("_card"), "t"
    ).distinct()
    t_ms = F.unix_millis(inc["t"])
    ev = F.unix_millis(features["event_ts"])
    hits = features.join(
        inc, (features["card_id"] == inc["_card"]) & (ev >= t_ms - LABEL_BEFORE_S * 1000)
        & (ev <= t_ms + LABEL_AFTER_S * 1000), "left_semi",
    ).select("partition", "offset", F.lit(1.0).alias("label"))
    return features.join(hits, ["partition", "offset"], "left").withColumn("label", F.coalesce("label", F.lit(0.0)))


def fraud_score_model(valid: DataFrame, dedup: DataFrame, incidents: DataFrame, rules: Rules = DEFAULT_RULES,
                      holdout_share: float = 0.2) -> DataFrame:
    """Train a logistic regression on incident-labelled payments (cards
    hashed into train and holdout) and score every valid payment."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    data = label_payments(payment_features(valid, dedup, rules), incidents, valid).withColumn(
        "split", F.when(F.pmod(F.xxhash64("card_id"), F.lit(1000)) < holdout_share * 1000, F.lit("holdout")).otherwise(F.lit("train"))
    )
    from cardpulse.session import materialize

    data = materialize(data)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", weightCol="_w", maxIter=50, regParam=0.01),
    ])
    train = data.where(F.col("split") == "train")
    pos = train.select(F.avg("label")).first()[0] or 0.0
    # balance the rare positive class
    weight = F.when(F.col("label") == 1.0, F.lit((1 - pos) / pos if pos > 0 else 1.0)).otherwise(F.lit(1.0))
    model = pipe.fit(train.withColumn("_w", weight))
    scored = model.transform(data.withColumn("_w", F.lit(1.0)))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "partition", "offset", "card_id", "label", "split",
        vector_to_array("probability")[1].alias("fraud_score"),
    )
