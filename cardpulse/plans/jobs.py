"""One function per job, each ``(spark, root) -> DataFrame``.

``root`` is a folder holding the raw tables as Parquet (``tx_records``,
``merchant_records``, ``dump_lines``, ``incident_log``). Every job reads the
whole tables it needs and lets Spark plan the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardpulse.config import DEFAULT_RULES
from cardpulse.operators import alerts as A
from cardpulse.operators import amount as AM
from cardpulse.operators import approx as AP
from cardpulse.operators import calibration as CA
from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import evidence as E
from cardpulse.operators import labels as L
from cardpulse.operators import models as ML
from cardpulse.operators import repair as RE
from cardpulse.operators import reports as R
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.operators import windows as W
from cardpulse.session import configure, materialize
from cardpulse.sources import dumps as DU
from cardpulse.sources import incidents as IN
from cardpulse.sources import tables as S

RULES = DEFAULT_RULES


# -- shared inputs ---------------------------------------------------------

def checked(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return V.checked_messages(S.tx_records(spark, root))


def valid(spark: SparkSession, root: str) -> DataFrame:
    return V.valid_transactions(checked(spark, root))


def valid_table(spark: SparkSession, root: str) -> DataFrame:
    """The validated table, written once for jobs that read it several times
    (running scans, de-duplication, several rules)."""
    return materialize(valid(spark, root))


def deduplicated(spark: SparkSession, root: str, v: DataFrame | None = None) -> DataFrame:
    v = valid_table(spark, root) if v is None else v
    return D.dedup_transactions(v, RULES, materialized=True)


def decoded_merchants(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return M.merchant_record_decode(S.merchant_records(spark, root))


# -- validation and routing -------------------------------------------------

def transaction_ingest_job(spark, root):
    return V.ingest_routes(checked(spark, root))


def payload_parse_check(spark, root):
    return V.payload_parse_check(checked(spark, root))


def missing_field_report(spark, root):
    return V.missing_field_report(checked(spark, root))


def key_consistency_check(spark, root):
    return V.key_consistency_check(checked(spark, root))


def field_value_check(spark, root):
    return V.field_value_check(checked(spark, root))


def dead_letters(spark, root):
    return V.dead_letters(checked(spark, root))


def valid_transactions(spark, root):
    return valid(spark, root)


def dlq_reason_counts(spark, root):
    return V.dlq_reason_counts(checked(spark, root), S.tx_records(spark, root))


def rejection_rate_per_minute(spark, root):
    return V.rejection_rate_per_minute(checked(spark, root))


# -- de-duplication, windows, velocity ---------------------------------------

def dedup_transactions(spark, root):
    return deduplicated(spark, root).select("partition", "offset", "record_ts", "card_id", "tx_id")


def duplicate_tx_report(spark, root):
    from pyspark.sql import functions as F

    v = valid_table(spark, root)
    kept = deduplicated(spark, root, v).groupBy("card_id", "tx_id").agg(F.count(F.lit(1)).alias("kept"))
    copies = v.groupBy("card_id", "tx_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    ).where(F.col("copies") >= 2)
    return copies.join(kept, on=["card_id", "tx_id"], how="left").select(
        "card_id", "tx_id", "copies", F.coalesce("kept", F.lit(0)).alias("kept"), "first_record_ts", "last_record_ts"
    )


def duplicate_payload_conflicts(spark, root):
    from pyspark.sql import functions as F

    c = checked(spark, root).where(F.col("reason").isNull())
    g = c.groupBy("card_id", "tx_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("value").alias("distinct_payloads"),
        F.count_distinct("amount").alias("distinct_amounts"),
        F.count_distinct("timestamp").alias("distinct_timestamps"),
    )
    return g.where(F.col("distinct_payloads") >= 2)


def card_window_counts(spark, root):
    return W.card_window_counts(deduplicated(spark, root), RULES)


def late_transactions(spark, root):
    v = valid_table(spark, root)
    return W.late_transactions(deduplicated(spark, root, v), v, RULES)


def velocity_alert_job(spark, root):
    return VE.velocity_alerts(deduplicated(spark, root), RULES)


def velocity_threshold_sweep(spark, root):
    return VE.velocity_threshold_sweep(deduplicated(spark, root), RULES)


def velocity_sliding_bursts(spark, root):
    return VE.velocity_sliding_bursts(deduplicated(spark, root), RULES)


# -- travel and amount -------------------------------------------------------

def impossible_travel_job(spark, root):
    return T.impossible_travel_alerts(valid_table(spark, root), RULES)


def card_position_track(spark, root):
    return T.card_position_track(valid_table(spark, root), RULES)


def card_travel_hops(spark, root):
    return T.card_travel_hops(valid_table(spark, root), RULES)


def out_of_order_payloads(spark, root):
    return T.out_of_order_payloads(valid_table(spark, root), RULES)


def city_pair_travel_matrix(spark, root):
    return T.city_pair_travel_matrix(valid_table(spark, root), RULES)


def travel_speed_histogram(spark, root):
    return T.travel_speed_histogram(valid_table(spark, root), RULES)


def big_ticket_job(spark, root):
    return AM.big_ticket_alerts(valid_table(spark, root), RULES)


def card_amount_history(spark, root):
    return AM.card_amount_history(valid_table(spark, root), RULES)


# -- merchants ---------------------------------------------------------------

def merchant_record_decode(spark, root):
    return decoded_merchants(spark, root).drop("record_ts")


def merchant_catalog_job(spark, root, as_of=None):
    return M.merchant_catalog(decoded_merchants(spark, root), as_of)


def merchant_catalog_history(spark, root):
    return M.merchant_catalog_history(decoded_merchants(spark, root))


def merchant_window_stats(spark, root):
    return M.merchant_window_stats(valid(spark, root), RULES)


def merchant_stats_job(spark, root):
    return M.merchant_stats(valid_table(spark, root), decoded_merchants(spark, root), RULES)


def merchant_unknown_ids(spark, root):
    return M.merchant_unknown_ids(valid(spark, root), M.merchant_catalog(decoded_merchants(spark, root)))


def merchant_profile_mismatch(spark, root):
    return M.merchant_profile_mismatch(valid_table(spark, root), decoded_merchants(spark, root))


def merchant_outage_episodes(spark, root):
    return M.merchant_outage_episodes(merchant_stats_job(spark, root))


def merchant_risk_profile(spark, root):
    v = valid_table(spark, root)
    dec = decoded_merchants(spark, root)
    return M.merchant_risk_profile(
        M.merchant_window_stats(v, RULES), M.merchant_stats(v, dec, RULES), M.merchant_catalog(dec)
    )


# -- alerts and reports --------------------------------------------------------

def _feed(spark, root, v=None):
    v = valid_table(spark, root) if v is None else v
    return A.alert_feed(
        VE.velocity_alerts(deduplicated(spark, root, v), RULES),
        T.impossible_travel_alerts(v, RULES),
        AM.big_ticket_alerts(v, RULES),
        M.merchant_stats(v, decoded_merchants(spark, root), RULES),
    )


def alert_feed(spark, root):
    return _feed(spark, root)


def alert_summary_job(spark, root):
    return A.alert_summary(_feed(spark, root))


def card_risk_profile(spark, root):
    return A.card_risk_profile(_card_feed(spark, root))


def top_alerted_cards(spark, root):
    return A.top_alerted_cards(_card_feed(spark, root))


def _card_feed(spark, root):
    """Alert feed of the three card-level rules only."""
    from pyspark.sql import functions as F

    v = valid_table(spark, root)
    no_merchants = v.select(
        "merchant_id", F.lit(False).alias("suspect"), F.lit(None).cast("string").alias("window_start")
    ).where(F.lit(False))
    return A.alert_feed(
        VE.velocity_alerts(deduplicated(spark, root, v), RULES),
        T.impossible_travel_alerts(v, RULES),
        AM.big_ticket_alerts(v, RULES),
        no_merchants,
    )


def hourly_fraud_report(spark, root):
    c = materialize(checked(spark, root))
    return A.hourly_fraud_report(c, _feed(spark, root, V.valid_transactions(c)))


def incident_log_parse(spark, root):
    configure(spark)
    return IN.incident_log_parse(S.incident_log(spark, root))


def incident_detection_report(spark, root):
    return A.incident_detection_report(incident_log_parse(spark, root), valid_table(spark, root), _feed(spark, root))


def card_activity_profile(spark, root):
    return R.card_activity_profile(deduplicated(spark, root))


def card_home_city(spark, root):
    return R.card_home_city(deduplicated(spark, root))


def top_merchants_per_hour(spark, root):
    return R.top_merchants_per_hour(deduplicated(spark, root))


def declined_rate_by_category(spark, root):
    return R.declined_rate_by_category(valid(spark, root))


def currency_mix_by_city(spark, root):
    return R.currency_mix_by_city(deduplicated(spark, root))


def card_sessions(spark, root):
    return R.card_sessions(deduplicated(spark, root), RULES)


# -- approximate statistics ------------------------------------------------------

def distinct_cards_per_merchant_approx(spark, root):
    return AP.distinct_cards_per_merchant(valid(spark, root))


def distinct_cards_per_minute_approx(spark, root):
    return AP.distinct_cards_per_minute(valid(spark, root))


def amount_quantiles_by_category_approx(spark, root):
    return AP.amount_quantiles_by_category(deduplicated(spark, root))


def payload_lag_quantiles_approx(spark, root):
    return AP.payload_lag_quantiles(valid(spark, root))


def heavy_hitter_cards_approx(spark, root):
    return AP.heavy_hitter_cards(deduplicated(spark, root))


# -- dumps -------------------------------------------------------------------------

def dump_line_parse(spark, root):
    configure(spark)
    return DU.dump_line_parse(S.dump_lines(spark, root))


def topic_replay_job(spark, root):
    configure(spark)
    return DU.topic_replay(S.dump_lines(spark, root), RULES)


def topic_message_counts(spark, root):
    configure(spark)
    return DU.topic_message_counts(S.dump_lines(spark, root))


# -- models and calibration ----------------------------------------------------------

def travel_threshold_calibration(spark, root):
    return ML.travel_threshold_calibration(valid_table(spark, root), incident_log_parse(spark, root), RULES)


def card_usual_location_model(spark, root):
    return ML.card_usual_location_model(deduplicated(spark, root), RULES)


def merchant_decline_baseline(spark, root):
    return ML.merchant_decline_baseline(valid_table(spark, root), RULES)


def fraud_score_model(spark, root):
    v = valid_table(spark, root)
    return ML.fraud_score_model(v, deduplicated(spark, root, v), incident_log_parse(spark, root), RULES)


# -- evidence, labels and repair -------------------------------------------------------

def alert_evidence(spark, root):
    v = valid_table(spark, root)
    return E.alert_evidence(v, deduplicated(spark, root, v), RULES)


def card_fraud_labels(spark, root):
    return L.card_fraud_labels(valid_table(spark, root), incident_log_parse(spark, root))


def common_purchase_points(spark, root):
    return L.common_purchase_points(L.labelled(valid_table(spark, root), incident_log_parse(spark, root)))


def rule_quality_report(spark, root):
    v, incidents = valid_table(spark, root), incident_log_parse(spark, root)
    evidence = E.alert_evidence(v, deduplicated(spark, root, v), RULES)
    return L.rule_quality_report(evidence, L.labelled(v, incidents), incidents)


def dead_letter_repair_job(spark, root):
    return RE.repair_report(checked(spark, root))


def window_settings_calibration(spark, root):
    labels = materialize(L.labelled(valid_table(spark, root), incident_log_parse(spark, root)))
    return CA.window_settings_calibration(labels, materialize(D.dedup_transactions(labels, RULES, materialized=True)), RULES)
