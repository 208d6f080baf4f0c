"""The windowed rules under other window lengths and another clock.

Both rules are counted for all settings in one pass: a running scan gives each
payment the stream time of both clocks, and the payment is then placed in one
window per setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators.scan import Running, running
from cardpulse.session import materialize

VELOCITY_SECONDS = (30, 60, 120, 300)
MERCHANT_SECONDS = (60, 300, 900)
CLOCKS = {"record": "record_ts", "payload": "event_ts"}
SETTING = ["clock", "window_s"]


def window_settings(
    rows: DataFrame, rule: str, subject: str, incident: str, seconds: tuple[int, ...], alert: str, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per clock and window length for a rule over labelled payments.

    ``subject`` is the column that the rule groups by, ``alert`` its condition
    on ``n`` and ``declined`` of a window, and ``incident`` the label that
    makes an alert true.
    """
    timed = rows.select(
        "partition", "offset", F.col(subject).alias("subject"), F.col("status") == "DECLINED",
        F.when(F.col("incident") == incident, F.col("clock")).alias("label"),
        *[F.unix_millis(c).alias(name) for name, c in CLOCKS.items()],
    ).toDF("partition", "offset", "subject", "refused", "label", *CLOCKS)
    timed = materialize(running(
        timed, ["partition"], "offset", [Running(f"{name}_stream", "max", F.col(name)) for name in CLOCKS],
        inclusive=True, chunk_rows=rules.scan_chunk_rows,
    ))
    settings = F.array(*[
        F.struct(F.lit(name).alias("clock"), F.lit(s).alias("window_s"), F.col(name).alias("ms"), F.col(f"{name}_stream").alias("stream"))
        for name in CLOCKS for s in seconds
    ])
    placed = timed.select("subject", "refused", "label", F.inline(settings)).withColumn(
        "end", F.col("ms") - F.pmod("ms", F.col("window_s") * 1000) + F.col("window_s") * 1000
    ).withColumn("late", F.col("end") + rules.grace_ms <= F.col("stream"))
    windows = placed.groupBy(*SETTING, "subject", "end").agg(
        F.count_if("late").alias("late"), F.count_if(~F.col("late")).alias("n"), F.count_if(~F.col("late") & F.col("refused")).alias("declined"),
        F.collect_set(F.when(~F.col("late"), F.col("label"))).alias("labels"),
    )
    last = timed.agg(*[F.max(name).alias(name) for name in CLOCKS]).select(
        F.inline(F.array(*[F.struct(F.lit(name).alias("clock"), F.col(name).alias("last")) for name in CLOCKS])))
    closed = (F.col("n") > 0) & (F.col("end") + rules.grace_ms <= F.col("last"))
    judged = materialize(
        windows.join(last, "clock").withColumn("closed", closed).withColumn("alert", F.col("closed") & F.expr(alert)).drop("last")
    )
    counts = judged.groupBy(*SETTING).agg(
        F.sum("late").alias("late"), F.count_if("closed").alias("windows"), F.count_if("alert").alias("alerts"),
        F.count_if(F.col("alert") & (F.size("labels") > 0)).alias("true_alerts"),
    )
    found = judged.where("alert").select(*SETTING, "subject", F.explode("labels").alias("label")).distinct().groupBy(*SETTING).count()
    grid = rows.sparkSession.createDataFrame([(c, s) for c in CLOCKS for s in seconds], "clock string, window_s int")
    all_settings = grid.join(counts, SETTING, "left").join(found.withColumnRenamed("count", "found"), SETTING, "left").na.fill(0)
    return all_settings.select(F.lit(rule).alias("rule"), *SETTING, "late", "windows", "alerts", "true_alerts", "found")


def window_settings_calibration(labelled: DataFrame, labelled_dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Late rows, windows, alerts and incidents found under each setting of
    the velocity and the merchant rule."""
    return window_settings(
        labelled_dedup, "velocity", "card_id", "velocity_attack", VELOCITY_SECONDS, f"n >= {rules.velocity_min_count}", rules
    ).union(window_settings(
        labelled, "merchant", "merchant_id", "merchant_outage", MERCHANT_SECONDS,
        f"declined / n > {rules.merchant_declined_rate}D", rules,
    ))
