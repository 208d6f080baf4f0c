"""The payments behind each alert.

An alert is named by its type, the card or merchant, and a reference: the
window's start for window alerts, else the position of the alerting payment.
Rows of windows are found by joining the counted payments with the alerted
windows, so no window is ever collected into one row. The position that a
travel alert compares with is carried through the running scan, and its
payment is looked up by that position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.functions.timefmt import instant_text
from cardpulse.operators import amount as AM
from cardpulse.operators import merchants as M
from cardpulse.operators import travel as T
from cardpulse.operators.velocity import MINUTE_MS
from cardpulse.operators.windows import max_record_ms, with_lateness
from cardpulse.session import materialize

PAYMENT = ["partition", "offset", "tx_id", "card_id", "merchant_id", "amount", "city", "status", "event_ts"]
ALERT = ["type", "subject_id", "alert_ref"]


def _alert(kind: str, subject: str, ref: Column) -> list[Column]:
    return [F.lit(kind).alias("type"), F.col(subject).alias("subject_id"), ref.alias("alert_ref")]


def _position(partition: str = "partition", offset: str = "offset") -> Column:
    return F.concat_ws(":", partition, offset)


def velocity_evidence(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every payment counted in a minute that raised an alert."""
    counted = materialize(with_lateness(dedup, MINUTE_MS, rules).where("not _late").select(*PAYMENT, "_ws", "_we"))
    alerted = (
        counted.groupBy("card_id", "_ws", "_we").agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= rules.velocity_min_count) & (F.col("_we") + rules.grace_ms <= max_record_ms(dedup)))
        .select("card_id", "_ws")
    )
    return counted.join(alerted, ["card_id", "_ws"]).select(*_alert("velocity_attack", "card_id", instant_text(F.col("_ws"))), *PAYMENT)


def outage_evidence(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every payment counted in a suspect merchant window."""
    counted = materialize(with_lateness(valid, rules.merchant_window_ms, rules).where("not _late").select(*PAYMENT, "_ws", "_we"))
    windows = M.window_parts(counted).where(F.col("_we") + rules.grace_ms <= max_record_ms(valid))
    suspect = windows.where(F.col("declined") / F.col("volume") > rules.merchant_declined_rate).select("merchant_id", "_ws")
    return counted.join(suspect, ["merchant_id", "_ws"]).select(
        *_alert("merchant_outage", "merchant_id", instant_text(F.col("_ws"))), *PAYMENT)


def travel_evidence(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The alerting payment and the one whose position it was compared with."""
    hops = T.hops_from_track(
        T.tracked(valid, rules), rules, F.col("_prev.p").alias("_from_partition"), F.col("_prev.o").alias("_from_offset")
    ).where("alert")
    ends = hops.select(
        *_alert("impossible_travel", "card_id", _position()),
        F.explode(F.array(
            F.struct("partition", "offset"), F.struct(F.col("_from_partition").alias("partition"), F.col("_from_offset").alias("offset"))
        )).alias("end"),
    ).select(*ALERT, "end.*")
    found = valid.select(*PAYMENT).join(ends, ["partition", "offset"])
    return found.dropDuplicates([*ALERT, "partition", "offset"]).select(*ALERT, *PAYMENT)


def amount_evidence(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return AM.alerting(AM.history(valid, rules), rules).select(*_alert("big_ticket", "card_id", _position()), *PAYMENT)


def card_evidence(valid: DataFrame, dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Evidence of the three rules on cards."""
    return velocity_evidence(dedup, rules).union(travel_evidence(valid, rules)).union(amount_evidence(valid, rules))


def alert_evidence(valid: DataFrame, dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per alert and payment that caused it, for all four rules."""
    return card_evidence(valid, dedup, rules).union(outage_evidence(valid, rules))
