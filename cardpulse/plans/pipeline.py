"""The whole monitor as one batch job.

Raw transactions are validated once; the validated table is written and
read by every rule. The five outputs are keyed records whose value is one
JSON object, as they would be published:

=================  ==================  ============================
output             record key          payload
=================  ==================  ============================
dlq                original record key reason, raw
alerts.velocity    card_id             velocity alert
alerts.geo         card_id             impossible-travel alert
alerts.amount      card_id             large-amount alert
merchant.stats     merchant_id         merchant window statistics
=================  ==================  ============================
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators import alerts as A
from cardpulse.operators import amount as AM
from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.session import configure, materialize
from cardpulse.sources import tables as S

OUTPUTS = ["dlq", "alerts.velocity", "alerts.geo", "alerts.amount", "merchant.stats"]


@dataclass
class MonitorOutputs:
    dead_letters: DataFrame
    velocity: DataFrame
    travel: DataFrame
    amount: DataFrame
    merchant_stats: DataFrame

    def feed(self) -> DataFrame:
        return A.alert_feed(self.velocity, self.travel, self.amount, self.merchant_stats)


def run_monitor(transactions: DataFrame, merchant_records: DataFrame, rules: Rules = DEFAULT_RULES) -> MonitorOutputs:
    """All rule outputs from raw envelopes of both topics."""
    checked = materialize(V.checked_messages(transactions))
    valid = V.valid_transactions(checked)
    decoded = M.merchant_record_decode(merchant_records)
    return MonitorOutputs(
        dead_letters=V.dead_letters(checked),
        velocity=VE.velocity_alerts(D.dedup_transactions(valid, rules, materialized=True), rules),
        travel=T.impossible_travel_alerts(valid, rules),
        amount=AM.big_ticket_alerts(valid, rules),
        merchant_stats=M.merchant_stats(valid, decoded, rules),
    )


def _json(df: DataFrame, cols: list[str]) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def keyed_records(out: MonitorOutputs, carry: tuple[str, ...] = ()) -> DataFrame:
    """output, record_key, payload for every record of the five outputs, after
    the columns named in ``carry``, which stay out of the payload."""
    def rows(name: str, df: DataFrame, key: str, cols: list[str]) -> DataFrame:
        cols = [c for c in cols if c not in carry]
        return df.select(*carry, F.lit(name).alias("output"), F.col(key).alias("record_key"), _json(df, cols).alias("payload"))

    return (
        rows("dlq", out.dead_letters, "key", ["reason", "raw"])
        .unionByName(rows("alerts.velocity", out.velocity, "card_id", out.velocity.columns))
        .unionByName(rows("alerts.geo", out.travel, "card_id", out.travel.columns))
        .unionByName(rows("alerts.amount", out.amount, "card_id", out.amount.columns))
        .unionByName(rows("merchant.stats", out.merchant_stats, "merchant_id", out.merchant_stats.columns))
    )


def fraud_detection_job(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    configure(spark)
    out = run_monitor(S.tx_records(spark, root), S.merchant_records(spark, root), rules)
    return keyed_records(out)


def write_outputs(out: MonitorOutputs, folder: str) -> None:
    """Write the five outputs and the alert counts as Parquet tables under
    ``folder``, each replacing its previous version."""
    keyed = keyed_records(out)
    keyed.write.mode("overwrite").partitionBy("output").parquet(f"{folder}/outputs")
    A.alert_summary(out.feed()).write.mode("overwrite").parquet(f"{folder}/alert_summary")
