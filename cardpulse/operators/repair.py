"""Dead letters with harmless formatting faults, mended and checked again.

The message is parsed, its faulty members are replaced, and it is written back
as JSON, so that a recovered message can be replayed as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import json_text as J
from cardpulse.operators import validation as V
from cardpulse.sources.tables import ENVELOPE_COLUMNS

SPACE = " \t\r\n"
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _trim(text: Column) -> Column:
    return F.trim(text, F.lit(SPACE))


def _mended(name: str, value: Column) -> Column:
    """The new value of a member, or the old one."""
    bare = _trim(F.try_variant_get(value, "$", "string"))
    is_text = F.schema_of_variant(value) == "STRING"
    if name in ("amount", "lat", "lon"):
        return F.when(is_text & bare.rlike(JSON_NUMBER), F.try_parse_json(bare)).otherwise(value)
    return F.when(is_text, F.translate(bare, LOWER, UPPER).cast("variant")).otherwise(value)


def repaired_messages(dead: DataFrame) -> DataFrame:
    """Envelopes of rejected messages (with their ``reason``) after mending.

    Numbers in quotes become numbers, ``currency`` and ``status`` lose outer
    white space and get upper-case letters, and a key that is null or differs
    from the card id only in case or outer white space becomes that id.
    Unreadable messages stay as they are.
    """
    parsed = dead.select(*ENVELOPE_COLUMNS, "reason", F.explode(F.array(J.parse(F.col("value")))).alias("v"))
    # a message that is no object has no members
    members = F.when(F.coalesce(J.is_object(F.col("v")), F.lit(False)), F.try_variant_get("v", "$", "map<string, variant>"))
    rows = parsed.withColumn("members", members).withColumn("card", J.text(J.member(F.col("v"), "card_id")))
    changed = F.transform_values(
        "members", lambda k, x: F.when(k.isin("amount", "lat", "lon"), _mended("amount", x))
        .when(k.isin("currency", "status"), _mended("currency", x)).otherwise(x),
    )
    same = F.translate(_trim(F.col("key")), UPPER, LOWER) == F.translate(_trim(F.col("card")), UPPER, LOWER)
    key = F.when(F.col("members").isNotNull() & F.col("card").isNotNull() & (F.col("key").isNull() | same), F.col("card"))
    return rows.select(
        "topic", "partition", "offset", F.coalesce(key, "key").alias("key"),
        F.when(F.col("members").isNotNull(), F.to_json(F.to_variant_object(changed))).otherwise(F.col("value")).alias("value"),
        "record_ts", "reason",
    )


def checked_again(checked: DataFrame) -> DataFrame:
    """Every dead letter of checked messages after repair: the checked columns
    of the mended message, and ``old_reason`` of the original."""
    dead = checked.where("reason is not null").select(*ENVELOPE_COLUMNS, "reason")
    return V.checked_messages(repaired_messages(dead).withColumnRenamed("reason", "old_reason"), carry=("old_reason",))


def repair_report(checked: DataFrame) -> DataFrame:
    """Per dead letter the reason it had and the one it still has, if any."""
    return checked_again(checked).select("partition", "offset", F.col("old_reason").alias("reason"), F.col("reason").alias("new_reason"))


def write_recovered(checked: DataFrame, folder: str) -> None:
    """Write the recovered messages as envelopes that can be replayed
    (``recovered``), and the other dead letters as they came (``remaining``)."""
    again = checked_again(checked)
    again.where("reason is null").select(*ENVELOPE_COLUMNS).write.parquet(f"{folder}/recovered")
    lost = again.where("reason is not null").select("partition", "offset").distinct()
    dead = checked.where("reason is not null").select(*ENVELOPE_COLUMNS, "reason")
    dead.join(lost, ["partition", "offset"], "left_semi").write.parquet(f"{folder}/remaining")
