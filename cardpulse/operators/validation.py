"""Validation of raw transaction messages.

Every message goes through one ordered check; the first failure gives the
dead-letter reason and nothing else rejects a message. The checks, in order:

1. the text is a readable JSON object;
2. the twelve required members are present and not JSON null;
3. the record key is present and equals the text of ``card_id``;
4. types, ranges, enumerations and the timestamp syntax.

The message is parsed once. ``explode(array(parse(value)))`` keeps the parse
in one place of the plan: without it the optimizer copies the parse into every
branch of a filter on ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.functions import json_text as J
from cardpulse.functions.timefmt import iso_instant_millis
from cardpulse.sources.tables import ENVELOPE_COLUMNS

# The twelve required members of a transaction, in the order they are checked.
REQUIRED_FIELDS = [
    "tx_id", "card_id", "merchant_id", "merchant_name", "category", "amount",
    "currency", "city", "lat", "lon", "status", "timestamp",
]
TEXT_FIELDS = [f for f in REQUIRED_FIELDS if f not in ("amount", "lat", "lon")]

MEMBERS = "struct<" + ", ".join(f"{f}: {'string' if f in TEXT_FIELDS else 'variant'}" for f in REQUIRED_FIELDS) + ">"

# Accepted enumeration values (exact, case-sensitive).
CURRENCIES = ["EUR", "USD", "GBP"]
STATUSES = ["APPROVED", "DECLINED"]

# Dead-letter reasons; they are output data and are kept exactly as written.
REASON_UNREADABLE = "JSON illisible"
REASON_MISSING_PREFIX = "champ requis manquant: "
REASON_KEY_ABSENT = "cle Kafka absente (attendu card_id)"
REASON_KEY_MISMATCH = "cle Kafka != card_id"
REASON_AMOUNT_TYPE = "amount: type invalide"
REASON_AMOUNT_NOT_POSITIVE = "amount <= 0"
REASON_CURRENCY_PREFIX = "currency inconnue: "
REASON_STATUS_PREFIX = "status inconnu: "
REASON_LATLON_TYPE = "lat/lon: type invalide"
REASON_LAT_RANGE = "lat hors bornes"
REASON_LON_RANGE = "lon hors bornes"
REASON_TIMESTAMP = "timestamp non ISO-8601"

VALID_COLUMNS = [
    "partition", "offset", "record_ts", "tx_id", "card_id", "merchant_id", "merchant_name",
    "category", "amount", "currency", "city", "lat", "lon", "status", "timestamp", "event_ts",
]


def _first(*pairs: tuple[Column, Column]) -> Column:
    expr = None
    for cond, value in pairs:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def checked_messages(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every envelope with the outcome of each check stage and, for valid
    messages, the typed payload.

    Columns: the envelope, ``readable``, ``missing_field``, ``key_reason``,
    ``value_reason``, ``reason`` (first failure, null when valid), the twelve
    typed fields and ``event_ts``. Columns of ``raw`` named in ``carry`` stay.
    """
    envelope = [*ENVELOPE_COLUMNS, *carry]
    parsed = raw.select(*envelope, F.explode(F.array(J.parse(F.col("value")))).alias("v"))
    # one look at the object gives all members: text as it is, numbers as variants
    numbers = ("amount", "lat", "lon")
    members = parsed.select(*envelope, "v", F.try_variant_get("v", "$", MEMBERS).alias("m")).select(
        *envelope, "v", J.is_object_text(F.col("value"), F.col("v")).alias("readable"), "m.*",
    )
    fields = members.select(
        *envelope,
        "readable",
        F.when(F.col("readable"), F.coalesce(*[
            F.when(J.is_absent_or_null(F.col(f)) if f in numbers else F.col(f).isNull(), F.lit(f)) for f in REQUIRED_FIELDS
        ])).alias("missing_field"),
        *[J.plain_text(F.col(f), F.col("v"), f).alias(f) for f in TEXT_FIELDS],
        *[J.is_number(J.variant_type(F.col(f))).alias(f"{f}_is_number") for f in numbers],
        *[J.number(F.col(f)).alias(f) for f in numbers],
    )
    event_ms = iso_instant_millis(F.col("timestamp"))
    with_checks = fields.select(
        "*",
        event_ms.alias("event_ms"),
        F.when(F.col("readable") & F.col("missing_field").isNull(), _first(
            (F.col("key").isNull(), F.lit(REASON_KEY_ABSENT)),
            (F.col("key") != F.col("card_id"), F.lit(REASON_KEY_MISMATCH)),
        )).alias("key_reason"),
    )
    value_reason = _first(
        (~F.col("amount_is_number"), F.lit(REASON_AMOUNT_TYPE)),
        (F.col("amount") <= 0, F.lit(REASON_AMOUNT_NOT_POSITIVE)),
        (~F.col("currency").isin(*CURRENCIES), F.concat(F.lit(REASON_CURRENCY_PREFIX), F.col("currency"))),
        (~F.col("status").isin(*STATUSES), F.concat(F.lit(REASON_STATUS_PREFIX), F.col("status"))),
        (~(F.col("lat_is_number") & F.col("lon_is_number")), F.lit(REASON_LATLON_TYPE)),
        ((F.col("lat") < -90) | (F.col("lat") > 90), F.lit(REASON_LAT_RANGE)),
        ((F.col("lon") < -180) | (F.col("lon") > 180), F.lit(REASON_LON_RANGE)),
        (F.col("event_ms").isNull(), F.lit(REASON_TIMESTAMP)),
    )
    complete = F.col("readable") & F.col("missing_field").isNull()
    staged = with_checks.select(
        "*",
        F.when(complete & F.col("key_reason").isNull(), value_reason).alias("value_reason"),
    )
    reason = _first(
        (~F.col("readable"), F.lit(REASON_UNREADABLE)),
        (F.col("missing_field").isNotNull(), F.concat(F.lit(REASON_MISSING_PREFIX), F.col("missing_field"))),
        (F.col("key_reason").isNotNull(), F.col("key_reason")),
        (F.col("value_reason").isNotNull(), F.col("value_reason")),
    )
    # A second generator fixes the outcome once per message: filters on the
    # reason then stay above it instead of re-evaluating every check.
    outcome = F.struct(
        *[F.col(c) for c in envelope],
        F.col("readable"), F.col("missing_field"), F.col("key_reason"), F.col("value_reason"),
        reason.alias("reason"),
        *[F.col(f) for f in REQUIRED_FIELDS],
        F.timestamp_millis(F.col("event_ms")).alias("event_ts"),
    )
    return staged.select(F.inline(F.array(outcome)))


def payload_parse_check(checked: DataFrame) -> DataFrame:
    """Check 1: is the message text a readable JSON object."""
    return checked.select(
        "partition", "offset", "readable",
        F.when(~F.col("readable"), F.lit(REASON_UNREADABLE)).alias("reason"),
    )


def missing_field_report(checked: DataFrame) -> DataFrame:
    """Check 2, over readable messages: the first absent or null member."""
    return checked.where("readable").select(
        "partition", "offset", "missing_field",
        F.concat(F.lit(REASON_MISSING_PREFIX), F.col("missing_field")).alias("reason"),
    )


def key_consistency_check(checked: DataFrame) -> DataFrame:
    """Check 3, over complete messages: record key equals card_id."""
    return checked.where(F.col("readable") & F.col("missing_field").isNull()).select(
        "partition", "offset", F.col("key_reason").alias("reason")
    )


def field_value_check(checked: DataFrame) -> DataFrame:
    """Check 4, over complete and correctly keyed messages: the eight
    type, range, enumeration and timestamp checks."""
    return checked.where(
        F.col("readable") & F.col("missing_field").isNull() & F.col("key_reason").isNull()
    ).select("partition", "offset", F.col("value_reason").alias("reason"))


def ingest_routes(checked: DataFrame) -> DataFrame:
    """Where each message goes: reason null means the valid table."""
    return checked.select("partition", "offset", "reason")


def dead_letters(checked: DataFrame) -> DataFrame:
    """Rejected messages, untouched, with their original key and reason."""
    return checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "reason", F.col("value").alias("raw")
    )


def valid_transactions(checked: DataFrame) -> DataFrame:
    """Typed valid transactions, repeats kept."""
    return checked.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def dlq_reason_counts(checked: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejected messages per distinct reason, with their share of all
    ``messages``, whose number comes from a count that parses nothing."""
    total = messages.select(F.count(F.lit(1))).scalar()
    rejected = checked.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    return rejected.select("reason", "messages", (F.col("messages") / total).alias("share"))


def rejection_rate_per_minute(checked: DataFrame) -> DataFrame:
    """Messages received and rejected per epoch-aligned minute of record time."""
    return (
        checked.groupBy(F.date_trunc("minute", "record_ts").alias("minute_start"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("reason").alias("rejected"),
        )
        .select("minute_start", "messages", "rejected", (F.col("rejected") / F.col("messages")).alias("rate"))
    )
