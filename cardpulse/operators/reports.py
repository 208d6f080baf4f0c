"""Analyst reports over validated and de-duplicated payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.operators.amount import exact_money
from cardpulse.operators.scan import top_k


def exact_sum(amount_col: str = "amount"):
    """Sum of amounts as an exact decimal turned into a double once; falls
    back to a double sum when an amount does not fit the decimal."""
    dec = exact_money(F.col(amount_col))
    return F.when(
        (F.count(dec) == F.count(F.col(amount_col))) & F.try_sum(dec).isNotNull(),
        F.try_sum(dec).cast("double"),
    ).otherwise(F.sum(amount_col))


def card_activity_profile(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == "DECLINED").alias("declined"),
        exact_sum().alias("total_amount"),
        F.count_distinct("merchant_id").alias("distinct_merchants"),
        F.count_distinct("city").alias("distinct_cities"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def card_home_city(dedup: DataFrame) -> DataFrame:
    """The city with most of a card's payments (ties to the smallest text)."""
    per_city = dedup.groupBy("card_id", "city").agg(F.count(F.lit(1)).alias("n"))
    # the largest count first, then the smallest city among the cities with it
    per_card = per_city.groupBy("card_id").agg(F.sum("n").alias("payments"), F.max("n").alias("home_payments"))
    tops = per_city.join(per_card, on="card_id").where(F.col("n") == F.col("home_payments"))
    home = tops.groupBy("card_id", "payments", "home_payments").agg(F.min("city").alias("home_city"))
    return home.select(
        "card_id", "home_city", F.col("home_payments").cast("long"), F.col("payments").cast("long"),
        (F.col("home_payments") / F.col("payments")).alias("home_share"),
    )


def top_merchants_per_hour(dedup: DataFrame, n: int = 5) -> DataFrame:
    per = dedup.groupBy(F.date_trunc("hour", "record_ts").alias("hour_start"), "merchant_id").agg(
        F.count(F.lit(1)).alias("payments"), exact_sum().alias("total_amount")
    )
    ranked = top_k(per, ["hour_start"], [F.col("payments").desc(), F.col("merchant_id").asc()], n)
    return ranked.select("hour_start", "rank", "merchant_id", "payments", "total_amount")


def declined_rate_by_category(valid: DataFrame) -> DataFrame:
    return valid.groupBy(F.date_trunc("hour", "record_ts").alias("hour_start"), "category").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("status") == "DECLINED").alias("declined")
    ).withColumn("rate", F.col("declined") / F.col("payments"))


def currency_mix_by_city(dedup: DataFrame) -> DataFrame:
    per = dedup.groupBy("city", "currency").agg(F.count(F.lit(1)).alias("payments"), exact_sum().alias("total_amount"))
    w = Window.partitionBy("city")
    return per.withColumn("share", F.col("payments") / F.sum("payments").over(w))


def card_sessions(dedup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessions of card activity separated by more than the gap.

    Only the earliest payment of a gap-sized time bucket can open a session
    (two payments in one bucket are closer than the gap), and it does when
    the latest payment of the card's previous non-empty bucket is more than
    the gap before it. So sessions come from per-(card, bucket) extremes and a
    window over buckets; payments are never ordered per card in one task.
    """
    gap = rules.session_gap_ms
    d = dedup.withColumn("_ms", F.unix_millis("record_ts")).withColumn("_b", F.floor(F.col("_ms") / gap))
    buckets = d.groupBy("card_id", "_b").agg(F.min("_ms").alias("_lo"), F.max("_ms").alias("_hi"))
    wb = Window.partitionBy("card_id").orderBy("_b")
    starts = buckets.withColumn("_prev_hi", F.lag("_hi").over(wb)).withColumn(
        "_start", F.when(F.col("_prev_hi").isNull() | (F.col("_lo") - F.col("_prev_hi") > gap), F.col("_lo"))
    ).withColumn("_session", F.max("_start").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
    tagged = d.join(starts.select("card_id", "_b", "_session"), on=["card_id", "_b"])
    return tagged.groupBy("card_id", "_session").agg(
        F.min("record_ts").alias("session_start"),
        F.max("record_ts").alias("session_end"),
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("status") == "DECLINED").alias("declined"),
        exact_sum().alias("total_amount"),
        F.count_distinct("city").alias("distinct_cities"),
    ).drop("_session")
