"""Large-amount rule and the per-card amount history behind it.

Per card, in arrival order, each payment is compared with the count and sum
of all earlier amounts (alerting ones included) and then added. The sums are
exact: amounts are summed as wide decimals and turned into a double once, so
the result does not depend on how the rows were split over tasks. Amounts too
large for the decimal fall back to a double sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.config import DEFAULT_RULES, Rules
from cardpulse.functions.mathx import round_half_up
from cardpulse.operators.scan import Running, running

MONEY = "decimal(38,10)"


def exact_money(amount: Column) -> Column:
    """The amount as a decimal; null where that would lose digits."""
    exact = amount.try_cast(MONEY)
    return F.when(exact.cast("double") == amount, exact)


def history(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Valid rows with prior_count, prior_sum and prior_mean."""
    d = valid.withColumn("_dec", exact_money(F.col("amount")))
    d = running(
        d, ["card_id"], "offset",
        [
            Running("prior_count", "count"),
            Running("_sum_dec", "sum", F.col("_dec")),
            Running("_n_dec", "count", F.col("_dec")),
            Running("_sum_dbl", "sum", F.col("amount")),
        ],
        inclusive=False, chunk_rows=rules.scan_chunk_rows, tiebreak=["partition"],
    )
    exact = F.col("_n_dec") == F.col("prior_count")
    prior_sum = F.when(F.col("prior_count") == 0, F.lit(0.0)).when(
        exact & F.col("_sum_dec").isNotNull(), F.col("_sum_dec").cast("double")
    ).otherwise(F.col("_sum_dbl"))
    return d.withColumn("prior_count", F.col("prior_count").cast("long")).withColumn(
        "prior_sum", prior_sum
    ).withColumn(
        "prior_mean", F.when(F.col("prior_count") > 0, F.col("prior_sum") / F.col("prior_count"))
    ).drop("_dec", "_sum_dec", "_n_dec", "_sum_dbl")


def card_amount_history(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return history(valid, rules).select(
        "partition", "offset", "card_id", "amount", "prior_count", "prior_sum", "prior_mean"
    )


def big_ticket_alerts(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return alerts_from_history(history(valid, rules), rules)


def alerts_from_history(h: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Alerts from rows carrying amount, prior_count and prior_mean (the
    batch scan or the streaming state function)."""
    return alerting(h, rules).select(
        F.lit("big_ticket").alias("type"),
        "card_id", "amount",
        round_half_up(F.col("prior_mean"), 2).alias("average"),
        round_half_up(F.try_divide("amount", "prior_mean"), 1).alias("ratio"),
        "tx_id", "timestamp",
    )


def alerting(h: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The payments of a history that exceed the rule."""
    return h.where(
        (F.col("prior_count") >= rules.amount_min_history)
        & (F.col("amount") > F.lit(rules.amount_factor) * F.col("prior_mean"))
    )
