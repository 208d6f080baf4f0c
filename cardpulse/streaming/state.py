"""State functions for ``applyInPandasWithState``.

Per card: the stored position, and the earlier count and exact sum (emitted
for every row, so the rule predicates stay the same Spark expressions as in
batch). Cards are dealt to ``SHARDS`` by hash, and one call folds all cards of a
shard: a call for each card would cost far more than the payments in it. Each
function sorts a shard's rows of the micro-batch by offset before folding them,
since Spark does not order rows within a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

SHARDS = 1024  # stored state is found by shard, so this is fixed for the life of a checkpoint

TRAVEL_IN = ["partition", "offset", "card_id", "city", "lat", "lon", "event_ms", "timestamp"]
TRAVEL_OUT = (
    "partition int, offset long, card_id string, city string, lat double, lon double, _ms long, "
    "timestamp string, accepted boolean, prev_ms long, prev_city string, prev_lat double, prev_lon double"
)
TRAVEL_STATE = "card_id array<string>, ms array<long>, city array<string>, lat array<double>, lon array<double>"

AMOUNT_IN = ["partition", "offset", "card_id", "amount", "tx_id", "timestamp"]
AMOUNT_OUT = (
    "partition int, offset long, card_id string, amount double, tx_id string, timestamp string, "
    "prior_count long, prior_sum double"
)
AMOUNT_STATE = "card_id array<string>, count array<long>, sum_dec array<string>, sum_dbl array<double>"

_STEP = Decimal("1e-10")


def shard() -> Column:
    """The shard of a row's card."""
    return F.pmod(F.xxhash64("card_id"), F.lit(SHARDS)).alias("shard")


def _ordered(pdfs: Iterator[pd.DataFrame], columns: list[str]) -> tuple[pd.DataFrame, Iterator[tuple]]:
    """The rows of a shard in order, as a frame and as plain tuples."""
    pdf = pd.concat(list(pdfs), ignore_index=True)[columns].sort_values(["offset", "partition"], kind="stable", ignore_index=True)
    return pdf, zip(*[pdf[c].tolist() for c in columns])


def _stored(state: GroupState) -> dict[str, tuple]:
    """What is known of each card of a shard."""
    return {card: tuple(known) for card, *known in zip(*state.get)} if state.exists else {}


def _store(state: GroupState, cards: dict[str, tuple]) -> None:
    state.update((list(cards), *[list(column) for column in zip(*cards.values())]))


def travel_positions(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf, rows = _ordered(pdfs, TRAVEL_IN)
    last = _stored(state)
    accepted, before = [], []
    for _, _, card, city, lat, lon, ms, _ in rows:
        prev = last.get(card)
        accepted.append(prev is None or ms >= prev[0])
        before.append(prev or (None, None, None, None))
        if accepted[-1]:
            last[card] = (ms, city, lat, lon)
    _store(state, last)
    found = pdf.rename(columns={"event_ms": "_ms"}).assign(accepted=accepted)
    yield found.join(pd.DataFrame(before, columns=["prev_ms", "prev_city", "prev_lat", "prev_lon"]))


def _money(x: float) -> Decimal | None:
    try:
        d = Decimal(repr(float(x))).quantize(_STEP, rounding=ROUND_HALF_UP)
    except (InvalidOperation, ValueError):
        return None
    return d if d.adjusted() < 28 else None


def amount_history(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf, rows = _ordered(pdfs, AMOUNT_IN)
    # sums are stored as text, so that they keep all digits
    sums = {card: (n, None if dec is None else Decimal(dec), dbl) for card, (n, dec, dbl) in _stored(state).items()}
    counts, priors = [], []
    for _, _, card, amount, _, _ in rows:
        count, total, sum_dbl = sums.get(card, (0, Decimal(0), 0.0))
        counts.append(count)
        priors.append(0.0 if count == 0 else (float(total) if total is not None else sum_dbl))
        m = _money(amount)
        sums[card] = (count + 1, None if (total is None or m is None) else total + m, sum_dbl + amount)
    _store(state, {card: (n, None if dec is None else str(dec), dbl) for card, (n, dec, dbl) in sums.items()})
    yield pdf.assign(prior_count=counts, prior_sum=priors)
