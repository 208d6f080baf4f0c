"""Rule thresholds and tuning knobs, in one place.

The defaults are the monitor's documented rule values: five payments in a
tumbling minute, 500 km within ten minutes, ten times the card's earlier
mean after five payments, more than 40 % declines in a five-minute merchant
window, two minutes of grace for windows and ten minutes of id memory for
de-duplication.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # velocity rule
    velocity_window: str = "1 minute"
    velocity_min_count: int = 5
    # windows close this long after their end (late records are skipped)
    grace_ms: int = 120_000
    # de-duplication memory: a repeat counts again once it is this much later
    dedup_retention_ms: int = 600_000
    # impossible-travel rule
    travel_max_km: float = 500.0
    travel_max_ms: int = 600_000
    # large-amount rule
    amount_min_history: int = 5
    amount_factor: float = 10.0
    # merchant monitoring
    merchant_window: str = "5 minutes"
    merchant_window_ms: int = 300_000
    merchant_declined_rate: float = 0.40
    # sessions of card activity
    session_gap_ms: int = 300_000
    # rows per chunk of a running (prefix) scan; bounds the size of every
    # window partition, so one hot card or partition never lands in one task
    scan_chunk_rows: int = 1 << 20


DEFAULT_RULES = Rules()
