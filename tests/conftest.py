import json
import os
from datetime import datetime, timezone

import pytest

from cardpulse.session import local_session

T0_MS = int(datetime(2025, 3, 4, 8, 0, tzinfo=timezone.utc).timestamp() * 1000)

PARIS = ("Paris", 48.8566, 2.3522)
BRUXELLES = ("Bruxelles", 50.8503, 4.3517)
NEW_YORK = ("New York", 40.7128, -74.006)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="cardpulse-tests")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


def iso(ms: int) -> str:
    dt = datetime.fromtimestamp(ms / 1000, tz=timezone.utc)
    return dt.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ms % 1000:03d}Z"


def tx(card, tx_id, amount=57.9, city=PARIS, ts_ms=T0_MS, status="APPROVED", merchant="mch-417", **extra):
    """A transaction payload; the values are made up for the tests."""
    body = {
        "tx_id": tx_id, "card_id": card, "merchant_id": merchant, "merchant_name": "Table du Port",
        "category": "RESTAURANT", "amount": amount, "currency": "EUR", "city": city[0],
        "lat": city[1], "lon": city[2], "status": status, "timestamp": iso(ts_ms),
    }
    body.update(extra)
    return json.dumps(body)


def envelopes(spark, records, topic="card.transactions"):
    """Record envelopes from (key, value, record_ms[, partition]) tuples; the
    offset is the position within the partition, in list order."""
    rows, next_offset = [], {}
    for rec in records:
        key, value, ms = rec[:3]
        part = rec[3] if len(rec) > 3 else 0
        off = next_offset.get(part, 0)
        next_offset[part] = off + 1
        rows.append((topic, part, off, key, value, datetime.fromtimestamp(ms / 1000, tz=timezone.utc)))
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, key string, value string, record_ts timestamp"
    )
