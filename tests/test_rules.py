"""The Spark jobs against sequential folds, on the small tables and on the
copy with nulls, repeated rows and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from cardpulse.config import Rules
from cardpulse.operators import amount as AM
from cardpulse.operators import dedup as D
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.sources.tables import tx_records
from tests import folds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    root = f"{data_dir}/{request.param}"
    if request.param == "odd":
        root = os.path.join(data_dir, "odd")
        if not os.path.isdir(root):
            root = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
        if not os.path.isdir(root):
            pytest.skip("no odd tables")
    valid = V.valid_transactions(V.checked_messages(tx_records(spark, root))).cache()
    rows = [
        dict(r.asDict(), ms=r.ms, rms=r.rms)
        for r in valid.select("*", F.unix_millis("event_ts").alias("ms"), F.unix_millis("record_ts").alias("rms")).collect()
    ]
    return valid, rows


# small chunks so that the carry between chunks is exercised
SMALL = Rules(scan_chunk_rows=7)


@pytest.mark.parametrize("rules", [Rules(), SMALL])
def test_position_track_and_hops(case, rules):
    valid, rows = case
    track, hops = folds.travel(rows)
    got = {(r.partition, r.offset): (r.accepted, r.prev_event_ts) for r in T.card_position_track(valid, rules).collect()}
    assert set(got) == set(track)
    for k, (acc, prev_ms) in track.items():
        assert got[k][0] == acc
        if prev_ms is not None:
            assert round(got[k][1].timestamp() * 1000) == prev_ms
    h = {(r.partition, r.offset): r for r in T.card_travel_hops(valid, rules).collect()}
    assert set(h) == {x[0] for x in hops}
    for key, card, fc, tc, d, dt, alert in hops:
        r = h[key]
        assert (r.card_id, r.from_city, r.to_city, r.elapsed_ms, r.alert) == (card, fc, tc, dt, alert)
        assert r.distance_km == pytest.approx(d, rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("rules", [Rules(), SMALL])
def test_amount_history(case, rules):
    valid, rows = case
    want = folds.amounts(rows)
    got = {(r.partition, r.offset): r for r in AM.card_amount_history(valid, rules).collect()}
    assert set(got) == set(want)
    for k, (n, s) in want.items():
        assert got[k].prior_count == n
        assert got[k].prior_sum == pytest.approx(s, rel=1e-9)
        assert (got[k].prior_mean is None) == (n == 0)


def test_big_ticket_alerts(case):
    valid, rows = case
    hist = folds.amounts(rows)
    want = sorted(r["tx_id"] for r in rows
                  if (h := hist[(r["partition"], r["offset"])])[0] >= 5 and r["amount"] > 10 * h[1] / h[0])
    got = sorted(r.tx_id for r in AM.big_ticket_alerts(valid).collect())
    assert got == want


def test_dedup_and_velocity(case):
    valid, rows = case
    kept = folds.dedup(rows)
    d = D.dedup_transactions(valid)
    got = {(r.partition, r.offset) for r in d.collect()}
    assert got == kept
    drows = [r for r in rows if (r["partition"], r["offset"]) in kept]
    want = folds.velocity(drows)
    alerts = VE.velocity_alerts(d).collect()
    assert len(alerts) == len(want)
    from datetime import datetime, timezone

    for a in alerts:
        ws = int(datetime.strptime(a.window_start, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc).timestamp() * 1000)
        assert want[(a.card_id, ws)] == a["count"]
