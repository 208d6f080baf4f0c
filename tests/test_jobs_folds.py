"""Time-based jobs and merchant statistics against sequential folds."""

import os

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import reports as R
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.operators import windows as W
from cardpulse.sources.tables import merchant_records, tx_records
from tests import folds


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    valid = V.valid_transactions(V.checked_messages(tx_records(spark, root))).cache()
    dedup = D.dedup_transactions(valid).cache()

    def rows(df):
        return [dict(r.asDict(), rms=r.rms) for r in df.select("*", F.unix_millis("record_ts").alias("rms")).collect()]

    return root, valid, dedup, rows(valid), rows(dedup)


def test_sessions(case):
    _, _, dedup, _, drows = case
    want = folds.sessions(drows)
    got = {(r.card_id, round(r.session_start.timestamp() * 1000)): (round(r.session_end.timestamp() * 1000), r.payments, r.declined, r.distinct_cities)
           for r in R.card_sessions(dedup).collect()}
    assert got == want


def test_sliding_bursts(case):
    _, _, dedup, _, drows = case
    got = {(r.partition, r.offset): r["count"] for r in VE.velocity_sliding_bursts(dedup).collect()}
    assert got == folds.sliding(drows)


def test_late_rows(case):
    _, valid, dedup, vrows, drows = case
    got = {(r.family, r.partition, r.offset) for r in W.late_transactions(dedup, valid).collect()}
    want = {("velocity", *k) for k in folds.late(drows, 60000)} | {("merchant", *k) for k in folds.late(vrows, 300000)}
    assert got == want


def test_merchant_stats(spark, case):
    root, valid, _, vrows, _ = case
    dec = M.merchant_record_decode(merchant_records(spark, root))
    recs = [dict(r.asDict(), t=r.t) for r in dec.select("*", F.unix_millis("record_ts").alias("t")).collect()]
    want = folds.merchant_windows(vrows)
    got = M.merchant_stats(valid, dec).collect()
    assert len(got) == len(want)
    from datetime import datetime, timezone

    for r in got:
        ws = int(datetime.strptime(r.window_start, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=timezone.utc).timestamp() * 1000)
        vol, declined, total = want[(r.merchant_id, ws)]
        assert (r.volume, r.suspect) == (vol, declined / vol > 0.4)
        assert r.total_amount == pytest.approx(total, abs=0.006)
        entry = folds.catalog_at(recs, r.merchant_id, ws + 300000 + 120000)
        assert (r.name, r.category, r.city) == (entry or (None, None, None))


def test_catalog_history(spark, case):
    root = case[0]
    dec = M.merchant_record_decode(merchant_records(spark, root))
    recs = sorted((r for r in dec.collect() if r.status != "unreadable"), key=lambda r: (r.key, r.offset, r.partition))
    want, prev = [], None
    for r in recs:
        sig = (r.key, r.status, r.name, r.category, r.city)
        if prev is None or prev[0] != sig:
            want.append([r.key, r.record_ts, r.status == "deleted"])
        prev = (sig,)
    got = sorted((r.merchant_id, r.valid_from, r.deleted) for r in M.merchant_catalog_history(dec).collect())
    assert got == sorted((k, ts, d) for k, ts, d in want)


def test_threshold_sweep(case):
    _, _, dedup, _, drows = case
    counts = folds.velocity(drows, threshold=1)
    got = {r.threshold: (r.alerts, r.cards) for r in VE.velocity_threshold_sweep(dedup).collect()}
    want = {k: (sum(1 for c in counts.values() if c >= k), len({card for (card, _), c in counts.items() if c >= k}))
            for k in range(2, 11)}
    assert got == want
