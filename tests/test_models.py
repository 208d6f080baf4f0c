"""Models: held-out quality of the fraud score, and the learned features
against direct definitions."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import models as ML
from cardpulse.operators import validation as V
from cardpulse.sources.incidents import incident_log_parse
from cardpulse.sources.tables import incident_log, tx_records


@pytest.fixture(scope="module")
def ctx(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    valid = V.valid_transactions(V.checked_messages(tx_records(spark, root))).cache()
    return root, valid, D.dedup_transactions(valid).cache()


def auc(pairs):
    """Area under the ROC curve from (score, label) pairs (rank statistic)."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        rank_sum += sum((i + j + 1) / 2 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_fraud_score_beats_chance_on_held_out_cards(spark, ctx):
    root, valid, dedup = ctx
    scored = ML.fraud_score_model(valid, dedup, incident_log_parse(incident_log(spark, root)))
    rows = scored.where(F.col("split") == "holdout").select("fraud_score", "label").collect()
    labels = Counter(r.label for r in rows)
    if labels[1.0] == 0 or labels[0.0] == 0:
        pytest.skip("held-out cards carry one class only")
    assert auc([(r.fraud_score, int(r.label)) for r in rows]) > 0.6
    assert scored.count() == valid.count()


def test_usual_location_features(ctx):
    _, _, dedup = ctx
    rows = sorted((r.asDict() for r in dedup.collect()), key=lambda r: (r["card_id"], r["offset"], r["partition"]))
    seen, want = defaultdict(Counter), {}
    for r in rows:
        c = seen[r["card_id"]]
        n = sum(c.values())
        want[(r["partition"], r["offset"])] = (n, c[r["city"]])
        c[r["city"]] += 1
    got = {(r.partition, r.offset): (r.prior_payments, r.prior_city_payments)
           for r in ML.card_usual_location_model(dedup).collect()}
    assert got == want


def test_decline_baseline_uses_earlier_windows_only(ctx):
    _, valid, _ = ctx
    w = {(r.merchant_id, r._ws): (r.volume, r.declined) for r in M.closed_merchant_windows(valid).collect()}
    got = ML.merchant_decline_baseline(valid).collect()
    assert len(got) == len(w)
    for r in got:
        ws = int(r.window_start.timestamp() * 1000)
        earlier = [v for (m, s), v in w.items() if m == r.merchant_id and s < ws]
        vol, dec = sum(v[0] for v in earlier), sum(v[1] for v in earlier)
        assert (r.volume, r.declined) == w[(r.merchant_id, ws)]
        assert (r.baseline_rate is None) == (vol == 0)
        if vol:
            assert r.baseline_rate == pytest.approx(dec / vol)
