"""Property tests: the skew-safe scans equal the record-by-record folds on
random inputs, whatever the chunk size."""

from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardpulse.config import Rules
from cardpulse.operators import amount as AM
from cardpulse.operators import dedup as D
from cardpulse.operators import travel as T
from tests import folds
from tests.conftest import BRUXELLES, NEW_YORK, PARIS, T0_MS

CITIES = [PARIS, BRUXELLES, NEW_YORK]

row = st.tuples(
    st.sampled_from(["c1", "c2", "c3"]),          # card
    st.integers(0, 5),                            # tx id
    st.integers(-20, 40),                         # payload minute offset
    st.integers(0, 40),                           # record minute offset
    st.sampled_from([1.0, 9.99, 10.0, 250.5]),    # amount
    st.sampled_from(range(3)),                    # city
)


def frame(spark, raw):
    rows, offsets = [], {}
    for card, tx, ev, rec, amount, city in raw:
        part = {"c1": 0, "c2": 1, "c3": 1}[card]
        off = offsets.get(part, 0) * 3  # sparse offsets
        offsets[part] = offsets.get(part, 0) + 1
        c = CITIES[city]
        rows.append((part, off, datetime.fromtimestamp((T0_MS + rec * 60000) / 1000, tz=timezone.utc), f"tx-{tx}", card,
                     "mch-1", "n", "RESTAURANT", amount, "EUR", c[0], c[1], c[2], "APPROVED", "t",
                     datetime.fromtimestamp((T0_MS + ev * 60000 + tx) / 1000, tz=timezone.utc)))
    schema = ("partition int, offset long, record_ts timestamp, tx_id string, card_id string, merchant_id string, "
              "merchant_name string, category string, amount double, currency string, city string, lat double, lon double, "
              "status string, timestamp string, event_ts timestamp")
    df = spark.createDataFrame(rows, schema)
    plain = [dict(zip([f.split(" ")[0] for f in schema.split(", ")], r)) for r in rows]
    for r in plain:
        r["ms"] = round(r["event_ts"].timestamp() * 1000)
        r["rms"] = round(r["record_ts"].timestamp() * 1000)
    return df, plain


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(raw=st.lists(row, min_size=1, max_size=40), chunk=st.sampled_from([1, 2, 5, 1 << 20]))
def test_scans_equal_folds(spark, raw, chunk):
    df, plain = frame(spark, raw)
    rules = Rules(scan_chunk_rows=chunk)
    track, hops = folds.travel(plain)
    got = {(r.partition, r.offset): r.accepted for r in T.card_position_track(df, rules).collect()}
    assert got == {k: v[0] for k, v in track.items()}
    assert len(T.card_travel_hops(df, rules).collect()) == len(hops)
    hist = folds.amounts(plain)
    got = {(r.partition, r.offset): (r.prior_count, r.prior_sum) for r in AM.card_amount_history(df, rules).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in hist.items()}
    for k, (n, s) in hist.items():
        assert abs(got[k][1] - s) < 1e-6


@SETTINGS
@given(raw=st.lists(row, min_size=1, max_size=40))
def test_dedup_equals_fold(spark, raw):
    df, plain = frame(spark, raw)
    assert {(r.partition, r.offset) for r in D.dedup_transactions(df).collect()} == folds.dedup(plain)


@SETTINGS
@given(raw=st.lists(row, min_size=1, max_size=40), chunk=st.sampled_from([1, 3, 1 << 20]))
def test_sliding_bursts_equal_fold(spark, raw, chunk):
    from cardpulse.operators import velocity as VE

    df, plain = frame(spark, raw)
    rules = Rules(scan_chunk_rows=chunk, velocity_min_count=2)
    got = {(r.partition, r.offset): r["count"] for r in VE.velocity_sliding_bursts(df, rules, span_ms=5 * 60000).collect()}
    assert got == folds.sliding(plain, span=5 * 60000, threshold=2)


@SETTINGS
@given(raw=st.lists(row, min_size=1, max_size=40), chunk=st.sampled_from([1, 4, 1 << 20]))
def test_velocity_equals_fold(spark, raw, chunk):
    from cardpulse.operators import velocity as VE

    df, plain = frame(spark, raw)
    rules = Rules(scan_chunk_rows=chunk, velocity_min_count=2)
    kept = folds.dedup(plain)
    drows = [r for r in plain if (r["partition"], r["offset"]) in kept]
    want = folds.velocity(drows, threshold=2)
    got = VE.velocity_alerts(D.dedup_transactions(df, rules), rules).collect()
    start = {r.window_start: r for r in got}
    assert len(got) == len(want)
    for (card, ws), n in want.items():
        text = datetime.fromtimestamp(ws / 1000, tz=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        assert any(r.card_id == card and r.window_start == text and r["count"] == n for r in got), (card, text, start)
