"""Rule behaviour on small hand-built scenarios, including boundaries."""

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import alerts as A
from cardpulse.operators import amount as AM
from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.operators import windows as W
from tests.conftest import BRUXELLES, NEW_YORK, PARIS, T0_MS, envelopes, tx

S, MIN = 1000, 60_000


def valid_of(spark, recs):
    return V.valid_transactions(V.checked_messages(envelopes(spark, recs)))


def paid(card, *times, ids=None, **payment):
    """Messages of one card at these times (ms after T0), each with an id of its own unless given."""
    ids = ids or [f"tx-{card}-{i}" for i in range(len(times))]
    return [(card, tx(card, i, ts_ms=T0_MS + t, **payment), T0_MS + t) for i, t in zip(ids, times)]


def minute_alerts(spark, recs, end_ms):
    """Velocity alerts once another card has paid at ``end_ms``."""
    v = valid_of(spark, recs + paid("card-clock", end_ms))
    return sorted((r.card_id, r["count"], r.window_start) for r in VE.velocity_alerts(D.dedup_transactions(v)).collect())


def test_minute_holds_its_first_and_last_millisecond(spark):
    full = paid("card-edges", 0, 0, 1, 59_998, 59_999)
    short = paid("card-short", 0, 1, 2, 59_999, 60_000)
    assert minute_alerts(spark, full + short, 3 * MIN) == [("card-edges", 5, "2025-03-04T08:00:00Z")]


def test_minute_is_reported_when_its_grace_has_passed(spark):
    recs = paid("card-wait", 1, 2, 3, 4, 5, 6)
    assert minute_alerts(spark, recs, 3 * MIN - 1) == []
    assert [count for _, count, _ in minute_alerts(spark, recs, 3 * MIN)] == [6]


def test_ids_are_told_apart_by_card_and_case(spark):
    ids = ["tx-a", "tx-b", "tx-c", "tx-d", "tx-A"]
    recs = paid("card-own", 1, 2, 3, 4, 5, ids=ids) + paid("card-other", 1, 2, 3, 4, 5, 6, ids=[*ids[:4], "tx-c", "tx-d"])
    assert [(card, count) for card, count, _ in minute_alerts(spark, recs, 3 * MIN)] == [("card-own", 5)]


def test_burst_split_over_two_minutes(spark):
    times = [57, 58, 59, 60, 61, 62]
    recs = paid("card-b", *[t * S for t in times])
    assert minute_alerts(spark, recs, 4 * MIN) == []
    sliding = VE.velocity_sliding_bursts(D.dedup_transactions(valid_of(spark, recs))).collect()
    assert sorted(r["count"] for r in sliding) == [5, 6]


def test_dedup_retention(spark):
    recs = [("card-d", tx("card-d", "tx-1"), T0_MS), ("card-d", tx("card-d", "tx-1"), T0_MS + 6 * MIN),
            ("card-d", tx("card-d", "tx-1"), T0_MS + 12 * MIN), ("card-d", tx("card-d", "tx-1"), T0_MS + 20 * MIN),
            ("card-d", tx("card-d", "tx-1"), T0_MS + 23 * MIN)]
    kept = sorted(r.offset for r in D.dedup_transactions(valid_of(spark, recs)).collect())
    # +6 is within ten minutes of +0; +12 is kept; +20 is within ten of +12; +23 is not
    assert kept == [0, 2, 4]


def test_grace_boundary(spark):
    # a row at +10 s arrives when stream time is +179 s (counted) or +180 s (late)
    def late_for(stream_s):
        recs = [("card-g", tx("card-g", "tx-a", ts_ms=T0_MS), T0_MS),
                ("card-g", tx("card-g", "tx-b", ts_ms=T0_MS + stream_s * S), T0_MS + stream_s * S),
                ("card-g", tx("card-g", "tx-c", ts_ms=T0_MS + 10 * S), T0_MS + 10 * S)]
        d = D.dedup_transactions(valid_of(spark, recs))
        return [r.offset for r in W.late_rows(d, "velocity", MIN).collect()]
    assert late_for(179) == []
    assert late_for(180) == [2]


@pytest.mark.parametrize("dt,alert", [(0, True), (599_999, True), (600_000, False), (4 * MIN, True), (2 * 3600 * S, False)])
def test_travel_boundaries(spark, dt, alert):
    to = NEW_YORK if dt < 3600 * S else BRUXELLES
    recs = [("card-geo", tx("card-geo", "tx-1", city=PARIS, ts_ms=T0_MS), T0_MS),
            ("card-geo", tx("card-geo", "tx-2", city=to, ts_ms=T0_MS + dt), T0_MS + dt)]
    got = T.impossible_travel_alerts(valid_of(spark, recs)).collect()
    assert len(got) == (1 if alert else 0)
    if got:
        assert got[0].from_city == "Paris" and got[0].to_city == "New York" and got[0].distance_km > 5800
        assert got[0].from_ts == "2025-03-04T08:00:00Z"


def test_position_follows_the_payload_clock(spark):
    """Arrival order is the list order; the payload times step back by one
    millisecond, come level and then move on."""
    stops = [(NEW_YORK, 1000), (PARIS, 999), (BRUXELLES, 1000), (PARIS, 1001)]
    recs = [("card-clock", tx("card-clock", f"tx-{i}", city=c, ts_ms=T0_MS + ms), T0_MS + i * MIN) for i, (c, ms) in enumerate(stops)]
    v = valid_of(spark, recs)
    track = {r.offset: (r.accepted, r.prev_city) for r in T.card_position_track(v).collect()}
    assert track == {0: (True, None), 1: (False, "New York"), 2: (True, "New York"), 3: (True, "Bruxelles")}
    assert [(r.from_city, r.to_city) for r in T.impossible_travel_alerts(v).collect()] == [("New York", "Bruxelles")]
    assert [(r.offset, r.behind_ms) for r in T.out_of_order_payloads(v).collect()] == [(1, 1)]


def amounts(spark, values):
    recs = [("card-a", tx("card-a", f"tx-{i}", amount=a, ts_ms=T0_MS + i * S), T0_MS + i * S) for i, a in enumerate(values)]
    return AM.big_ticket_alerts(valid_of(spark, recs)).collect()


def test_amount_needs_five_earlier(spark):
    assert amounts(spark, [10, 10, 10, 10, 1000]) == []


def test_amount_threshold_is_strict(spark):
    assert amounts(spark, [10] * 5 + [100]) == []
    got = amounts(spark, [10] * 5 + [100.01])
    assert [(r.average, r.ratio) for r in got] == [(10.0, 10.0)]


def test_alerting_amounts_enter_the_mean(spark):
    got = amounts(spark, [10] * 5 + [200, 200])
    assert [(r.amount, r.average, r.ratio) for r in got] == [(200.0, 10.0, 20.0)]
    recs = [("card-a", tx("card-a", f"tx-{i}", amount=a), T0_MS + i * S) for i, a in enumerate([10] * 5 + [200, 200])]
    hist = AM.card_amount_history(valid_of(spark, recs)).orderBy("offset").collect()
    assert round(hist[-1].prior_mean, 2) == 41.67


def merchant_rows(spark, declined, total, merchant="mch-x", catalog=None):
    recs = [("card-m", tx("card-m", f"tx-{i}", merchant=merchant, status="DECLINED" if i < declined else "APPROVED",
                          ts_ms=T0_MS + i * S), T0_MS + i * S) for i in range(total)]
    recs.append(("card-z", tx("card-z", "tx-z", ts_ms=T0_MS + 10 * MIN), T0_MS + 10 * MIN))
    cat = envelopes(spark, catalog or [], topic="merchant.catalog")
    return M.merchant_stats(valid_of(spark, recs), M.merchant_record_decode(cat)).where(F.col("merchant_id") == merchant).collect()


def test_merchant_decline_rate(spark):
    (a,) = merchant_rows(spark, 2, 5)
    (b,) = merchant_rows(spark, 1, 2)
    assert (a.suspect, a.type, a.declined_rate) == (False, "merchant_stats", 0.4)
    assert (b.suspect, b.type, b.declined_rate) == (True, "merchant_outage", 0.5)


def test_merchant_enrichment_and_deletion(spark):
    entry = '{"merchant_id": "mch-x", "name": "Bistrot 21 7", "category": "RESTAURANT", "city": "Paris"}'
    (known,) = merchant_rows(spark, 0, 3, catalog=[("mch-x", entry, T0_MS - MIN)])
    assert (known.name, known.category, known.city) == ("Bistrot 21 7", "RESTAURANT", "Paris")
    (deleted,) = merchant_rows(spark, 0, 3, catalog=[("mch-x", entry, T0_MS - MIN), ("mch-x", None, T0_MS)])
    assert (deleted.name, deleted.category, deleted.city) == (None, None, None)
    (later,) = merchant_rows(spark, 0, 3, catalog=[("mch-x", entry, T0_MS + 8 * MIN)])
    assert later.name is None  # published after window end plus grace


def test_summary_has_no_empty_types(spark):
    v = valid_of(spark, paid("card-sum", 7, 8, 9, 10, 11, 12, 13) + paid("card-clock", 3 * MIN))
    feed = A.alert_feed(VE.velocity_alerts(D.dedup_transactions(v)), T.impossible_travel_alerts(v),
                        AM.big_ticket_alerts(v), M.merchant_stats(v, M.merchant_record_decode(envelopes(spark, [], "m"))))
    assert {r.type: r["count"] for r in A.alert_summary(feed).collect()} == {"velocity_attack": 1}
