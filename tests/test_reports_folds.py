"""Reports and approximate statistics against direct Python definitions."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import alerts as A
from cardpulse.operators import amount as AM
from cardpulse.operators import dedup as D
from cardpulse.operators import merchants as M
from cardpulse.operators import reports as R
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.sources.incidents import incident_log_parse
from cardpulse.sources.tables import incident_log, merchant_records, tx_records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    checked = V.checked_messages(tx_records(spark, root)).cache()
    valid = V.valid_transactions(checked).cache()
    dedup = D.dedup_transactions(valid).cache()
    dec = M.merchant_record_decode(merchant_records(spark, root)).cache()
    vrows = [r.asDict() for r in valid.collect()]
    drows = [r.asDict() for r in dedup.collect()]
    return dict(root=root, checked=checked, valid=valid, dedup=dedup, dec=dec, vrows=vrows, drows=drows)


def hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_home_city(ctx):
    per = defaultdict(Counter)
    for r in ctx["drows"]:
        per[r["card_id"]][r["city"]] += 1
    want = {}
    for card, c in per.items():
        top = max(c.values())
        city = min(k for k, v in c.items() if v == top)
        want[card] = (city, top, sum(c.values()))
    got = {r.card_id: (r.home_city, r.home_payments, r.payments) for r in R.card_home_city(ctx["dedup"]).collect()}
    assert got == want


def test_top_merchants_per_hour(ctx):
    per = defaultdict(Counter)
    for r in ctx["drows"]:
        per[hour(r["record_ts"])][r["merchant_id"]] += 1
    want = {}
    for h, c in per.items():
        for i, (m, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5]):
            want[(h, i + 1)] = (m, n)
    got = {(r.hour_start, r.rank): (r.merchant_id, r.payments) for r in R.top_merchants_per_hour(ctx["dedup"]).collect()}
    assert got == want


def test_currency_mix_and_declines(ctx):
    mix = Counter((r["city"], r["currency"]) for r in ctx["drows"])
    city = Counter(r["city"] for r in ctx["drows"])
    got = {(r.city, r.currency): (r.payments, r.share) for r in R.currency_mix_by_city(ctx["dedup"]).collect()}
    assert got == {k: (n, n / city[k[0]]) for k, n in mix.items()}
    dec = defaultdict(lambda: [0, 0])
    for r in ctx["vrows"]:
        d = dec[(hour(r["record_ts"]), r["category"])]
        d[0] += 1
        d[1] += r["status"] == "DECLINED"
    got = {(r.hour_start, r.category): (r.payments, r.declined) for r in R.declined_rate_by_category(ctx["valid"]).collect()}
    assert got == {k: tuple(v) for k, v in dec.items()}


def test_duplicate_reports(ctx):
    from cardpulse.plans import jobs

    valid, dedup = ctx["valid"], ctx["dedup"]
    copies = Counter((r["card_id"], r["tx_id"]) for r in ctx["vrows"])
    kept = Counter((r["card_id"], r["tx_id"]) for r in ctx["drows"])
    spark = valid.sparkSession
    got = {(r.card_id, r.tx_id): (r.copies, r.kept) for r in jobs.duplicate_tx_report(spark, ctx["root"]).collect()}
    assert got == {k: (n, kept[k]) for k, n in copies.items() if n >= 2}
    raw = {(r.partition, r.offset): r.value for r in ctx["checked"].where("reason is null").collect()}
    bodies = defaultdict(set)
    for r in ctx["vrows"]:
        bodies[(r["card_id"], r["tx_id"])].add(raw[(r["partition"], r["offset"])])
    got = {(r.card_id, r.tx_id) for r in jobs.duplicate_payload_conflicts(spark, ctx["root"]).collect()}
    assert got == {k for k, b in bodies.items() if len(b) >= 2}


def test_merchant_reports(ctx):
    valid, dec = ctx["valid"], ctx["dec"]
    catalog = {r.merchant_id for r in M.merchant_catalog(dec).collect()}
    used = Counter(r["merchant_id"] for r in ctx["vrows"])
    got = {r.merchant_id: r.payments for r in M.merchant_unknown_ids(valid, M.merchant_catalog(dec)).collect()}
    assert got == {m: n for m, n in used.items() if m not in catalog}
    stats = M.merchant_stats(valid, dec).cache()
    suspect = sorted((r.merchant_id, r.window_start) for r in stats.where("suspect").collect())
    episodes = M.merchant_outage_episodes(stats).collect()
    assert sum(r.windows for r in episodes) == len(suspect)
    for r in episodes:
        span = (r.episode_end - r.episode_start).total_seconds()
        assert span == 300 * r.windows
    wstats = M.merchant_window_stats(valid)
    prof = {r.merchant_id: (r.volume, r.windows, r.suspect_windows)
            for r in M.merchant_risk_profile(wstats, stats, M.merchant_catalog(dec)).collect()}
    emitted = Counter(r.merchant_id for r in stats.collect())
    assert prof == {m: (n, emitted[m], sum(1 for s in suspect if s[0] == m)) for m, n in used.items()}


def test_alert_reports(spark, ctx):
    valid, dedup, checked = ctx["valid"], ctx["dedup"], ctx["checked"]
    vel, trav, amt = VE.velocity_alerts(dedup), T.impossible_travel_alerts(valid), AM.big_ticket_alerts(valid)
    stats = M.merchant_stats(valid, ctx["dec"])
    feed = A.alert_feed(vel, trav, amt, stats).cache()
    rows = feed.collect()
    assert len(rows) == vel.count() + trav.count() + amt.count() + stats.where("suspect").count()
    card_rows = [r for r in rows if r.type != "merchant_outage"]
    per = Counter(r.subject_id for r in card_rows)
    top = {r.rank: (r.card_id, r.alerts) for r in A.top_alerted_cards(feed).collect()}
    want = sorted(per.items(), key=lambda x: (-x[1], x[0]))[:20]
    assert top == {i + 1: w for i, w in enumerate(want)}
    report = {r.hour_start: r for r in A.hourly_fraud_report(checked, feed).collect()}
    msgs = Counter(hour(r.record_ts) for r in checked.select("record_ts").collect())
    assert {h: r.messages for h, r in report.items() if r.messages} == dict(msgs)
    assert sum(r.travel_alerts for r in report.values()) == trav.count()
    inc = incident_log_parse(incident_log(spark, ctx["root"]))
    det = A.incident_detection_report(inc, valid, feed).collect()
    day = min(r["event_ts"] for r in ctx["vrows"]).astimezone(timezone.utc).date()
    for r in det:
        t = datetime.combine(day, datetime.strptime(r.clock, "%H:%M:%S").time()).replace(tzinfo=timezone.utc)
        hits = [a.alert_time for a in rows if a.type == r.incident and a.subject_id == r.subject
                and -300 <= (a.alert_time.replace(tzinfo=timezone.utc) - t).total_seconds() <= 900]
        assert r.detected == bool(hits)
        if hits:
            assert r.first_alert == min(hits)
