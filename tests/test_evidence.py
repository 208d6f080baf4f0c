"""Evidence, incident labels, repairs, window settings and the backtest,
against plain Python statements over the small tables."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import calibration as CA
from cardpulse.operators import dedup as D
from cardpulse.operators import evidence as E
from cardpulse.operators import labels as L
from cardpulse.operators import merchants as M
from cardpulse.operators import repair as RE
from cardpulse.operators import travel as T
from cardpulse.operators import validation as V
from cardpulse.operators import velocity as VE
from cardpulse.plans.pipeline import keyed_records, run_monitor
from cardpulse.session import materialize
from cardpulse.sources import incidents as IN
from cardpulse.sources import tables as S
from tests.conftest import T0_MS, envelopes, tx
from tests.test_validation_fold import parse, reason, text

SECONDS = {"velocity_attack": 50, "impossible_travel": 301, "big_ticket": 1, "merchant_outage": 91}


@pytest.fixture(scope="module")
def checked(spark, data_dir):
    return materialize(V.checked_messages(S.tx_records(spark, f"{data_dir}/sf0.01")))


@pytest.fixture(scope="module")
def incidents(spark, data_dir):
    return IN.incident_log_parse(S.incident_log(spark, f"{data_dir}/sf0.01"))


@pytest.fixture(scope="module")
def valid(checked):
    return materialize(V.valid_transactions(checked))


@pytest.fixture(scope="module")
def labelled(valid, incidents):
    return materialize(L.labelled(valid, incidents))


def test_labels(valid, incidents, labelled):
    rows = sorted(valid.collect(), key=lambda r: (r.offset, r.partition))
    first = {}
    for r in rows:
        first.setdefault((r.card_id, r.tx_id), r)
    day = min(r.event_ts for r in rows).date()
    found = defaultdict(list)
    for i in {(r.incident, r.subject, r.clock, r.detail) for r in incidents.collect()}:
        name, subject, clock, detail = i
        if name not in SECONDS:
            continue
        start = datetime.combine(day, datetime.strptime(clock, "%H:%M:%S").time())
        column = "merchant_id" if name == "merchant_outage" else "card_id"
        hit = [r for r in first.values() if r[column] == subject and start <= r.record_ts < start + timedelta(seconds=SECONDS[name])]
        if name == "impossible_travel":
            cities = {}
            for r in sorted(hit, key=lambda r: (r.record_ts, r.offset)):
                city = r.city.strip(" ").lower()
                if city and city in detail.lower():
                    cities.setdefault(city, r)
            hit = cities.values()
        for r in hit:
            found[r.card_id, r.tx_id].append((-start.timestamp(), name, clock))
    want = {(r.partition, r.offset): min(found.get((r.card_id, r.tx_id), [(0, None, None)]))[1:] for r in rows}
    assert {(r.partition, r.offset): (r.incident, r.clock) for r in labelled.collect()} == want
    assert len({x for x in want.values() if x[0]}) > 10

    # places where cards paid before fraud
    hit_ms = {}
    for r in rows:
        if want[r.partition, r.offset][0] in L.CARD_INCIDENTS:
            hit_ms[r.card_id] = min(hit_ms.get(r.card_id, r.record_ts), r.record_ts)
    cards, early = defaultdict(set), defaultdict(set)
    for r in rows:
        cards[r.merchant_id].add(r.card_id)
        if r.card_id in hit_ms and r.record_ts < hit_ms[r.card_id]:
            early[r.merchant_id].add(r.card_id)
    got = {r.merchant_id: (r.cards, r.hit_cards, r.share) for r in L.common_purchase_points(labelled).collect()}
    assert got == {m: (len(c), len(early[m]), len(early[m]) / len(c)) for m, c in cards.items()}


def test_evidence_and_rule_quality(spark, data_dir, valid, labelled, incidents):
    kept = materialize(D.dedup_transactions(valid, materialized=True))
    evidence = materialize(E.alert_evidence(valid, kept))
    rows = evidence.collect()
    assert len({(r.type, r.subject_id, r.alert_ref, r.partition, r.offset) for r in rows}) == len(rows)
    sizes = Counter((r.type, r.subject_id, r.alert_ref) for r in rows)
    decoded = M.merchant_record_decode(S.merchant_records(spark, f"{data_dir}/sf0.01"))
    want = {("velocity_attack", r.card_id, r.window_start): r["count"] for r in VE.velocity_alerts(kept).collect()}
    want |= {("merchant_outage", r.merchant_id, r.window_start): r.volume for r in M.merchant_stats(valid, decoded).where("suspect").collect()}
    assert {k: n for k, n in sizes.items() if k[0] in ("velocity_attack", "merchant_outage")} == want

    # the compared payment is the card's earlier one with the latest payload time
    of_card = defaultdict(list)
    for r in valid.collect():
        of_card[r.card_id].append(r)
    alerted = T.card_travel_hops(valid).where("alert").collect()
    travel = defaultdict(set)
    for r in rows:
        if r.type == "impossible_travel":
            travel[r.alert_ref].add((r.partition, r.offset))
    assert len(travel) == len(alerted) > 0
    for r in alerted:
        earlier = [x for x in of_card[r.card_id] if (x.offset, x.partition) < (r.offset, r.partition)]
        before = max(earlier, key=lambda x: (x.event_ts, x.offset))
        assert travel[f"{r.partition}:{r.offset}"] == {(r.partition, r.offset), (before.partition, before.offset)}

    marks = {(r.partition, r.offset): (r.incident, r.clock) for r in labelled.collect()}
    log = {(r.incident, r.subject, r.clock) for r in incidents.collect()}
    for q in L.rule_quality_report(evidence, labelled, incidents).collect():
        own = [(r, marks[r.partition, r.offset]) for r in rows if r.type == q.type and marks[r.partition, r.offset][0] == q.type]
        alerts = {k for k in sizes if k[0] == q.type}
        true = {(r.subject_id, r.alert_ref) for r, _ in own}
        seen = {(q.type, r.merchant_id if q.type == "merchant_outage" else r.card_id, mark[1]) for r, mark in own}
        logged = {x for x in log if x[0] == q.type}
        assert (q.alerts, q.true_alerts, q.incidents, q.found) == (len(alerts), len(true), len(logged), len(logged & seen))
        assert q.precision == (len(true) / len(alerts) if alerts else None)


def repaired(key, value):
    """The key and the message after mending."""
    message = parse(value)
    if message is None:
        return key, value
    space, lower = " \t\r\n", str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for f in ("amount", "lat", "lon"):
        if isinstance(message.get(f), str) and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", message[f].strip(space)):
            message[f] = json.loads(message[f].strip(space))
    for f in ("currency", "status"):
        if isinstance(message.get(f), str):
            message[f] = re.sub("[a-z]", lambda m: m[0].upper(), message[f].strip(space))
    card = text(message.get("card_id"))
    if card is not None and (key is None or key.strip(space).translate(lower) == card.strip(space).translate(lower)):
        key = card
    return key, json.dumps(message)


def test_repaired_dead_letters(spark, checked, tmp_path):
    # made-up faults: numbers in quotes, odd case, outer white space, wrong keys
    made = [
        ("card-1", tx("card-1", "t", amount=" 12.50\n"), T0_MS), ("card-1", tx("card-1", "t", amount="1,5"), T0_MS),
        ("card-1", tx("card-1", "t", amount="012"), T0_MS), ("card-1", tx("card-1", "t", lat="48.1", lon="x"), T0_MS),
        (None, tx("card-1", "t", status=" approved\t"), T0_MS), (" CARD-1", tx("card-1", "t", currency="eur", amount="-1"), T0_MS),
        ("card-2", tx("card-1", "t"), T0_MS), ("card-1", "[1]", T0_MS), ("card-1", None, T0_MS), (None, tx(7, "t", amount="1e2"), T0_MS),
    ]
    both = checked.unionByName(V.checked_messages(envelopes(spark, made)).withColumn("partition", F.lit(99)))
    want = Counter()
    for r in both.where("reason is not null").collect():
        want[r.partition, r.offset, r.reason, reason(*repaired(r.key, r.value))] += 1
    assert Counter(map(tuple, RE.repair_report(both).collect())) == want
    assert {k[3] for k in want if k[0] == 99} >= {None, "amount <= 0", "cle Kafka != card_id", "JSON illisible"}

    RE.write_recovered(both, str(tmp_path))
    recovered = V.checked_messages(spark.read.parquet(f"{tmp_path}/recovered"))
    assert recovered.where("reason is null").count() == recovered.count() == sum(n for k, n in want.items() if k[3] is None)
    assert spark.read.parquet(f"{tmp_path}/remaining").count() == sum(n for k, n in want.items() if k[3] is not None)


def test_window_settings(labelled):
    kept = materialize(D.dedup_transactions(labelled, materialized=True))
    got = {(r.rule, r.clock, r.window_s): tuple(r)[3:] for r in CA.window_settings_calibration(labelled, kept).collect()}
    assert len(got) == 14
    for rule, rows, key, name in (("velocity", kept.collect(), "card_id", "velocity_attack"), ("merchant", labelled.collect(), "merchant_id", "merchant_outage")):
        rows.sort(key=lambda r: (r.partition, r.offset))
        for clock, column in CA.CLOCKS.items():
            times = [round(r[column].replace(tzinfo=timezone.utc).timestamp() * 1000) for r in rows]
            for (_, _, s), result in ((k, v) for k, v in got.items() if k[:2] == (rule, clock)):
                late, top, windows = 0, {}, defaultdict(list)
                for r, ms in zip(rows, times):
                    top[r.partition] = max(top.get(r.partition, ms), ms)
                    end = ms - ms % (s * 1000) + s * 1000
                    if end + 120_000 <= top[r.partition]:
                        late += 1
                    else:
                        windows[r[key], end].append(r)
                closed = {k: w for k, w in windows.items() if k[1] + 120_000 <= max(times)}
                alerts = {k: w for k, w in closed.items() if (
                    len(w) >= 5 if rule == "velocity" else sum(r.status == "DECLINED" for r in w) / len(w) > 0.4)}
                marks = {k: {r["clock"] for r in w if r.incident == name} for k, w in alerts.items()}
                found = {(k[0], c) for k, cs in marks.items() for c in cs}
                assert result == (late, len(closed), len(alerts), sum(map(bool, marks.values())), len(found)), (rule, clock, s)
