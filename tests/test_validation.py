"""Validation outcomes for hand-built messages, check by check."""

import json

import pytest

from cardpulse.operators import validation as V
from tests.conftest import T0_MS, envelopes, tx


def reasons(spark, records):
    chk = V.checked_messages(envelopes(spark, records))
    return [r.reason for r in chk.orderBy("offset").collect()]


def base(**changes):
    body = json.loads(tx("card-1", "tx-1"))
    for k, v in changes.items():
        if v is KeyError:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


def test_dead_letters_keep_key_and_raw_text(spark):
    bad_amount = tx("card-0001", "tx-a", amount=-12.5)
    recs = [("card-0001", bad_amount, T0_MS), ("card-0002", '{"tx_id": "tx', T0_MS), ("card-0003", tx("card-0003", "tx-c"), T0_MS)]
    chk = V.checked_messages(envelopes(spark, recs))
    dl = V.dead_letters(chk).orderBy("offset").collect()
    assert [(r.key, r.reason) for r in dl] == [("card-0001", "amount <= 0"), ("card-0002", "JSON illisible")]
    assert dl[0].raw == bad_amount
    assert V.valid_transactions(chk).count() == 1


@pytest.mark.parametrize("value", [None, "", "   ", "null", "12", "[{}]", "{'a': 1}", '{"amount": NaN}', '"text"', "/*c*/{}"])
def test_unreadable(spark, value):
    assert reasons(spark, [("card-1", value, T0_MS)]) == ["JSON illisible"]


def test_trailing_text_and_duplicate_keys(spark):
    last_wins = base()[:-1] + ', "amount": -1}'
    assert reasons(spark, [("card-1", base() + " trailing", T0_MS), ("card-1", last_wins, T0_MS)]) == [None, "amount <= 0"]


def test_missing_field_precedence(spark):
    v = base(city=KeyError, amount=-1)
    null_status = base(status=None)
    assert reasons(spark, [("card-1", v, T0_MS), ("card-1", null_status, T0_MS)]) == [
        "champ requis manquant: city", "champ requis manquant: status"]


def test_present_values_of_any_type(spark):
    # '' and arrays count as present; an array's text is ''
    assert reasons(spark, [("card-1", base(city=""), T0_MS), ("card-1", base(category=[1]), T0_MS)]) == [None, None]


def test_key_checks(spark):
    assert reasons(spark, [(None, base(), T0_MS), ("card-1 ", base(), T0_MS), ("CARD-1", base(), T0_MS)]) == [
        "cle Kafka absente (attendu card_id)", "cle Kafka != card_id", "cle Kafka != card_id"]


def test_integer_card_id_text(spark):
    assert reasons(spark, [("5", base(card_id=5), T0_MS)]) == [None]


@pytest.mark.parametrize("amount,reason", [
    ("57.9", "amount: type invalide"), (True, "amount: type invalide"), (0, "amount <= 0"),
    (-1, "amount <= 0"), (5, None), (1e9, None),
])
def test_amount(spark, amount, reason):
    assert reasons(spark, [("card-1", base(amount=amount), T0_MS)]) == [reason]


@pytest.mark.parametrize("changes,reason", [
    ({"currency": "eur"}, "currency inconnue: eur"),
    ({"currency": 5}, "currency inconnue: 5"),
    ({"status": "PENDING"}, "status inconnu: PENDING"),
    ({"lat": "48.85"}, "lat/lon: type invalide"),
    ({"lat": 90.0001}, "lat hors bornes"),
    ({"lat": -90}, None),
    ({"lon": 180}, None),
    ({"lon": -180.5}, "lon hors bornes"),
    ({"extra": {"nested": 1}}, None),
    ({"city": "zzz-unknown"}, None),
])
def test_field_values(spark, changes, reason):
    assert reasons(spark, [("card-1", base(**changes), T0_MS)]) == [reason]


@pytest.mark.parametrize("ts,ok", [
    ("2026-07-16T10:00:00Z", True), ("2026-07-16T10:00:00.123456789Z", True), ("2026-07-16t10:00:00z", True),
    ("2026-07-16T10:00:00+02:00", True), ("2026-07-16T10:00:00-02:30:15", True),
    ("2026-07-16", False), ("2026-07-16T10:00:00", False), ("2026-07-16 10:00:00Z", False),
    ("2026-02-30T00:00:00Z", False), ("2026-07-16T10:00:00+0200", False), ("16/07/2026 10:00", False),
    ("2026-07-16T10:00:00Z\n", False), (" 2026-07-16T10:00:00Z", False),
])
def test_timestamp(spark, ts, ok):
    assert reasons(spark, [("card-1", base(timestamp=ts), T0_MS)]) == [None if ok else "timestamp non ISO-8601"]


def test_event_ts_applies_offset_and_truncates(spark):
    v = base(timestamp="2026-07-16T12:00:00.9999+02:00")
    valid = V.valid_transactions(V.checked_messages(envelopes(spark, [("card-1", v, T0_MS)])))
    assert valid.selectExpr("unix_millis(event_ts) - unix_millis(timestamp'2026-07-16T10:00:00Z') as ms").first().ms == 999


def test_routes_partition_the_input(spark, data_dir):
    from cardpulse.sources.tables import tx_records

    chk = V.checked_messages(tx_records(spark, f"{data_dir}/sf0.001"))
    total = chk.count()
    assert V.valid_transactions(chk).count() + V.dead_letters(chk).count() == total
    assert V.ingest_routes(chk).select("partition", "offset").distinct().count() == total


def test_plan_parses_once(spark):
    recs = [("card-1", base(), T0_MS)]
    plan = V.valid_transactions(V.checked_messages(envelopes(spark, recs)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
