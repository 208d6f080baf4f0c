"""Every message's reason against a plain-Python statement of the checks."""

import json
import math
import os
import re
from datetime import datetime

import pytest

from cardpulse.operators import validation as V
from cardpulse.sources.tables import tx_records

FIELDS = ["tx_id", "card_id", "merchant_id", "merchant_name", "category", "amount",
          "currency", "city", "lat", "lon", "status", "timestamp"]
ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{0,9})?(Z|[+-](\d{2}):(\d{2})(?::(\d{2}))?)")


def _reject(_):
    raise ValueError("constant")


DECODER = json.JSONDecoder(parse_constant=_reject)


def parse(value):
    if value is None:
        return None
    text = value.lstrip(" \t\n\r")
    try:
        obj, _ = DECODER.raw_decode(text)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (list, dict)):
        return ""
    if isinstance(v, int):
        return str(v)
    return v if isinstance(v, str) else None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def instant_ok(t):
    if not isinstance(t, str):
        return False
    m = ISO.fullmatch(t.upper())
    if not m:
        return False
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        datetime(y, mo, d, h, mi, s)
    except ValueError:
        return False
    if m.group(9):
        oh, om, osec = int(m.group(9)), int(m.group(10)), int(m.group(11) or 0)
        if om > 59 or osec > 59 or oh * 3600 + om * 60 + osec > 18 * 3600:
            return False
    return True


def reason(key, value):
    obj = parse(value)
    if obj is None:
        return "JSON illisible"
    for f in FIELDS:
        if obj.get(f) is None:
            return "champ requis manquant: " + f
    if key is None:
        return "cle Kafka absente (attendu card_id)"
    if key != text(obj["card_id"]):
        return "cle Kafka != card_id"
    if not is_number(obj["amount"]):
        return "amount: type invalide"
    if obj["amount"] <= 0:
        return "amount <= 0"
    if text(obj["currency"]) not in ("EUR", "USD", "GBP"):
        return "currency inconnue: " + text(obj["currency"])
    if text(obj["status"]) not in ("APPROVED", "DECLINED"):
        return "status inconnu: " + text(obj["status"])
    if not (is_number(obj["lat"]) and is_number(obj["lon"])):
        return "lat/lon: type invalide"
    if not -90 <= obj["lat"] <= 90 or math.isnan(obj["lat"]):
        return "lat hors bornes"
    if not -180 <= obj["lon"] <= 180:
        return "lon hors bornes"
    if not instant_ok(text(obj["timestamp"])):
        return "timestamp non ISO-8601"
    return None


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_reasons_match_python_statement(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    rows = V.checked_messages(tx_records(spark, root)).select("partition", "offset", "key", "value", "reason").collect()
    wrong = [(r.partition, r.offset, r.reason, reason(r.key, r.value)) for r in rows if r.reason != reason(r.key, r.value)]
    assert wrong == []


def instant_ms(t):
    from datetime import timedelta, timezone

    m = ISO.fullmatch(t.upper())
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:]
    ms = int((frac + "000")[:3])
    base = datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
    if m.group(9):
        sign = -1 if m.group(8)[0] == "-" else 1
        base -= sign * timedelta(hours=int(m.group(9)), minutes=int(m.group(10)), seconds=int(m.group(11) or 0))
    return int(base.timestamp()) * 1000 + ms


def root_of(data_dir, name):
    root = os.path.join(data_dir, name)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), name)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    return root


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_typed_fields_match_python_statement(spark, data_dir, name):
    from pyspark.sql import functions as F

    chk = V.checked_messages(tx_records(spark, root_of(data_dir, name)))
    rows = chk.where("reason is null").select("*", F.unix_millis("event_ts").alias("ms")).collect()
    for r in rows:
        obj = parse(r.value)
        for f in ("tx_id", "card_id", "merchant_id", "merchant_name", "category", "currency", "city", "status", "timestamp"):
            assert r[f] == text(obj[f]), (f, r.value)
        for f in ("amount", "lat", "lon"):
            assert r[f] == float(obj[f]), (f, r.value)
        assert r.ms == instant_ms(obj["timestamp"]), r.value


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_merchant_decode_matches_python_statement(spark, data_dir, name):
    from cardpulse.operators import merchants as M
    from cardpulse.sources.tables import merchant_records

    recs = merchant_records(spark, root_of(data_dir, name))
    raw = {(r.partition, r.offset): r.value for r in recs.collect()}
    for r in M.merchant_record_decode(recs).collect():
        v = raw[(r.partition, r.offset)]
        obj = parse(v)
        status = "deleted" if v is None else ("unreadable" if obj is None else "ok")
        assert r.status == status
        fields = [text(obj.get(f)) for f in ("merchant_id", "name", "category", "city")] if status == "ok" else [None] * 4
        assert [r.merchant_id, r.name, r.category, r.city] == fields
