"""Running scans, positions, dump replay, catalogue lookups and streaming
against direct definitions."""

import heapq
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import merchants as M
from cardpulse.operators import validation as V
from cardpulse.operators.scan import Running, positions, running
from cardpulse.sources import tables as S
from cardpulse.streaming import jobs as J
from cardpulse.streaming.sources import append_records, file_envelopes
from cardpulse.operators import amount as AM
from cardpulse.operators import travel as T
from tests.conftest import BRUXELLES, NEW_YORK, PARIS, T0_MS, envelopes, tx


def test_running_matches_cumulative(spark):
    rows = [(g, o, v) for g in ("a", "b", None) for o, v in zip(range(0, 60, 3), [5, 1, 9, 2, 2, 7, 3, 8, 1, 4, 6, 0, 2, 9, 5, 5, 1, 3, 7, 2])]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    out = running(df, ["g"], "o", [Running("s", "sum", F.col("v")), Running("m", "max", F.col("v")), Running("n", "count")],
                  inclusive=False, chunk_rows=7).collect()
    got = {(r.g, r.o): (r.s, r.m, r.n) for r in out}
    for g in ("a", "b", None):
        seq = sorted((o, v) for gg, o, v in rows if gg == g)
        for i, (o, _) in enumerate(seq):
            prev = [v for _, v in seq[:i]]
            assert got[(g, o)] == ((sum(prev) if prev else None), (max(prev) if prev else None), len(prev))


def test_positions_are_dense_ranks(spark):
    rows = [(f"g{i % 3}", (i * 7919) % 101, i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, k long, i long").repartition(5)
    got = {r.i: r._pos for r in positions(df, "g", [F.col("k"), F.col("i")]).collect()}
    for g in ("g0", "g1", "g2"):
        ordered = sorted((k, i) for gg, k, i in rows if gg == g)
        assert [got[i] for _, i in ordered] == list(range(len(ordered)))


def test_catalog_as_of_matches_direct_lookup(spark, data_dir):
    dec = M.merchant_record_decode(S.merchant_records(spark, f"{data_dir}/sf0.001"))
    rows = [r for r in dec.where("status != 'unreadable'").select("key", "offset", "status", "name", F.unix_millis("record_ts").alias("t")).collect()]
    times = sorted({r.t for r in rows})
    probes = [(r.key, t) for r in rows[:40] for t in (times[0] - 1, times[len(times) // 2], times[-1] + 1, r.t)]
    left = spark.createDataFrame(probes, "merchant_id string, t long")
    got = {(r.merchant_id, r.t): (r._entry.status, r._entry.name) if r._entry else None
           for r in M.catalog_as_of(left, "merchant_id", "t", M.catalog_changes(dec), bucket_ms=600_000).collect()}
    for k, t in probes:
        cands = [r for r in rows if r.key == k and r.t <= t]
        want = None if not cands else (lambda r: (r.status, r.name))(max(cands, key=lambda r: r.offset))
        assert got[(k, t)] == want


def _stream_case(spark):
    recs = []
    t = T0_MS
    for card, city in (("card-geo", PARIS), ("card-geo", NEW_YORK), ("card-geo", BRUXELLES), ("card-x", PARIS)):
        recs.append((card, tx(card, f"tx-{len(recs)}", city=city, ts_ms=t), t))
        t += 60_000
    for i in range(6):
        recs.append(("card-amt", tx("card-amt", f"tx-a{i}", amount=10.0, ts_ms=t + i), t + i))
    recs.append(("card-amt", tx("card-amt", "tx-big", amount=200.0, ts_ms=t + 10), t + 10))
    recs.append(("card-amt", tx("card-amt", "tx-big2", amount=200.0, ts_ms=t + 11), t + 11))
    recs.append(("card-late", "{bad", t))
    # a burst of six payments in 50 s, one of them re-sent, on a second partition
    for i in range(6):
        ms = t + 60_000 + i * 10_000
        recs.append(("card-fast", tx("card-fast", f"tx-f{i}", ts_ms=ms, status="DECLINED" if i % 2 else "APPROVED"), ms, 1))
    recs.append(("card-fast", tx("card-fast", "tx-f0", ts_ms=t + 61_000), t + 61_000, 1))
    recs.append(("card-end", tx("card-end", "tx-end", ts_ms=t + 20 * 60_000), t + 20 * 60_000, 1))
    return envelopes(spark, recs)


@pytest.mark.parametrize("pieces", [1, 3])
def test_streams_equal_batch_across_restarts(spark, pieces):
    df = _stream_case(spark)
    batch_travel = sorted(map(tuple, T.impossible_travel_alerts(V.valid_transactions(V.checked_messages(df))).collect()))
    batch_amount = sorted(map(tuple, AM.big_ticket_alerts(V.valid_transactions(V.checked_messages(df))).collect()))
    assert len(batch_travel) == 2 and len(batch_amount) == 1
    work = tempfile.mkdtemp(prefix="cardpulse-test-")
    try:
        rows = df.orderBy("offset").collect()
        size = -(-len(rows) // pieces)
        outs = {k: f"{work}/{k}" for k in ("travel", "amount", "ingest")}
        for i in range(pieces):
            part = spark.createDataFrame(rows[i * size:(i + 1) * size], df.schema)
            append_records(part, f"{work}/in")
            src = file_envelopes(spark, f"{work}/in/*")
            J.append_to_table(J.travel_alert_stream(src), outs["travel"])
            J.append_to_table(J.amount_alert_stream(src), outs["amount"])
            J.ingest(src, outs["ingest"])
        assert sorted(map(tuple, spark.read.parquet(f"{outs['travel']}/data").collect())) == batch_travel
        assert sorted(map(tuple, spark.read.parquet(f"{outs['amount']}/data").collect())) == batch_amount
        routes = J.read_batches(spark, outs["ingest"], "routes")
        assert routes.count() == df.count() and routes.where("reason is not null").count() == 1
    finally:
        shutil.rmtree(work)


def test_append_reads_its_records_once(spark, tmp_path):
    df, read = _stream_case(spark), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    append_records(df.mapInPandas(counted, df.schema), f"{tmp_path}/in")
    stored = spark.read.parquet(f"{tmp_path}/in/*")
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, df.select(stored.columns).collect()), key=repr)
    assert read.value == df.count()


@pytest.mark.parametrize("rule, alerts, expected", [
    ("amount", J.amount_alerts, AM.big_ticket_alerts), ("travel", J.travel_alerts, T.impossible_travel_alerts),
])
def test_state_of_many_cards(spark, tmp_path, rule, alerts, expected):
    """Cards keep their own history across restarts, while the number of calls
    follows the shards and not the cards. The payments are made up."""
    recs = []
    for i in range(7):
        for card in range(1500):
            far, ms = i == 5 and card % 3 == 0, T0_MS + i * 60_000
            recs.append((f"card-{card}", tx(f"card-{card}", f"tx-{i}", 900.0 + card if far else 10.0 + card % 7, NEW_YORK if far else PARIS, ms), ms))
    df = envelopes(spark, recs)
    for part in ("offset < 4000", "offset >= 4000"):
        append_records(df.where(part), f"{tmp_path}/in")
        valid = V.valid_transactions(V.checked_messages(file_envelopes(spark, f"{tmp_path}/in/*")))
        query = alerts(valid).writeStream.format("parquet").option("path", f"{tmp_path}/out").option(
            "checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 1024
    found = sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect()))
    assert len(found) >= 500 and found == sorted(map(tuple, expected(V.valid_transactions(V.checked_messages(df))).collect()))


def test_top_k_matches_a_full_sort(spark):
    from cardpulse.operators.scan import top_k

    rows = [(f"h{i % 4}", f"m{(i * 37) % 90:02d}", (i * 7919) % 13) for i in range(400)]
    df = spark.createDataFrame(rows, "h string, m string, n long").dropDuplicates(["h", "m"])
    got = {(r.h, r.rank): (r.m, r.n) for r in top_k(df, ["h"], [F.col("n").desc(), F.col("m").asc()], 5, salt_buckets=7).collect()}
    for h in {r[0] for r in rows}:
        full = sorted({(m, n) for hh, m, n in df.collect() if hh == h}, key=lambda x: (-x[1], x[0]))[:5]
        assert [got[(h, i + 1)] for i in range(len(full))] == full


def test_strict_catalog_decode_fails_on_unreadable(spark):
    # a deliberately truncated record, made up for the test
    recs = envelopes(spark, [("mch-1", '{"merchant_id": "mch-1", "na', T0_MS)], topic="merchant.catalog")
    assert [r.status for r in M.merchant_record_decode(recs).collect()] == ["unreadable"]
    with pytest.raises(Exception):
        M.merchant_record_decode(recs, strict=True).collect()
