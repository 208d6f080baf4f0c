"""The running monitor against the batch monitor. All payments are made up."""

import json

import pytest
from pyspark.sql import functions as F

from cardpulse.operators import alerts as A
from cardpulse.plans.pipeline import keyed_records, run_monitor
from cardpulse.streaming import monitor as MO
from cardpulse.streaming.sources import append_records, file_envelopes
from tests.conftest import NEW_YORK, PARIS, T0_MS, envelopes, tx

S, MIN = 1000, 60_000


def payments(spark):
    """Two partitions of half an hour. Both have bursts with re-sent copies,
    late rows and declined payments at one merchant."""
    recs = []
    for part in (0, 1):
        for minute in range(30):
            card = f"card-{part}-{minute % 3}"
            for i in range(6 if minute % 5 == 0 else 2):
                ms = T0_MS + minute * MIN + i * 7 * S
                city, amount = (NEW_YORK if minute == 7 and i else PARIS), (900.0 if minute == 21 else 12.5)
                status = "DECLINED" if i % 2 else "APPROVED"
                value = tx(card, f"tx-{minute}-{i % 5}", amount, city, ms, status, merchant=f"mch-{minute % 2}")
                recs.append((card, value, ms, part))
            if minute % 6 == 5:  # one arrives long after its window, one just in time
                recs += [(card, tx(card, f"tx-late-{minute}-{back}", ts_ms=ms), ms - back * MIN, part) for back in (9, 1)]
        recs.append(("card-bad", "{", T0_MS + 30 * MIN, part))
    return envelopes(spark, recs)


def catalog(spark):
    def entry(m, name):
        return json.dumps({"merchant_id": m, "name": name, "category": "MODE", "city": "Paris"})

    recs = [("mch-0", entry("mch-0", "Old"), T0_MS), ("mch-1", entry("mch-1", "One"), T0_MS),
            ("mch-0", entry("mch-0", "New"), T0_MS + 11 * MIN), ("mch-1", None, T0_MS + 16 * MIN)]
    return envelopes(spark, recs, topic="merchant.catalog")


def bag(df):
    return sorted((r.output, r.record_key or "", json.dumps(json.loads(r.payload), sort_keys=True)) for r in df.collect())


@pytest.fixture(scope="module")
def batch(spark):
    out = run_monitor(payments(spark), catalog(spark))
    return bag(keyed_records(out)), {r.type: r["count"] for r in A.alert_summary(out.feed()).collect()}


def test_partition_far_ahead_and_late_catalogue(spark, batch, tmp_path):
    """Partition 1 is read to its end before partition 0 begins, and the
    catalogue's later records come last."""
    rows, names = payments(spark), catalog(spark)
    first = F.col("offset") < 45
    steps = [(rows.where("partition = 1"), names.where("offset < 2")), (rows.where((F.col("partition") == 0) & first), None),
             (rows.where((F.col("partition") == 0) & ~first), names.where("offset >= 2"))]
    last = None
    for more, records in steps:
        append_records(more, f"{tmp_path}/tx")
        if records is not None:
            append_records(records, f"{tmp_path}/merchants")
        monitor = MO.Monitor(spark, f"{tmp_path}/out")
        monitor.start(file_envelopes(spark, f"{tmp_path}/tx/*"), file_envelopes(spark, f"{tmp_path}/merchants/*"))
        monitor.catch_up()
        monitor.stop()
        counts = {r.type: r["count"] for r in monitor.alert_counts().collect()}
        stored = {r.type: r["count"] for r in A.alert_summary(monitor.tables().feed()).collect()}
        assert counts == stored and counts != last
        last = counts
    found = bag(keyed_records(monitor.tables()))
    assert found == batch[0] and last == batch[1]

    # a batch that is delivered again changes nothing
    valid = monitor.messages().where("reason is null")
    monitor.velocity.update(valid, 0)
    monitor.merchants.update(valid, 0, None)
    assert bag(keyed_records(monitor.tables())) == found
    assert {r.type: r["count"] for r in monitor.alert_counts().collect()} == last


def test_half_written_batch_is_replaced(spark, tmp_path):
    from cardpulse.streaming.tables import BatchTable

    table = BatchTable(spark, str(tmp_path), "k string, n long")
    assert table.read().count() == 0
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int"), 0)
    spark.createDataFrame([("a", 7, 1)], "k string, n long, batch_id long").write.parquet(f"{tmp_path}/{1:012d}-broken")
    (tmp_path / f"{1:012d}-broken" / "_SUCCESS").unlink()
    assert table.read().count() == 2
    for _ in range(2):
        table.write(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    assert sorted(map(tuple, table.read().collect())) == [("a", 1, 0), ("a", 2, 1), ("b", 1, 0)]
    assert sorted(map(tuple, table.latest(["k"]).collect())) == [("a", 2), ("b", 1)]
    assert sorted(map(tuple, table.latest(["k"], upto=0).collect())) == [("a", 1), ("b", 1)]
