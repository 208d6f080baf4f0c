"""Values at the edge of what the rules accept."""

from tests.conftest import T0_MS, envelopes, tx

from cardpulse.functions.mathx import round_half_up
from cardpulse.operators import amount, validation
from cardpulse.plans import upserts


def test_tiny_amounts_count_in_the_average(spark):
    records = [("card-t", tx("card-t", f"tx-{i:08x}", amount=1e-11 if i < 5 else 5.0), T0_MS + i) for i in range(6)]
    valid = validation.valid_transactions(validation.checked_messages(envelopes(spark, records)))
    last = amount.card_amount_history(valid).where("offset = 5").first()
    assert abs(last["prior_sum"] - 5e-11) < 1e-20
    assert amount.big_ticket_alerts(valid).count() == 1


def test_versions_are_in_order_of_their_numbers(spark, tmp_path):
    for n, name in enumerate(["v99998", "v99999", "v100000"]):
        spark.createDataFrame([(n,)], "n int").write.parquet(f"{tmp_path}/{name}")
    assert upserts.read_current(spark, str(tmp_path), "n int").first()["n"] == 2
    assert upserts._commit(spark.range(1), str(tmp_path)).endswith("v100001")


def test_large_values_are_not_rounded(spark):
    values = [1e18, 2e30, -1e18, 2.345, None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r[0] for r in rows.orderBy("i").select(round_half_up(rows["x"], 2)).collect()]
    assert got == [1e18, 2e30, -1e18, 2.35, None]
