"""Queries against their SQL statement, run by DuckDB over the same table."""

import duckdb

from cardpulse.sources import incidents as IN
from cardpulse.sources import tables as S


def test_incident_log_parse_matches_sql(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        root = f"{data_dir}/{sf}"
        got = sorted(tuple(r) for r in IN.incident_log_parse(S.incident_log(spark, root)).collect())
        con = duckdb.connect()
        con.execute(f"CREATE VIEW incident_log AS SELECT * FROM '{root}/incident_log.parquet'")
        want = sorted(con.execute(IN.INCIDENT_ROWS_SQL).fetchall())
        assert got == want and got
