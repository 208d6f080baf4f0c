"""Run one job and write its result as Parquet.

    python -m cardpulse <job> <tables folder> <output folder>
    python -m cardpulse monitor <tables folder> <output folder>

``monitor`` writes the five keyed outputs (partitioned by output) and the
alert counts. The session comes from ``spark-submit`` or, when run directly,
a local one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardpulse.plans import jobs, pipeline
from cardpulse.session import configure, local_session
from cardpulse.sources import tables as S


def job_names() -> list[str]:
    return sorted(
        n for n, f in vars(jobs).items()
        if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__
        and n not in {"checked", "valid", "valid_table", "deduplicated", "decoded_merchants"}
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="'monitor' or one of: " + ", ".join(job_names()))
    parser.add_argument("tables", help="folder with tx_records.parquet, merchant_records.parquet, ...")
    parser.add_argument("output", help="folder to write the result to")
    args = parser.parse_args(argv)
    active = SparkSession.getActiveSession()
    spark = configure(active) if active is not None else local_session()
    if args.job == "monitor":
        out = pipeline.run_monitor(S.tx_records(spark, args.tables), S.merchant_records(spark, args.tables))
        pipeline.write_outputs(out, args.output)
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}")
    getattr(jobs, args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
