"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m deckhand list
    python -m deckhand run buyer_affinity_by_gmv --root /data/marketplace --out /out/affinity
"""

from __future__ import annotations

import argparse

from deckhand.catalog import JOBS, by_name


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="deckhand")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job with its default parameters")
    run.add_argument("job", choices=sorted(j.name for j in JOBS))
    run.add_argument("--root", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    run.add_argument("--driver-memory", default=None,
                     help="driver heap for a local master, e.g. 8g (local mode runs in it)")
    args = parser.parse_args(argv)

    if args.command == "list":
        for job in JOBS:
            print(job.name)
        return

    from pyspark.sql import SparkSession

    from deckhand.session import build_session

    spark = (build_session(args.master, driver_memory=args.driver_memory) if args.master
             else SparkSession.builder.getOrCreate())
    by_name()[args.job].run(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
