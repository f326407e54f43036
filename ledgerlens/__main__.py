"""Command line: run one job over a ledger folder.

    python -m ledgerlens ranked_alerts /data/ledger
    python -m ledgerlens compliance_scorecard /data/ledger --out /data/out/scorecard
    python -m ledgerlens day_snapshot /data/ledger --year 2024 --month 3 --day 15
    spark-submit ledgerlens/__main__.py ingest_ledger /data/ledger

The session comes from the environment (``spark-submit`` or a local default).
Results are shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerlens.plans import jobs

PERIOD = ("year", "month", "day")


def job_names() -> list[str]:
    return sorted(
        n
        for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder with ledger_rows, ledger_files, ... as Parquet")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    for name in PERIOD:
        parser.add_argument(f"--{name}", type=int, help=f"the {name} to report on, for jobs that take one")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    period = {k: v for k in PERIOD if (v := getattr(args, k)) is not None}
    if unknown := period.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    spark = SparkSession.builder.appName(f"ledgerlens {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **period)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
