"""Run one job: ``python -m sensorwatch JOB FOLDER [--out PATH]``.

FOLDER holds the plant tables (reading_records.parquet, alert_rules.parquet, ...).
With ``--out`` the result is written there as Parquet (the folder must not exist);
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sensorwatch.jobs import all_jobs


def main(argv: list[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="sensorwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder")
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sensorwatch-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
