"""Command line for the main jobs.

    eventlens archive-job  --data DIR --out DIR        profiles of the typed archive, CSV exports
    eventlens lines-job    --data DIR --out DIR        profiles of raw export lines, invalid lines quarantined
    eventlens files-job    --path PATH --out DIR       the same from a plain export file or a folder of them; --strict fails on bad lines
    eventlens stream-job   --landing DIR --work DIR    the profile job over delivered files as a stream; --path PATH takes plain
                                                       export files instead, --lag DAYS holds the watermark back
    eventlens report NAME  --data DIR --out DIR        any archive report, written as Parquet

The Spark session comes from the environment (spark-submit, or a local
session); intermediate tables go under its ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from eventlens.plans import jobs, reports
from eventlens.streaming import jobs as stream_jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("archive-job", "lines-job"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
    p = sub.add_parser("files-job")
    p.add_argument("--path", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--strict", action="store_true")
    p = sub.add_parser("stream-job")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing")
    source.add_argument("--path")
    p.add_argument("--work", required=True)
    p.add_argument("--lag", type=int, default=0)
    p = sub.add_parser("report")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"eventlens {args.command}").getOrCreate()
    if args.command == "archive-job":
        jobs.archive_profile_job(spark, args.data, args.out)
    elif args.command == "lines-job":
        jobs.profile_job_quarantine(spark, args.data, args.out)
    elif args.command == "files-job":
        jobs.export_path_profile_job(spark, args.path, args.out, args.strict)
    elif args.command == "stream-job":
        if args.path:
            stream_jobs.stream_path_profile_job(spark, args.path, args.work, args.lag)
        else:
            stream_jobs.stream_profile_job(spark, args.landing, args.work, args.lag)
    else:
        report = getattr(reports, args.name.replace("-", "_"), None)
        if report is None or not callable(report):
            parser.error(f"unknown report {args.name}")
        report(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
