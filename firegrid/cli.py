"""Run one job over a study folder and store its result as a Parquet table.

    spark-submit firegrid/cli.py build_cell_day_facts s3a://bucket/study s3a://bucket/out/facts
    python -m firegrid.cli --list

The session comes from ``spark-submit`` (or the environment); nothing here
sets a master or tuning options.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    """Every job taking (spark, root), by name."""
    from firegrid.plans import analysis_jobs, detection_jobs, fact_jobs, fact_table, ingest_jobs, runs, weather_jobs
    from firegrid.streaming import jobs as stream_jobs

    jobs = {}
    for module in (fact_jobs, detection_jobs, weather_jobs, analysis_jobs, ingest_jobs, fact_table, runs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "root"] and len(required) == 2:
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder of the study's stored tables")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, root and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"firegrid-{args.job}").getOrCreate()
    jobs[args.job](spark, args.root).write.mode(args.mode).parquet(args.output)
    return 0


if __name__ == "__main__":
    if not __package__:
        # Run as a file (spark-submit firegrid/cli.py): make the package importable.
        import os

        sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
