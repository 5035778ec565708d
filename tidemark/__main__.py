"""Run one job as a standalone Spark application.

    spark-submit --py-files tidemark.zip -m tidemark <job> <data_dir> <output_dir> [--format parquet]
    python -m tidemark <job> <data_dir> <output_dir>

``data_dir`` holds the feed tables (``readings.parquet`` and so on);
the job's result is written as a table to ``output_dir``. Without a job name
the default job, the running word count, is run. ``python -m tidemark --list``
prints the available jobs.
"""

from __future__ import annotations

import argparse
import sys

from tidemark.plans import catalog
from tidemark.session import build_session

DEFAULT_JOB = "running_word_count"


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", default=DEFAULT_JOB)
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)

    jobs = catalog.JOBS
    if args.list:
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:34s} {summary}")
        return 0
    if args.job not in jobs and args.data_dir and not args.output_dir:
        # Two folders without a job name: the default job over the first into the second.
        args.job, args.data_dir, args.output_dir = DEFAULT_JOB, args.job, args.data_dir
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir or not args.output_dir:
        parser.error("data_dir and output_dir are required")
    spark = build_session(args.master, app_name=f"tidemark-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
