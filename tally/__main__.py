"""Run one report job from the shell.

    python -m tally <job> <table-folder> [--out PATH] [--format csv|parquet]
                    [--as-of YYYY-MM-DD] [--extracts CSV_FOLDER]
                    [--master local[*]] [--checkpoint-dir SHARED_FOLDER]

Reports that have a CSV form of their own are written in it, ages are taken on
the date of ``--as-of`` where a job has one (today if not given), and without
``--out`` the first rows are printed. ``--extracts`` names the folder of CSV files
for the job that reads them. ``python -m tally --list``
lists the jobs. Jobs that checkpoint or stage tables write under the shared
folder named by ``spark.checkpoint.dir`` (or ``--checkpoint-dir``); only a
local master falls back to a fresh temporary folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
import tempfile

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tally.jobs import JOBS
from tally.session import apply_scale_settings
from tally.sources.csv import write_csv


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--as-of", type=lambda v: dt.date.today() if v == "today" else dt.date.fromisoformat(v))
    parser.add_argument("--extracts")
    parser.add_argument("--keep-settings", action="store_true",
                        help="keep the session's shuffle and split settings instead of sizing them to the input")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"unknown job or missing folder; jobs: {', '.join(sorted(JOBS))}")
    builder = SparkSession.builder.appName(f"tally-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    # Settings from spark-defaults and spark-submit; a running session does not take this one.
    configured = SparkConf()
    shared = args.checkpoint_dir or configured.get("spark.checkpoint.dir")
    if not shared:
        if not (args.master or configured.get("spark.master", "local[*]")).startswith("local"):
            parser.error("set spark.checkpoint.dir or --checkpoint-dir to a folder every executor can reach")
        shared = tempfile.mkdtemp(prefix="tally-checkpoints-")
    spark = builder.config("spark.checkpoint.dir", shared).getOrCreate()
    if not args.keep_settings:
        apply_scale_settings(spark, args.folder)
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    options = {name: value for name, value in (("as_of", args.as_of), ("extracts", args.extracts)) if value}
    if "as_of" in accepted:
        options.setdefault("as_of", dt.date.today())
    if args.out and args.format == "csv" and "out" in accepted:
        options["out"] = args.out
    if unknown := options.keys() - accepted.keys():
        parser.error(f"{args.job} takes no {', '.join(unknown)}")
    df = job(spark, args.folder, **options)
    if "out" in options:
        pass  # the job has written its report
    elif args.out:
        if args.format == "csv":
            write_csv(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(40, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
