"""Run one audit job from the command line.

    python -m shift_audit weekly_compliance_report /data/audit --as-of 2024-11-18 --out /reports/weekly
    python -m shift_audit --list

    python -m shift_audit publish_reports_from_folder /data/audit --param workbooks_dir=/exports --param reports_dir=/reports

Jobs that report on the time before a date need ``--as-of``. Without ``--out`` the first rows are printed. ``--param name=value`` passes
any other keyword parameter of the job (repeatable; values of list
parameters are split at commas).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shift_audit import jobs
from shift_audit.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def _value(fn, name: str, text: str):
    """Text as given, or split at commas for a parameter annotated as a list."""
    param = inspect.signature(fn).parameters.get(name)
    annotation = str(param.annotation) if param is not None else ""
    return [v for v in text.split(",") if v] if "list" in annotation else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shift_audit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder with one Parquet dataset per table")
    parser.add_argument("--as-of", dest="as_of", help="reporting date (YYYY-MM-DD)")
    parser.add_argument("--param", action="append", default=[], help="extra job parameter name=value")
    parser.add_argument("--out", help="write the result as Parquet to this folder (replaced)")
    parser.add_argument("--master", help="Spark master; by default what spark-submit or the configuration sets")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    job = found[args.job]
    params = dict(p.split("=", 1) for p in args.param)
    params = {k: _value(job, k, v) for k, v in params.items()}
    if args.as_of:
        params["as_of"] = args.as_of
    needed = inspect.signature(job).parameters
    if "as_of" in needed and "as_of" not in params:
        parser.error(f"{args.job} needs --as-of, the reporting date")
    missing = [n for n, p in list(needed.items())[2:] if p.default is p.empty and n not in params]
    if missing:
        parser.error(f"{args.job} needs " + ", ".join(f"--param {n}=..." for n in missing))
    spark = build_session(master=args.master)
    result = job(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
