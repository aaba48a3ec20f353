"""Run one job from the command line.

    spark-submit --py-files wardbook.zip -m wardbook kpi_summary /data/tables --out /data/results/kpi
    python -m wardbook --list

With ``--out`` the result is written as Parquet (replacing earlier contents);
otherwise up to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from wardbook import jobs


def available() -> dict[str, str]:
    """Job name -> first line of its description, for every (spark, data_dir) job."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"] and len(params) == 2:
            out[name] = (fn.__doc__ or "").strip().splitlines()[0]
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardbook", description="Run an encounter analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the intake tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs_by_name = available()
    if args.list or not args.job:
        for name, doc in sorted(jobs_by_name.items()):
            print(f"{name:32s} {doc}")
        return
    if args.job not in jobs_by_name or not args.data_dir:
        parser.error(f"unknown job or missing data_dir: {args.job}")
    spark = SparkSession.builder.appName(f"wardbook-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
