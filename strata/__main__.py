"""Run a job from the command line.

    python -m strata customer_raw_to_staging /data/warehouse --run-ts "2024-04-01 00:00:00" --out /data/out/history
    python -m strata job_spec_validation /data/warehouse --show 50

The job is any public function of :mod:`strata.jobs`; its result is written as
Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from strata import jobs


def available() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__
        and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]
        and inspect.signature(f).return_annotation in ("DataFrame", DataFrame)
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description="Run a warehouse job over a folder of tables.")
    parser.add_argument("job", choices=available())
    parser.add_argument("folder", help="folder holding the warehouse tables as <name>.parquet")
    parser.add_argument("--run-ts", help="run time, UTC, whole seconds")
    parser.add_argument("--as-of", help="as-of time for point-in-time jobs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.run_ts and "run_ts" in params:
        kwargs["run_ts"] = args.run_ts
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.folder, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
