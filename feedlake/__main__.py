"""Run one feedlake job and write its result as a Parquet table.

Usage (local or through spark-submit)::

    python -m feedlake JOB TABLES_DIR OUTPUT [--opt name=value ...]

``JOB`` is a function of :mod:`feedlake.jobs`, ``TABLES_DIR`` the folder of
the feed's tables and ``OUTPUT`` where the job's result is written.
Options are passed to the job as keyword arguments; ``run_dates`` and
``list_dates`` take comma-separated dates. With ``--listing-url`` and
``--download-url``, jobs that download ask that live portal instead of the
captured tables; the access key is read from the environment variable
``PORTAL_KEY`` of each executor.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os

from pyspark.sql import SparkSession

from feedlake import jobs
from feedlake.sources.portal import HttpPortal

LIST_OPTIONS = ("run_dates", "list_dates")


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _portal_key() -> str | None:
    return os.environ.get("PORTAL_KEY")


def _options(pairs: list[str]) -> dict:
    options = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name in LIST_OPTIONS:
            options[name] = [dt.date.fromisoformat(v) for v in value.split(",") if v]
        elif name == "max_rounds":
            options[name] = int(value)
        else:
            options[name] = value
    return options


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--opt", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--listing-url", help="live portal: where a day's listing is asked for")
    parser.add_argument("--download-url", help="live portal: where files are downloaded")
    args = parser.parse_args(argv)
    options = _options(args.opt)
    if args.listing_url or args.download_url:
        if not (args.listing_url and args.download_url):
            parser.error("--listing-url and --download-url go together")
        if "portal" not in inspect.signature(getattr(jobs, args.job)).parameters:
            parser.error(f"{args.job} does not download")
        options["portal"] = HttpPortal(args.listing_url, args.download_url, key_provider=_portal_key)
    spark = SparkSession.builder.appName(f"feedlake {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
