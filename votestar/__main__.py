"""Run one job from the command line and store its result.

    python -m votestar JOB TABLES_DIR OUTPUT [--format parquet|csv] [--set NAME=VALUE ...]
    spark-submit --py-files votestar.zip --conf spark.checkpoint.dir=hdfs:///shared/ck \\
        votestar/__main__.py candidate_mart_build hdfs:///landing/elections hdfs:///out/fact

``JOB`` is any public job function of ``votestar.plans`` or
``votestar.streaming.votes`` taking a session and the tables' folder;
``--list`` prints them.  ``--set`` gives a job's further parameters, such as
``--set year=2010 --set office=6``.  The result is written to a new folder (an existing
one is an error, never replaced).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    from votestar.plans import (audits, builder, codebook, estimates, growing_fact, joined, loading, mart, members,
                                municipal_mart, party_mart, people, quality, races, regional, results, stored_totals)
    from votestar.streaming import votes
    jobs = {}
    for module in (audits, builder, codebook, estimates, growing_fact, joined, loading, mart, members, municipal_mart,
                   party_mart, people, quality, races, regional, results, stored_totals, votes):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def job_parameters(job, settings: list[str]) -> dict:
    """``NAME=VALUE`` settings as arguments of ``job``, each of its default's
    type; a list's values are parted by commas.  Raises ``ValueError`` for a
    name that the job doesn't have or a value that doesn't fit."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    given = {}
    for name, equals, value in (setting.partition("=") for setting in settings):
        if not equals or name not in known:
            raise ValueError(f"no parameter {name!r}; the job has {', '.join(known) or 'none'}")
        default = known[name].default
        if isinstance(default, tuple):
            given[name] = tuple(value.split(","))
        else:
            given[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return given


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="votestar", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see --list")
    try:
        parameters = job_parameters(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    # Batch runs serve no web UI.
    spark = (SparkSession.builder.appName(f"votestar {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = jobs[args.job](spark, args.tables_dir, **parameters)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.options(header=True, quote='"', escape='"').csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
