"""Command line: ``python -m ledgerflow <job> --input FOLDER [--output FOLDER]``.

Runs one job over a folder of input tables. With ``--output`` the result is
written to that new folder (partitioned by ``date`` when it has that column);
otherwise the row count is printed. ``--network`` selects the deployment whose
events are decoded, and ``--table`` the stored table that a job keeps current.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerflow import jobs
from ledgerflow.config import DEFAULT_CONFIG, MAINNET_CONFIG

NETWORKS = {"bundled": DEFAULT_CONFIG, "mainnet": MAINNET_CONFIG}


def available() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def job_options(job, network: str | None, table: str | None) -> dict:
    """Keyword arguments for ``job``; an option that it does not take is refused."""
    given = {"cfg": NETWORKS[network] if network else None, "table": table}
    options = {name: value for name, value in given.items() if value is not None}
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        flags = {"cfg": "--network", "table": "--table"}
        raise ValueError(f"{job.__name__} takes no {', '.join(sorted(flags[name] for name in unknown))}")
    return options


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input")
    parser.add_argument("--output")
    parser.add_argument("--network", choices=sorted(NETWORKS))
    parser.add_argument("--table")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    options = job_options(registry[args.job], args.network, args.table)
    spark = SparkSession.builder.appName(f"ledgerflow-{args.job}").getOrCreate()
    df = registry[args.job](spark, args.input, **options)
    if args.output:
        writer = df.write
        if "date" in df.columns:
            writer = writer.partitionBy("date")
        writer.parquet(args.output)
    else:
        print(df.count())


if __name__ == "__main__":
    main()
