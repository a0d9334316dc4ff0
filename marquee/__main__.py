"""Run one job over a catalogue folder from the command line.

    python -m marquee top_genres_by_rating /data/catalogue --output /out/top_genres
    python -m marquee catalog_refresh /data/catalogue --store /shared/run-1

Jobs are the functions of :mod:`marquee.runs`. The result is written as Parquet
to ``--output`` (replacing it), or shown when no output is given. ``--store``
is the folder stored jobs keep their tables in.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marquee import runs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if fn.__module__ == runs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description="Run one catalogue job.")
    parser.add_argument("job", metavar="job", choices=job_names(), help="one of: " + ", ".join(job_names()))
    parser.add_argument("folder", help="folder holding the raw tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--store", help="folder for the tables a stored job keeps")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--format", choices=("parquet", "tsv"), help="format of the raw tables, for stored batch jobs")
    args = parser.parse_args(argv)
    takes = inspect.signature(getattr(runs, args.job)).parameters
    options = {"out": args.store, "file_format": args.format}
    options = {name: value for name, value in options.items() if value}
    if unused := [name for name in options if name not in takes]:
        parser.error(f"{args.job} does not take {' or '.join('--store' if n == 'out' else '--format' for n in unused)}")

    spark = SparkSession.builder.appName(f"marquee-{args.job}").getOrCreate()
    result = getattr(runs, args.job)(spark, args.folder, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
