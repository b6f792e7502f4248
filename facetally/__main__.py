"""Run one job over a folder of tables and write its result.

    python -m facetally <job> <tables folder> <output folder> [--format parquet|json|text]

``<job>`` is any job of ``facetally.plans`` (for example ``emotion_windows``,
``stream_emotion_windows``, ``image_report`` or ``count_words``); ``--list`` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from facetally.plans import analytics, image_table, ingest, stored, streams, topic, window_table

MODULES = (topic, image_table, window_table, analytics, ingest, stored, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="facetally", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "text"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:32} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in available or not args.folder or not args.out:
        parser.error("give a known job, a tables folder and an output folder (see --list)")
    spark = SparkSession.builder.appName(f"facetally-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
