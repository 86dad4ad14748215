"""Run one job from the command line.

    python -m quarry list
    python -m quarry run JOB --data FOLDER [--out FOLDER] [--param name=value ...] [--show N]
    python -m quarry run JOB --text TABLE=FILE [--text TABLE=FILE ...] [--sep ::] ...

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` settings
apply; the web UI is switched off. Parameters are passed to the job function as keyword arguments (integers and floats
are converted); ``--out`` names the folder for the job's reports and tables. Text files given
with ``--text`` are stored as tables first: in the ``--data`` folder, where later runs find them,
or else in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quarry.plans import corpus, heroes, movies, people, posts, purchases, streams, weather
from quarry.sources.sinks import run_folder
from quarry.sources.text_formats import TEXT_READERS, import_text

MODULES = [corpus, heroes, movies, people, posts, purchases, streams, weather]


def jobs() -> dict[str, object]:
    """Every public job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--data", help="folder holding the <table>.parquet datasets")
    run.add_argument("--text", action="append", default=[], help="TABLE=FILE: a text file to store as a table first")
    run.add_argument("--sep", help="field separator of rating and title files, such as ::")
    run.add_argument("--out", help="folder for reports and tables")
    run.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    files = dict(t.split("=", 1) for t in args.text)
    if not (args.data or files):
        parser.error("give --data, --text or both")
    if unknown := sorted(set(files) - set(TEXT_READERS)):
        parser.error(f"no text format for {', '.join(unknown)}; known: {', '.join(TEXT_READERS)}")
    fn = registry[args.job]
    kwargs = dict(p.split("=", 1) for p in args.param)
    kwargs = {k: _value(v) for k, v in kwargs.items()}
    if args.out and "out" in inspect.signature(fn).parameters:
        kwargs["out"] = args.out
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quarry-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    data = args.data or run_folder(spark, "tables")
    import_text(spark, files, data, args.sep)
    df = fn(spark, data, **kwargs)
    if args.show:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
