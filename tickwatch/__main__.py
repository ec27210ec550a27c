"""Command line: run one named query over a table root.

    python -m tickwatch QUERY ROOT [--show N] [--output PATH] [--checkpoint-dir DIR] [--master URL]

``--output`` writes the result as Parquet to a new PATH; otherwise the
first ``--show`` rows are printed. ``--checkpoint-dir`` sets
``spark.checkpoint.dir`` for queries that write (refresh, ingest, model
builds) when the session does not already name one.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tickwatch import queries
from tickwatch.session import build_session


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickwatch", description="Run a named tickwatch query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("root", help="folder holding the landing tables and topic log")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session("tickwatch-cli", master=args.master)
    if args.checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
    df = getattr(queries, args.query)(spark, args.root)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
