"""Command line: run a job or a named query.

    python -m snapshot_warehouse load-folder FOLDER WAREHOUSE   delivered CSV files into published dimensions and facts
    python -m snapshot_warehouse audit-folder FOLDER REPORTS    audit delivered CSV files, with a summary per feed
    python -m snapshot_warehouse land FOLDER TABLES_DIR      delivered CSV files into tables
    python -m snapshot_warehouse load TABLES_DIR WAREHOUSE   stage all files, load months due and facts
    python -m snapshot_warehouse audit TABLES_DIR REPORTS    write the audit reports
    python -m snapshot_warehouse QUERY TABLES_DIR            [--output PATH] [--show N] [--master URL]

Jobs on a folder take cells that equal a --null-token (repeatable; by default the
usual ones, such as NA and null) as missing.  Prints the first rows of the result.  With ``--output`` it is written as Parquet
to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from .plans import pipelines, queries
from .session import build_session
from .sources.tables import Warehouse


def _audit(spark: SparkSession, tables_dir: str, reports: str) -> DataFrame:
    w = Warehouse.load(spark, tables_dir)
    return pipelines.audit_keys(spark, w.feed_files, w.return_rows, reports)


#: Jobs that take (spark, source, target).
JOBS = {"land": pipelines.land_files, "load": pipelines.load_warehouse, "audit": _audit,
        "load-folder": pipelines.load_feed_folder, "audit-folder": pipelines.audit_feed_folder}
#: Jobs that read delivered CSV files.
FROM_FILES = ("land", "load-folder", "audit-folder")


def available() -> list[str]:
    """Names of the queries that take (spark, tables_dir)."""
    return sorted(n for n, f in vars(queries).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == queries.__name__
                  and list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="snapshot_warehouse", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("name", choices=[*JOBS, *available()], metavar="NAME")
    p.add_argument("source")
    p.add_argument("target", nargs="?")
    p.add_argument("--null-token", action="append", metavar="TEXT")
    p.add_argument("--output")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--master", default="local[*]")
    args = p.parse_args(argv)
    if (args.name in JOBS) != (args.target is not None):
        p.error("a job takes a source and a target, a query takes the tables only")
    if args.null_token and args.name not in FROM_FILES:
        p.error("--null-token is for jobs that read delivered files")
    spark = build_session(args.master)
    options = {"null_tokens": args.null_token} if args.null_token else {}
    df = JOBS[args.name](spark, args.source, args.target, **options) if args.target else getattr(queries, args.name)(spark, args.source)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
