"""Command line: run one query over a folder of tables and write its result.

    python -m posada list
    python -m posada run revenue_by_hotel --tables /data/hotel --out /lake/revenue --format parquet
    python -m posada build-warehouse --tables /data/hotel --out /warehouse
"""

from __future__ import annotations

import argparse
import inspect

from posada.plans import jobs
from posada.plans.warehouse import build_warehouse
from posada.session import build_session
from posada.sinks.files import sink_csv


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="posada")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run a query and write its result")
    run.add_argument("query")
    run.add_argument("--tables", required=True, help="folder with one Parquet file per raw table")
    run.add_argument("--out", required=True, help="output location")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None)
    build = sub.add_parser("build-warehouse", help="load every raw table once into a warehouse folder")
    build.add_argument("--tables", required=True)
    build.add_argument("--out", required=True)
    build.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return
    spark = build_session(args.master)
    if args.command == "build-warehouse":
        for name, n in build_warehouse(spark, args.tables, args.out).items():
            print(f"{name}\t{n}")
        return
    result = queries[args.query](spark, args.tables)
    if args.format == "csv":
        sink_csv(result, args.out)
    else:
        result.write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
