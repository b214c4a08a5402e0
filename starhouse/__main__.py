"""Command line: run the warehouse refresh or any query.

    python -m starhouse refresh --source DIR --root WAREHOUSE_ROOT [--run-id ID] [--as-of 2025-01-01]
    python -m starhouse query NAME (--source DIR | --root WAREHOUSE_ROOT) [--as-of 2025-01-01] [--show 20] [--out PATH]

``query`` runs one of the plans (``report_customer``, ``kpi_summary``, ...) over a
folder of extracts, or over the tables that ``refresh`` loaded, and shows its
rows or writes them as Parquet.  ``--as-of`` is for the reports.
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib

PLAN_MODULES = [
    "starhouse.plans.star_queries",
    "starhouse.plans.exploration",
    "starhouse.plans.insights",
    "starhouse.plans.reports",
    "starhouse.plans.quality",
    "starhouse.plans.feed",
    "starhouse.plans.changes",
    "starhouse.plans.outlook",
    "starhouse.plans.warehouse_jobs",
    "starhouse.streaming.ingest",
    "starhouse.streaming.daily",
]


def find_plan(name: str):
    """The plan function called ``name`` (taking spark and a folder of extracts)."""
    for module_name in PLAN_MODULES:
        fn = getattr(importlib.import_module(module_name), name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="raw load, clean load and gold publish")
    refresh.add_argument("--source", required=True)
    refresh.add_argument("--root", required=True)
    refresh.add_argument("--run-id")
    refresh.add_argument("--as-of", default="2025-01-01")
    refresh.add_argument("--load-ts")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    query = sub.add_parser("query", help="run one query over a folder of extracts or a loaded warehouse")
    query.add_argument("name")
    data = query.add_mutually_exclusive_group(required=True)
    data.add_argument("--source")
    data.add_argument("--root")
    query.add_argument("--as-of", type=dt.date.fromisoformat)
    query.add_argument("--show", type=int, default=20)
    query.add_argument("--out")
    args = parser.parse_args(argv)

    from starhouse.session import build_session

    spark = build_session()
    if args.command == "refresh":
        from starhouse.plans import loads
        from starhouse.sources.catalog import LayeredCatalog

        load_ts = dt.datetime.fromisoformat(args.load_ts) if args.load_ts else dt.datetime.now().replace(microsecond=0)
        result = loads.warehouse_refresh(
            spark, args.source, LayeredCatalog(spark, args.root), dt.date.fromisoformat(args.as_of), load_ts,
            run_id=args.run_id, source_format=args.format,
        )
        result.show(50, truncate=False)
    else:
        source = args.source
        if args.root:
            from starhouse.sources.catalog import LayeredCatalog

            source = LayeredCatalog(spark, args.root)
        df = find_plan(args.name)(spark, source, **({"as_of": args.as_of} if args.as_of else {}))
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
