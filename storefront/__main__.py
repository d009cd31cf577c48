"""Command line: run one job, or the full batch refresh.

    python -m storefront run warehouse.daily_summary /data/raw --show 20
    python -m storefront run reports.session_summary /data/raw --out /data/out/sessions
    python -m storefront refresh /data/raw /data/warehouse

A job is named ``<plans module>.<function>``; every job takes the raw-layer folder.
Results are shown, or written as Parquet to a new folder with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from storefront.session import build_session


def _job(name: str):
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, e.g. warehouse.daily_summary: {name}")
    return getattr(importlib.import_module(f"storefront.plans.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="storefront", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a raw-layer folder")
    run.add_argument("job", help="<plans module>.<function>, e.g. warehouse.daily_summary")
    run.add_argument("base", help="folder holding the raw tables")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    refresh = sub.add_parser("refresh", help="rebuild the whole warehouse into a new folder")
    refresh.add_argument("base", help="folder holding the raw tables")
    refresh.add_argument("out", help="new folder for the warehouse")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)

    spark = build_session("storefront", master=args.master)
    if args.command == "refresh":
        from storefront.plans.pipeline import refresh as run_refresh
        for table, path in run_refresh(spark, args.base, args.out).items():
            print(f"{table}\t{path}")
        return
    result = _job(args.job)(spark, args.base)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
