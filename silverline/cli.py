"""Command line: run one job over a folder of landed tables.

    python -m silverline list
    python -m silverline run <job> <data_dir> [--out PATH] [--show N] [--built PATH] [--target PATH]

Jobs are the ``*_job`` functions of the plan and source modules; their
names drop the suffix (``daily_ticket_metrics``, ``staff_golden_record``).
With ``--out`` the result is written as Parquet, otherwise rows are shown.
``--target`` names the folder that a job keeps its stored tables in, and
``--built`` the folder of a daily build that a dashboard report reads.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = (
    "silverline.plans.staff", "silverline.plans.tickets", "silverline.plans.crm", "silverline.plans.hr",
    "silverline.plans.people", "silverline.plans.groups", "silverline.plans.reports", "silverline.plans.checks",
    "silverline.plans.catalog", "silverline.plans.builds", "silverline.plans.history", "silverline.plans.publish",
    "silverline.plans.ticket_loads", "silverline.plans.reconcile", "silverline.plans.accounts", "silverline.plans.payloads",
    "silverline.plans.support_profiles", "silverline.plans.organization", "silverline.plans.demand", "silverline.plans.resumable",
    "silverline.sources.pages",
)


def available_jobs() -> dict:
    """Job name -> function of (spark, data_dir)."""
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == name:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="silverline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--target", help="folder of the job's stored tables")
    run.add_argument("--built", help="folder of a daily build to report on")
    run.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            summary = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    folders = {name: path for name, path in (("target", args.target), ("built", args.built)) if path}
    unknown = sorted(set(folders) - set(inspect.signature(jobs[args.job]).parameters))
    if unknown:
        parser.error(f"{args.job} takes no --{unknown[0]}")
    from silverline.session import build_session

    spark = build_session(f"silverline-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data_dir, **folders)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
