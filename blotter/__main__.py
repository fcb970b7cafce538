"""Command line.

``python -m blotter refresh --data DIR [--out DIR]`` runs the whole
pipeline and writes every result; ``python -m blotter run NAME --data DIR
[--out DIR]`` runs one named job and shows or writes its result;
``python -m blotter list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from blotter.plans import feed_history, hotspots, planning, profiles, reports, spatial, stages, streams
from blotter.plans.refresh import run_refresh
from blotter.session import build_session, new_run_dir

JOB_MODULES = (stages, profiles, reports, feed_history, spatial, planning, hotspots, streams)


def named_jobs() -> dict:
    """Every public ``(spark, data_dir)`` job in the plan modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name != "tables_for"
                    and params[:2] == ["spark", "data_dir"]):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter", description="Incident analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="run the whole pipeline and write every result")
    run = sub.add_parser("run", help="run one named job")
    run.add_argument("name", help="job name, see `list`")
    sub.add_parser("list", help="list the named jobs")
    for p in (refresh, run):
        p.add_argument("--data", required=True, help="folder holding the feed tables")
        p.add_argument("--out", help="output folder (refresh default: a new folder under spark.checkpoint.dir)")
        p.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(named_jobs())))
        return
    spark = build_session(master=args.master)
    if args.command == "refresh":
        out = args.out or new_run_dir(spark, "refresh")
        run_refresh(spark, args.data, out).show(200, truncate=False)
        return
    result = named_jobs()[args.name](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
