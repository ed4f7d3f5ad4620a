"""Run one job from the command line and write its result.

    python -m fleetscope list
    python -m fleetscope JOB BASE_DIR OUT_PATH [--format parquet|csv|show] [--checkpoint-dir DIR]

JOB is the name of a job in ``fleetscope.plans`` (for example
``activity_top_report``); BASE_DIR holds the stored tables; the result is
written to OUT_PATH, or printed with ``--format show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import fleetscope.plans


def available_jobs() -> dict:
    """Every function of (spark, base_dir) in the plans modules, by name."""
    jobs = {}
    for mod in pkgutil.iter_modules(fleetscope.plans.__path__):
        module = importlib.import_module(f"fleetscope.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and required == ["spark", "base_dir"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetscope", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for staged data")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs or not args.base_dir or (args.format != "show" and not args.out_path):
        parser.print_usage(sys.stderr)
        return 2
    from fleetscope.session import build_session

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, conf=conf)
    result = jobs[args.job](spark, args.base_dir)
    if args.format == "show":
        result.show(50, truncate=False)
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", "true").csv(args.out_path)
    else:
        result.write.mode("overwrite").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
