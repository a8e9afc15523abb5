"""Run one job from the command line and store its result as Parquet.

    python -m quarry JOB DATA_DIR --out RESULT_DIR [--master local[8]] [--partitions 8]
    python -m quarry --list

``DATA_DIR`` holds the input tables as ``<table>.parquet``. The same command
works under ``spark-submit`` (the session then comes from the submit settings).
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans import cell_jobs, lookup_jobs, order_jobs, sketch_jobs, text_jobs, traffic_jobs
from quarry.session import build_session

JOB_MODULES = [text_jobs, traffic_jobs, order_jobs, cell_jobs, lookup_jobs, sketch_jobs]


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder for the result as Parquet (must not exist)")
    parser.add_argument("--master")
    parser.add_argument("--partitions", type=int)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(f"quarry-{args.job}", master=args.master, shuffle_partitions=args.partitions)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: result written to {args.out}")
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
