"""Run one job of the query set from the command line.

    python -m joinkeep alternating_refresh /path/to/tables --show 20

The folder holds the input tables as ``<name>.parquet``.  The job's result is
counted and, with ``--show``, its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from joinkeep.plans import queries, timelines, upkeep
from joinkeep.session import get_session


def _jobs() -> dict:
    return {name: fn for module in (queries, timelines, upkeep)
            for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] in (["spark", "sf_dir"], ["spark", "folder"])}


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m joinkeep", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder with the input tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    df = jobs[args.job](spark, args.folder)
    print(f"{args.job}: {df.count()} rows, columns {df.columns}")
    if args.show:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
