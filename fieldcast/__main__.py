"""Run one job: ``python -m fieldcast [JOB] DATA_DIR [--out FOLDER] [--show N]``.

JOB defaults to building the unlabelled daily scoring table. The result is written as
Parquet to ``--out`` when given and its first rows are printed."""

from __future__ import annotations

import argparse
import sys

from fieldcast.jobs import DEFAULT_JOB, JOBS
from fieldcast.session import build_session


def describe(fn) -> str:
    """The first sentence of a job's docstring on one line."""
    text = " ".join((fn.__doc__ or "").split())
    return text.split(". ")[0].rstrip(".") + "." if text else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldcast", description=__doc__)
    parser.add_argument("args", nargs="*", help="[JOB] DATA_DIR")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    ns = parser.parse_args(argv)
    if ns.list:
        for name in sorted(JOBS):
            print(f"{name:36s} {describe(JOBS[name])}")
        return 0
    if len(ns.args) not in (1, 2):
        parser.error("give [JOB] DATA_DIR")
    job, data_dir = (ns.args if len(ns.args) == 2 else [DEFAULT_JOB, ns.args[0]])
    if job not in JOBS:
        parser.error(f"unknown job {job!r}; --list shows the jobs")
    spark = build_session(master=ns.master)
    result = JOBS[job](spark, data_dir)
    if ns.out:
        result.write.mode("errorifexists").parquet(ns.out)
    result.show(ns.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
