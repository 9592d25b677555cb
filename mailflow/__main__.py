"""Command line: ``python -m mailflow <command>``.

* ``list``: the job names;
* ``run JOB --tables DIR [--ingested DIR] [--out PATH] [--show N]``: run one job
  over the raw tables in ``DIR``, or over the messages that an earlier ``ingest``
  of them stored, and write it as parquet (or as a text report for jobs
  with a ``line`` column), or print its first rows;
* ``ingest --archive PATH [--tree] --out DIR``: write the messages and rejects tables
  of an archive table, or with ``--tree`` of a directory of message files;
* ``refresh --archive PATH --store DIR``: apply the dates that have landed since the last time.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mailflow.plans import archive, feed, header_values
from mailflow.plans.ingest_job import run_ingest
from mailflow.plans.refresh_job import refresh_store
from mailflow.session import build_session
from mailflow.sources import read_archive


def jobs() -> dict:
    """Every public job of the plan modules, by name."""
    found = {}
    for module in (archive, feed, header_values):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mailflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--ingested")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    ing = sub.add_parser("ingest")
    ing.add_argument("--archive", required=True)
    ing.add_argument("--out", required=True)
    ing.add_argument("--tree", action="store_true")
    ing.add_argument("--master")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--archive", required=True)
    refresh.add_argument("--store", required=True)
    refresh.add_argument("--master")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = build_session(master=args.master)
    if args.command == "ingest":
        print(run_ingest(spark, args.archive, args.out, args.tree))
        return 0
    if args.command == "refresh":
        refresh_store(spark, read_archive(spark, args.archive), args.store).orderBy("landed_date").show(1000)
        return 0
    job = jobs().get(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}; see 'python -m mailflow list'")
    if args.ingested:
        spark.conf.set(archive.INGESTED, args.ingested)
    result = job(spark, args.tables)
    if args.out and result.columns == ["line"]:
        result.write.mode("overwrite").text(args.out)
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
