"""Command line: run one job over a table folder and show or save its result.

    python -m metalstream JOB ROOT [--into FOLDER] [--out PATH] [--show N] [--master URL]

``ROOT`` is a folder of ``<table>.parquet`` datasets. Jobs that write keep their tables and
progress in the folder ``--into`` and continue there on the next run. With ``--out`` the result is written
as Parquet; otherwise the first ``N`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from metalstream.plans import archives, backfill, feed, messages, models, prices, reports, streams, topics

_MODULES = (reports, prices, feed, backfill, archives, messages, topics, streams, models)


def jobs() -> dict:
    """Every public ``job(spark, root, ...)`` function of the plan modules."""
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    p = argparse.ArgumentParser(
        prog="metalstream", description=__doc__.splitlines()[0], epilog="jobs: " + ", ".join(sorted(registry))
    )
    p.add_argument("job", metavar="JOB", choices=sorted(registry), help="job to run (listed below)")
    p.add_argument("root", metavar="ROOT", help="folder of <table>.parquet datasets")
    p.add_argument("--into", help="folder in which a job that writes keeps its tables and progress")
    p.add_argument("--out", help="write the result as Parquet here instead of printing it")
    p.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    p.add_argument("--master", help="Spark master URL; default: a local session")
    args = p.parse_args(argv)
    if args.into and "into" not in inspect.signature(registry[args.job]).parameters:
        p.error(f"{args.job} writes no tables")
    from pyspark.sql import SparkSession

    from metalstream.session import local_session

    spark = SparkSession.builder.master(args.master).getOrCreate() if args.master else local_session()
    df = registry[args.job](spark, args.root, **({"into": args.into} if args.into else {}))
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
