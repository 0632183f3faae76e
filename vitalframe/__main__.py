"""Run one job from the command line.

    python -m vitalframe --list
    python -m vitalframe clinical_risk_profile /data/clinic \\
        --output /data/analytics/clinical_risk_profile

The master and resources come from the usual Spark settings (spark-defaults.conf
or PYSPARK_SUBMIT_ARGS).

The job's DataFrame is written as Parquet to ``--output`` (replacing it), or
its first rows are shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .queries import analysis, builds, checks, ingest, models, reports, streams

MODULES = (models, reports, checks, ingest, builds, streams, analysis)


def jobs() -> dict[str, object]:
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "source_dir"]
                        and all(p.default is not p.empty for p in params[2:])
                        and sig.return_annotation in ("DataFrame", "'DataFrame'"))
            if runnable:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitalframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir")
    from .session import build_session

    spark = build_session()
    df = registry[args.job](spark, args.source_dir)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
