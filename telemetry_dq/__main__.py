"""Run one job from the command line.

    python -m telemetry_dq <job> <data_dir> [--as-of YYYY-MM-DD] [--out PATH] [--show N]

``<job>`` is a function name of ``telemetry_dq.plans.jobs`` or ``telemetry_dq.streaming.jobs``.
With ``--out`` the result is written there as Parquet; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from telemetry_dq.plans import jobs
from telemetry_dq.session import build_session
from telemetry_dq.streaming import jobs as stream_jobs


def find_job(name: str):
    for module in (jobs, stream_jobs):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m telemetry_dq")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    fn = find_job(args.job)
    spark = build_session(args.master)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.data_dir, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
