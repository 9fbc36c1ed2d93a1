"""Run one job from the command line.

    python -m geopulse <job> <data_dir> [--out PATH] [--master local[8]] [--show N]

``job`` is the name of a job function in ``geopulse.plans.queries`` or
``geopulse.plans.streams``.  The result is written as Parquet to ``--out``
(which must not exist yet), or its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from geopulse.plans import queries, streams
from geopulse.session import build_session


def find_job(name: str):
    """The job function called ``name`` (batch jobs first, then streaming jobs)."""
    for module in (queries, streams):
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"no job called {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m geopulse", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master, app_name=f"geopulse-{args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
