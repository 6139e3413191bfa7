"""Run one job from the command line: ``python -m sapor JOB TABLES_DIR [--out FOLDER] [--show N]``.

JOB is the name of a function in ``sapor.jobs.feed``, ``sapor.jobs.catalog`` or
``sapor.jobs.sheets``. The result is written as Parquet to ``--out`` when given,
else its first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from sapor.jobs import catalog, feed, sheets


def _job(name: str):
    for module in (feed, catalog, sheets):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sapor", description="Run one sapor job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    from sapor.session import local_session

    spark = local_session()
    df = _job(args.job)(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
