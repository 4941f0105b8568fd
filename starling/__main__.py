"""Command line: ``python -m starling <job> <source_dir> [--show N] [--out PATH]``.

Runs one job over a folder of staged tables and prints (or writes) its result.
"""

from __future__ import annotations

import argparse

from starling.plans.catalog import jobs
from starling.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="starling")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master)
    result = jobs()[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
