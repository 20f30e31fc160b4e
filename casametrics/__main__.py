"""Run one job from the command line.

    python -m casametrics market_summary /data/staged [--output /data/out/summary] [--show 20]

With ``--output`` the result is written as Parquet (a new folder; an existing
path is an error), otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse

from casametrics.plans import jobs
from casametrics.session import local_session


def job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                  and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="casametrics", description="Run one property-market job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder with the staged <table>.parquet files")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster is configured")
    args = parser.parse_args(argv)
    spark = local_session(cores=args.cores)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
