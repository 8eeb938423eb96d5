"""Command line: run one warehouse job over a folder of landed tables.

    python -m starload JOB SOURCE_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet.  ``python -m starload --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from starload.plans import analysis_jobs, change_jobs, dimension_jobs, fact_jobs, line_jobs, reports, staging_jobs, user_jobs
from starload.session import build_session

_MODULES = [reports, staging_jobs, dimension_jobs, line_jobs, fact_jobs, change_jobs, analysis_jobs, user_jobs]


def available_jobs() -> dict:
    """Every public ``(spark, source_dir)`` job function of the job modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            code = getattr(fn, "__code__", None)
            required = code.co_argcount - len(fn.__defaults__ or ()) if code is not None else -1
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and required == 2 and code.co_varnames[:2] == ("spark", "source_dir")):
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starload", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job or missing source folder; one of: {', '.join(jobs)}")
    spark = build_session(args.master, f"starload-{args.job}")
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
