"""Run one job from the command line.

    python -m ledgerline validation_summary /data/landed --show 20
    python -m ledgerline load_weekday_payments /data/landed --out /data/out/load
    python -m ledgerline user_indicators /data/landed --store /data/tables
    python -m ledgerline validation_summary /data/landed --lo 5008804 --hi 5009178
    python -m ledgerline findings_by_type /data/landed --kind AUSENTE_GCP
    python -m ledgerline validate_exports /data/exports --store /data/tables

The job reads the landed tables under the root folder. Its result is shown
(``--show``) or written as Parquet (``--out``). Spark settings come from
the usual places (spark-submit, spark-defaults); ``--master`` is for local
runs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.plans import applications, drift, ledger, payments, users
from ledgerline.streaming import payments as payment_streams
from ledgerline.streaming import users as user_streams

JOB_MODULES = (applications, payments, ledger, users, drift, payment_streams, user_streams)
# Options that only some jobs take.
JOB_OPTIONS = ("store", "lo", "hi", "kind")


def job_names() -> list[str]:
    return sorted(name for module in JOB_MODULES for name in module.JOBS)


def _is_job(module, name: str) -> bool:
    return name in module.JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding the landed <table>.parquet datasets")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--store", help="folder of lasting tables that the job adds to or replaces in")
    parser.add_argument("--lo", type=int, help="first id of the range to validate")
    parser.add_argument("--hi", type=int, help="last id of the range to validate")
    parser.add_argument("--kind", help="type of findings to list, such as AUSENTE_GCP")
    args = parser.parse_args(argv)
    fn = next(getattr(m, args.job) for m in JOB_MODULES if _is_job(m, args.job))
    options = {k: getattr(args, k) for k in JOB_OPTIONS if getattr(args, k) is not None}
    unknown = options.keys() - inspect.signature(fn).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take --{', --'.join(sorted(unknown))}")

    from ledgerline.session import build_session
    spark = build_session(args.master)
    result = fn(spark, args.root, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
