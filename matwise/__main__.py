"""Run one declaration job from the command line and write its result as Parquet.

    python -m matwise material_declaration_report /data/catalog /data/out/report_b \\
        --period 2025-01-01 2025-12-31 --countries NL BE
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from matwise.config import DEFAULT_SETTINGS, DeclarationSettings


def job_names() -> list[str]:
    from matwise.plans import jobs

    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and "settings" in inspect.signature(fn).parameters
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m matwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("catalog", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", help="folder the result is written to; must not exist unless --replace")
    parser.add_argument("--replace", action="store_true", help="replace the output folder if it exists")
    parser.add_argument("--period", nargs=2, metavar=("START", "END"), type=dt.date.fromisoformat)
    parser.add_argument("--countries", nargs="+")
    parser.add_argument("--business-model", help="exact business model of the material reports; 'all' keeps all")
    args = parser.parse_args(argv)

    settings = DEFAULT_SETTINGS
    changes = {}
    if args.period:
        changes.update(period_start=args.period[0], period_end=args.period[1])
    if args.countries:
        changes["countries"] = tuple(args.countries)
    if args.business_model:
        changes["business_model"] = None if args.business_model == "all" else args.business_model
    if changes:
        settings = DeclarationSettings(**{**settings.__dict__, **changes})

    from pyspark.sql import SparkSession

    from matwise.plans import jobs

    spark = SparkSession.builder.appName(f"matwise {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.catalog, settings)
    result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
