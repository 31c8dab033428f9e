"""Command line: list the queries or run one and write its result.

    python -m padrino list
    python -m padrino run refresh_job --base-dir /data/referrals \
        --param as_of="2025-09-26 06:30:00" --param state_dir=/shared/referrals
    python -m padrino run referral_funnel --base-dir /data/referrals --out /reports/funnel --format parquet

On a cluster launch it with ``spark-submit -m padrino ...`` (or a wrapper
script); the session settings come from the submit configuration.
"""

from __future__ import annotations

import argparse
import sys


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def main(argv: list[str] | None = None) -> int:
    from padrino.plans.catalog import CATALOG

    parser = argparse.ArgumentParser(prog="padrino")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name", choices=sorted(CATALOG))
    run.add_argument("--base-dir", required=True, help="folder holding one table per <name>.parquet")
    run.add_argument("--param", action="append", default=[], help="keyword parameter, key=value")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(CATALOG):
            doc = (CATALOG[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0

    from padrino.session import build_session

    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(app=f"padrino-{args.name}")
    df = CATALOG[args.name](spark, args.base_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
