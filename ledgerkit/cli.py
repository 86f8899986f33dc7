"""Command line: run the staged billing job on two feeds.

    python -m ledgerkit.cli --feed1 PATH --feed2 PATH --report PATH [--store PATH]

Feeds are CSV files or folders (``--format csv``, the default) or Parquet
tables (``--format parquet``).  The store folder keeps staging, ledger and
summary tables between runs; point it at shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import json

from ledgerkit.plans.staged import run_billing
from ledgerkit.session import build_session, new_work_dir
from ledgerkit.sources.feeds import read_feed_csv, read_feed_table
from ledgerkit.sources.store import BillingStore


def main(argv: list[str] | None = None) -> dict[str, int]:
    p = argparse.ArgumentParser(description="Stage two receipt feeds and write the billing report.")
    p.add_argument("--feed1", required=True, help="primary feed")
    p.add_argument("--feed2", required=True, help="correction feed")
    p.add_argument("--report", required=True, help="folder for the sorted CSV report")
    p.add_argument("--store", help="root folder of the staging, ledger and summary tables; default: a new one for this run")
    p.add_argument("--format", choices=("csv", "parquet"), default="csv")
    p.add_argument("--multi-line", action="store_true", help="CSV fields contain quoted line breaks")
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = p.parse_args(argv)

    spark = build_session("ledgerkit-billing", master=args.master)
    if args.format == "csv":
        raw1 = read_feed_csv(spark, args.feed1, 1, multi_line=args.multi_line)
        raw2 = read_feed_csv(spark, args.feed2, 2, multi_line=args.multi_line)
    else:
        raw1 = read_feed_table(spark, args.feed1, 1)
        raw2 = read_feed_table(spark, args.feed2, 2)
    result = run_billing(BillingStore(spark, args.store or new_work_dir(spark, "billing")), raw1, raw2, args.report)
    metrics = {"load_id": result.load_id, **result.metrics()}
    print(json.dumps(metrics))
    return metrics


if __name__ == "__main__":
    main()
