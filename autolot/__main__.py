"""Command line for the daily jobs: ``python -m autolot <job> --data <folder>``.

Each job reads the input tables of ``--data`` (``<folder>/<table>.parquet``)
and writes its outputs under the session's ``spark.checkpoint.dir``; the
result is printed (``--show``) or written to ``--out`` as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from autolot.plans import cleaning, etl, ingest, lasting_registry, registry, scoring, training
from autolot.streaming import requests, snapshots

#: Jobs that go on from what an earlier run left in the same ``--root``.
RESUMABLE = ("etl", "ingest", "replay", "change-report", "merge-stream", "retrain", "score-stream")

JOBS = {
    "etl": etl.daily_etl,
    "ingest": ingest.daily_ingest,
    "replay": ingest.snapshot_replay,
    "change-report": ingest.daily_change_report,
    "merge-stream": snapshots.merge_snapshot_stream,
    "warehouse": cleaning.clean_warehouse,
    "districts": cleaning.live_listings_by_district,
    "training-set": cleaning.prepare_training_set,
    "train": training.daily_training,
    "promote": registry.promote_model,
    "retrain": lasting_registry.retrain_and_promote,
    "score": scoring.score_requests_batch,
    "score-stream": requests.score_requests_stream,
    "price-live": scoring.price_live_listings,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="autolot", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--root", help="lasting work folder; the next run with it applies only new or changed days")
    args = parser.parse_args(argv)
    if args.root and args.job not in RESUMABLE:
        parser.error(f"--root is for {', '.join(RESUMABLE)}")
    spark = SparkSession.builder.appName(f"autolot-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")  # the tables' times are UTC
    result = JOBS[args.job](spark, args.data, **({"root": args.root} if args.root else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
