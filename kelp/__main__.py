"""Command line: run one job and write its result.

    spark-submit --py-files kelp.zip kelp/__main__.py run running_balances /data/logs /data/out/running
    python -m kelp list
    python -m kelp stream running_balances /data/log_dir /data/out/stream /shared/checkpoints

``run`` reads the log tables in ``tables_dir`` (``<table>.parquet``), runs the
job and writes its result as parquet to ``output`` (which must not exist).
``stream`` runs a streaming job over a folder of log segments until it has
processed everything there, keeping its state under ``checkpoint_dir``; run
it again to resume. With ``--every "10 seconds"`` it goes on until it is stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kelp.jobs import balances, quality, upserts, votes, words

STREAMS = {
    "word_count": "start_word_count",
    "vote_log": "start_vote_log",
    "favorite_color_counts": "start_favorite_color_counts",
    "upsert_color_counts": "start_upsert_color_counts",
    "latest_values": "start_latest_values",
    "running_balances": "start_running_balances",
    "decoded_transactions": "start_decoded_transactions",
    "export_transactions": "start_export_transactions",
}


def batch_jobs() -> dict:
    """Every entry function of ``kelp.jobs`` that takes (spark, tables_dir)."""
    found = {}
    for module in (words, votes, upserts, balances, quality):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kelp", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a batch job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("log_dir")
    stream.add_argument("out_dir")
    stream.add_argument("checkpoint_dir")
    stream.add_argument("--every", help="keep running, with a batch at this interval")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("batch:", " ".join(sorted(batch_jobs())))
        print("stream:", " ".join(sorted(STREAMS)))
        return 0

    spark = SparkSession.builder.appName(f"kelp {args.job}").getOrCreate()
    if args.command == "run":
        jobs = batch_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see `kelp list`")
        jobs[args.job](spark, args.tables_dir).write.parquet(args.output)
        return 0

    from kelp import streaming

    start = getattr(streaming, STREAMS[args.job])
    streaming.run_to_end(start(spark, args.log_dir, args.out_dir, args.checkpoint_dir, every=args.every))
    return 0


if __name__ == "__main__":
    sys.exit(main())
