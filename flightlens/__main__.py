"""Command line: run a query, the nightly batch or the line stream.

    python -m flightlens query top_airports /data/ontime /out/top_airports --n 25
    python -m flightlens busiest /data/text_lines /out/busiest --n 25
    spark-submit --py-files flightlens.zip flightlens/__main__.py nightly /data/ontime
    python -m flightlens stream /landing /shared/ontime/state /shared/ontime/checkpoint

``query`` writes the named query's result as Parquet into a new folder;
``busiest`` reports the busiest airports of a folder of plain text lines;
``nightly`` ingests the landed lines once and writes all reports and boards
below the shared checkpoint folder; ``stream`` runs the incremental line
stream until stopped (or, with ``--once``, over what has landed).
"""

from __future__ import annotations

import argparse
import inspect
import logging

from flightlens.plans import (
    approx,
    boards,
    itineraries,
    jobs,
    lines,
    models,
    network,
    punctuality,
    traffic,
)
from flightlens.session import build_session

MODULES = (traffic, punctuality, itineraries, boards, lines, jobs, approx, network, models)


def available_queries() -> dict:
    """Every plan function of the form ``(spark, base_dir[, n]) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters) in (["spark", "base_dir"],
                                                               ["spark", "base_dir", "n"])):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flightlens")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write its result as Parquet")
    q.add_argument("name", choices=sorted(available_queries()))
    q.add_argument("base_dir")
    q.add_argument("output")
    q.add_argument("--n", type=int, help="how many ranks to keep, for ranking queries")
    b = sub.add_parser("busiest", help="report the busiest airports of a folder of text lines")
    b.add_argument("input_dir")
    b.add_argument("output")
    b.add_argument("--n", type=int, default=1000)
    n = sub.add_parser("nightly", help="ingest once and write all reports and boards")
    n.add_argument("base_dir")
    s = sub.add_parser("stream", help="incremental ingest of landing delivery files")
    s.add_argument("landing_dir")
    s.add_argument("work_dir")
    s.add_argument("checkpoint_dir")
    s.add_argument("--once", action="store_true", help="process what has landed, then stop")
    args = parser.parse_args(argv)
    if args.command == "query" and args.n is not None \
            and "n" not in inspect.signature(available_queries()[args.name]).parameters:
        parser.error(f"{args.name} takes no --n")

    logging.basicConfig(level=logging.INFO)
    spark = build_session()
    if args.command == "query":
        options = {} if args.n is None else {"n": args.n}
        available_queries()[args.name](spark, args.base_dir, **options) \
            .write.mode("errorifexists").parquet(args.output)
    elif args.command == "busiest":
        jobs.text_folder_top_airports(spark, args.input_dir, args.output, args.n)
    elif args.command == "nightly":
        jobs.nightly_report_run(spark, args.base_dir).show(truncate=False)
    else:
        from flightlens.streaming import LineStreamJob, line_stream
        job = LineStreamJob(args.work_dir)
        stream = line_stream(spark, args.landing_dir)
        if args.once:
            job.run_available(stream, args.checkpoint_dir)
        else:
            job.start(stream, args.checkpoint_dir, available_now=False).awaitTermination()


if __name__ == "__main__":
    main()
