"""Command-line interface: ``python -m chargemart list | run | load | stream``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chargemart.jobs import JOBS
from chargemart.operators.integrity import EmptyInputError, IntegrityError
from chargemart.plans.end_to_end import build_from_files
from chargemart.runtime import build_session
from chargemart.sources.delimited import UnreadableFileError
from chargemart.sources.store import ConcurrentLoadError, Store
from chargemart.streaming.jobs import STREAMS
from chargemart.streaming.runner import watch_folder


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chargemart").setLevel(
        logging.DEBUG if arguments.show_rows else logging.INFO
    )
    try:
        arguments.command(arguments)
    except (
        FileNotFoundError,
        UnreadableFileError,
        EmptyInputError,
        IntegrityError,
        ConcurrentLoadError,
    ) as error:
        raise SystemExit(f"chargemart: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargemart", description="A Spark warehouse for insurance charges."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--show-rows",
        action="store_true",
        help="log sample rows of a load; they hold health data",
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="name the jobs").set_defaults(command=_list)

    run_parser = subparsers.add_parser(
        "run", help="run one batch job and show its first rows"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="a store, or a folder of <table>.parquet exports"
    )
    run_parser.add_argument(
        "--output",
        help="the store that the job publishes to; by default a scratch copy",
    )
    run_parser.add_argument(
        "--load-id",
        help="names the input, so that a restarted load_warehouse skips finished steps",
    )
    run_parser.add_argument(
        "--save", help="a new folder for the whole result, as Parquet"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    run_parser.set_defaults(command=_run)

    load_parser = subparsers.add_parser(
        "load", help="take a folder of CSV files through all layers"
    )
    load_parser.add_argument("folder")
    load_parser.add_argument("--output", required=True, help="the store to publish to")
    load_parser.add_argument(
        "--reset",
        action="store_true",
        help="discard the dimensions and their keys first",
    )
    load_parser.add_argument(
        "--encoding", default="UTF-8", choices=["UTF-8", "ISO-8859-1"]
    )
    load_parser.set_defaults(command=_load)

    stream_parser = subparsers.add_parser(
        "stream", help="run one streaming job, resuming where it stopped"
    )
    stream_parser.add_argument("job", choices=STREAMS, metavar="JOB")
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="where Parquet files arrive, in a folder per table",
    )
    stream_parser.add_argument(
        "--output", required=True, help="the store to publish to"
    )
    stream_parser.add_argument(
        "--data", help="where to find the static tables that the store lacks"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.set_defaults(command=_stream)
    return parser


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(
        settings=dict(setting.split("=", 1) for setting in arguments.conf)
    )


def _list(_: argparse.Namespace) -> None:
    for command, jobs in {
        "run": JOBS.values(),
        "stream": [job for job, _ in STREAMS.values()],
    }.items():
        for job in jobs:
            print(f"{command:7}{job.__name__:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    job_params = inspect.signature(job).parameters
    if arguments.output and "output" not in job_params:
        raise SystemExit(
            f"{arguments.job} publishes no table; use --save to keep its result"
        )
    if arguments.load_id and "load_id" not in job_params:
        raise SystemExit(f"{arguments.job} saves no progress; just run it again")
    options = {"output": arguments.output, "load_id": arguments.load_id}
    spark = _create_session(arguments)
    result_df = job(
        spark,
        arguments.data,
        **{name: value for name, value in options.items() if name in job_params},
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
        result_df = spark.read.parquet(arguments.save)
    result_df.show(arguments.show, truncate=False)


def _load(arguments: argparse.Namespace) -> None:
    store = Store(_create_session(arguments), arguments.output)
    report = build_from_files(
        store, arguments.folder, reset=arguments.reset, encoding=arguments.encoding
    )
    for name, row_count in report.counts.items():
        print(f"{name:16}{row_count:>14,}")
    for segment in report.previews["costliest_segments"]:
        print(
            f"{segment.cost_rank:2}. {segment.region}, {segment.sex}, smoker {segment.smoker}: {segment.avg_charge}"
        )


def _stream(arguments: argparse.Namespace) -> None:
    job, source_tables = STREAMS[arguments.job]
    spark = _create_session(arguments)
    streams = [
        watch_folder(spark, f"{arguments.inbox}/{table.name}", table)
        for table in source_tables
    ]
    job(
        *streams, Store(spark, arguments.output, base=arguments.data), arguments.every
    ).awaitTermination()
