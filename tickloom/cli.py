"""The command line: its commands and their flags. ``tickloom.commands`` carries them out."""

import inspect
import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from tickloom import commands
from tickloom.jobs.loading import RECORDABLE_TABLES
from tickloom.operators.feed import DEFAULT_CAP
from tickloom.operators.result_log import RUN_MODES, STREAMING_MODES
from tickloom.operators.series import DEFAULT_WIDTH
from tickloom.queries.catalog import get_all_queries
from tickloom.session import get_or_create_session
from tickloom.sources.topics import DEFAULT_TOPIC, STARTING_OFFSETS
from tickloom.streaming.ingest import POLL_SECONDS, TARGETS


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options, unknown = parser.parse_known_args(argv)
    # The word count is often started by launchers that append flags of their own.
    if unknown and options.run is not commands.word_count:
        parser.error(f"unrecognized arguments: {' '.join(unknown)}")
    if options.run is commands.queries:
        commands.queries()
        return
    options.run(get_or_create_session(f"tickloom {options.command}"), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom", description="Order-book feed jobs on Spark."
    )
    parsers = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *flag_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = inspect.getdoc(run)
        flags = parsers.add_parser(
            name, help=purpose, description=purpose, allow_abbrev=False
        )
        flags.set_defaults(
            run=run, echo=True, files_per_batch=None, batches_per_read=None
        )
        for add_group in flag_groups:
            add_group(flags)
        return flags

    flags = command(commands.ingest, _feed_flags, _topic_flags, _stream_flags)
    flags.add_argument("--target", choices=TARGETS, default="topic")
    flags.add_argument("--output", help="the tick folder, for the target 'file'")

    flags = command(
        commands.series, _series_flags, _file_flags, _consumer_flags, _stream_flags
    )
    flags.add_argument("--kind", choices=RUN_MODES, default="kafka")
    flags.add_argument(
        "--input", help="a tick file or folder, for the kinds 'file' and 'batch'"
    )

    command(commands.live, _feed_flags, _series_flags, _consumer_flags, _stream_flags)

    flags = command(commands.backfill, _consumer_flags, _stream_flags)
    flags.add_argument(
        "--input", required=True, help="the tick files that came before the topic"
    )
    flags.add_argument("--width", type=int, default=DEFAULT_WIDTH)

    flags = command(commands.dump, _consumer_flags, _stream_flags)
    flags.add_argument(
        "--output", help="the dump folder; without it the records are printed"
    )
    flags.set_defaults(start="latest")

    flags = command(commands.load)
    flags.add_argument("--input", required=True, help="a tick file or folder")
    flags.add_argument("--output", required=True, help="the table")
    flags.add_argument(
        "--quarantine", required=True, help="the table of rejected lines"
    )
    flags.add_argument(
        "--strict", action="store_true", help="fail on the first bad line"
    )

    flags = command(commands.merge)
    flags.add_argument("--input", required=True, help="the Parquet ticks of this load")
    flags.add_argument(
        "--load", type=int, required=True, help="its number, rising from 0"
    )
    flags.add_argument("--state", required=True, help="the folder of the stored state")
    flags.add_argument(
        "--saved", help="a Parquet state of an earlier run to start from"
    )
    flags.add_argument("--width", type=int, default=DEFAULT_WIDTH)

    flags = command(commands.report)
    flags.add_argument("--results", required=True, help="the root of the result logs")
    flags.add_argument(
        "--output", required=True, help="gets series, charts and quarantine"
    )
    flags.add_argument("--modes", nargs="+", choices=RUN_MODES, default=STREAMING_MODES)
    flags.add_argument(
        "--records", type=int, help="spread the time over this many records"
    )

    flags = command(commands.watch, _file_flags, _stream_flags)
    flags.add_argument("job", choices=list(commands.TICK_STREAMS))
    flags.add_argument(
        "--input", required=True, help="a folder in which Parquet ticks arrive"
    )

    flags = command(commands.bar_mean, _echo_flags, _file_flags, _stream_flags)
    flags.add_argument("--input", required=True, help="a minute-bar file or folder")

    flags = command(commands.word_count)
    flags.add_argument(
        "--input", help="a text file or folder; without it a sample is counted"
    )
    flags.add_argument("--output", help="a folder; without it the counts are printed")

    flags = command(commands.word_totals, _file_flags, _stream_flags)
    flags.add_argument(
        "--input", required=True, help="a folder in which text files arrive"
    )

    flags = command(commands.show)
    flags.add_argument("job", choices=list(commands.LIVE_TABLES))
    flags.add_argument("--work", required=True, help="that job's work folder")
    flags.add_argument(
        "--output", help="a new Parquet folder; without it rows are printed"
    )

    flags = command(commands.record)
    flags.add_argument("table", choices=RECORDABLE_TABLES)
    flags.add_argument(
        "--input", required=True, help="text files, or the root of the result logs"
    )
    flags.add_argument("--data", required=True, help="the folder of the capture")

    flags = command(commands.query)
    flags.add_argument("name", choices=list(get_all_queries()), metavar="name")
    flags.add_argument("--data", required=True, help="the folder of a recorded capture")
    flags.add_argument(
        "--output", help="a new Parquet folder; without it rows are printed"
    )
    flags.add_argument(
        "--params", type=json.loads, default={}, help='such as {"width": 20}'
    )

    command(commands.queries)
    return parser


def _stream_flags(flags: ArgumentParser) -> None:
    flags.add_argument(
        "--work", required=True, help="the job's checkpoint, state and quarantine"
    )
    flags.add_argument(
        "--once", action="store_true", help="work off what is there, then end"
    )
    flags.add_argument(
        "--poll", type=float, default=POLL_SECONDS, help="seconds between polls"
    )


def _file_flags(flags: ArgumentParser) -> None:
    flags.add_argument(
        "--files-per-batch", type=int, help="take at most so many files at once"
    )


def _topic_flags(flags: ArgumentParser) -> None:
    place = flags.add_mutually_exclusive_group()
    place.add_argument(
        "--kafka", metavar="SERVERS", help="the topic's bootstrap servers"
    )
    place.add_argument("--topic-folder", help="a folder that stands in for the topic")
    flags.add_argument(
        "--topic", default=DEFAULT_TOPIC, help="the topic's name on Kafka"
    )
    flags.add_argument(
        "--partitions", type=int, help="how many Kafka partitions to publish to"
    )
    flags.add_argument(
        "--kafka-options", type=json.loads, default={}, help="as a JSON object"
    )
    flags.set_defaults(start="earliest")


def _consumer_flags(flags: ArgumentParser) -> None:
    _topic_flags(flags)
    flags.add_argument("--start", choices=STARTING_OFFSETS, help="of a new consumer")
    flags.add_argument(
        "--batches-per-read",
        type=int,
        help="take at most so many of a topic folder's at once",
    )


def _feed_flags(flags: ArgumentParser) -> None:
    _file_flags(flags)
    flags.add_argument(
        "--input", required=True, help="landed messages, one JSON text per line"
    )
    flags.add_argument(
        "--products", nargs="+", help="keep only these; otherwise all are kept"
    )
    flags.add_argument(
        "--cap",
        type=int,
        nargs="?",
        const=DEFAULT_CAP,
        help="stop after this many changes",
    )


def _echo_flags(flags: ArgumentParser) -> None:
    flags.add_argument(
        "--no-echo",
        dest="echo",
        action="store_false",
        help="store the rows without printing them",
    )


def _series_flags(flags: ArgumentParser) -> None:
    _echo_flags(flags)
    flags.add_argument("--results", required=True, help="the root of the result logs")
    flags.add_argument(
        "--width", type=int, default=DEFAULT_WIDTH, help="of the moving average"
    )
