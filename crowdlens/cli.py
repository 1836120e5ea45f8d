"""Command-line interface: `python -m crowdlens <command>`."""

import argparse
import logging
import signal
import sys
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdlens.analytics.audits import control_totals
from crowdlens.files import Location
from crowdlens.jobs import batches, landing
from crowdlens.jobs.cycles import CycleJob, StepFailed
from crowdlens.jobs.progress import ProgressLog
from crowdlens.jobs.questions import QUESTIONS, run_query, find_posts, find_profiles
from crowdlens.jobs.replay import FeedReader, replay
from crowdlens.jobs.snapshot import snapshot_posts, snapshot_profiles
from crowdlens.operators.ingest import STORY_LIMIT
from crowdlens.operators.messages import POSITION_KEY
from crowdlens.operators.signals import STANDARD_SIGNALS
from crowdlens.plans.catalog import QUERIES
from crowdlens.session import build_session
from crowdlens.sinks import csv_export
from crowdlens.sinks.database import (
    POST_TABLE_SPEC,
    PROFILE_TABLE_SPEC,
    URL_SETTING,
    Database,
    DatabaseUnavailable,
)
from crowdlens.sinks.store import Store
from crowdlens.sources.added import AddedSource
from crowdlens.sources.dataset import Dataset
from crowdlens.sources.dictionary import load_topics
from crowdlens.sources.feeds import open_feed
from crowdlens.streaming import control
from crowdlens.streaming.authors import AuthorSessions, AuthorTotals
from crowdlens.streaming.cycles import CYCLE_INTERVAL, serve
from crowdlens.streaming.feed import publish_posts
from crowdlens.streaming.posts import InfluencerPosts, NewPosts, PostMirror, ViralAlerts
from crowdlens.streaming.windows import HourlyVolume, TrendingTags

Arguments = argparse.Namespace


class UsageError(ValueError):
    """Raised when command-line arguments are missing, invalid or incompatible."""


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def position(text: str) -> tuple[int, int]:
    """Parse PARTITION:OFFSET into a (partition, offset) tuple."""
    partition, offset = map(int, text.split(":"))
    return partition, offset


# Maps each consumer name to its class and the store table that initialises it, if any.
CONSUMERS = {
    "mirror": (PostMirror, Store.posts),
    "new-posts": (NewPosts, Store.posts),
    "influencer-posts": (InfluencerPosts, Store.profiles),
    "viral-alerts": (ViralAlerts, None),
    "hourly-volume": (HourlyVolume, None),
    "trending-tags": (TrendingTags, None),
    "author-totals": (AuthorTotals, None),
    "author-sessions": (AuthorSessions, None),
}

_OFFSET_ARGUMENT_SPEC = {
    "type": position,
    "nargs": "+",
    "default": [],
    "metavar": "PARTITION:OFFSET",
}
_ARGUMENTS = {
    "input": {"help": "folder of input tables"},
    "store": {"help": "folder of the post and profile tables"},
    "output": {"help": "folder to write to"},
    "feed": {"help": "folder or kafka://brokers/topic"},
    "checkpoint": {"help": "folder in which the stream records its progress"},
    "statement": {"help": "Spark SQL over raw_posts and user_profiles"},
    "question": {"choices": QUESTIONS},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "see the `queries` command",
    },
    "consumer": {"choices": CONSUMERS},
    "--feed": {
        "help": "folder or kafka://brokers/topic; nothing is published without it"
    },
    "--store": {"help": "store that mirror, new-posts and influencer-posts start from"},
    "--output": {
        "help": "new folder for the result as Parquet; by default it is shown"
    },
    "--dictionary": {
        "help": "JSON file of topics; the defaults apply if it is unusable"
    },
    "--source": {
        "action": "append",
        "default": [],
        "help": "input folder whose fetched_posts join the cycles by their time of fetch",
    },
    "--stamped-source": {
        "action": "append",
        "default": [],
        "help": "input folder whose fetched_posts name the cycles that they join",
    },
    "--site": {"help": "only rows with this source"},
    "--author": {"help": "only posts by this author"},
    "--tag": {"help": "only posts with this tag"},
    "--since": {
        "type": timestamp,
        "help": "only posts created, or profiles seen, from then on",
    },
    "--before": {"type": timestamp, "help": "only posts created before then"},
    "--start": {
        **_OFFSET_ARGUMENT_SPEC,
        "help": "read these partitions from these offsets on",
    },
    "--end": {
        **_OFFSET_ARGUMENT_SPEC,
        "help": "read these partitions only below these offsets",
    },
    "--again": {
        "action": "store_true",
        "help": "also redo applied cycles, e.g. to rescore them",
    },
    "--in-parts": {
        "action": "store_true",
        "help": "write a folder of files for each table",
    },
    "--story-limit": {
        "type": int,
        "default": STORY_LIMIT,
        "help": "top stories per cycle",
    },
    "--every": {"default": CYCLE_INTERVAL, "help": "interval between batches"},
    "--until-caught-up": {
        "action": "store_true",
        "help": "exit when there is nothing new",
    },
    "--stop-file": {"help": "stop after the batch at hand once this file exists"},
    "--signals": {
        "nargs": "+",
        "default": STANDARD_SIGNALS,
        "help": "signals to give a column",
    },
    "--limit": {
        "type": int,
        "help": "read only so many messages, by partition and offset",
    },
    "--as-of": {
        "type": timestamp,
        "help": "bring every profile's recency up to this time",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query; an empty value unsets an optional one",
    },
    "--database": {
        "help": f"JDBC address; by default the setting {URL_SETTING}, if there is one"
    },
}
_SOURCE_OPTIONS = ("--source", "--stamped-source")
_JOB_OPTIONS = (
    "--story-limit",
    "--dictionary",
    "--feed",
    "--database",
    *_SOURCE_OPTIONS,
)
_RANGE_OPTIONS = ("--limit", "--start", "--end")
_FIND_OPTIONS = ("--output", "--site", "--since")
_STREAM_OPTIONS = ("--every", "--until-caught-up", "--stop-file")
_PARAMETER_PARSERS = {str: str, int: int, float: float, datetime: timestamp}
_MAX_DISPLAY_ROWS = 50


def _show_or_write(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _open_database(
    spark: SparkSession, args: Arguments, needed: bool = True
) -> Database | None:
    url = args.database or spark.conf.get(URL_SETTING, None)
    if needed and not url:
        raise UsageError(f"give --database or set {URL_SETTING}")
    return Database(spark, url) if url else None


def _build_cycle_job(spark: SparkSession, args: Arguments) -> CycleJob:
    unstamped_sources = [AddedSource(Dataset(spark, folder)) for folder in args.source]
    stamped_sources = [
        AddedSource(Dataset(spark, folder), stamped=True)
        for folder in args.stamped_source
    ]
    return CycleJob(
        Dataset(spark, args.input),
        Store(spark, args.store),
        story_limit=args.story_limit,
        topics=load_topics(spark, args.dictionary),
        feed=open_feed(args.feed, receipts=f"{args.store}/feed_receipts"),
        further_sources=unstamped_sources + stamped_sources,
        database=_open_database(spark, args, needed=False),
    )


def _run_streaming_query(
    spark: SparkSession,
    args: Arguments,
    start_query: Callable[..., StreamingQuery | None],
) -> None:
    """Start a streaming query and block until it ends or a signal or the stop file stops it."""
    signal_received = threading.Event()
    stop_file = Location(spark, args.stop_file) if args.stop_file else None

    def is_stop_requested() -> bool:
        return signal_received.is_set() or (
            stop_file is not None and stop_file.exists()
        )

    previous_handlers = {
        signum: signal.signal(signum, lambda *_: signal_received.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        query = start_query(every=None if args.until_caught_up else args.every)
        if query:
            control.run_until(query, is_stop_requested)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Apply new crawl cycles and late responses to a store, and show the latest counts."""
    _show_or_write(
        _build_cycle_job(spark, args)
        .run(args.again)
        .orderBy("cycle_id", ascending=False)
    )


def _serve(spark: SparkSession, args: Arguments) -> None:
    """Update a store as crawl cycles arrive. SIGTERM stops the service after the current batch."""
    _run_streaming_query(spark, args, partial(serve, _build_cycle_job(spark, args)))


def _progress(spark: SparkSession, args: Arguments) -> None:
    """Show the latest steps of a store's cycles. Can be used while the service is running."""
    steps = ProgressLog(spark, Store.existing(spark, args.store).folder).steps()
    _show_or_write(steps.orderBy("logged_at", "cycle_id", ascending=False), args.output)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a store's accumulated changes. Must not run while a job is writing to the store."""
    Store.existing(spark, args.store).compact()


def _split(spark: SparkSession, args: Arguments) -> None:
    """Write valid and invalid responses separately, and show counts by kind and verdict."""
    responses = landing.split_responses(
        Dataset(spark, args.input).read("api_responses"), args.output
    )
    _show_or_write(
        responses.groupBy("kind", "verdict").count().orderBy("kind", "verdict")
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Parse landed responses into batches of posts, and show counts by source."""
    posts = landing.ingest(Dataset(spark, args.input), args.output, args.story_limit)
    _show_or_write(posts.groupBy("source").count().orderBy("source"))


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge batches of posts from any crawler into a store."""
    dataset = Dataset(spark, args.input)
    store = Store(spark, args.store)
    fetched_posts = dataset.read("fetched_posts", spread=True)
    store.create_from(dataset)
    batches.upsert_posts(store, fetched_posts)
    batches.upsert_profiles(store, fetched_posts, load_topics(spark, args.dictionary))
    _show_or_write(run_query(store, "table_counts"))


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export a store's post and profile tables as CSV, overwriting any previous export."""
    store = Store.existing(spark, args.store)
    for export in csv_export.export_store(
        store, args.output, args.signals, not args.in_parts
    ):
        print(f"{export.records} records in {export.path}")


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Snapshot a store's post and profile tables to a folder that the built-in queries can read."""
    store = Store.existing(spark, args.store)
    output_dataset = Dataset(spark, args.output)
    snapshot_posts(store.posts(), output_dataset)
    snapshot_profiles(store.profiles(), output_dataset, args.as_of)


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Upsert a store's post and profile tables into a database, and show its control totals."""
    store = Store.existing(spark, args.store)
    database = _open_database(spark, args)
    batches.deliver_tables(database, store.posts(), store.profiles())
    _show_or_write(
        control_totals(
            database.read(POST_TABLE_SPEC), database.read(PROFILE_TABLE_SPEC)
        )
    )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Initialise a store from the post and profile tables of a database."""
    store = Store(spark, args.store)
    batches.import_tables(_open_database(spark, args), store)
    _show_or_write(run_query(store, "table_counts"))


def _ask(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined SQL query directly against a store."""
    _show_or_write(
        run_query(Store.existing(spark, args.store), args.question), args.output
    )


def _find_posts(spark: SparkSession, args: Arguments) -> None:
    """Look up a store's posts by source, author, tag or time."""
    filters = args.site, args.author, args.tag, args.since, args.before
    _show_or_write(find_posts(Store.existing(spark, args.store), *filters), args.output)


def _find_profiles(spark: SparkSession, args: Arguments) -> None:
    """Look up a store's profiles by source or by when they were last seen."""
    _show_or_write(
        find_profiles(Store.existing(spark, args.store), args.site, args.since),
        args.output,
    )


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement on a store."""
    _show_or_write(
        run_query(Store.existing(spark, args.store), args.statement), args.output
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Tag batches of posts and stream them to a feed."""
    fetched_posts = Dataset(spark, args.input).stream("fetched_posts")
    feed = open_feed(args.feed, receipts=f"{args.checkpoint}/feed_receipts")
    _run_streaming_query(
        spark, args, partial(publish_posts, fetched_posts, feed, args.checkpoint)
    )


def _offsets(spark: SparkSession, args: Arguments) -> None:
    """Show a feed's partition offsets and message count without reading message values."""
    offset_ranges = open_feed(args.feed).extents(spark)
    for partition, offsets in offset_ranges.items():
        print(f"partition {partition}: from {offsets.start} to {offsets.stop}")
    print(f"{sum(offsets.stop for offsets in offset_ranges.values())} messages written")


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Decode all or part of a feed into a new folder."""
    bounds = args.limit, dict(args.start), dict(args.end)
    messages = replay(spark, open_feed(args.feed), args.output, *bounds)
    _show_or_write(
        messages.select(
            *POSITION_KEY, "accepted", "id", "author", "title", "score", "tags"
        )
    )


def _read(spark: SparkSession, args: Arguments) -> None:
    """Decode a feed incrementally, resuming from the output folder, and show the backlog."""
    reader = FeedReader(spark, open_feed(args.feed), args.output)
    _show_or_write(reader.read(args.limit, dict(args.start), dict(args.end)).positions)


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Run a feed consumer, and show its result when it terminates."""
    consumer_cls, read_initial_table = CONSUMERS[args.consumer]
    if read_initial_table and not args.store:
        raise UsageError(f"the consumer {args.consumer} needs --store")
    tables = (
        [read_initial_table(Store.existing(spark, args.store))]
        if read_initial_table
        else []
    )
    consumer = consumer_cls(spark, args.output, *tables)
    _run_streaming_query(
        spark, args, partial(consumer.start, open_feed(args.feed).stream(spark))
    )
    _show_or_write(consumer.result())


def _get_settable_parameters(query: Callable) -> dict[str, tuple[type, ...]]:
    """Map each query parameter that can be parsed from a string to its allowed types."""
    hints = list(typing.get_type_hints(query).items())[2:]
    allowed_types = {name: typing.get_args(hint) or (hint,) for name, hint in hints}
    return {
        name: types
        for name, types in allowed_types.items()
        if types[0] in _PARAMETER_PARSERS
    }


def _parse_parameter(query: Callable, setting: str) -> tuple[str, object]:
    name, _, raw_value = setting.partition("=")
    types = _get_settable_parameters(query).get(name)
    if not types:
        raise UsageError(f"{query.__name__} has no parameter {name!r}")
    if not raw_value and type(None) in types:
        return name, None
    try:
        return name, _PARAMETER_PARSERS[types[0]](raw_value)
    except ValueError as error:
        raise UsageError(f"{name}: {error}") from None


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query on a folder of input tables."""
    query = QUERIES[args.name]
    parameters = dict(_parse_parameter(query, setting) for setting in args.set)
    _show_or_write(query(spark, args.input, **parameters), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "crowdlens", description="Social-post analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[SparkSession, Arguments], None], *arguments: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    add_command("run", _run, "input", "store", *_JOB_OPTIONS, "--again")
    add_command("serve", _serve, "input", "store", *_JOB_OPTIONS, *_STREAM_OPTIONS)
    add_command("progress", _progress, "store", "--output")
    add_command("compact", _compact, "store")
    add_command("split", _split, "input", "output")
    add_command("ingest", _ingest, "input", "output", "--story-limit")
    add_command("merge", _merge, "input", "store", "--dictionary")
    add_command("export", _export, "store", "output", "--signals", "--in-parts")
    add_command("snapshot", _snapshot, "store", "output", "--as-of")
    add_command("deliver", _deliver, "store", "--database")
    add_command("import", _import, "store", "--database")
    add_command("ask", _ask, "store", "question", "--output")
    add_command(
        "find-posts",
        _find_posts,
        "store",
        *_FIND_OPTIONS,
        "--before",
        "--author",
        "--tag",
    )
    add_command("find-profiles", _find_profiles, "store", *_FIND_OPTIONS)
    add_command("sql", _sql, "store", "statement", "--output")
    add_command("publish", _publish, "input", "checkpoint", "--feed", *_STREAM_OPTIONS)
    add_command("offsets", _offsets, "feed")
    add_command("replay", _replay, "feed", "output", *_RANGE_OPTIONS)
    add_command("read", _read, "feed", "output", *_RANGE_OPTIONS)
    add_command(
        "consume", _consume, "consumer", "feed", "output", "--store", *_STREAM_OPTIONS
    )
    add_command("query", _query, "name", "input", "--set", "--output")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in QUERIES.items():
            print(
                f"{name}({', '.join(_get_settable_parameters(query))}): {query.__doc__}"
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("crowdlens").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(), args)
    except (UsageError, FileNotFoundError, DatabaseUnavailable, StepFailed) as error:
        print(f"crowdlens {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
