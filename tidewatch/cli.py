"""Command-line interface for running streaming jobs, text file reports and predefined queries."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import comments, reviews
from tidewatch.operators.boundaries import BoundaryModel
from tidewatch.operators.rules import RULE_RELOAD_INTERVAL
from tidewatch.operators.segmentation import Lexicon
from tidewatch.operators.spam import SpamPolicy
from tidewatch.plans.catalog import discover_queries
from tidewatch.plans.lines.queries import count_text_words
from tidewatch.plans.pages.queries import (
    REVIEW_CLASS,
    REVIEW_CONTAINER,
    harvest_reviews,
)
from tidewatch.plans.profiles.queries import write_report
from tidewatch.session import build_session
from tidewatch.sources.buckets import BUCKETS
from tidewatch.sources.feeds import (
    FOLDER_FORMATS,
    is_plain_text_source,
    union_streams,
    is_folder,
    read_feed_stream,
)
from tidewatch.sources.jdbc import JdbcTable
from tidewatch.sources.kafka import SCHEME, KafkaSink
from tidewatch.sources.tables import read_dimension, read_lines
from tidewatch.streaming import lines
from tidewatch.streaming.alarms import (
    ALARM_COUNTS,
    ALARM_KEY,
    ReviewAlarms,
    ReviewMonitoring,
    load_rules,
)
from tidewatch.streaming.behavior import FrequencyBuffers, UserHistories
from tidewatch.streaming.comments import DailyWordFrequency, WatchWordTotals
from tidewatch.streaming.delivery import AlarmDelivery
from tidewatch.streaming.job import PREVIEW_ROWS, ReloadingDimension, StreamJob
from tidewatch.streaming.logs import FolderTail, LogTriage
from tidewatch.streaming.profiles import ProfileJoin, ProfileUpsert
from tidewatch.streaming.reviews import (
    RELAY_RATE,
    GameNameEnrichment,
    ReviewDeduplication,
    ReviewIngestion,
    TopicRelay,
)
from tidewatch.streaming.topics import OffsetRanges, WordRanking

# Maps each streaming command to (job class, table that defines the input schema, extra job arguments).
JOBS: dict[str, tuple[type[StreamJob], str, list[str]]] = {
    "review-intake": (ReviewIngestion, "review_feed", ["games", "lexicon", "topic"]),
    "review-alarms": (
        ReviewAlarms,
        "segmented_reviews",
        ["rules", "patterns", "alarm_database"],
    ),
    "review-monitoring": (
        ReviewMonitoring,
        "review_feed",
        ["games", "lexicon", "rules", "patterns", "alarm_database"],
    ),
    "alarm-delivery": (AlarmDelivery, "stored_alarms", ["message_database"]),
    "game-naming": (GameNameEnrichment, "review_feed", ["game_entries"]),
    "repeated-review-filter": (ReviewDeduplication, "review_feed", []),
    "topic-relay": (TopicRelay, "review_feed", ["topic", "rate"]),
    "daily-word-frequency": (
        DailyWordFrequency,
        "comment_feed",
        ["lexicon", "watch_words", "count_database"],
    ),
    "watch-word-totals": (WatchWordTotals, "comment_feed", ["lexicon", "watch_words"]),
    "user-histories": (UserHistories, "behavior_feed", ["buckets"]),
    "frequency-buffers": (FrequencyBuffers, "behavior_feed", []),
    "folder-tail": (FolderTail, "log_lines", []),
    "log-triage": (LogTriage, "log_lines", ["log_database"]),
    "profile-join": (ProfileJoin, "profile_lines", []),
    "profile-upsert": (ProfileUpsert, "profile_lines", []),
    "live-word-count": (lines.LiveWordCount, "text_lines", []),
    "saved-word-count": (lines.SavedWordCount, "text_lines", []),
    "sliding-line-counts": (lines.SlidingLineCounts, "text_lines", ["lateness"]),
    "running-line-totals": (lines.RunningLineTotals, "text_lines", []),
    "running-line-updates": (lines.RunningLineUpdates, "text_lines", []),
    "word-count-cells": (lines.LatestWordCounts, "text_lines", []),
    "frequent-words": (lines.FrequentWords, "text_lines", []),
    "word-ranking": (WordRanking, "text_lines", []),
    "offset-ranges": (OffsetRanges, "text_lines", []),
}
# By default, topics start at "latest" (except for OFFSET_JOBS) and folders at "earliest" (except for LIVE_JOBS).
OFFSET_JOBS = (WordRanking, OffsetRanges)
LIVE_JOBS = (FolderTail, TopicRelay)

_DIMENSION_HELP = "a Parquet folder, or jdbc:<url>#<table or query>"
REQUIRED_ARGUMENTS = {
    "games": f"the monitored games: {_DIMENSION_HELP}",
    "game_entries": f"the monitored games, each entry counting from its added_at: {_DIMENSION_HELP}",
    "lexicon": f"the word lists that hold the lexicon: {_DIMENSION_HELP}",
    "watch_words": f"the word lists that hold the watched words: {_DIMENSION_HELP}",
    "rules": f"all saved versions of the keyword rules: {_DIMENSION_HELP}",
    "patterns": f"the spam macros and patterns: {_DIMENSION_HELP}",
}
OPTIONAL_ARGUMENTS = {
    "topic": "publish to kafka://<servers>/<topic> instead of the output folder",
    "alarm_database": "also store the alarms in jdbc:<url>#<table>",
    "log_database": "also store the important lines in jdbc:<url>#<table>",
    "message_database": "send the messages to jdbc:<url>#<table> instead of the output folder",
    "rate": f"the most records to publish in three seconds (default: {RELAY_RATE})",
    "buckets": f"into how many buckets users are hashed, fixed by the first run (default: {BUCKETS})",
    "count_database": "keep the counts in jdbc:<url>#<table> instead of the output folder",
    "lateness": "seconds after which a window is closed and later lines are kept aside (default: never)",
}


def _resolve_job_argument(spark: SparkSession, options: Namespace, name: str) -> object:
    """Convert a command-line option to the corresponding job constructor argument."""
    value = getattr(options, name)

    def load_dimension(table_name: str) -> DataFrame:
        return read_dimension(spark, value, table_name)

    match name:
        case _ if value is None:
            return None
        case "games":
            return ReloadingDimension(
                lambda: reviews.build_game_lookup(load_dimension("monitor_games")),
                reviews.GAME_RELOAD_INTERVAL,
            )
        case "game_entries":
            return ReloadingDimension(
                lambda: reviews.build_game_timeline(load_dimension("monitor_games")),
                reviews.GAME_RELOAD_INTERVAL,
            )
        case "lexicon":
            return Lexicon.from_word_lists(load_dimension("word_lists"))
        case "watch_words":
            return ReloadingDimension(
                lambda: comments.watch_words(load_dimension("word_lists")),
                comments.WATCH_RELOAD_INTERVAL,
            )
        case "rules":
            rule_args = options.follow_edit_times, f"{options.output}/faulty_rules"
            return ReloadingDimension(
                lambda: load_rules(load_dimension("alarm_rules"), *rule_args),
                RULE_RELOAD_INTERVAL,
            )
        case "patterns":
            return ReloadingDimension(
                lambda: SpamPolicy.from_table(load_dimension("spam_patterns")),
                RULE_RELOAD_INTERVAL,
            )
        case "topic":
            return KafkaSink(spark, value, f"{options.output}/published")
        case "alarm_database":
            return JdbcTable(
                spark, value, options.output, keys=ALARM_KEY, revise=ALARM_COUNTS
            )
        case "log_database" | "message_database":
            return JdbcTable(spark, value, options.output)
        case "rate" | "buckets":
            return int(value)
        case "lateness":
            return timedelta(seconds=float(value))
        case _:
            return value


def _parse_start_position(text: str) -> str | dict[int, int]:
    if text in ("latest", "earliest"):
        return text
    return {int(partition): offset for partition, offset in json.loads(text).items()}


def _default_start(job_type: type[StreamJob], is_folder_source: bool) -> str:
    start_from_latest = (
        job_type in LIVE_JOBS if is_folder_source else job_type not in OFFSET_JOBS
    )
    return "latest" if start_from_latest else "earliest"


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job_type, table_name, arg_names = JOBS[options.command]
    if job_type in OFFSET_JOBS and is_plain_text_source(options.input, options.format):
        raise ValueError(
            f"{options.command} needs offsets, which bare lines lack; give rows, messages or a topic"
        )
    is_folder_source = is_folder(options.input)
    start = options.start or _default_start(job_type, is_folder_source)
    start_offsets = (
        start if options.input.startswith(SCHEME) or isinstance(start, dict) else None
    )
    streams = [
        read_feed_stream(
            spark,
            options.input,
            table_name,
            options.format,
            options.max_per_batch,
            start_offsets,
        )
    ]
    if job_type is AlarmDelivery:
        streams.append(
            read_feed_stream(
                spark,
                options.verdicts,
                "alarm_verdicts",
                options.format,
                options.max_per_batch,
            )
        )

    job = job_type(
        spark,
        options.output,
        *[_resolve_job_argument(spark, options, name) for name in arg_names],
    )
    if is_folder_source and start == "latest":
        job.subscribe(union_streams(streams), options.checkpoint)
    job.start(
        union_streams(streams), options.checkpoint, options.available_now
    ).awaitTermination()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(PREVIEW_ROWS)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(
        discover_queries()[options.name](spark, options.data), options.output
    )


def _run_word_count(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(count_text_words(read_lines(spark, options.input)), options.output)


def _run_profile_report(spark: SparkSession, options: Namespace) -> None:
    write_report(
        read_lines(spark, options.addresses),
        read_lines(spark, options.phones),
        options.output,
    )


def _run_harvest(spark: SparkSession, options: Namespace) -> None:
    pages = read_dimension(spark, options.input, "review_pages")
    harvest_reviews(pages, options.output, options.container, options.css_class)


def _run_boundary_training(spark: SparkSession, options: Namespace) -> None:
    BoundaryModel.train(
        read_dimension(spark, options.input, "segmented_reviews"),
        "review_seg",
        options.output,
    )


def _add_job_options(
    parser: ArgumentParser, job_type: type[StreamJob], arg_names: Sequence[str]
) -> None:
    add = parser.add_argument
    add(
        "--input",
        required=True,
        help="a folder, kafka://<servers>/<topic> or socket://<host>:<port>",
    )
    add("--output", required=True, help="the folder for the job's tables")
    add(
        "--checkpoint",
        required=True,
        help="the folder from which the job resumes; it belongs to one output",
    )
    add(
        "--format",
        choices=FOLDER_FORMATS,
        default="parquet",
        help="what an input folder holds",
    )
    add(
        "--max-per-batch",
        type=int,
        help="the most records of a topic, or files of a folder, in one batch",
    )
    defaults = f"default: {_default_start(job_type, False)} for a topic, {_default_start(job_type, True)} for a folder"
    add(
        "--start",
        type=_parse_start_position,
        help=f'latest, earliest or offsets such as {{"0": 17}} ({defaults})',
    )
    if job_type is AlarmDelivery:
        add(
            "--verdicts",
            required=True,
            help="the folder in which people's verdicts land",
        )
    add("--available-now", action="store_true", help="stop when the input is used up")
    for name in arg_names:
        help_text = (REQUIRED_ARGUMENTS | OPTIONAL_ARGUMENTS)[name]
        add(
            f"--{name.replace('_', '-')}",
            required=name in REQUIRED_ARGUMENTS,
            help=help_text,
        )
    if "rules" in arg_names:
        add(
            "--follow-edit-times",
            action="store_true",
            help="apply each rule edit from its edited_at, for backlogs",
        )
    parser.set_defaults(run=_run_job)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidewatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (job_type, _, arg_names) in JOBS.items():
        text = inspect.getdoc(job_type).replace("``", "")
        _add_job_options(
            subparsers.add_parser(name, help=text.splitlines()[0], description=text),
            job_type,
            arg_names,
        )

    query = subparsers.add_parser(
        "query", help="Run a ready-made query on a folder of tables."
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--data", required=True, help="the folder that holds <table>.parquet"
    )
    query.set_defaults(run=_run_query)

    word_count = subparsers.add_parser(
        "word-count", help="Count the lines and words of text files."
    )
    word_count.add_argument(
        "--input", required=True, help="a text file or a folder of them"
    )
    word_count.set_defaults(run=_run_word_count)
    for subparser in (query, word_count):
        subparser.add_argument(
            "--output",
            help="a new Parquet folder for the result (default: show its first rows)",
        )

    report = subparsers.add_parser(
        "profile-report", help="Join an address file and a phone file into HTML lines."
    )
    report.add_argument(
        "--addresses", required=True, help="text lines of the form: name city#postcode"
    )
    report.add_argument(
        "--phones", required=True, help="text lines of the form: name phone"
    )
    report.add_argument("--output", required=True, help="a new folder for the report")
    report.set_defaults(run=_run_profile_report)

    harvest = subparsers.add_parser(
        "review-harvest", help="Turn stored review pages into raw review messages."
    )
    harvest.add_argument(
        "--input", required=True, help="a Parquet folder of review pages"
    )
    harvest.add_argument(
        "--output", required=True, help="a new folder for the messages and their counts"
    )
    harvest.add_argument(
        "--container",
        default=REVIEW_CONTAINER,
        help="the element that holds a review's text",
    )
    harvest.add_argument(
        "--css-class", default=REVIEW_CLASS, help="that element's class attribute"
    )
    harvest.set_defaults(run=_run_harvest)

    training = subparsers.add_parser(
        "train-boundaries", help="Learn word boundaries from segmented reviews."
    )
    training.add_argument(
        "--input", required=True, help="a Parquet folder of segmented reviews"
    )
    training.add_argument("--output", required=True, help="a new folder for the model")
    training.set_defaults(run=_run_boundary_training)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(build_session(f"tidewatch {options.command}", options.master), options)
