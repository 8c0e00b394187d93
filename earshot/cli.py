"""CLI entry point: ``earshot <job>`` runs on live data, ``earshot plan <name>`` on a snapshot.

Each command's options are generated from its function's signature, so the two stay in sync.
"""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earshot.analytics import audits
from earshot.functions.times import utc_today
from earshot.jobs import loads, reports, retention, summaries, upkeep
from earshot.operators import charts, feed, validation
from earshot.operators.plays import with_play_time
from earshot.plans.index import all_plans
from earshot.session import build_session
from earshot.sources import landing
from earshot.sources.csv_log import read_raw_log
from earshot.sources.database import HistoryDatabase
from earshot.sources.history import read_history
from earshot.sources.tables import unused_folders
from earshot.streaming import counts, notices, sessions
from earshot.streaming import loads as stream_loads

# Commands that write. Their rows are never printed, to keep listener data out of scheduler logs.
JOBS = {
    "import-history": loads.import_history,
    "import-log": loads.import_log,
    "import-log-files": loads.import_log_files,
    "ingest": loads.ingest,
    "catch-up": loads.catch_up,
    "load-responses": loads.load_responses,
    "load-database": loads.load_database,
    "load-archive": loads.load_archive,
    "load-log": loads.load_log,
    "sync-warehouse": loads.sync_warehouse,
    "outbox": reports.write_outbox,
    "load-and-report": reports.load_and_report,
    "rebuild-charts": reports.rebuild_weekly_charts,
    "canonical": upkeep.write_canonical,
    "export-log": upkeep.export_log,
    "repair-log": upkeep.repair_log,
    "compact-history": upkeep.compact_history,
    "compact-archive": upkeep.compact_archive,
    "consolidate": upkeep.consolidate,
    "start-keyed-plays": upkeep.start_keyed_plays,
    "merge-refetched": upkeep.merge_refetched,
    "start-daily-counts": upkeep.start_daily_counts,
    "merge-daily-counts": upkeep.merge_daily_counts,
    "update-tracks": upkeep.update_tracks,
    "expire": retention.expire_history,
    "forget": retention.forget_listeners,
    "forget-in-archive": retention.forget_in_archive,
    "forget-in-database": retention.forget_in_database,
    "reach-summaries": summaries.write_reach_summaries,
    "key-filter": summaries.write_key_filter,
    "embeddings": summaries.write_embeddings,
    "stream-all": stream_loads.stream_all_plays,
    "stream-new": stream_loads.stream_new_plays,
    "stream-distinct": stream_loads.stream_each_play_once,
    "stream-charts": counts.stream_charts,
    "stream-windows": counts.stream_windows,
    "stream-sessions": sessions.stream_listening_sessions,
    "stream-first-listens": notices.stream_new_artists,
    "stream-alerts": notices.stream_alerts,
}
# Read-only commands, which print their result.
QUERIES = {
    "chart": reports.weekly_chart,
    "archive-chart": reports.archive_chart,
    "digest": reports.weekly_digests,
    "validate": validation.validate,
    "lookback": feed.recent_items,
    "cursors": feed.cursors,
    "backfill-day": feed.items_covering,
    "marks": audits.store_marks,
    "feed-fields": audits.field_profile,
    "unused-folders": unused_folders,
}

# Help text describing the expected input location for each DataFrame parameter.
_INPUT_HELP = {
    "history": "a history folder, Parquet files with time text, or jdbc:URL#TABLE",
    "archive": "the qualified name of a catalog table",
    "pages": "a folder of JSON pages",
    "refetched": "a folder of JSON pages",
    "responses": "a Parquet folder of raw responses",
    "raw_log": "a CSV log, or a Parquet folder of raw log records",
    "requests": "a Parquet folder of erasure requests",
    "recipients": "a Parquet folder of addresses",
}
_LANDING_SCHEMAS = {
    "pages": landing.PAGES,
    "refetched": landing.PAGES,
    "responses": landing.RESPONSES,
    "requests": landing.ERASURE_REQUESTS,
    "recipients": landing.RECIPIENTS,
}
# Maps each parameter type to its argparse converter and metavar.
_OPTION_TYPES = {
    int: (int, "N"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "ISO-TIME"),
    timedelta: (lambda hours: timedelta(hours=float(hours)), "HOURS"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, then await its stream, write its result to ``--output`` or print it."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    function = options["function"]
    result = _call(function, options, spark or build_session())
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options["output"]:
        result.write.parquet(options["output"])
    elif isinstance(result, DataFrame) and function not in JOBS.values():
        result.show(truncate=60)
    elif isinstance(result, list):
        for line in result:
            print(line)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "earshot", description="Load and analyse listening history."
    )
    command_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    plan_parser = command_subparsers.add_parser(
        "plan", help="Run a ready-made query on a snapshot folder."
    )
    plan_subparsers = plan_parser.add_subparsers(required=True, metavar="NAME")
    for subparsers, functions in [
        (command_subparsers, JOBS | QUERIES),
        (plan_subparsers, all_plans()),
    ]:
        for name, function in functions.items():
            doc = inspect.getdoc(function).replace("``", "")
            command_parser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            _add_options(command_parser, function)
    return parser


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    time_defaults = {"as_of": utc_today(), "day": utc_today(), "now": datetime.now(UTC)}
    if "checkpoint" in parameters:
        # Require an explicit date: a restarted stream must use the one its state was built for.
        time_defaults = {}
    for name, parameter in parameters.items():
        if name in ("spark", "properties"):
            continue
        flag = "--" + name.replace("_", "-")
        param_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if param_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        converter, metavar = _OPTION_TYPES.get(param_type, (str, None))
        has_default = parameter.default is not parameter.empty
        parser.add_argument(
            flag,
            type=converter,
            nargs="+" if typing.get_origin(parameter.annotation) is list else None,
            metavar=metavar,
            required=not has_default and name not in time_defaults,
            default=parameter.default if has_default else time_defaults.get(name),
            choices=list(charts.CHART_COLUMNS) if name == "chart" else None,
            help=_INPUT_HELP.get(name),
        )
    parser.add_argument(
        "--properties",
        type=lambda path: json.loads(Path(path).read_text("utf-8")),
        metavar="FILE",
        help="a JSON file of JDBC properties, such as user and password",
    )
    parser.add_argument("--output", help="a new folder for the result as Parquet")
    parser.set_defaults(function=function)


def _call(
    function: Callable, options: Mapping[str, object], spark: SparkSession
) -> object:
    values = {**options, "spark": spark}
    return function(
        **{
            name: (
                _read_input(spark, name, values[name], values["properties"])
                if parameter.annotation is DataFrame
                else values[name]
            )
            for name, parameter in inspect.signature(function).parameters.items()
        }
    )


def _read_input(
    spark: SparkSession, name: str, location: str, properties: Mapping[str, str] | None
) -> DataFrame:
    if name in _LANDING_SCHEMAS:
        return _LANDING_SCHEMAS[name].read(spark, location)
    if name == "raw_log":
        return read_raw_log(spark, location)
    if name == "archive":
        return spark.table(location)
    if location.startswith("jdbc:"):
        url, table = location.rsplit("#", 1)
        return with_play_time(HistoryDatabase(spark, url, table, properties).read())
    return read_history(spark, location)
