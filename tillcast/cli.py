"""Command-line interface: ``python -m tillcast [MODE] [options]``. MODE defaults to ``batch``."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.functions.geohash import AREA_CHARS
from tillcast.functions.sql import register_sql_functions
from tillcast.functions.temperatures import PROMO_THRESHOLD_C
from tillcast.jobs import upserts
from tillcast.jobs.areas import run_geohash_job
from tillcast.jobs.books import ReportWarehouse
from tillcast.jobs.compaction import compact_promo_output
from tillcast.jobs.report import run_batch_report
from tillcast.operators.report import DEFAULT_RULES, MatchRules
from tillcast.plans.catalog import all_queries
from tillcast.schemas import (
    LATE_RECEIPTS,
    RECEIPTS,
    REPORT_FEED,
    WEATHER,
    WEATHER_REVISIONS,
)
from tillcast.sources.csv_files import read_csv_by_header
from tillcast.sources.watched import watch_csv, watch_csv_by_header, watch_parquet
from tillcast.streams import (
    dedup,
    live_sales,
    promo,
    promo_report,
    promo_state,
    weather_join,
)
from tillcast.streams.running import RunConfig

# Default input and output directories, relative to the working directory.
RECEIPTS_DIR = "exports/receipts"
WEATHER_DIR = "exports/weather"
BATCH_OUTPUT_DIR = "results/report"
STREAM_INPUT_DIR = "inbox"
STREAM_OUTPUT_DIR = "results/promotions"

# Streams available in live mode: name -> (input schema, help text).
LIVE_STREAMS = {
    "report": (
        RECEIPTS,
        "The order size report, against the stored readings in --weather.",
    ),
    "promo-report": (
        RECEIPTS,
        "Order counts and the flag, as readings arrive in --weather.",
    ),
    "sliding-sales": (
        RECEIPTS,
        "Sales per country in one-hour windows, every 15 minutes.",
    ),
    "sessions": (RECEIPTS, "Each restaurant's trading sessions."),
    "dedup": (RECEIPTS, "The receipts without exact repeats."),
    "weather-join": (
        RECEIPTS,
        "Pairs of receipts and the readings that arrive in --weather.",
    ),
    "current-promo": (REPORT_FEED, "Each restaurant's latest promotion state."),
    "promo-switches": (REPORT_FEED, "The days on which the promotion goes on or off."),
    "checked-promo": (
        REPORT_FEED,
        "Sound report rows, flagged; the rest in OUTPUT_quarantine.",
    ),
}

UPSERTS = {
    "receipts": "Late receipts, into the table of the query receipts_upsert.",
    "weather": "Weather revisions, into the table of the query weather_revision_upsert.",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in its own Spark session. Any failure exits the process with an error."""
    args = parse_arguments(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"tillcast {args.mode}").getOrCreate()
    try:
        register_sql_functions(spark)
        args.job(spark, args)
    finally:
        spark.stop()


def run(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run a job in the caller's Spark session."""
    args = parse_arguments(argv)
    args.job(spark, args)


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    """Parse command-line arguments. The mode is case-insensitive and defaults to ``batch``."""
    tokens = list(argv)
    if tokens and not tokens[0].startswith("-"):
        tokens[0] = tokens[0].lower()
    elif tokens not in (["-h"], ["--help"]):
        tokens.insert(0, "batch")
    return _build_parser().parse_args(tokens)


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count orders by size per restaurant, day and temperature, and write them as CSV."""
    run_batch_report(
        spark,
        args.receipts,
        args.weather,
        args.output,
        _rules(args),
        multiline=args.multiline,
    )


def _run_promo_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream report files from a directory and flag hot days for the cold drinks promotion."""
    feed = watch_csv(spark, args.input, REPORT_FEED, multiline=args.multiline)
    promo.start_promo_stream(
        feed,
        args.output,
        _build_stream_config(args),
        threshold_c=args.threshold_c,
        run_no=args.run_no,
    ).awaitTermination()


def _run_live_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from a file stream of receipts or report rows."""
    if args.name in ("report", "promo-report", "weather-join") and not args.weather:
        raise ValueError(f"{args.name} needs --weather")
    schema, _ = LIVE_STREAMS[args.name]
    read_stream = watch_parquet
    if args.csv:
        read_stream = watch_csv if schema == REPORT_FEED else watch_csv_by_header
    df = read_stream(spark, args.input, schema)
    output = args.output
    config = _build_stream_config(args)
    rules = _rules(args)
    promo_kwargs = {"threshold_c": args.threshold_c}
    match args.name:
        case "report":
            weather = _read_input(spark, args, args.weather, WEATHER)
            query = live_sales.start_live_report(df, weather, output, config, rules)
        case "promo-report":
            weather = read_stream(spark, args.weather, WEATHER)
            counts_path = _sibling_path(output, "tallies")
            query = promo_report.start_promo_report(
                df, weather, output, counts_path, config, rules, **promo_kwargs
            )
        case "sliding-sales":
            query = live_sales.start_sliding_sales(df, output, config)
        case "sessions":
            query = live_sales.start_trading_sessions(df, output, config)
        case "dedup":
            query = dedup.start_receipt_dedup(df, output, config)
        case "weather-join":
            weather = read_stream(spark, args.weather, WEATHER)
            history_path = _sibling_path(output, "seen")
            query = weather_join.start_receipt_weather_join(
                df, weather, output, history_path, config, rules, **promo_kwargs
            )
        case "current-promo":
            query = promo_state.start_current_promo(
                df, output, config, buckets=args.buckets, **promo_kwargs
            )
        case "promo-switches":
            query = promo_state.start_promo_switches(
                df, output, config, buckets=args.buckets, **promo_kwargs
            )
        case "checked-promo":
            quarantine_path = _sibling_path(output, "quarantine")
            query = promo.start_feed_quarantine(
                df, output, quarantine_path, config, **promo_kwargs
            )
    query.awaitTermination()


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the initial load of the warehouse's receipts, weather and report tables."""
    receipts = _read_input(spark, args, args.receipts, RECEIPTS)
    ReportWarehouse(spark, args.books).load(
        receipts, _read_input(spark, args, args.weather, WEATHER), _rules(args)
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late receipts, weather revisions or both into the tables created by load."""
    if not (args.late_receipts or args.revisions):
        raise ValueError("merge needs --late-receipts or --revisions")
    warehouse = ReportWarehouse(spark, args.books)
    if args.late_receipts:
        warehouse.merge_receipts(
            _read_input(spark, args, args.late_receipts, LATE_RECEIPTS)
        )
    if args.revisions:
        warehouse.merge_weather(
            _read_input(spark, args, args.revisions, WEATHER_REVISIONS)
        )


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the warehouse report for the dates affected by merges."""
    ReportWarehouse(spark, args.books).refresh()


def _run_upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a new batch into the table persisted by one of the upsert queries."""
    if args.name == "receipts":
        late_receipts = _read_input(spark, args, args.delivery, LATE_RECEIPTS)
        upserts.merge_late_receipts(
            late_receipts, f"{args.kept}/receipts", f"{args.kept}/quarantine"
        )
    else:
        revisions = _read_input(spark, args, args.delivery, WEATHER_REVISIONS)
        upserts.merge_weather_revisions(revisions, args.kept)


def _read_input(
    spark: SparkSession, args: argparse.Namespace, path: str, schema: StructType
) -> DataFrame:
    if args.csv:
        return read_csv_by_header(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def _rules(args: argparse.Namespace) -> MatchRules:
    return MatchRules(args.year, args.places, args.above_c)


def _build_stream_config(args: argparse.Namespace) -> RunConfig:
    return RunConfig(
        args.checkpoint or _sibling_path(args.output, "checkpoint"), args.available_now
    )


def _sibling_path(output: str, suffix: str) -> str:
    return f"{output.rstrip('/')}_{suffix}"


def _run_geohash(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join restaurants to weather by geohash and write them partitioned by country and city."""
    run_geohash_job(
        spark,
        args.restaurants,
        args.weather,
        args.output,
        args.chars,
        multiline=args.multiline,
    )


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the promotion stream's CSV files into a Parquet table partitioned by month."""
    compact_promo_output(spark, args.input, args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a directory of Parquet tables and write its result as Parquet."""
    query = all_queries()[args.name]
    query_kwargs = {"output": args.keep} if args.keep else {}
    if query_kwargs and "output" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} stores no tables to keep")
    query(spark, args.tables, **query_kwargs).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Receipts meet the weather."
    )
    subparsers = parser.add_subparsers(dest="mode", required=True)

    def add_mode(name: str, job) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        return subparser

    batch = add_mode("batch", _run_batch)
    batch.add_argument(
        "--receipts", default=RECEIPTS_DIR, help="CSV folder of receipts"
    )
    batch.add_argument("--weather", default=WEATHER_DIR, help="CSV folder of readings")
    batch.add_argument("--output", default=BATCH_OUTPUT_DIR, help="folder to replace")

    promo_stream = add_mode("streaming", _run_promo_stream)
    promo_stream.add_argument(
        "--input", default=STREAM_INPUT_DIR, help="CSV folder to watch"
    )
    promo_stream.add_argument(
        "--output", default=STREAM_OUTPUT_DIR, help="folder to append to"
    )
    promo_stream.add_argument(
        "--run-no", type=int, help="number to add to every row written"
    )

    live = add_mode("live", _run_live_stream)
    _add_name_argument(
        live, {name: description for name, (_, description) in LIVE_STREAMS.items()}
    )
    live.add_argument("--input", required=True, help="folder to watch")
    live.add_argument("--weather", help="folder of readings")
    live.add_argument("--output", required=True, help="Parquet table to keep current")
    live.add_argument(
        "--buckets", type=int, help="parts of a new table that is kept by restaurant"
    )

    for subparser in (promo_stream, live):
        subparser.add_argument(
            "--checkpoint", help="folder for progress, or else OUTPUT_checkpoint"
        )
        subparser.add_argument(
            "--available-now", action="store_true", help="stop once caught up"
        )
        subparser.add_argument(
            "--threshold-c",
            type=float,
            default=PROMO_THRESHOLD_C,
            help="flag days above this",
        )

    load = add_mode("load", _run_load)
    merge = add_mode("merge", _merge)
    load.add_argument("--receipts", required=True, help="folder of receipts")
    load.add_argument("--weather", required=True, help="folder of readings")
    merge.add_argument("--late-receipts", help="folder of late and corrected receipts")
    merge.add_argument("--revisions", help="folder of weather revisions")
    for subparser in (load, merge, add_mode("refresh", _run_refresh)):
        subparser.add_argument(
            "--books", required=True, help="folder of the lasting tables"
        )

    upsert = add_mode("upsert", _run_upsert)
    _add_name_argument(upsert, UPSERTS)
    upsert.add_argument("--delivery", required=True, help="folder of the rows to merge")
    upsert.add_argument(
        "--kept", required=True, help="the folder that the query was told to keep"
    )

    for subparser in (live, load, merge, upsert):
        subparser.add_argument(
            "--csv", action="store_true", help="inputs are CSV, not Parquet"
        )
    for subparser in (batch, live, load):
        subparser.add_argument(
            "--year", type=int, default=DEFAULT_RULES.year, help="year to report"
        )
        subparser.add_argument(
            "--places",
            type=int,
            default=DEFAULT_RULES.places,
            help="decimals of matched positions",
        )
        subparser.add_argument(
            "--above-c",
            type=float,
            default=DEFAULT_RULES.above_c,
            help="keep days above this",
        )

    geohash = add_mode("geohash", _run_geohash)
    geohash.add_argument("--restaurants", required=True, help="CSV folder of listings")
    geohash.add_argument(
        "--weather", default=WEATHER_DIR, help="CSV folder of readings"
    )
    geohash.add_argument("--output", required=True, help="Parquet table to update")
    geohash.add_argument("--chars", type=int, default=AREA_CHARS, help="geohash length")

    for subparser in (batch, promo_stream, geohash):
        subparser.add_argument(
            "--multiline", action="store_true", help="allow line breaks in quoted text"
        )

    compact = add_mode("compact", _run_compaction)
    compact.add_argument(
        "--input", default=STREAM_OUTPUT_DIR, help="the stream's output folder"
    )
    compact.add_argument("--output", required=True, help="Parquet table to update")

    query = add_mode("query", _run_query)
    _add_name_argument(
        query, {name: query_fn.__doc__ for name, query_fn in all_queries().items()}
    )
    query.add_argument(
        "--tables", required=True, help="folder that holds TABLE.parquet"
    )
    query.add_argument("--output", required=True, help="new folder for the result")
    query.add_argument(
        "--keep", help="folder for the tables that the query stores on its way"
    )
    return parser


def _add_name_argument(
    parser: argparse.ArgumentParser, descriptions: Mapping[str, str]
) -> None:
    """Add a positional NAME argument and list its choices and descriptions in the help epilog."""
    parser.add_argument(
        "name", choices=descriptions, metavar="NAME", help="one of those below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {description}" for name, description in descriptions.items()
    )
