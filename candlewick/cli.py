"""The command line: list and run the ready-made queries, export SQL, or follow a live feed."""

import argparse
import inspect
import posixpath
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from candlewick.functions.clock import utc_now
from candlewick.jobs import exports
from candlewick.jobs.registry import Registry
from candlewick.plans import ingest, live, market, quality, registry, scoring, training
from candlewick.session import get_session
from candlewick.sources.tables import SCHEMAS, read_table, stream_parquet
from candlewick.streaming.ingest import MarketDataPipeline
from candlewick.streaming.panel import LiveDashboard


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the ``plans`` modules, keyed by name."""
    return {
        name: function
        for module in (ingest, quality, market, live, registry, scoring, training)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_time(text: str) -> datetime:
    return utc_now() if text == "now" else datetime.fromisoformat(text)


def parse_query_arguments(
    query: Callable[..., DataFrame], settings: dict[str, str]
) -> dict[str, object]:
    """Convert command-line settings to the types annotated on the query's parameters."""
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if unknown := settings.keys() - parameters.keys():
        known = ", ".join(parameters) or "none"
        raise SystemExit(
            f"unknown setting {min(unknown)!r}; {query.__name__} takes: {known}"
        )
    converters = {int: int, float: float, datetime: _parse_time}
    return {
        name: converters.get(parameters[name].annotation, str)(text)
        for name, text in settings.items()
    }


def _list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:26} {query.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    query = discover_queries()[args.query]
    query_kwargs = parse_query_arguments(query, dict(args.set))
    result = query(get_session(args.cores), args.data_dir, **query_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _sql(args: argparse.Namespace) -> None:
    spark = get_session(args.cores)
    exports.register_market_views(read_table(spark, args.data_dir, "raw_trades"))
    if args.registry:
        Registry(spark, args.registry).register_views()
    export_table = exports.export_sql(
        spark, args.statement, dict(args.set), args.output
    )
    export_table.read().show()
    print("Written to", *export_table.current_folders())


def _follow(args: argparse.Namespace) -> None:
    spark = get_session(args.cores)
    feed = stream_parquet(spark, args.feed, SCHEMAS["feed_messages"])
    pipeline = MarketDataPipeline(spark, args.output)
    dashboard = LiveDashboard(spark, posixpath.join(args.output, "panel"))
    if args.once:
        pipeline.catch_up(feed)
        dashboard.catch_up(feed).show()
    else:
        pipeline.start(feed)
        dashboard.start(feed, every="5 seconds")
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="candlewick", description=__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    set_kwargs = {
        "type": _setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    subparsers.add_parser("list", help="list the queries").set_defaults(command=_list)

    run_parser = subparsers.add_parser("run", help="run a query over a data folder")
    run_parser.add_argument("query", choices=discover_queries(), metavar="query")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set", **set_kwargs, help="a parameter of the query, such as as_of=now"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql", help="export SQL over the trade and candle views as JSON"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("output")
    sql_parser.add_argument("--set", **set_kwargs, help="the text to bind to :NAME")
    sql_parser.add_argument(
        "--registry", metavar="FOLDER", help="also name this registry's tables"
    )
    sql_parser.set_defaults(command=_sql)

    follow_parser = subparsers.add_parser(
        "follow", help="keep candles and the live panel current"
    )
    follow_parser.add_argument(
        "feed", help="a folder that receives Parquet files of feed messages"
    )
    follow_parser.add_argument("output")
    follow_parser.add_argument(
        "--once", action="store_true", help="stop when caught up"
    )
    follow_parser.set_defaults(command=_follow)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.command(args)
