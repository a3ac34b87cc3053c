"""Command-line interface for the daily job, its outputs and the built-in queries."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from shoptrail import schemas
from shoptrail.feature_store.retrieval import lookup_features
from shoptrail.feature_store.views import VIEWS
from shoptrail.functions.times import naive_utc
from shoptrail.plans import daily
from shoptrail.plans.ingest import LiveSources
from shoptrail.plans.publish import publish_popularity
from shoptrail.plans.train import Training
from shoptrail.plans.workspace import Workspace
from shoptrail.queries.index import all_queries
from shoptrail.session import build_session
from shoptrail.sources import warehouse

_ROOT_HELP = "folder for everything that the daily job writes"


def _run_daily(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    if options.jdbc_url:
        backend = warehouse.JdbcWarehouse(spark, options.jdbc_url)
    else:
        backend = warehouse.CatalogWarehouse(
            spark, options.database, f"{options.root}/warehouse"
        )
    run = daily.DailyRun(
        Workspace(spark, options.root, options.lake, backend),
        LiveSources(options.export_dir, tuple(options.feed_url)),
        naive_utc(options.as_of or datetime.now(timezone.utc).replace(microsecond=0)),
        Training(options.factors, options.k, options.fit_on),
        stop_on_failed_check=options.strict,
    )
    if options.stage:
        daily.STAGES[options.stage](run)
        return
    print(
        f"Running as of {run.as_of.isoformat()}; pass that as --as-of to resume after a stop."
    )
    daily.run_daily(run, retry_delay_seconds=options.retry_delay)
    daily.count_output_rows(run).show(truncate=False)


def _lookup_features(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    (view,) = (view for view in VIEWS if view.name == options.view)
    requests_df = spark.createDataFrame(options.ids, schemas.LONG).toDF(view.entity)
    online_df = Workspace(spark, options.root).online(view).read()
    lookup_features(
        requests_df,
        [(view, online_df.filter(online_df[view.entity].isin(options.ids)))],
    ).show()


def _publish_feed(options: argparse.Namespace) -> None:
    publish_popularity(Workspace(build_session(options.master), options.root)).show()


def _print_tables(_: argparse.Namespace) -> None:
    for table_name in warehouse.TABLE_CONTRACTS:
        print(warehouse.create_table_sql(table_name))


def _run_query(options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](
        build_session(options.master), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _add_daily_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("root", help=_ROOT_HELP)
    parser.add_argument("export_dir", help="folder with the day's CSV files")
    parser.add_argument(
        "--feed-url", action="append", default=[], help="one per page of the feed"
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time of the run"
    )
    parser.add_argument("--stage", choices=daily.STAGES, help="run just this stage")
    parser.add_argument(
        "--lake", help="where to mirror the raw files; by default ROOT/lake"
    )
    parser.add_argument(
        "--database", default="shop", help="catalog database of the warehouse"
    )
    parser.add_argument(
        "--jdbc-url", help="load this SQL database instead of the catalog"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop if a quality check fails"
    )
    parser.add_argument(
        "--retry-delay", type=float, default=300, help="seconds before a retry"
    )
    parser.add_argument(
        "--factors", type=int, default=Training.n_factors, help="size of the model"
    )
    parser.add_argument(
        "--k", type=int, default=Training.k, help="length of the evaluated lists"
    )
    parser.add_argument("--fit-on", choices=("all", "train"), default=Training.fit_on)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    subparsers = parser.add_subparsers(required=True)

    daily_parser = subparsers.add_parser(
        "daily", help="run the daily job, or resume it"
    )
    _add_daily_options(daily_parser)
    daily_parser.set_defaults(action=_run_daily)

    lookup_parser = subparsers.add_parser(
        "lookup", help="show some visitors' or items' online features"
    )
    lookup_parser.add_argument("root", help=_ROOT_HELP)
    lookup_parser.add_argument("view", choices=[view.name for view in VIEWS])
    lookup_parser.add_argument("ids", type=int, nargs="+")
    lookup_parser.set_defaults(action=_lookup_features)

    feed_parser = subparsers.add_parser(
        "feed", help="publish item popularity from the latest clickstream"
    )
    feed_parser.add_argument("root", help=_ROOT_HELP)
    feed_parser.set_defaults(action=_publish_feed)

    ddl_parser = subparsers.add_parser(
        "ddl", help="print the statements that create the warehouse tables"
    )
    ddl_parser.set_defaults(action=_print_tables)

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data_dir", help="folder with the input tables as NAME.parquet"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    query_parser.set_defaults(action=_run_query)

    list_parser = subparsers.add_parser("list", help="list the ready-made queries")
    list_parser.set_defaults(action=_list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    options.action(options)
