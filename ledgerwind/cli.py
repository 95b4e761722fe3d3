"""Command-line interface. Each job and query is a subcommand whose options are the function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerwind.operators.documents import flatten_documents
from ledgerwind.plans.apps import queries as app_queries
from ledgerwind.plans.apps.reports import listing_file_insights
from ledgerwind.plans.hospital import queries as hospital_queries
from ledgerwind.plans.hospital.archive import archive_documents
from ledgerwind.plans.hospital.replay import rebuild_collection
from ledgerwind.plans.locations import queries as location_queries
from ledgerwind.plans.locations.places import load_locations
from ledgerwind.plans.orders import queries as order_queries
from ledgerwind.plans.orders.batches import load_order_batch, publish_order_reports
from ledgerwind.plans.orders.load import load_order_schema
from ledgerwind.plans.people import queries as people_queries
from ledgerwind.plans.people.customers import clean_customer_file
from ledgerwind.plans.people.employees import clean_employee_file
from ledgerwind.plans.retail import queries as retail_queries
from ledgerwind.plans.retail.forecast import forecast_demand, forecast_from_model
from ledgerwind.plans.retail.layers import build_layers
from ledgerwind.plans.rides import queries as ride_queries
from ledgerwind.plans.rides.reports import trip_file_insights
from ledgerwind.plans.sales import queries as sales_queries
from ledgerwind.plans.sales.deliveries import load_delivery
from ledgerwind.plans.sales.transactions import load_transaction_file
from ledgerwind.plans.sales.with_weather import load_sales_file
from ledgerwind.plans.staff import queries as staff_queries
from ledgerwind.plans.staff.replay import publish_staff_reports, replay_staff_requests
from ledgerwind.plans.staff.store import apply_staff_changes, import_employees
from ledgerwind.plans.weather import queries as weather_queries
from ledgerwind.plans.weather.daily import append_daily_weather, upsert_daily_weather
from ledgerwind.plans.weather.dashboard import refresh_dashboard
from ledgerwind.plans.weather.export import export_collection, import_collection
from ledgerwind.plans.weather.geo import ingest_reports
from ledgerwind.plans.weather.lookup import fetch_cities, fetch_locations
from ledgerwind.plans.weather.observations import load_observations
from ledgerwind.session import build_session
from ledgerwind.sources.csv import write_csv
from ledgerwind.sources.extended_json import document_sink
from ledgerwind.sources.tables import write_table
from ledgerwind.streaming import queries as stream_queries
from ledgerwind.streaming import retail, sales, staff, weather
from ledgerwind.streaming.runner import Pace

JOBS = (
    clean_customer_file,
    clean_employee_file,
    load_order_schema,
    load_order_batch,
    publish_order_reports,
    load_sales_file,
    load_delivery,
    load_transaction_file,
    import_employees,
    apply_staff_changes,
    replay_staff_requests,
    publish_staff_reports,
    rebuild_collection,
    archive_documents,
    trip_file_insights,
    listing_file_insights,
    load_locations,
    fetch_locations,
    fetch_cities,
    ingest_reports,
    refresh_dashboard,
    append_daily_weather,
    upsert_daily_weather,
    load_observations,
    export_collection,
    import_collection,
    build_layers,
    forecast_demand,
    forecast_from_model,
)
STREAMS = (
    weather.ingest_observations,
    weather.track_daily_stats,
    weather.track_recent_daily_stats,
    weather.track_current_conditions,
    weather.track_daily_weather,
    sales.ingest_sales,
    staff.track_staff,
    retail.track_daily_sales,
)
QUERY_MODULES = (
    people_queries,
    order_queries,
    sales_queries,
    staff_queries,
    hospital_queries,
    ride_queries,
    app_queries,
    location_queries,
    weather_queries,
    retail_queries,
    stream_queries,
)
OUTPUT_FORMATS = {
    "parquet": write_table,
    "csv": lambda df, path: write_csv(flatten_documents(df), path),
    "extended-json": document_sink,
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions by name. Each reads from a directory of source tables."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``job``, ``stream`` and ``query`` commands."""
    parser = argparse.ArgumentParser(prog="ledgerwind")
    groups = parser.add_subparsers(required=True)
    for group, summary, functions in (
        ("job", "run a batch job on files", JOBS),
        ("stream", "keep a table current from a landing folder", STREAMS),
        (
            "query",
            "compute a result from a folder of source tables",
            get_named_queries().values(),
        ),
    ):
        commands = groups.add_parser(group, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        for function in functions:
            description = inspect.getdoc(function)
            command = commands.add_parser(
                function.__name__,
                help=description.splitlines()[0],
                description=description,
            )
            _add_options(command, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Write its result to ``--output`` if given, otherwise print the first rows."""
    options = vars(build_parser().parse_args(argv))
    function, output, output_format = (
        options.pop(name, None) for name in ("function", "output", "format")
    )
    if function in STREAMS:
        options["pace"] = Pace(options.pop("interval"), options.pop("files_per_batch"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgerwind").setLevel(logging.INFO)

    result: DataFrame | StreamingQuery = function(build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif output:
        OUTPUT_FORMATS[output_format](result, output)
    else:
        result.show()


def _add_options(command: argparse.ArgumentParser, function: Callable) -> None:
    command.set_defaults(function=function)
    for name, parameter in inspect.signature(function).parameters.items():
        if name in ("spark", "pace"):
            continue
        param_types = (parameter.annotation, *get_args(parameter.annotation))
        command.add_argument(
            "--" + name.replace("_", "-"),
            type=next(
                (
                    param_type
                    for param_type in param_types
                    if param_type in (int, float)
                ),
                str,
            ),
            required=parameter.default is parameter.empty,
            default=argparse.SUPPRESS,
        )
    if function in STREAMS:
        command.add_argument(
            "--interval",
            help="such as '30 minutes'; without it, stop when the input is drained",
        )
        command.add_argument("--files-per-batch", type=int)
    else:
        command.add_argument("--output", help="a new folder for the result")
        command.add_argument("--format", choices=OUTPUT_FORMATS, default="parquet")
