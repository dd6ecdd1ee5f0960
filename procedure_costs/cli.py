"""Run the jobs from the command line. Each takes its inputs' locations and publishes under --out."""

import argparse
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from procedure_costs.operators.cleaning import clean_claims
from procedure_costs.plans import (
    deliveries,
    descriptions,
    dictionary,
    locations,
    outputs,
    prices,
    refresh,
    serving,
)
from procedure_costs.queries import all_queries
from procedure_costs.schemas import InputError
from procedure_costs.session import build_session
from procedure_costs.sources.database import (
    SETTINGS_PREFIX,
    Database,
    get_configured_database,
)
from procedure_costs.sources.inputs import read_input, stream_input
from procedure_costs.sources.tables import Warehouse
from procedure_costs.streaming import requests
from procedure_costs.streaming.claims import maintain_price_table
from procedure_costs.streaming.replies import maintain_generated_descriptions
from procedure_costs.streaming.sinks import await_queries

_INPUT_HELP = {
    "claims": "table of typed claims",
    "claim_csv_lines": "folder of claim CSV files",
    "code_list": "CSV file or table of the common procedures",
    "code_catalog": "XLSX file or table of the official codes",
    "catalog_workbooks": "folder of XLSX editions of the catalog",
    "description_replies": "table of a language service's raw replies",
    "code_lines": "tab-separated code lists",
    "abbreviations": "JSON object or table of abbreviations",
    "provider_addresses": "table of practice addresses",
    "gazetteer": "table of known places",
    "price_requests": "table of patients' requests",
}

_REQUEST_STREAMS = {
    "answers": requests.answer_requests,
    "latest": requests.track_latest_requests,
    "demand": requests.track_hourly_demand,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its report as JSON."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        report = args.command(Warehouse(spark, args.out), args)
    except (InputError, FileNotFoundError) as problem:
        print(f"error: {problem}", file=sys.stderr)
        return 1
    if report is not None:
        print(json.dumps(report))
    return 0


def _load(out: Warehouse, args: argparse.Namespace) -> dict:
    """Load claim CSV files into a typed table and quarantine their bad lines."""
    return prices.load_claim_files(out, _read(out, args, "claim_csv_lines")).report


def _prices(out: Warehouse, args: argparse.Namespace) -> dict:
    """Clean claims and replace the price table."""
    options = {
        "grain": args.grain,
        "code_filter": args.code_filter,
        "strict_zip": args.strict_zip,
    }
    code_list = _read(out, args, "code_list")
    if args.claims:
        return prices.build_price_table(
            out, _read(out, args, "claims"), code_list, **options
        ).report
    return prices.build_price_table_from_files(
        out, _read(out, args, "claim_csv_lines"), code_list, **options
    ).report


def _deliveries(out: Warehouse, args: argparse.Namespace) -> dict:
    """Apply new claim files to the stored claims and refresh the prices that they touch."""
    lines = deliveries.read_new_deliveries(out, args.claim_csv_lines)
    code_list = _read(out, args, "code_list")
    deliveries.get_or_create_claims_table(out, args.claims)
    return (
        deliveries.apply_deliveries(out, lines).report
        | deliveries.refresh_prices(out, code_list).report
    )


def _describe(out: Warehouse, args: argparse.Namespace) -> dict:
    """Write catalog and generated descriptions into the stored price table."""
    replies = args.service or _read(out, args, "description_replies")
    catalog = _read(out, args, "code_catalog")
    return descriptions.reconcile_descriptions(
        out, catalog, replies, args.ignore_null_codes, max_calls=args.max_calls
    ).report


def _complete(out: Warehouse, args: argparse.Namespace) -> dict:
    """Ask the service again, round after round, for priced codes that still have no description."""
    stored = out.table(outputs.PRICES)
    catalog = out.table(outputs.CATALOG).replace(_read(out, args, "code_catalog"))
    earlier = (
        _read(out, args, "description_replies") if args.description_replies else None
    )
    completed = descriptions.complete_descriptions(
        out,
        stored.read(),
        catalog,
        args.service,
        args.rounds,
        earlier,
        max_calls=args.max_calls,
    )
    generated = out.table(outputs.GENERATED).read()
    merged = descriptions.store_merged(
        out, catalog, generated, replace=True, ignore_null_codes=True
    )
    descriptions.update_stored_descriptions(stored, merged.rows)
    return completed.report


def _editions(out: Warehouse, args: argparse.Namespace) -> dict:
    """Load editions of the catalog and merge them into the history of descriptions."""
    editions = descriptions.load_catalog_editions(
        out, _read(out, args, "catalog_workbooks")
    )
    descriptions.merge_catalog_history(out, editions.rows)
    return editions.report


def _dictionary(out: Warehouse, args: argparse.Namespace) -> dict:
    """Turn code lists into a JSON dictionary with the abbreviations spelled out."""
    lines = _read(out, args, "code_lines")
    abbreviations = _read(out, args, "abbreviations")
    return dictionary.build_code_dictionary(out, lines, abbreviations).report


def _geocode(out: Warehouse, args: argparse.Namespace) -> dict:
    """Give every provider address coordinates, from a gazetteer or a geocoding service."""
    addresses = _read(out, args, "provider_addresses")
    if args.service:
        geocoder = locations.Geocoder.from_service(args.service, args.max_calls)
        gazetteer = locations.resolve_places(out, addresses, geocoder).rows
    else:
        gazetteer = _read(out, args, "gazetteer")
    return locations.geocode_providers(out, addresses, gazetteer).report


def _directory(out: Warehouse, args: argparse.Namespace) -> dict:
    """Publish one record per provider, with its stored location and its own prices."""
    clean = clean_claims(_read(out, args, "claims"), _read(out, args, "code_list"))
    return locations.publish_directory(
        out, clean, out.table(outputs.PROVIDER_LOCATIONS).read()
    ).report


def _from_raw(out: Warehouse, args: argparse.Namespace) -> dict:
    """Go from a folder of raw CSV, XLSX, text and JSON files to a described price table."""
    return refresh.publish_from_raw_folder(out, args.raw).report


def _refresh(out: Warehouse, args: argparse.Namespace) -> dict:
    """Run all preparation jobs in order, resuming after a stop."""
    result = refresh.full_refresh(
        out, {kind: getattr(args, kind) for kind in refresh.INPUT_KINDS}
    )
    return result.report | {
        "published": [table.asDict() for table in result.rows.collect()]
    }


def _lookup(out: Warehouse, args: argparse.Namespace) -> None:
    """Print the stored amounts for one ZIP and code, one JSON object per line."""
    if args.in_database:
        quotes = serving.lookup_price_in_database(
            _get_database(out), args.zip, args.code
        )
    else:
        quotes = serving.lookup_price(out, args.zip, args.code)
    for quote in quotes.toLocalIterator():
        print(json.dumps(quote.asDict()))


def _answer(out: Warehouse, args: argparse.Namespace) -> dict:
    """Answer a table of requests from the stored prices."""
    return serving.answer_requests(out, _read(out, args, "price_requests")).report


def _publish(out: Warehouse, args: argparse.Namespace) -> dict:
    """Replace the price table in the configured serving database."""
    return serving.publish_prices(
        _get_database(out), out.table(outputs.PRICES).read()
    ).report


def _publish_descriptions(out: Warehouse, args: argparse.Namespace) -> dict:
    """Store the descriptions in the serving database and write them into its price table."""
    database = _get_database(out)
    serving.load_prices_if_absent(database, out.table(outputs.PRICES).read())
    tables = (
        out.table(name).read()
        for name in (outputs.CATALOG, outputs.GENERATED, outputs.MERGED)
    )
    held = serving.publish_descriptions(database, *tables).rows
    return dict(held.groupBy("table_name").sum("row_count").collect())


def _stream_requests(out: Warehouse, args: argparse.Namespace) -> None:
    """Keep the answers, each client's latest request or the hourly demand as request files land."""
    await_queries(
        *(
            _REQUEST_STREAMS[name](
                out, _stream(out, args, "price_requests"), args.interval
            )
            for name in args.keep
        )
    )


def _stream_claims(out: Warehouse, args: argparse.Namespace) -> None:
    """Keep the price table as claim files land."""
    await_queries(
        maintain_price_table(
            out,
            _stream(out, args, "claims"),
            _read(out, args, "code_list"),
            args.interval,
        )
    )


def _stream_replies(out: Warehouse, args: argparse.Namespace) -> None:
    """Keep the generated descriptions as reply files land."""
    await_queries(
        *maintain_generated_descriptions(
            out, _stream(out, args, "description_replies"), args.interval
        )
    )


def _query(out: Warehouse, args: argparse.Namespace) -> dict:
    """Run any query over a folder of input tables and publish its result under its name."""
    table = out.table(args.name)
    with outputs.collecting_reports() as reports:
        rows = table.replace(all_queries()[args.name](out.spark, args.data))
    return {"rows": rows.count(), "folder": table.folder(), "jobs": reports}


def _get_database(out: Warehouse) -> Database:
    database = get_configured_database(out.spark)
    if database is None:
        raise InputError(f"Name the database in the Spark setting {SETTINGS_PREFIX}url")
    return database


def _read(out: Warehouse, args: argparse.Namespace, kind: str) -> DataFrame:
    return read_input(out.spark, kind, getattr(args, kind))


def _stream(out: Warehouse, args: argparse.Namespace, kind: str) -> DataFrame:
    return stream_input(out.spark, kind, getattr(args, kind), args.files_per_batch)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="procedure_costs", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_input(options, kind: str, required: bool) -> None:
        options.add_argument(
            f"--{kind.replace('_', '-')}",
            required=required,
            metavar="PATH",
            help=_INPUT_HELP[kind],
        )

    def add(run: Callable, *kinds: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(run)
        command = commands.add_parser(
            run.__name__[1:].replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(command=run)
        for kind in kinds:
            add_input(command, kind, required=True)
        command.add_argument(
            "--out",
            required=True,
            metavar="PATH",
            help="location of the published outputs",
        )
        return command

    def add_service(command: argparse.ArgumentParser, options, required: bool) -> None:
        options.add_argument(
            "--service",
            type=pkgutil.resolve_name,
            required=required,
            metavar="MODULE:FUNCTION",
            help="service to ask",
        )
        command.add_argument(
            "--max-calls",
            type=int,
            default=4,
            help="most simultaneous calls of the service",
        )

    def add_table_or_service(command: argparse.ArgumentParser, kind: str) -> None:
        source = command.add_mutually_exclusive_group(required=True)
        add_input(source, kind, required=False)
        add_service(command, source, required=False)

    def add_stream(run: Callable, *kinds: str) -> argparse.ArgumentParser:
        command = add(run, *kinds)
        command.add_argument(
            "--interval",
            help="such as '1 minute'; without it, stop when the present files are done",
        )
        command.add_argument("--files-per-batch", type=int)
        return command

    add(_load, "claim_csv_lines")

    command = add(_prices, "code_list")
    claims = command.add_mutually_exclusive_group(required=True)
    add_input(claims, "claims", required=False)
    add_input(claims, "claim_csv_lines", required=False)
    command.add_argument("--grain", choices=("street", "zip"), default="street")
    command.add_argument(
        "--code-filter",
        choices=("exclude", "keep"),
        default="exclude",
        help="for listed codes",
    )
    command.add_argument(
        "--strict-zip", action="store_true", help="also drop ZIPs that pad to 00000"
    )

    add(_deliveries, "claims", "claim_csv_lines", "code_list")

    command = add(_describe, "code_catalog")
    add_table_or_service(command, "description_replies")
    command.add_argument(
        "--ignore-null-codes",
        action="store_true",
        help="tolerate catalog rows without a code",
    )

    command = add(_complete, "code_catalog")
    add_input(command, "description_replies", required=False)
    add_service(command, command, required=True)
    command.add_argument(
        "--rounds", type=int, default=3, help="most times that one code is asked for"
    )

    add(_editions, "catalog_workbooks")
    add(_dictionary, "code_lines", "abbreviations")
    add_table_or_service(add(_geocode, "provider_addresses"), "gazetteer")
    add(_directory, "claims", "code_list")
    raw_kinds = ", ".join(refresh.RAW_KINDS)
    add(_from_raw).add_argument(
        "--raw", required=True, metavar="PATH", help=f"folder that holds {raw_kinds}"
    )
    add(_refresh, *refresh.INPUT_KINDS)

    command = add(_lookup)
    command.add_argument("--zip")
    command.add_argument("--code")
    command.add_argument(
        "--in-database", action="store_true", help="ask the serving database instead"
    )

    add(_answer, "price_requests")
    add(_publish)
    add(_publish_descriptions)

    command = add_stream(_stream_requests, "price_requests")
    command.add_argument(
        "--keep", nargs="+", choices=_REQUEST_STREAMS, default=list(_REQUEST_STREAMS)
    )
    add_stream(_stream_claims, "claims", "code_list")
    add_stream(_stream_replies, "description_replies")

    command = add(_query)
    command.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="one of %(choices)s"
    )
    command.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder of inputs, each named after its kind",
    )
    return parser
