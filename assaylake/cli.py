"""Run the laboratory's jobs and reports on Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from assaylake import queries
from assaylake.cleaning.pseudonyms import PseudonymMap, read_seed_map
from assaylake.errors import AssayLakeError
from assaylake.plans.catalogue import build_dashboard
from assaylake.plans.clean import archive, clean_results, get_log_dir, read_cleaned
from assaylake.plans.export import export_warehouse
from assaylake.plans.ingest import ingest, read_records
from assaylake.plans.refresh import STAGES, RefreshPipeline
from assaylake.plans.restatement import restate
from assaylake.plans.star import build_star_schema, load_lineage, merge_load
from assaylake.search.guard import ReadOnlyDashboard
from assaylake.search.questions import translate_questions
from assaylake.session import build_session
from assaylake.sources.catalogue import read_catalogue
from assaylake.sources.csv_exports import write_csv
from assaylake.sources.delivery_folder import read_delivery_folder
from assaylake.sources.run_logs import read_log_folder
from assaylake.sources.tables import SCHEMAS, create_local_dataframe
from assaylake.warehouse.store import Warehouse

_OPTIONS = {
    "--files": {"required": True, "help": "a CSV export, or a folder of them"},
    "--raw": {"required": True, "help": "folder of the raw table"},
    "--cleaned": {
        "required": True,
        "help": "folder of the cleaned results and the run logs",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--out": {"required": True, "help": "output folder"},
    "--map": {
        "required": True,
        "help": "folder of the pseudonym map; restrict access to it",
    },
    "--earlier-map": {
        "help": "Parquet or JSON map to start from, if the map is still empty"
    },
    "--catalogue": {"help": "Parquet catalogue of tests (default: the standard panel)"},
    "--as-of": {
        "type": date.fromisoformat,
        "help": "later dates count as future (default: today)",
    },
    "--with-csv": {"action": "store_true", "help": "also write the results as CSV"},
    "--load": {
        "help": "merge the results as a load of this name instead of rebuilding"
    },
    "--loaded-at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "time of the load",
    },
    "--first": {"choices": STAGES, "help": "stage to start with (default: resume)"},
    "--last": {"choices": STAGES, "default": STAGES[-1], "help": "stage to stop after"},
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--csv": {
        "help": "write all result rows to this folder instead of showing the first"
    },
    "--show": {"type": int, "default": 20, "help": "number of rows to show"},
    "name": {"help": "name of the query; see the command 'list'"},
    "load": {"help": "name of the load; a name that was used before adds nothing"},
    "statement": {"help": "one SELECT over V_DASHBOARD"},
    "question": {"help": "a question in French"},
}


def _load_pseudonym_map(spark: SparkSession, args: argparse.Namespace) -> PseudonymMap:
    seed_df = read_seed_map(spark, args.earlier_map) if args.earlier_map else None
    return PseudonymMap(spark, args.map, seed_df)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        write_csv(df, f"{args.csv}/result")
    else:
        df.show(args.show, truncate=False)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load delivered CSV files into the raw table."""
    ingest(read_delivery_folder(spark, args.files), args.raw)


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and pseudonymise the raw table."""
    raw_df = read_records(spark, args.raw)
    catalogue_df = read_catalogue(spark, args.catalogue)
    pseudonym_map = _load_pseudonym_map(spark, args)
    as_of = args.as_of or date.today()
    print(
        clean_results(
            raw_df, catalogue_df, pseudonym_map, args.cleaned, as_of, args.with_csv
        )
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the star schema from the cleaned results, or merge them into it."""
    warehouse = Warehouse(spark, args.warehouse)
    results_df = read_cleaned(spark, args.cleaned)
    if args.load:
        print(merge_load(warehouse, args.load, results_df, appearance="ligne_id"))
    else:
        print(build_star_schema(warehouse, results_df, appearance="ligne_id"))
    load_lineage(warehouse, read_log_folder(spark, get_log_dir(args.cleaned)))


def _catalogue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the catalogue and the thresholds of every test."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.publish()
    build_dashboard(warehouse, read_catalogue(spark, args.catalogue))


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the cleaned results to the live warehouse and show the statuses that they change."""
    warehouse = Warehouse(spark, args.warehouse)
    catalogue_df = read_catalogue(spark, args.catalogue)
    changes_df = restate(warehouse, args.load, args.cleaned, catalogue_df)
    _output_result(changes_df.filter("statut_avant != statut_apres"), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the three views as CSV for the BI tool."""
    export_warehouse(Warehouse(spark, args.warehouse), args.out).drop("entete").show()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run ingest, clean, warehouse, catalogue and export in order."""
    RefreshPipeline(
        spark,
        args.out,
        deliveries=lambda: read_delivery_folder(spark, args.files),
        catalogue=read_catalogue(spark, args.catalogue),
        pseudonyms=_load_pseudonym_map(spark, args),
        as_of=args.as_of or date.today(),
    ).run(args.first, args.last)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the cleaned results to the history that the named queries read."""
    archive(read_cleaned(spark, args.cleaned), args.data, args.loaded_at)
    catalogue_df = read_catalogue(spark, args.catalogue)
    catalogue_df.write.parquet(f"{args.data}/test_catalogue.parquet", mode="ignore")


def _run_statement(
    spark: SparkSession, args: argparse.Namespace, statement: str
) -> None:
    dashboard = ReadOnlyDashboard(
        spark, lambda session: Warehouse(session, args.warehouse).dashboard_view()
    )
    _output_result(dashboard.query(statement), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a read-only statement on the dashboard's view."""
    _run_statement(spark, args, args.statement)


def _ask(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer a French question from the dashboard's view."""
    dashboard_df = Warehouse(spark, args.warehouse).dashboard_view()
    question_df = create_local_dataframe(
        spark, SCHEMAS["user_questions"], [(1, args.question)]
    )
    translation = translate_questions(question_df, dashboard_df).first()
    if translation.motif:
        raise AssayLakeError(translation.motif)
    print(translation.interpretation, translation.requete, sep="\n")
    _run_statement(spark, args, translation.requete)


def _parse_query_parameters(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    optional_params = dict(list(inspect.signature(query).parameters.items())[2:])
    parsers = {
        str: str,
        int: int,
        int | None: int,
        bool: json.loads,
        date: date.fromisoformat,
    }
    values = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in optional_params:
            raise AssayLakeError(
                f"The query takes {list(optional_params)}, not {name!r}."
            )
        values[name] = parsers[optional_params[name].annotation](raw_value)
    return values


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = queries.get_query_registry().get(args.name)
    if query is None:
        raise AssayLakeError(
            f"There is no query {args.name!r}; see the command 'list'."
        )
    _output_result(
        query(spark, args.data, **_parse_query_parameters(query, args.set or [])), args
    )


_COMMANDS = {
    "ingest": (_ingest, "--files --raw"),
    "clean": (
        _clean,
        "--raw --cleaned --map --earlier-map --catalogue --as-of --with-csv",
    ),
    "warehouse": (_warehouse, "--cleaned --warehouse --load"),
    "catalogue": (_catalogue, "--warehouse --catalogue"),
    "restate": (_restate, "load --cleaned --warehouse --catalogue --csv --show"),
    "export": (_export, "--warehouse --out"),
    "refresh": (
        _refresh,
        "--files --out --map --earlier-map --catalogue --as-of --first --last",
    ),
    "archive": (_archive, "--cleaned --data --loaded-at --catalogue"),
    "sql": (_sql, "statement --warehouse --csv --show"),
    "ask": (_ask, "question --warehouse --csv --show"),
    "query": (_query, "name --data --set --csv --show"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="assaylake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in queries.get_query_registry().items():
            print(f"{name:<33}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("assaylake").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or build_session(), args)
    except AssayLakeError as error:
        print(f"assaylake: {error}", file=sys.stderr)
        return 1
    return 0
