"""Command-line interface. See `python -m snaplens --help`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from snaplens import queries
from snaplens.errors import MissingColumnError, MissingInputError, StaleInputError
from snaplens.functions.rules import RulePack
from snaplens.operators.years import YearWindow
from snaplens.plans.edition_store import audit, require_complete_release
from snaplens.plans.report_phase import report_is_current
from snaplens.plans.result_files import publish_result_files
from snaplens.plans.runs import export_results, run_all, run_analysis, summarize_run
from snaplens.plans.workspace import Workspace
from snaplens.plans.year_phase import editions_without_year, require_year_column
from snaplens.session import build_session
from snaplens.sources.folders import (
    list_csv_editions,
    read_csv_catalog,
    read_csv_editions,
    read_raw_folders,
)
from snaplens.sources.scratch import Scratch

_MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in `snaplens.queries` that take a session and a data_dir and return a DataFrame."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output-dir", required=True, help="where the phases publish their tables"
    )
    common.add_argument(
        "--anchor-year",
        type=int,
        default=date.today().year,
        help="the newest build year that counts",
    )
    common.add_argument(
        "--span",
        type=int,
        default=YearWindow.span,
        help="how many build years count as recent",
    )
    common.add_argument(
        "--rules",
        help="a Parquet table of label rules to use instead of the built-in ones",
    )
    common.add_argument(
        "--force", action="store_true", help="rebuild even what is up to date"
    )
    common.add_argument(
        "--strict", action="store_true", help="fail if a file has no year column"
    )

    parser = argparse.ArgumentParser(
        prog="snaplens", description="Analytics over the editions of a ranked list."
    )
    commands = parser.add_subparsers(required=True)

    command = commands.add_parser(
        "run-all", parents=[common], help="run every phase on folders of raw files"
    )
    command.add_argument(
        "raw_dirs",
        nargs="+",
        help="one folder of csv, tsv and xlsx files per feed, numbered from 1",
    )
    command.add_argument(
        "--skip-conversion",
        action="store_true",
        help="use the files converted by an earlier run",
    )
    command.add_argument(
        "--no-csv", action="store_true", help="keep the converted files as Parquet only"
    )
    command.set_defaults(run=_run_all)

    command = commands.add_parser(
        "analyse",
        parents=[common],
        help="the same for one folder of large CSV editions",
    )
    command.add_argument("csv_dir")
    command.set_defaults(run=_analyse)

    command = commands.add_parser(
        "export", help="write the results of run-all or analyse as CSV"
    )
    command.add_argument("output_dir")
    command.set_defaults(run=_export)

    command = commands.add_parser(
        "audit",
        help="count the stored cohort against its log, and fail if rows are lost",
    )
    command.add_argument("output_dir")
    command.set_defaults(run=_audit)

    command = commands.add_parser(
        "query", help="run one query over a folder of input tables"
    )
    command.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    command.add_argument("data_dir")
    command.add_argument(
        "--output-dir",
        help="where to publish the result, and whatever else the query writes",
    )
    command.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="the format of the result",
    )
    command.add_argument(
        "--anchor-year", type=int, help="for the queries that count recent build years"
    )
    command.add_argument(
        "--force",
        action="store_true",
        default=None,
        help="for the queries that skip finished work",
    )
    command.set_defaults(run=_query)

    commands.add_parser("list", help="list the queries").set_defaults(run=_list)
    return parser


def _setup(
    options: argparse.Namespace,
) -> tuple[SparkSession, RulePack, Workspace, YearWindow]:
    spark = build_session()
    rules = (
        RulePack.from_table(spark.read.parquet(options.rules))
        if options.rules
        else RulePack.default()
    )
    return (
        spark,
        rules,
        Workspace(spark, options.output_dir),
        YearWindow(options.anchor_year, options.span),
    )


def _show_summary(workspace: Workspace) -> None:
    summarize_run(workspace).orderBy("list_edition", "source_csv").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _run_all(options: argparse.Namespace) -> None:
    spark, rules, workspace, window = _setup(options)
    raw_files = read_raw_folders(spark, dict(enumerate(options.raw_dirs, start=1)))
    kwargs = {
        "skip_conversion": options.skip_conversion,
        "csv_copies": not options.no_csv,
        "strict": options.strict,
    }
    run_all(raw_files, rules, workspace, window, options.force, **kwargs)
    _show_summary(workspace)


def _analyse(options: argparse.Namespace) -> None:
    spark, rules, workspace, window = _setup(options)
    if options.force or not report_is_current(
        list_csv_editions(spark, options.csv_dir), rules, workspace, window
    ):
        with Scratch():
            if options.strict:
                require_year_column(
                    editions_without_year(read_csv_catalog(spark, options.csv_dir))
                )
            run_analysis(
                read_csv_editions(spark, options.csv_dir),
                rules,
                workspace,
                window,
                options.force,
            )
    elif options.strict:
        require_year_column(
            workspace["year_tables"]
            .require("set of year tables")
            .read("editions_without_year")
        )
    _show_summary(workspace)


def _export(options: argparse.Namespace) -> None:
    workspace = Workspace(build_session(), options.output_dir)
    export_results(workspace)
    publish_result_files(workspace).read("files").orderBy("file_label").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _audit(options: argparse.Namespace) -> None:
    store = Workspace(build_session(), options.output_dir)["cohort"]
    audit(store.require("cohort")).groupBy("state").count().show()
    require_complete_release(store, "cohort")


def _query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    kwargs = {
        name: value
        for name in ("anchor_year", "force")
        if (value := getattr(options, name)) is not None
    }
    if unsupported := kwargs.keys() - query_params.keys():
        raise SystemExit(
            f"{options.name} does not take {' or '.join(sorted(unsupported))}"
        )
    if "output_dir" in query_params:
        kwargs["output_dir"] = options.output_dir

    spark = build_session()
    result = query(spark, options.data_dir, **kwargs)
    if options.output_dir:
        with Workspace(spark, options.output_dir)[
            f"results/{options.name}"
        ].publish() as release:
            release.write("result", result, file_format=options.format)
        print(f"Wrote {release.path('result')}")
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: `sys.argv[1:]`) and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("snaplens").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (MissingColumnError, MissingInputError, StaleInputError) as error:
        raise SystemExit(str(error)) from error
