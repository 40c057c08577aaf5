"""Command-line interface with one subcommand per job. Job parameters are exposed as options."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from riskloom.domain import InputError
from riskloom.plans.catalog import all_jobs
from riskloom.session import build_session
from riskloom.sources.outputs import CsvReport, ParquetTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    job_name, show_rows, table_path, csv_path = (
        options.pop(name) for name in ("job", "show", "to_table", "to_csv")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = all_jobs()[job_name](spark, **options)
    except InputError as error:
        print(error, file=sys.stderr)
        return 1
    if table_path:
        result_df = ParquetTable(spark, table_path).replace(result_df)
    if csv_path:
        CsvReport(spark, csv_path).write(result_df)
    if show_rows:
        result_df.show(show_rows, truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Protective risk monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = "--" + parameter.name.replace("_", "-")
            default_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                option, **default_kwargs, **_argparse_kwargs(parameter.annotation)
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--to-table",
            metavar="PATH",
            help="also publish the result as a Parquet table",
        )
        subparser.add_argument(
            "--to-csv", metavar="PATH", help="also publish the result as CSV"
        )
    return parser


def _argparse_kwargs(annotation: Any) -> dict[str, Any]:
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if get_origin(annotation) is Sequence:
        return {"type": get_args(annotation)[0], "nargs": "*"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}
