"""CLI entry point: `python -m tillbook <job> <source> [options]`. Options are derived from each job's signature."""

import argparse
import inspect
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans import jobs
from tillbook.session import build_session
from tillbook.sources.catalog import open_catalog
from tillbook.sources.releases import Target

Jobs = Mapping[str, Callable[..., DataFrame]]


def number(text: str) -> Decimal:
    """Parse a `Decimal`, raising `ValueError` on invalid input so that argparse reports a usage error."""
    if not re.fullmatch(r"-?\d*\.?\d+", text):
        raise ValueError(text)
    return Decimal(text)


def day(text: str) -> date:
    """Parse an ISO date, or "today" for the current UTC date."""
    return datetime.now(UTC).date() if text == "today" else date.fromisoformat(text)


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


PARSERS = {date: day, datetime: datetime.fromisoformat, Decimal: number}


def sql(spark: SparkSession, source: str, statement: str = "SHOW VIEWS") -> DataFrame:
    """Run a SQL statement over a source's eight tables and the view `v_order_net_revenue`, by their names."""
    open_catalog(Target(spark, source))
    return spark.sql(statement)


def _get_shop_jobs() -> Jobs:
    return jobs() | {"sql": sql}


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Run one of Tillbook's jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in (offered or _get_shop_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("source", help="the folder to read")
        _add_job_options(command, job)
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="publish the result here as a table named like the job",
        )
        command.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--conf",
            metavar="KEY=VALUE",
            type=setting,
            action="append",
            default=[],
            help="for Spark",
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job, eval_str=True).parameters.values())[
        2:
    ]:
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        arg_type = next(
            iter(typing.get_args(parameter.annotation)), parameter.annotation
        )
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
        elif issubclass(arg_type, Enum):
            choices = " or ".join(member.value for member in arg_type)
            parser.add_argument(
                flag,
                type=arg_type,
                default=default,
                help=f"{choices} (default: {default.value})",
            )
        else:
            parser.add_argument(
                flag,
                type=PARSERS.get(arg_type, arg_type),
                default=default,
                help=f"default: {default}",
            )


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    """Parse `argv` and run the selected job from `offered`, which defaults to the shop jobs."""
    offered = offered or _get_shop_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save")
    rows_to_show = options.pop("show")
    spark_conf = dict(options.pop("conf"))
    spark = SparkSession.getActiveSession() or build_session(settings=spark_conf)
    try:
        result_df = offered[job_name](spark, **options)
    except (ValueError, FileNotFoundError) as error:
        raise SystemExit(f"tillbook {job_name}: {error}") from error
    if output_dir:
        result_df = (
            Target(spark, output_dir).publish({job_name: result_df}).read(job_name)
        )
    result_df.show(rows_to_show, truncate=40)
