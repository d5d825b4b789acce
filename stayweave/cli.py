"""Command-line interface for running a plan by name, with paths and topics from a config file."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stayweave.config import Config
from stayweave.plans.catalog import PLAN_MODULES, PLANS
from stayweave.plans.cleaning import PRINTING
from stayweave.sources.sinks import preview
from stayweave.workspace import delete_run_folder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job in its own Spark session and clean up scratch data afterwards."""
    args = parse_arguments(argv)
    if args.list:
        print(describe_plans())
        return
    if args.describe:
        print(inspect.getdoc(PLANS[args.describe]))
        return
    config = args.config
    spark = (
        SparkSession.builder.appName(f"{config.app_name}: {args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        # Unlike Spark's default (INT96), this type has statistics that enable data skipping.
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .getOrCreate()
    )
    try:
        run_job(spark, args.job, config, args.save)
    finally:
        delete_run_folder(spark)
        spark.stop()


def run_job(
    spark: SparkSession, job_name: str, config: Config, save_to: str | None = None
) -> None:
    """Run a plan and write its result to the new directory `save_to`, or print a preview if unset."""
    result_df = PLANS[job_name](spark, config)
    if save_to:
        result_df.write.parquet(save_to)
    elif PLANS[job_name] not in PRINTING:
        preview(result_df)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="stayweave", description=__doc__)
    action_group = parser.add_mutually_exclusive_group(required=True)
    action_group.add_argument(
        "--job", choices=PLANS, metavar="NAME", help="the job or report to run"
    )
    action_group.add_argument(
        "--list", action="store_true", help="list all jobs and reports"
    )
    action_group.add_argument(
        "--describe", choices=PLANS, metavar="NAME", help="explain one of them"
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--config",
        type=_config_file,
        metavar="FILE",
        help="JSON file with paths and topics",
    )
    source_group.add_argument(
        "--data",
        type=Config.for_folder,
        dest="config",
        metavar="FOLDER",
        help="folder of Parquet tables, for trial runs",
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    if args.job and not args.config:
        parser.error("--job needs --config or --data")
    return args


def describe_plans() -> str:
    """Return the name and docstring summary of every plan, grouped by module."""
    lines = []
    for module in PLAN_MODULES:
        lines.append(f"\n{_docstring_summary(module)}")
        lines.extend(
            f"  {name:<34}{_docstring_summary(plan)}"
            for name, plan in PLANS.items()
            if plan.__module__ == module.__name__
        )
    return "\n".join(lines).lstrip()


def _config_file(path: str) -> Config:
    try:
        return Config.load(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
