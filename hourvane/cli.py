"""Command-line interface. Failures exit with a traceback and a non-zero status."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from hourvane.jobs import JOBS, build_replay_arguments, run_job
from hourvane.operators.catalogs import MAX_LOOKBACK_DAYS
from hourvane.plans.catalogue import get_plans
from hourvane.plans.outputs import ENVIRONMENT_OPTION
from hourvane.session import build_session
from hourvane.settings import DEFAULT_SETTINGS_FILE, Warehouse, load_settings
from hourvane.sources.datasets import publish
from hourvane.sources.tables import read_catalog_files

_FETCH_JOBS = ("fetch", "ingest", "ingest-as-written")
_KEYED_JOBS = ("get", "put", "update")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job or plan."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in get_plans().items():
            print(f"{name:30}{_get_docstring_summary(plan)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hourvane").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "plan":
        _run_plan(spark, args)
    else:
        warehouse = Warehouse(args.warehouse, load_settings(args.env, args.settings))
        run_job(spark, args.command, warehouse, **_build_job_arguments(spark, args))


def _build_job_arguments(spark: SparkSession, args: argparse.Namespace) -> dict:
    common_options = ("command", "warehouse", "env", "settings")
    job_kwargs = {
        name: value for name, value in vars(args).items() if name not in common_options
    }
    if replay_dir := job_kwargs.pop("recorded", None):
        return job_kwargs | build_replay_arguments(spark, replay_dir)
    if "requests" in job_kwargs:
        return job_kwargs | {"requests": spark.read.parquet(args.requests)}
    if "buckets" in job_kwargs:
        return {"buckets": dict(bucket.split("=", 1) for bucket in args.buckets)}
    if "catalogs" in job_kwargs:
        return job_kwargs | {"catalogs": read_catalog_files(spark, args.catalogs)}
    return job_kwargs


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    spark.conf.set(ENVIRONMENT_OPTION, args.env)
    plan = get_plans()[args.name]
    accepts_out_dir = "out_dir" in inspect.signature(plan).parameters
    result_df = (
        plan(spark, args.data, args.out) if accepts_out_dir else plan(spark, args.data)
    )
    if args.out:
        result_df = publish(result_df, f"{args.out}/results/{args.name}")
    result_df.show(truncate=40)


def _get_docstring_summary(function: object) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hourvane", description="Hourly weather data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, function in JOBS.items():
        job_parser = subparsers.add_parser(name, help=_get_docstring_summary(function))
        job_parser.add_argument(
            "--warehouse", required=True, help="folder for tables and reports"
        )
        job_parser.add_argument(
            "--env", default="dev", help="environment in the settings (default: dev)"
        )
        job_parser.add_argument(
            "--settings", type=Path, default=DEFAULT_SETTINGS_FILE, help="TOML file"
        )
        if name == "report":
            job_parser.add_argument("name", help="a report in the settings")
        if name == "compact":
            job_parser.add_argument("months", nargs="+", metavar="YYYY-MM")
        if name == "ingest":
            job_parser.add_argument(
                "--new-fields", action="store_true", help="land undeclared numbers"
            )
            job_parser.add_argument(
                "--all-fields", action="store_true", help="also texts and nested ones"
            )
        if name == "list-store":
            job_parser.add_argument("buckets", nargs="+", metavar="NAME=URI")
        if name in _KEYED_JOBS:
            job_parser.add_argument(
                "--job-id", required=True, help="names the folders that it writes"
            )
            job_parser.add_argument(
                "--requests", required=True, help="Parquet file or folder"
            )
        if name in _FETCH_JOBS:
            job_parser.add_argument(
                "--job-id", required=True, help="a rerun under this id adds nothing"
            )
            job_parser.add_argument(
                "--days", type=int, default=MAX_LOOKBACK_DAYS, help="today included"
            )
            job_parser.add_argument(
                "--max-failed-share",
                type=float,
                default=0.5,
                help="of the requests (default: 0.5)",
            )
            source_group = job_parser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--catalogs", help="JSON catalog of places, or a folder of them"
            )
            source_group.add_argument(
                "--recorded", help="folder of tables whose runs to replay offline"
            )

    subparsers.add_parser("plans", help="List the plans.")
    plan_parser = subparsers.add_parser(
        "plan", help="Run one plan over a folder of input tables."
    )
    plan_parser.add_argument(
        "name", choices=get_plans(), metavar="name", help="see the command 'plans'"
    )
    plan_parser.add_argument("--data", required=True, help="folder of input tables")
    plan_parser.add_argument(
        "--env", default="dev", help="environment in the settings (default: dev)"
    )
    plan_parser.add_argument(
        "--out", help="folder in which to keep the result and all that it stores"
    )
    return parser
