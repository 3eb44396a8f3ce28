"""Process housing data through landing, bronze, silver and gold, and inspect the stored tables."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from terrace.housing import KEYS
from terrace.lake import steps
from terrace.lake.history import version_metrics
from terrace.lake.layers import Layers
from terrace.lake.layout import BRONZE, LANDING, Lake
from terrace.plans.end_to_end import build_block_layers, deliver, summary_report
from terrace.plans.landing import land_database
from terrace.plans.listing import discover_jobs
from terrace.plans.streams import watch_csv_folder
from terrace.reporting import RunLog, logger
from terrace.session import get_session
from terrace.sources.jdbc import Database
from terrace.sources.parquet import write_new
from terrace.sources.scratch import materialize

PASSWORD_ENV_VAR = "TERRACE_DB_PASSWORD"

Command = Callable[[SparkSession, argparse.Namespace, RunLog], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if any of its steps reported a failure."""
    arguments = _build_parser().parse_args(argv)
    if arguments.name == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {_get_help_text(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    log = RunLog()
    result_df = arguments.command(get_session(), arguments, log)
    if arguments.output:
        write_new(result_df, arguments.output)
    else:
        result_df.show(truncate=False)
    return 1 if log.failures else 0


def _run(spark: SparkSession, arguments: argparse.Namespace, log: RunLog) -> DataFrame:
    """Run a job on a folder of input tables."""
    job = discover_jobs()[arguments.job]
    job_parameters = inspect.signature(job).parameters
    job_kwargs = {"log": log} if "log" in job_parameters else {}
    for option, parameter in (("lake", "root"), ("moment", "moment")):
        if value := getattr(arguments, option):
            if parameter not in job_parameters:
                raise SystemExit(f"{arguments.job} takes no --{option}")
            job_kwargs[parameter] = value
    return job(spark, arguments.data, **job_kwargs)


def _report(
    spark: SparkSession, arguments: argparse.Namespace, log: RunLog
) -> DataFrame:
    """Profile a folder of CSV files, write the extract and return the gold metrics."""
    return summary_report(spark, arguments.csv_folder, arguments.extract_folder, log)


def _deliver(
    spark: SparkSession, arguments: argparse.Namespace, log: RunLog
) -> DataFrame:
    """Process a folder of CSV files through all four layers. Delivery IDs must increase."""
    lake = Lake(spark, arguments.lake)
    return deliver(lake, arguments.delivery_id, arguments.csv_folder, log).read()


def _watch(
    spark: SparkSession, arguments: argparse.Namespace, log: RunLog
) -> DataFrame:
    """Upsert new CSV files from a folder into bronze."""
    with log.step(BRONZE, inbox=arguments.inbox):
        return watch_csv_folder(Lake(spark, arguments.lake), arguments.inbox)


def _extract(
    spark: SparkSession, arguments: argparse.Namespace, log: RunLog
) -> DataFrame:
    """Extract the auxiliary tables from the operational database into landing."""
    credentials = {"user": arguments.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    database = Database(
        arguments.url, {key: value for key, value in credentials.items() if value}
    )
    return land_database(Lake(spark, arguments.lake), database, log=log)


def _land(spark: SparkSession, arguments: argparse.Namespace, log: RunLog) -> DataFrame:
    """Overwrite a landing folder from CSV files that share a header, inferring the schema."""
    with log.step(LANDING, folder=arguments.dataset):
        return steps.land_csv(
            Lake(spark, arguments.lake), arguments.dataset, arguments.csv_folder
        )


def _load(spark: SparkSession, arguments: argparse.Namespace, log: RunLog) -> DataFrame:
    """Load a landing folder into the bronze table of the same name."""
    lake = Lake(spark, arguments.lake)
    dataset = arguments.dataset
    with log.step(BRONZE, folder=dataset) as metrics:
        metrics["action"] = steps.load_landing_to_bronze(
            lake,
            dataset,
            arguments.keys,
            order_by=arguments.order_by,
            evolve=arguments.evolve,
        )
    return lake.open(BRONZE, dataset).read()


def _promote(
    spark: SparkSession, arguments: argparse.Namespace, log: RunLog
) -> DataFrame:
    """Sync silver and gold with a bronze table of housing blocks."""
    layers = _open_layers(spark, arguments)
    layers.promote(log)
    return layers.gold.read()


def _verify(
    spark: SparkSession, arguments: argparse.Namespace, log: RunLog
) -> DataFrame:
    """Reconcile silver and gold against a full recomputation."""
    results_df = materialize(_open_layers(spark, arguments).verify(), "verdicts")
    with suppress(ValueError), log.step("verify"):
        if mismatched_layers := [
            row.layer for row in results_df.filter("NOT agrees").collect()
        ]:
            raise ValueError(f"out of line: {', '.join(mismatched_layers)}")
    return results_df


def _show(spark: SparkSession, arguments: argparse.Namespace, _: RunLog) -> DataFrame:
    """Read a stored table at its latest version or an earlier one."""
    table = Lake(spark, arguments.lake).open(arguments.layer, arguments.dataset)
    return table.read(arguments.version).drop(*table.hidden)


def _history(
    spark: SparkSession, arguments: argparse.Namespace, _: RunLog
) -> DataFrame:
    """List the versions of a stored table with their change metrics, newest first."""
    table = Lake(spark, arguments.lake).open(arguments.layer, arguments.dataset)
    return version_metrics(table).orderBy("version", ascending=False)


def _open_layers(spark: SparkSession, arguments: argparse.Namespace) -> Layers:
    lake = Lake(spark, arguments.lake)
    return build_block_layers(
        lake, arguments.dataset, lake.open(BRONZE, arguments.dataset).keys
    )


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="terrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    subparsers.add_parser("jobs", help="List the jobs that can be run.")

    def add_command(
        name: str, command: Command, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_help_text(command), description=_get_help_text(command)
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return subparser

    run = add_command("run", _run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data", help="the folder of the input tables")
    run.add_argument(
        "--lake", help="carry on in this lake instead of a new scratch one"
    )
    run.add_argument(
        "--moment", type=datetime.fromisoformat, help="for a job about the past"
    )
    add_command("report", _report, "csv_folder", "extract_folder")
    add_command("deliver", _deliver, "lake", "csv_folder").add_argument(
        "delivery_id", type=int
    )
    add_command("watch", _watch, "lake", "inbox")
    extract = add_command("extract", _extract, "lake", "url")
    extract.add_argument(
        "--user", help=f"the password is taken from ${PASSWORD_ENV_VAR}"
    )
    add_command("land", _land, "lake", "dataset", "csv_folder")
    load = add_command("load", _load, "lake", "dataset")
    load.add_argument("--keys", nargs="+", default=KEYS)
    load.add_argument(
        "--order-by", nargs="+", default=(), help="a key's greatest row wins"
    )
    load.add_argument(
        "--evolve", action="store_true", help="let new columns join the table"
    )
    add_command("promote", _promote, "lake", "dataset")
    add_command("verify", _verify, "lake", "dataset")
    add_command("show", _show, "lake", "layer", "dataset").add_argument(
        "--version", type=int
    )
    add_command("history", _history, "lake", "layer", "dataset")
    return parser
