"""Command-line interface: refresh from a CSV export, or run any job on Parquet tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dealwright.plans.catalog import all_jobs
from dealwright.plans.loading import refresh
from dealwright.session import get_session
from dealwright.sources.warehouse import Warehouse
from dealwright.streaming.runner import TriggerConfig


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if ``refresh`` or ``test`` finds failed checks."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("dealwright").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    return int(options.command(options) or 0)


def _refresh(options: argparse.Namespace) -> bool:
    """Load a CSV export, build the marts and run the checks."""
    report = refresh.full_refresh(
        _get_spark(options),
        options.export_dir,
        options.output_dir,
        options.as_of,
        dict(options.file),
        options.namespace,
    )
    _show(report, options)
    return not report.filter("status = 'failed'").isEmpty()


def _load(options: argparse.Namespace) -> None:
    """Load a CSV export into the raw tables."""
    spark = _get_spark(options)
    files = dict(options.file)
    _show(
        refresh.load_raw_tables(spark, options.export_dir, options.output_dir, files),
        options,
    )


def _build(options: argparse.Namespace) -> None:
    """Build the marts from the loaded raw tables."""
    spark = _get_spark(options)
    output_dir = options.output_dir
    _show(
        refresh.build_models(spark, output_dir, options.as_of, options.namespace),
        options,
    )


def _test(options: argparse.Namespace) -> bool:
    """Run the checks on the built models."""
    report = refresh.run_checks(_get_spark(options), options.output_dir)
    _show(report, options)
    return not report.filter("NOT passed").isEmpty()


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL query over the ten built models."""
    spark = _get_spark(options)
    for name, df in refresh.load_built_models(spark, options.output_dir).items():
        df.createOrReplaceTempView(name)
    _show(spark.sql(options.query), options)


def _run(options: argparse.Namespace) -> None:
    """Run one job on the Parquet tables in a directory."""
    job = all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    trigger = (
        TriggerConfig(poll_interval=options.poll_interval)
        if options.poll_interval
        else None
    )
    cli_args = dict(
        as_of=options.as_of,
        cutoff=options.cutoff,
        namespace=options.namespace,
        pace=trigger,
    )
    cli_args["cutoffs"] = options.backtest_cutoff
    job_kwargs = {name: value for name, value in cli_args.items() if value}
    if unsupported := job_kwargs.keys() - job_params.keys():
        raise SystemExit(f"{options.job} takes no {' or '.join(sorted(unsupported))}")
    if "as_of" in job_params:
        job_kwargs.setdefault("as_of", date.today())
    if "output_dir" in job_params:
        job_kwargs["output_dir"] = options.output_dir
    result = job(_get_spark(options), options.data_dir, **job_kwargs)
    if options.output_dir and "output_dir" not in job_params:
        result = Warehouse(result.sparkSession, options.output_dir).store(
            options.job, result
        )
    _show(result, options)


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs."""
    lines = (
        f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
        for name, job in all_jobs().items()
    )
    print("".join(sorted(lines)), end="")


def _print_table_paths(options: argparse.Namespace) -> None:
    """Print a stored table's Parquet directories so that other tools can read it."""
    warehouse = Warehouse(_get_spark(options), options.output_dir)
    if options.compact:
        warehouse.compact(options.table)
    print(*warehouse.locations(options.table), sep="\n")


def _print_superseded_paths(options: argparse.Namespace) -> None:
    """Print the directories no longer referenced by any stored table, for retention cleanup."""
    for path in Warehouse(_get_spark(options), options.output_dir).superseded():
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealwright", description=__doc__)
    parser.add_argument("--master", help="Spark master, such as local[8]")
    parser.add_argument("--show", type=int, default=30, help="how many rows to print")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    refresh_parser = add_command("refresh", _refresh, "export_dir", "output_dir")
    load_parser = add_command("load", _load, "export_dir", "output_dir")
    build_parser = add_command("build", _build, "output_dir")
    add_command("test", _test, "output_dir")
    add_command("sql", _sql, "output_dir", "query")
    add_command("superseded", _print_superseded_paths, "output_dir")
    add_command("jobs", _jobs)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=sorted(all_jobs()), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output-dir", help="where to keep the result")
    run_parser.add_argument(
        "--poll-interval", help="keep a stream running, such as '1 minute'"
    )
    run_parser.add_argument(
        "--cutoff", type=date.fromisoformat, help="the last day to train on"
    )
    run_parser.add_argument(
        "--backtest-cutoff",
        type=date.fromisoformat,
        action="append",
        help="a day to replay",
    )

    locate_parser = add_command("locate", _print_table_paths, "output_dir", "table")
    locate_parser.add_argument(
        "--compact", action="store_true", help="rewrite it as one folder first"
    )

    for subparser in (refresh_parser, build_parser, run_parser):
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, help="the day to count ages to"
        )
        subparser.add_argument(
            "--namespace", help="where in the catalog to name the models"
        )
    for subparser in (refresh_parser, load_parser):
        subparser.add_argument(
            "--file",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "NAME"),
            help="a table's file, if it is not TABLE.csv",
        )
    return parser


def _get_spark(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or get_session(options.master)


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.show, truncate=40)
