"""Command-line interface. See `python -m threatsift --help` for usage."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
import shlex
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threatsift import queries
from threatsift.operators.extract import command_extractor
from threatsift.plans.images import copy_images_to_landing
from threatsift.plans.workflow import STAGES, Warehouse, Workflow
from threatsift.queries.archive import Archive
from threatsift.session import local_session
from threatsift.sources.deliveries import read_images
from threatsift.sources.files import list_files
from threatsift.sources.tables import Table

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover functions in `threatsift.queries` whose first parameters are `spark, data_dir`."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("threatsift").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threatsift",
        description="Sort news articles and scans into threat categories.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    run = commands.add_parser(
        "run", help="load, classify and report on a folder of deliveries"
    )
    run.add_argument(
        "input", help="folder with taxonomy/, news/, images/ and typeface/"
    )
    run.add_argument("output", help="folder for the tables, reports and logs")
    run.add_argument(
        "--run-id", help="name of the run; give it again to resume after a stop"
    )
    run.add_argument(
        "--stage", action="append", choices=STAGES, help="run only this stage"
    )
    run.add_argument(
        "--ocr-command", help="read images with it, as in 'tesseract stdin stdout'"
    )
    run.add_argument(
        "--any-header", action="store_true", help="load CSV files of any columns"
    )
    run.set_defaults(command=_run)

    sql = commands.add_parser(
        "sql", help="run a statement on the tables that runs have stored"
    )
    sql.add_argument("tables", help="the output folder of a run")
    sql.add_argument(
        "statement", help="Spark SQL; each table is a view named like its folder"
    )
    sql.add_argument("--output", help="write the result to this new folder, as Parquet")
    sql.set_defaults(command=_sql)

    describe = commands.add_parser(
        "describe", help="show the stored tables and their unused data"
    )
    describe.add_argument("tables", help="the output folder of a run")
    describe.set_defaults(command=_describe)

    compact = commands.add_parser(
        "compact", help="rewrite a table of many loads in few files"
    )
    compact.add_argument("table", help="the table's folder")
    compact.set_defaults(command=lambda opts: Table(_spark(), opts.table).compact())

    gather = commands.add_parser(
        "gather", help="copy scans from many folders into a flat one"
    )
    gather.add_argument("source", help="folder with the scans, in any subfolders")
    gather.add_argument(
        "landing", help="the flat folder; names already in it are skipped"
    )
    gather.set_defaults(command=_gather)

    unpack = commands.add_parser(
        "unpack", help="lay an archive out as a folder of deliveries"
    )
    unpack.add_argument("archive", help="folder of the archive's Parquet tables")
    unpack.add_argument("input", help="folder to write the files to")
    unpack.set_defaults(
        command=lambda opts: Archive(_spark(), opts.archive).unpack(opts.input)
    )

    query = commands.add_parser("query", help="run one query on an archive")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("archive", help="folder of the archive's Parquet tables")
    query.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    query.set_defaults(command=_query)

    commands.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser


def _spark() -> SparkSession:
    # spark-submit sets this variable and supplies the cluster configuration.
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return SparkSession.builder.getOrCreate() if is_spark_submit else local_session()


def _run(options: argparse.Namespace) -> None:
    spark = _spark()
    extractor = (
        command_extractor(shlex.split(options.ocr_command))
        if options.ocr_command
        else None
    )
    workflow = Workflow(
        spark,
        options.input,
        options.output,
        extractor,
        options.ocr_command,
        options.any_header,
    )
    workflow.run(options.run_id, options.stage or STAGES)


def _sql(options: argparse.Namespace) -> None:
    spark = _spark()
    Warehouse(spark, options.tables).register_views()
    _write_or_show(spark.sql(options.statement), options.output)


def _describe(options: argparse.Namespace) -> None:
    for name, table in Warehouse(_spark(), options.tables).existing().items():
        snapshot = table.snapshot()
        print(f"{name}: {table.read().count()} rows, version {snapshot.version}")
        details = {"key": snapshot.key, "partitioned by": snapshot.partition_by}
        for label, values in (details | {"unused": table.unused_folders()}).items():
            if values:
                print(f"  {label}: {', '.join(values)}")


def _gather(options: argparse.Namespace) -> None:
    listing_df = list_files(_spark(), options.source)
    copy_images_to_landing(read_images(listing_df, options.source), options.landing)


def _query(options: argparse.Namespace) -> None:
    _write_or_show(
        all_queries()[options.name](_spark(), options.archive), options.output
    )


def _write_or_show(df: DataFrame, folder: str | None) -> None:
    if folder:
        df.write.parquet(folder)
    else:
        df.show(truncate=60)


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(all_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
