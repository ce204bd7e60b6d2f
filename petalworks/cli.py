"""Refine flower readings into bronze, silver and gold tables, and run jobs over them."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from petalworks.datasets import FLOWERS
from petalworks.functions.literals import create_literal_df
from petalworks.plans import (
    analytics,
    estimates,
    features,
    increments,
    layers,
    models,
    quality,
    steps,
    streams,
    tables,
    upkeep,
)
from petalworks.plans.merged import compact_incremental_tables
from petalworks.plans.refresh import Refresh
from petalworks.runtime import temporary_stages, write_files
from petalworks.sources.catalog import SESSION_CATALOG, table_sizes
from petalworks.sources.deliveries import (
    parse_csv_lines,
    parse_json_lines,
    read_lines,
    require_json_keys,
)
from petalworks.sources.files import ingest_source
from petalworks.sources.formats import FILE_FORMATS
from petalworks.sources.inputs import READING_SCHEMA
from petalworks.sources.maintenance import (
    compact_files,
    convert_tables,
    find_unreferenced_dirs,
)
from petalworks.sources.namespace import Namespace, open_namespace

JOB_MODULES = (
    layers,
    tables,
    upkeep,
    steps,
    quality,
    features,
    analytics,
    estimates,
    increments,
    streams,
    models,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "run" and options.schema:
        if "schema" not in inspect.signature(jobs()[options.job]).parameters:
            parser.error(f"{options.job} stores no tables, so it takes no --schema")
    if options.command == "layer" and (options.layer == "bronze") != bool(
        options.source
    ):
        parser.error(
            "bronze needs --source, and the other layers read only stored tables"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("petalworks").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or _create_spark_session(options.command)
    with temporary_stages(spark):
        result_df = options.action(spark, options)
        if options.output:
            write_files(result_df, options.output)
        else:
            result_df.show(truncate=False)


def _create_spark_session(command: str) -> SparkSession:
    """Create a session. Master, catalog and resources come from `spark-submit` or the defaults."""
    return (
        SparkSession.builder.appName(f"petalworks {command}")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def _open_refresh(spark: SparkSession, options: argparse.Namespace) -> Refresh:
    storage_args = (
        options.schema,
        options.catalog,
        options.location,
        options.table_format,
    )
    return Refresh(open_namespace(spark, *storage_args), FLOWERS)


def _load_bronze(refresh: Refresh, options: argparse.Namespace) -> None:
    spark = refresh.namespace.spark
    schema = StructType.fromDDL(READING_SCHEMA)
    if options.format == "parquet":
        source = ingest_source(
            spark, options.source, schema=schema, check_every_file=True
        )
        refresh.load_bronze(source, options.source_name or options.source)
    elif options.format == "csv":
        lines = read_lines(spark, options.source, ",".join(schema.names))
        refresh.load_parsed_bronze(parse_csv_lines(lines, schema))
    else:
        lines = read_lines(spark, options.source)
        require_json_keys(lines, schema)
        refresh.load_parsed_bronze(parse_json_lines(lines, schema))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    refresh = _open_refresh(spark, options)
    _load_bronze(refresh, options)
    return refresh.resume()


def _resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return _open_refresh(spark, options).resume()


def _layer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    refresh = _open_refresh(spark, options)
    layer_builders = {
        "bronze": lambda: _load_bronze(refresh, options),
        "silver": refresh.clean_silver,
        "gold": refresh.build_gold,
    }
    layer_builders[options.layer]()
    return _get_table_sizes(refresh.namespace)


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    namespace = _open_refresh(spark, options).namespace
    compact_files(spark, namespace.table(options.table), options.file_mib * 2**20)
    return _list_superseded_folders(namespace, [options.table])


def _convert(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    namespace = _open_refresh(spark, options).namespace
    convert_tables(namespace, options.to)
    return _list_superseded_folders(namespace, namespace.attach())


def _fold(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    namespace = _open_refresh(spark, options).namespace
    compact_incremental_tables(namespace)
    return _list_superseded_folders(namespace, namespace.attach())


def _get_table_sizes(namespace: Namespace) -> DataFrame:
    return table_sizes(namespace.spark, list(map(namespace.table, namespace.attach())))


def _list_superseded_folders(
    namespace: Namespace, table_names: Sequence[str]
) -> DataFrame:
    spark = namespace.spark
    rows = [
        (name, path)
        for name in table_names
        for path in find_unreferenced_dirs(spark, namespace.table(name))
    ]
    return create_literal_df(spark, rows, "table_name string, folder_to_expire string")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job_kwargs = {"schema": options.schema} if options.schema else {}
    return jobs()[options.job](spark, options.data_dir, **job_kwargs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="petalworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs that `run` offers")

    refresh = subparsers.add_parser(
        "refresh", help="rebuild all four tables from source files"
    )
    resume = subparsers.add_parser(
        "resume", help="finish a refresh that stopped after bronze"
    )
    layer = subparsers.add_parser(
        "layer", help="rebuild one layer from the stored one before it"
    )
    layer.add_argument("layer", choices=["bronze", "silver", "gold"])
    compact = subparsers.add_parser("compact", help="merge the small files of a table")
    compact.add_argument("table")
    compact.add_argument("--file-mib", type=int, default=128, help="size to aim for")
    convert = subparsers.add_parser(
        "convert", help="move all tables to another file format"
    )
    convert.add_argument("--to", choices=FILE_FORMATS, required=True)
    fold = subparsers.add_parser(
        "fold", help="combine the stored increments of merged tables"
    )
    for command in (refresh, layer):
        command.add_argument(
            "--source", required=command is refresh, help="files of readings"
        )
        command.add_argument(
            "--format", choices=["parquet", "csv", "json"], default="parquet"
        )
        command.add_argument(
            "--source-name", help="lineage of Parquet rows; default: the path"
        )
        command.add_argument(
            "--table-format", help="of a new schema's tables; default: parquet"
        )
    actions = {refresh: _refresh, resume: _resume, layer: _layer}
    for command, action in (
        actions | {compact: _compact, convert: _convert, fold: _fold}
    ).items():
        command.add_argument(
            "--schema", required=True, help="schema that holds the tables"
        )
        command.add_argument("--catalog", default=SESSION_CATALOG)
        command.add_argument(
            "--location", help="the schema's folder; default: in the warehouse"
        )
        command.add_argument(
            "--output", help="new folder for the report; default: show it"
        )
        command.set_defaults(action=action, table_format=None)

    run = subparsers.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job", choices=jobs(), metavar="job", help="a name from `list`")
    run.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per input"
    )
    run.add_argument(
        "--schema", help="[catalog.]schema for the tables that the job stores"
    )
    run.add_argument(
        "--output", help="new folder for the result as Parquet; default: show it"
    )
    run.set_defaults(action=_run)
    return parser
