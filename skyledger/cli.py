"""Command-line interface: ``python -m skyledger``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from skyledger.analyses import queries as analyses
from skyledger.models import queries as models
from skyledger.network import queries as network
from skyledger.operators import sampling
from skyledger.plans import etl, folder_sync
from skyledger.plans import queries as plans
from skyledger.preparation import queries as preparation
from skyledger.quality import queries as quality
from skyledger.quality.inventory import build_inventory
from skyledger.sources import compaction, swap
from skyledger.sources.csv_layouts import ENCODINGS, CsvError, Dialect
from skyledger.sources.store import (
    DEFAULT_MAX_FILES,
    TARGET_FILE_BYTES,
    StoreError,
    write_store,
)

Query = Callable[[SparkSession, str], DataFrame]

# Batch commands should not start the Spark UI unless it is explicitly enabled.
_DEFAULT_SPARK_SETTINGS = {"spark.ui.enabled": "false"}


def available_queries() -> dict[str, Query]:
    """Return the query entry points of all packages, keyed by name."""
    return {
        name: query
        for module in (preparation, analyses, quality, plans, network, models)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in available_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark_conf = _DEFAULT_SPARK_SETTINGS | dict(arguments.conf)
    spark = (
        SparkSession.builder.appName(f"skyledger {arguments.command}")
        .config(map=spark_conf)
        .getOrCreate()
    )
    try:
        _output_results(arguments.run(spark, arguments), arguments.save, arguments.rows)
    except (
        FileNotFoundError,
        CsvError,
        StoreError,
        AnalysisException,
        ValueError,
    ) as error:
        print(f"skyledger: {error}", file=sys.stderr)
        return 1
    return 0


def _etl(spark: SparkSession, arguments: argparse.Namespace) -> Mapping[str, DataFrame]:
    settings = _build_settings(arguments)
    return etl.run_etl(
        spark,
        arguments.source,
        arguments.store,
        arguments.fraction,
        arguments.seed,
        settings,
    ).analyses


def _report(
    spark: SparkSession, arguments: argparse.Namespace
) -> Mapping[str, DataFrame]:
    refresh_flags = arguments.refresh, arguments.check_source
    return etl.run_report(
        spark,
        arguments.source,
        arguments.store,
        _build_settings(arguments),
        *refresh_flags,
    ).tables


def _sync(
    spark: SparkSession, arguments: argparse.Namespace
) -> Mapping[str, DataFrame]:
    options = {
        "trust_times": not arguments.hash_all,
        "dialect": Dialect(arguments.encoding, arguments.separator),
    }
    file_statuses = folder_sync.sync_store(
        spark, arguments.source, arguments.store, **options
    ).files
    return {
        "differences": file_statuses.filter(
            file_statuses[folder_sync.STATUS] != folder_sync.UNCHANGED
        )
    }


def _files(
    spark: SparkSession, arguments: argparse.Namespace
) -> Mapping[str, DataFrame]:
    return {"files": build_inventory(spark, arguments.source).files}


def _compact(
    spark: SparkSession, arguments: argparse.Namespace
) -> Mapping[str, DataFrame]:
    compaction.compact(spark, arguments.store, arguments.file_mb << 20)
    return {"folders": compaction.count_files_by_folder(spark, arguments.store)}


def _leftovers(
    spark: SparkSession, arguments: argparse.Namespace
) -> Mapping[str, DataFrame]:
    for folder in swap.list_stale_folders(spark, arguments.store):
        print(folder)
    return {}


def _query(
    spark: SparkSession, arguments: argparse.Namespace
) -> Mapping[str, DataFrame]:
    return {
        arguments.name: available_queries()[arguments.name](spark, arguments.data_dir)
    }


def _build_settings(arguments: argparse.Namespace) -> etl.Settings:
    return etl.Settings(
        dialect=Dialect(arguments.encoding, arguments.separator),
        infer_types=arguments.infer_types,
        max_files=arguments.max_files or None,
        partition_by=arguments.partition_by,
        file_bytes=arguments.file_mb << 20,
    )


def _output_results(
    results: Mapping[str, DataFrame], save_dir: str | None, num_rows: int
) -> None:
    for name, result in results.items():
        if save_dir:
            result = write_store(result, f"{save_dir}/{name}", max_files=None)
        print(name)
        result.show(num_rows, truncate=40)


def _name_and_value(setting: str) -> tuple[str, str]:
    name, value = setting.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Load, clean, store and analyse flight stages."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--save",
            metavar="DIR",
            help="also store each result as Parquet, in a folder of its name",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=30,
            help="rows to print of each result (default: 30)",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_name_and_value,
            metavar="NAME=VALUE",
            help="a Spark setting, such as spark.master or spark.checkpoint.dir; may be repeated",
        )
        return subparser

    def add_load_arguments(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument("source", help="a folder of CSV files")
        subparser.add_argument("store", help="the folder of the clean Parquet table")
        subparser.add_argument(
            "--encoding", default=Dialect.encoding, choices=ENCODINGS
        )
        subparser.add_argument("--separator", default=Dialect.separator)

    def add_file_size_argument(subparser: argparse.ArgumentParser) -> None:
        subparser.add_argument(
            "--file-mb",
            type=int,
            default=TARGET_FILE_BYTES >> 20,
            help="the size of file to aim at",
        )

    def add_store_arguments(subparser: argparse.ArgumentParser, max_files: int) -> None:
        add_load_arguments(subparser)
        add_file_size_argument(subparser)
        subparser.add_argument(
            "--infer-types",
            action=argparse.BooleanOptionalAction,
            default=etl.Settings.infer_types,
            help="work out the types of undocumented columns instead of storing them as text",
        )
        subparser.add_argument(
            "--max-files",
            type=int,
            default=max_files,
            help="0 for as many as their size calls for",
        )
        subparser.add_argument(
            "--partition-by", nargs="+", default=[], metavar="COLUMN"
        )

    etl_parser = add_command(
        "etl",
        _etl,
        "store a cleaned sample of the CSV files and run the seven analyses on it",
    )
    add_store_arguments(etl_parser, DEFAULT_MAX_FILES)
    etl_parser.add_argument("--fraction", type=float, default=sampling.DEFAULT_FRACTION)
    etl_parser.add_argument("--seed", type=int, default=sampling.DEFAULT_SEED)

    report_parser = add_command(
        "report",
        _report,
        "the ten report tables, from the store or else from all CSV files",
    )
    add_store_arguments(report_parser, max_files=0)
    report_parser.add_argument(
        "--refresh",
        action="store_true",
        help="rebuild the store even if it is complete",
    )
    report_parser.add_argument(
        "--check-source",
        action="store_true",
        help="rebuild it if a CSV file has changed since",
    )

    sync_parser = add_command(
        "sync",
        _sync,
        "bring a store in step with a folder, reading only added and changed files",
    )
    add_load_arguments(sync_parser)
    sync_parser.add_argument(
        "--hash-all",
        action="store_true",
        help="also compare files whose size and time are unchanged",
    )

    add_command(
        "files", _files, "report the files that a load would find, and repeated records"
    ).add_argument("source")

    compact_parser = add_command(
        "compact", _compact, "merge the small files of a store"
    )
    compact_parser.add_argument("store")
    add_file_size_argument(compact_parser)

    add_command(
        "leftovers", _leftovers, "name the folders with what a store no longer needs"
    ).add_argument("store")

    query_parser = add_command(
        "query", _query, "run one query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    return parser
