"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger import schema

_CORE_TYPES = {name: schema.STAGE_TYPES[name] for name in schema.CORE_COLUMNS}


def _read(
    spark: SparkSession, data_dir: str, table_name: str, types: Mapping[str, str] | None
) -> DataFrame:
    reader = spark.read
    if types:
        reader = reader.schema(
            ", ".join(f"{column} {data_type}" for column, data_type in types.items())
        )
    return reader.parquet(f"{data_dir}/{table_name}.parquet")


def create_empty_table(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in types.items())
    )


def stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flight stages with their documented schema. An explicit schema avoids a schema inference job."""
    return _read(spark, data_dir, "flight_stages", schema.STAGE_TYPES)


def read_full_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw flight stages with the schema inferred from the files, for jobs that pass all columns through."""
    return _read(spark, data_dir, "flight_stages", None)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of inserts, updates and deletes for individual stages."""
    cdc_types = {
        schema.REVISION_ID: "bigint",
        schema.OPERATION: "string",
        schema.REVISED_AT: "timestamp_ntz",
    }
    return _read(spark, data_dir, "stage_revisions", cdc_types | _CORE_TYPES)


def read_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the republished months. Each version is a full snapshot of its month."""
    return _read(
        spark, data_dir, "reissued_stages", _CORE_TYPES | {schema.VERSION: "int"}
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw CSV files, one row per line."""
    types = {
        schema.FILE_PATH: "string",
        schema.LINE_NO: "bigint",
        schema.LINE_BYTES: "binary",
    }
    return _read(spark, data_dir, "stage_csv_lines", types)


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport reference table, one row per airport code."""
    string_types = dict.fromkeys(
        [schema.AIRPORT_CODE, schema.REGION, schema.COUNTRY], "string"
    )
    return _read(
        spark,
        data_dir,
        "airports",
        string_types | {schema.LATITUDE: "double", schema.LONGITUDE: "double"},
    )


def read_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airline reference table, one row per airline code."""
    return _read(
        spark,
        data_dir,
        "airlines",
        {schema.AIRLINE: "string", schema.SUCCESSOR: "string"},
    )
