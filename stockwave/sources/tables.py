"""Readers of the six tables, from Parquet, CSV or Avro.

Each reader returns exactly the declared columns, in order and widened to the
declared types, for every stored row: nothing is filtered, trimmed or
de-duplicated here. Column pruning and filters of later steps reach the scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from stockwave import schemas
from stockwave.functions.frames import require_columns

# The Avro file format ships inside spark-sql; the short name "avro" needs the
# separate connector package, the class name does not.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# CSV options of the export files: header line, "" for a quote inside a value,
# whitespace kept, malformed values read as nulls.
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in a folder of ``<name>.<fmt>`` tables."""
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the known tables with its declared schema.

    CSV binds columns by position under the declared schema (the header line is
    skipped, never used for names or types). Parquet and Avro bind by name and
    fail if a declared column is missing.
    """
    schema = schemas.TABLES[table]
    if fmt == "csv" and table == "messages":
        raise ValueError("message texts contain line breaks, which these CSV files cannot hold; use parquet or avro")
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    if fmt == "avro":
        raw = spark.read.format(AVRO_FORMAT).load(path)
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
    else:
        raise ValueError(f"unknown table format {fmt!r}")
    return require_columns(raw, schema, table)


def read_positions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Positions: positionId bigint, warehouse, product, eventTime bigint."""
    return read_table(spark, path, "positions", fmt)


def read_amounts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stock readings: positionId bigint, amount decimal(10,2), eventTime bigint."""
    return read_table(spark, path, "amounts", fmt)


def read_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """User directory: USER_ID bigint, FIRST_NAME, LAST_NAME."""
    return read_table(spark, path, "users", fmt)


def read_messages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Message bodies: MESSAGE_ID bigint, TEXT."""
    return read_table(spark, path, "messages", fmt)


def read_message_users(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Ownership links: USER_ID bigint, MESSAGE_ID bigint."""
    return read_table(spark, path, "message_users", fmt)


def read_retweets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Retweet edges: USER_ID (retweeted from), SUBSCRIBER_ID (retweeter), MESSAGE_ID."""
    return read_table(spark, path, "retweets", fmt)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines: file, line_no, line."""
    return read_table(spark, path, "csv_lines", "parquet")
