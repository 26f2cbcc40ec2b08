"""Readers and writers for the tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillflow import schemas
from tillflow.schemas import Schema, to_ddl
from tillflow.sources.storage import (
    list_data_files,
    exists,
    make_folder,
    move_into,
    require_path,
    scratch_folder,
    prepare_output_path,
)


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{folder}/{name}.parquet"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can recognize as empty."""
    return (
        spark.range(1)
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
        )
        .limit(0)
    )


def read_if_exists(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist. Other read errors are raised."""
    return (
        spark.read.schema(to_ddl(schema)).parquet(path)
        if exists(spark, path)
        else create_empty_df(spark, schema)
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read a required table. With an explicit schema, no file is opened until an action runs."""
    path = table_path(folder, name)
    require_path(spark, path, f"The {name} table")
    return (spark.read.schema(to_ddl(schema)) if schema else spark.read).parquet(path)


def create_file_stream_reader(spark: SparkSession, schema: Schema) -> DataStreamReader:
    """Create a file stream reader that picks up new files regardless of their modification time.

    By default, Spark silently skips files modified more than a week before the newest file it has seen.
    """
    return spark.readStream.schema(to_ddl(schema)).option("maxFileAge", "1000000d")


def save(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as table ``name`` in an output folder and read it back. Any existing table is backed up."""
    path = prepare_output_path(
        rows.sparkSession, folder, basename(table_path(folder, name))
    )
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame, folder: str, name: str, partition_column: str
) -> None:
    """Overwrite only the partitions of table ``name`` that are present in ``rows``, backing up those replaced.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks.
    """
    spark = rows.sparkSession
    path = table_path(folder, name)
    with scratch_folder(spark, "incoming", folder) as staging_folder:
        rows.hint("rebalance", partition_column).write.mode("append").partitionBy(
            partition_column
        ).parquet(staging_folder)
        make_folder(spark, path)
        for partition in list_data_files(spark, staging_folder):
            prepare_output_path(
                spark, folder, f"{basename(path)}/{basename(partition)}"
            )
            move_into(spark, partition, path)


def stored_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored headers, one row per transaction."""
    return read_table(spark, folder, "stored_transactions", schemas.HEADERS_SCHEMA)


def stored_details(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored details, one row per line item."""
    return read_table(spark, folder, "stored_details", schemas.DETAILS_SCHEMA)


def read_staged_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the headers of the staged batch."""
    return read_table(spark, folder, "staged_transactions", schemas.HEADERS_SCHEMA)


def staged_details(spark: SparkSession, folder: str) -> DataFrame:
    """Read the details of the staged batch, renaming the foreign key to match the stored table."""
    details = read_table(spark, folder, "staged_details", schemas.STAGED_DETAILS_SCHEMA)
    return details.withColumnRenamed(schemas.DETAIL_FOREIGN_KEY, schemas.HEADER_KEY)


def read_refund_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the refunds recorded separately from the stored details. The result is empty if there is no ledger."""
    return read_if_exists(
        spark, table_path(folder, "refund_lines"), schemas.REFUND_LINES_SCHEMA
    )


def stores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manually maintained store table. IDs and names may be duplicated or null."""
    return read_table(spark, folder, "stores", schemas.STORES_SCHEMA)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows of all deliveries. The source is external, so its columns are validated."""
    feed = read_table(spark, folder, "transaction_feed")
    schemas.require_columns(feed, schemas.RAW_FEED_SCHEMA, "The feed")
    return feed.select(*schemas.RAW_FEED_SCHEMA)


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of unparsed CSV exports, one row per file."""
    return read_table(spark, folder, "landed_files", schemas.LANDED_FILES_SCHEMA)
