"""Read and write typed tables as CSV, for downstream tools that don't support Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillflow.functions.values import null_if_missing
from tillflow.schemas import Schema, to_ddl
from tillflow.sources.storage import prepare_output_path

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
COMMON_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # By default this is the NUL character, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Quoted values may contain newlines, so files aren't splittable; limit their size on write instead.
READ_OPTIONS = {**COMMON_CSV_OPTIONS, "multiLine": "true"}
WRITE_OPTIONS = {**COMMON_CSV_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": "1000000"}


def write_csv(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 CSV to ``folder/name`` with a header row and nulls as empty fields, moving existing output aside."""
    rows.write.options(**WRITE_OPTIONS).partitionBy(list(partition_by)).csv(
        prepare_output_path(rows.sparkSession, folder, name)
    )


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read CSV from ``folder/name`` with a given or inferred schema. Missing-value markers in strings become null.

    The read fails if the header doesn't match the schema or a value can't be parsed as its type. Inferred
    integers are widened to bigint so that the schema stays stable as IDs grow.
    """
    reader = spark.read.options(**READ_OPTIONS, mode="FAILFAST", enforceSchema="false")
    if schema:
        rows = reader.csv(f"{folder}/{name}", to_ddl(schema))
    else:
        rows = reader.csv(f"{folder}/{name}", inferSchema=True)
        rows = rows.withColumns(
            {
                column: expr(f"bigint(`{column}`)")
                for column in _columns_of_type(rows, "int")
            }
        )
    return rows.withColumns(
        {
            column: null_if_missing(f"`{column}`")
            for column in _columns_of_type(rows, "string")
        }
    )


def _columns_of_type(rows: DataFrame, target_dtype: str) -> list[str]:
    return [column for column, dtype in rows.dtypes if dtype == target_dtype]
