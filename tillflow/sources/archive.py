"""Parse the raw CSV archive, which stores one row per file. Column order, quoting and line endings vary by file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, count, expr, octet_length, sha2

from tillflow.execution import materialize, with_column_no_pushdown
from tillflow.functions.csv_text import (
    csv_fields,
    csv_lines,
    csv_header_line,
    csv_field_counts,
)
from tillflow.functions.values import null_if_missing
from tillflow.joins import join_lookup
from tillflow.schemas import CSV_COLUMN_NAMES, HEADER_KEY, DETAIL_FOREIGN_KEY

LARGE_FILE_BYTES = 4_000_000


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``records``, the ``positions`` of the twelve feed columns (1-based, 0 if absent), short and
    long record counts, ``missing_columns`` and a ``status`` that is ``ok`` if the file has loadable records.
    """
    column_names_sql = ", ".join(f"'{name}'" for name in CSV_COLUMN_NAMES.values())
    parsed_files = (
        _with_csv_header(files)
        .withColumn("lines", csv_lines("csv_text"))
        .withColumn("records", expr("slice(lines, 2, size(lines))"))
        .withColumn(
            "positions",
            expr(
                f"array({', '.join(_column_position_sql(column) for column in CSV_COLUMN_NAMES)})"
            ),
        )
        .withColumn("widths", csv_field_counts("records"))
        .selectExpr(
            "*",
            "CAST(size(records) AS BIGINT) AS record_count",
            "CAST(size(filter(widths, width -> width < size(names))) AS BIGINT) AS short_records",
            "CAST(size(filter(widths, width -> width > size(names))) AS BIGINT) AS long_records",
            f"array_join(filter(array({column_names_sql}), (name, i) -> positions[i] = 0), ',') AS missing_columns",
        )
    )
    status_sql = """CASE WHEN size(names) = 0 THEN 'empty'
                     WHEN missing_columns != '' THEN 'missing_columns'
                     WHEN long_records > 0 THEN 'long_records'
                     WHEN record_count = 0 THEN 'no_records'
                     ELSE 'ok' END"""
    return with_column_no_pushdown(parsed_files, "status", expr(status_sql))


def split_records_and_rejected_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``scan_files`` rows and the files that can't be mapped to the feed columns, each with a ``reason``.

    The scan is materialized eagerly so that each file is parsed only once.
    """
    scan_results = materialize(scan_with_rejections(files))
    rejection_reasons = scan_results.filter("refusal IS NOT NULL").selectExpr(
        "file_id", "refusal AS reason"
    )
    rejected_files = files.select("file_id", "file_name").join(
        rejection_reasons, "file_id"
    )
    return scan_results.filter("refusal IS NULL").drop("refusal"), rejected_files


def scan_files(files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES) -> DataFrame:
    """Return one row per record of each accepted file, with ``file_id``, ``landed_at`` and the twelve feed
    columns as strings. Missing-value markers and fields absent from short records become null.
    """
    return (
        scan_with_rejections(files, large_file_bytes)
        .filter("refusal IS NULL")
        .drop("refusal")
    )


def scan_with_rejections(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Return the ``scan_files`` rows plus a placeholder row with the ``refusal`` reason per rejected file, in one pass.

    Small files are parsed without a shuffle. Records from large files are repartitioned across tasks first.
    """
    is_large = octet_length("csv_text") > large_file_bytes
    large_file_records = _extract_records(files.filter(is_large)).repartition(
        "file_id", "record_no"
    )
    parsed_records = (
        _extract_records(files.filter(~is_large))
        .unionByName(large_file_records)
        .withColumn("fields", csv_fields("record"))
    )
    column_exprs = (
        f"get(fields, positions[{index}] - 1) AS {column}"
        for index, column in enumerate(CSV_COLUMN_NAMES)
    )
    rows = parsed_records.selectExpr("file_id", "landed_at", *column_exprs, "refusal")
    return rows.withColumns({name: null_if_missing(name) for name in CSV_COLUMN_NAMES})


def _extract_records(files: DataFrame) -> DataFrame:
    explode_sql = (
        "posexplode_outer(IF(status = 'ok', records, NULL)) AS (record_no, record)"
    )
    inspected_files = inspect_files(files).filter("status != 'no_records'")
    return inspected_files.selectExpr(
        "file_id",
        "landed_at",
        "positions",
        "nullif(status, 'ok') AS refusal",
        explode_sql,
    )


def check_files(files: DataFrame) -> DataFrame:
    """Return structural checks per file. For duplicates, ``copy_of`` is the ID of the earliest identical file.

    Files are compared by SHA-256 digest to avoid shuffling their contents.
    """
    report_columns = [
        "file_id",
        "status",
        "record_count",
        "short_records",
        "long_records",
        "missing_columns",
    ]
    inspected_files = materialize(
        inspect_files(files).select(
            *report_columns, "landed_at", sha2("csv_text", 256).alias("digest")
        )
    )
    originals = (
        inspected_files.groupBy("digest")
        .agg(
            expr("min(struct(landed_at, file_id)).file_id AS original_id"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    joined = join_lookup(inspected_files, originals, "digest", "left")
    return joined.selectExpr(*report_columns, "nullif(original_id, file_id) AS copy_of")


def deduplicate_column_names(files: DataFrame) -> DataFrame:
    """Return one row per CSV header field, with a column name that is unique within its file.

    Duplicates of ``X`` become ``X.1``, ``X.2`` and so on, skipping names already in the header, and an
    empty name becomes ``Unnamed: <position>``. Suffixed forms of different names can't collide, so each
    name is resolved independently.
    """
    available_names_sql = "array_except(transform(sequence(1, size(names)), n -> concat(raw_name, '.', n)), names)"
    return (
        _with_csv_header(files)
        .selectExpr("file_id", "names", "explode(array_distinct(names)) AS raw_name")
        .selectExpr(
            "*",
            "filter(sequence(0, size(names) - 1), i -> names[i] = raw_name) AS places",
        )
        .selectExpr(
            "file_id",
            "raw_name",
            "places",
            f"IF(size(places) > 1, {available_names_sql}, NULL) AS free_names",
        )
        .selectExpr("*", "posexplode_outer(places) AS (repeat_no, column_no)")
        .selectExpr(
            "file_id",
            "column_no",
            "raw_name",
            """CASE WHEN raw_name = '' THEN concat('Unnamed: ', column_no)
                    WHEN repeat_no = 0 THEN raw_name
                    ELSE free_names[repeat_no - 1] END AS column_name""",
        )
    )


def _with_csv_header(files: DataFrame) -> DataFrame:
    files_with_header = with_column_no_pushdown(
        files, "name_line", csv_header_line("csv_text")
    )
    return files_with_header.withColumn(
        "names", coalesce(csv_fields("name_line"), array())
    )


def _column_position_sql(column: str) -> str:
    """Build a SQL expression for a feed column's 1-based position in ``names``, or 0 if absent."""
    position_sql = f"CAST(array_position(names, '{CSV_COLUMN_NAMES[column]}') AS INT)"
    if column != DETAIL_FOREIGN_KEY:
        return position_sql
    id_positions_sql = f"array_compact(transform(names, (name, i) -> IF(name = '{CSV_COLUMN_NAMES[HEADER_KEY]}', i + 1, NULL)))"
    return f"coalesce(nullif({position_sql}, 0), get({id_positions_sql}, 1), 0)"
