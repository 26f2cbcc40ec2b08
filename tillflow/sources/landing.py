"""The landing folder: one subfolder of CSV files per delivery, named ``delivery_date=YYYY-MM-DD``.

A delivery is one export, perhaps in several parts that each start with a name line. Its folder should
appear whole, for example by being written elsewhere and then moved in.

Files of every size, in a batch or a stream, are read as lines and taken apart by ``functions.csv_text``. Spark's CSV
reader can't do that job: it either guesses one line end per file, or doesn't allow line breaks inside quotes.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillflow.execution import get_parallelism
from tillflow.functions.csv_text import (
    UNCLOSED_QUOTE_PATTERN,
    csv_fields,
    is_well_formed_record,
)
from tillflow.schemas import CSV_COLUMN_NAMES, HEADER_KEY, DETAIL_FOREIGN_KEY, to_ddl
from tillflow.sources.csv_tables import WRITE_OPTIONS
from tillflow.sources.storage import (
    list_data_files,
    read_first_line,
    glob_paths,
    require_path,
    escape_glob,
)
from tillflow.sources.tables import create_file_stream_reader

# The export joins two tables, so its header row contains TransactionID twice.
DEFAULT_CSV_HEADER = tuple(
    CSV_COLUMN_NAMES[HEADER_KEY if column == DETAIL_FOREIGN_KEY else column]
    for column in CSV_COLUMN_NAMES
)

_DELIVERY_FOLDER_PATTERN = re.compile(
    r"(?P<landing>.*)/delivery_date=(?P<day>\d{4}-\d\d-\d\d)/?"
)
_DELIVERY_TEXT_SCHEMA = {"value": "string", "delivery_date": "date"}


@dataclass(frozen=True)
class CsvFile:
    """A CSV file's path and header row."""

    path: str
    name_line: str

    @property
    def names(self) -> list[str]:
        """The column names parsed from the header row."""
        return next(csv.reader([self.name_line]))


@dataclass(frozen=True)
class Delivery:
    """A fetched export: its location, its delivery date, and the part files that have a header row."""

    location: str
    day: date
    parts: tuple[CsvFile, ...]

    @property
    def missing_columns(self) -> list[str]:
        """The feed columns missing from any part file, or all twelve if there are no part files."""
        layouts = [column_positions(part.names) for part in self.parts] or [{}]
        return [
            name
            for column, name in CSV_COLUMN_NAMES.items()
            if any(column not in layout for layout in layouts)
        ]


def column_positions(column_names: Sequence[str]) -> dict[str, int]:
    """Where each feed column stands in a name line. Of a repeated name the first counts, but without a
    literal ``TransactionID.1`` the second ``TransactionID`` is the line's copy of the id.
    """
    positions = {
        column: column_names.index(name)
        for column, name in CSV_COLUMN_NAMES.items()
        if name in column_names
    }
    id_positions = [
        position
        for position, name in enumerate(column_names)
        if name == CSV_COLUMN_NAMES[HEADER_KEY]
    ]
    if len(id_positions) > 1:
        positions.setdefault(DETAIL_FOREIGN_KEY, id_positions[1])
    return positions


def open_delivery(
    spark: SparkSession, location: str, delivery_date: date | None = None
) -> Delivery:
    """Read the header rows of a CSV file or folder. ``delivery_date`` defaults to the date in the folder name, or today."""
    require_path(spark, location, "The delivery")
    with ThreadPoolExecutor() as pool:
        csv_files = pool.map(
            lambda path: CsvFile(path, read_first_line(spark, path)),
            list_data_files(spark, location),
        )
        parts = tuple(part for part in csv_files if part.name_line)
    return Delivery(
        location, delivery_date or _parse_delivery_date(location) or date.today(), parts
    )


def list_delivery_folders(spark: SparkSession, landing_folder: str) -> dict[date, str]:
    """Return a mapping from delivery date to path for a landing folder, in date order."""
    require_path(spark, landing_folder, "The landing folder")
    return {
        delivery_date: path
        for path in glob_paths(spark, f"{landing_folder}/delivery_date=*")
        if (delivery_date := _parse_delivery_date(path))
    }


def read_deliveries(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Read deliveries as raw feed rows (see ``parse_deliveries``), using a single scan per landing folder."""
    _require_all_columns(deliveries)
    paths = defaultdict(list)
    for delivery in deliveries:
        in_landing = _parse_delivery_date(delivery.location) == delivery.day
        scan_key = (
            _DELIVERY_FOLDER_PATTERN.fullmatch(delivery.location)["landing"]
            if in_landing
            else delivery.day
        )
        paths[scan_key] += [escape_glob(part.path) for part in delivery.parts]

    def read_lines(scan_key: str | date) -> DataFrame:
        if isinstance(scan_key, date):
            return spark.read.text(paths[scan_key], lineSep="\n").withColumn(
                "delivery_date", lit(scan_key)
            )
        return (
            spark.read.schema(to_ddl(_DELIVERY_TEXT_SCHEMA))
            .option("basePath", scan_key)
            .text(paths[scan_key], lineSep="\n")
        )

    return parse_deliveries(
        reduce(
            DataFrame.union,
            (_select_line_columns(read_lines(scan_key)) for scan_key in paths),
        ),
        deliveries,
    )


def stream_deliveries(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Stream the files in a landing folder as text lines, for use with ``parse_deliveries``.

    Each micro-batch includes every file that has landed since the previous one, so it never holds a partial delivery.
    """
    return _select_line_columns(
        create_file_stream_reader(spark, _DELIVERY_TEXT_SCHEMA).text(
            landing_folder, lineSep="\n"
        )
    )


def parse_deliveries(lines: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Parse the deliveries' text lines into raw feed rows. Each file must have all twelve columns, in any order.

    Adds an ``over_long`` flag, which is true if a record has more fields than its file's header row.
    Files are normally parsed in parallel, one record per line. An initial scan finds those that may have multiline records.
    """
    _require_all_columns(deliveries)
    layouts = {
        part.name_line: _get_column_layout(part.names)
        for delivery in deliveries
        for part in delivery.parts
    }
    default_layout = next(iter(layouts.values()))
    lines = (
        lines.filter(
            col("delivery_date").isin([delivery.day for delivery in deliveries])
        )
        .withColumn(
            "record",
            expr(r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"),
        )
        .withColumn("is_name_line", col("record").isin(list(layouts)))
    )
    indexed_lines = lines.withColumn(
        "place", struct("split_start", monotonically_increasing_id())
    )
    file_stats = (
        indexed_lines.filter(col("is_name_line") | ~is_well_formed_record("record"))
        .groupBy("file")
        .agg(
            expr("min_by(record, place) FILTER (WHERE is_name_line) AS name_line"),
            count("*").alias("unusual"),
        )
        .collect()
    )

    records = lines.filter("NOT is_name_line").select("file", "delivery_date", "record")
    if multiline_candidates := [
        stats.file for stats in file_stats if stats.unusual > 1
    ]:
        is_multiline_candidate = col("file").isin(multiline_candidates)
        records = records.filter(~is_multiline_candidate).union(
            _merge_multiline_records(indexed_lines.filter(is_multiline_candidate))
        )
    layout_expr = lit(default_layout)
    for header_line, layout in layouts.items():
        if layout != default_layout:
            uses_layout = col("file").isin(
                [stats.file for stats in file_stats if stats.name_line == header_line]
            )
            layout_expr = when(uses_layout, lit(layout)).otherwise(layout_expr)
    return (
        records.filter("record != ''")
        .withColumns({"fields": csv_fields("record"), "layout": layout_expr})
        .selectExpr(
            *(
                f"nullif(get(fields, layout[{index}]), '') AS {column}"
                for index, column in enumerate(CSV_COLUMN_NAMES)
            ),
            "delivery_date",
            f"size(fields) > layout[{len(CSV_COLUMN_NAMES)}] AS over_long",
        )
    )


def write_feed_to_landing(feed: DataFrame, landing_folder: str) -> None:
    """Write a stored feed table to a new landing folder as CSV deliveries, so that they can be reloaded."""
    export_rows = feed.select(*CSV_COLUMN_NAMES, "delivery_date").toDF(
        *DEFAULT_CSV_HEADER, "delivery_date"
    )
    export_rows.write.options(**WRITE_OPTIONS).partitionBy("delivery_date").csv(
        landing_folder
    )


def _require_all_columns(deliveries: Sequence[Delivery]) -> None:
    for delivery in deliveries:
        if delivery.missing_columns:
            raise ValueError(
                f"{delivery.location} lacks the column(s) {', '.join(delivery.missing_columns)}"
            )


def _select_line_columns(raw_lines: DataFrame) -> DataFrame:
    metadata_exprs = (
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
    )
    return raw_lines.selectExpr(*metadata_exprs, "delivery_date", "value AS line")


def _get_column_layout(column_names: Sequence[str]) -> list[int]:
    """Return the positions of the twelve feed columns, followed by the header's field count."""
    positions = column_positions(column_names)
    return [*(positions[column] for column in CSV_COLUMN_NAMES), len(column_names)]


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble records whose quoted values span multiple lines, skipping each file's header row.

    Each file must be processed in order by one task, so the result is repartitioned before the far costlier type casting.
    """
    has_unclosed_quote = re.compile(UNCLOSED_QUOTE_PATTERN).fullmatch
    columns = ["file", "delivery_date", "line", "is_name_line"]

    def iter_records(rows: Iterator[tuple]) -> Iterator[str]:
        buffer, header_seen = [], False
        for _, _, line, is_header in rows:
            if is_header and not header_seen:
                header_seen = True
                continue
            buffer.append(line)
            if not has_unclosed_quote(line if len(buffer) == 1 else f'"{line}'):
                yield "\n".join(buffer).removesuffix("\r")
                buffer = []
        yield "\n".join(buffer)

    def merge_partition_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(batch[name].to_pylist() for name in columns))
        )
        for (file, delivery_date), file_rows in groupby(rows, lambda row: row[:2]):
            for chunk in batched(iter_records(file_rows), 10_000):
                yield pa.record_batch(
                    {
                        "file": [file] * len(chunk),
                        "delivery_date": [delivery_date] * len(chunk),
                        "record": chunk,
                    }
                )

    sorted_lines = (
        lines.repartition("file").sortWithinPartitions("file", "place").select(*columns)
    )
    records = sorted_lines.mapInArrow(
        merge_partition_lines, "file string, delivery_date date, record string"
    )
    return records.repartition(get_parallelism(lines.sparkSession))


def _parse_delivery_date(location: str) -> date | None:
    match = _DELIVERY_FOLDER_PATTERN.fullmatch(location)
    return date.fromisoformat(match["day"]) if match else None
