"""Crash-safe replacement of individual files in Parquet tables: an interruption at any point loses no rows.

New files are staged next to the tables, along with a list of the files they replace. Only after the swap is marked
ready are the new files moved in, and then the old files moved out. The next writer completes an interrupted commit.
Nothing is deleted: the old files are archived in ``merges/<name>/replaced``.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import Schema, to_ddl
from tillflow.sources.storage import (
    list_data_files,
    exists,
    make_folder,
    move_into,
    generate_timestamped_name,
    touch,
    escape_glob,
)
from tillflow.sources.tables import create_empty_df

_IN_PROGRESS_FOLDER = "_merging"
_COMPLETED_FOLDER = "merges"


@dataclass(frozen=True)
class Swap:
    """A single file swap across the tables in ``folder``."""

    spark: SparkSession
    folder: str
    name: str

    @classmethod
    def begin(cls, spark: SparkSession, folder: str) -> "Swap":
        """Create a swap with a timestamped name."""
        return cls(spark, folder, generate_timestamped_name())

    @property
    def work_folder(self) -> str:
        """The staging folder. Anything else written here is archived with the old files."""
        return f"{self.folder}/{_IN_PROGRESS_FOLDER}/{self.name}"

    def prepare(
        self, table: str, rows: DataFrame, old_files: Iterable[str]
    ) -> list[str]:
        """Stage ``rows`` to replace ``old_files`` in the table at path ``table``, and return the names of the newly
        staged files. Repeated calls for the same table are cumulative."""
        already_staged = set(self._files("incoming", table))
        rows.write.mode("append").parquet(self._part("incoming", table))
        for name in old_files:
            touch(self.spark, f"{self._part('outgoing', table)}/{name}")
        return [
            basename(file)
            for file in self._files("incoming", table)
            if file not in already_staged
        ]

    def switch(self, priority_tables: Sequence[str]) -> str:
        """Commit the staged changes one table at a time, starting with ``priority_tables``. Return the
        folder where the old files are archived."""
        incoming_folder = f"{self.work_folder}/incoming"
        make_folder(self.spark, incoming_folder)
        touch(self.spark, f"{self.work_folder}/_READY")
        staged_tables = {
            f"{self.folder}/{basename(path)}"
            for path in list_data_files(self.spark, incoming_folder)
        }
        for table in [
            *(path for path in priority_tables if path in staged_tables),
            *sorted(staged_tables.difference(priority_tables)),
        ]:
            make_folder(self.spark, table)
            for file in self._files("incoming", table):
                move_into(self.spark, file, table)
            make_folder(self.spark, self._part("replaced", table))
            for name in map(basename, self._files("outgoing", table)):
                if exists(self.spark, f"{table}/{name}"):
                    move_into(
                        self.spark, f"{table}/{name}", self._part("replaced", table)
                    )
        make_folder(self.spark, f"{self.folder}/{_COMPLETED_FOLDER}")
        move_into(self.spark, self.work_folder, f"{self.folder}/{_COMPLETED_FOLDER}")
        return f"{self.folder}/{_COMPLETED_FOLDER}/{self.name}"

    def _part(self, kind: str, table: str) -> str:
        return f"{self.work_folder}/{kind}/{basename(table)}"

    def _files(self, kind: str, table: str) -> Iterable[str]:
        return (
            list_data_files(self.spark, self._part(kind, table))
            if exists(self.spark, self._part(kind, table))
            else []
        )


def finish_swaps(spark: SparkSession, folder: str, tables: Sequence[str]) -> None:
    """Complete any swap interrupted during its commit. A swap interrupted earlier has not modified any table."""
    if exists(spark, f"{folder}/{_IN_PROGRESS_FOLDER}"):
        for path in list_data_files(spark, f"{folder}/{_IN_PROGRESS_FOLDER}"):
            if exists(spark, f"{path}/_READY"):
                Swap(spark, folder, basename(path)).switch(tables)


def with_file_name(table: DataFrame) -> DataFrame:
    """Add the source file name as ``stored_file`` to a DataFrame read directly from Parquet."""
    return table.selectExpr("*", "_metadata.file_name AS stored_file")


def collect_file_names(rows: DataFrame) -> list[str]:
    """Collect the distinct source file names of rows produced by ``with_file_name``."""
    return [
        unquote(row.stored_file)
        for row in rows.select("stored_file").distinct().collect()
        if row.stored_file
    ]


def read_files(
    spark: SparkSession, table: str, names: Sequence[str], schema: Schema
) -> DataFrame:
    """Read the named files of a table. The table must be a folder, not a single file."""
    if basename(table) in names:
        raise ValueError(
            f"{table} is a single file; only a table that is a folder can have files exchanged"
        )
    paths = [escape_glob(f"{table}/{name}") for name in names]
    return (
        spark.read.schema(to_ddl(schema)).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )
