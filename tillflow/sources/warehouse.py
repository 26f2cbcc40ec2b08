"""The warehouse tables that loads write to."""

import secrets
from collections import Counter
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.execution import run_concurrently
from tillflow.schemas import (
    DETAIL_KEY,
    DETAILS_SCHEMA,
    HEADER_KEY,
    HEADERS_SCHEMA,
    KEY_CLAIMS_SCHEMA,
    QUARANTINE_SCHEMA,
    STORES_SCHEMA,
    Schema,
)
from tillflow.sources.storage import exists
from tillflow.sources.swaps import finish_swaps
from tillflow.sources.tables import (
    create_empty_df,
    read_if_exists,
    save,
    overwrite_partitions,
    table_path,
)

# The date of the delivery that added a row; null for rows from any other source.
PROVENANCE_SCHEMA = {"loaded_on": "date"}
RUN_LOG_SCHEMA = {
    "delivery_date": "date",
    "feed_rows": "bigint",
    "status": "string",
    "headers_added": "bigint",
    "details_added": "bigint",
}
# Run log statuses written by a rollback: UNDONE for the loads it reverted, TAKEN_BACK for the delivery it blocks.
UNDONE = "undone"
TAKEN_BACK = "taken_back"
ERASURE_LOG_SCHEMA = {
    "cutoff": "date",
    "customers_erased": "bigint",
    "rows_erased": "bigint",
}
AUXILIARY_TABLE_SCHEMAS = {
    "run_log": RUN_LOG_SCHEMA,
    "erasure_log": ERASURE_LOG_SCHEMA,
    "stores": STORES_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "key_claims": KEY_CLAIMS_SCHEMA,
}

_PER_DELIVERY_TABLES = ("quarantine", "key_claims")


@dataclass(frozen=True)
class Table:
    """An append-only Parquet table with a fixed schema."""

    spark: SparkSession
    path: str
    schema: Schema

    def create(self) -> None:
        """Create an empty table with this schema if it does not exist."""
        if not exists(self.spark, self.path):
            create_empty_df(self.spark, self.schema).write.mode("ignore").parquet(
                self.path
            )

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        return read_if_exists(self.spark, self.path, self.schema)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name. Only the provenance column is optional."""
        missing_columns = PROVENANCE_SCHEMA.keys() - set(df.columns)
        cast_exprs = [
            f"CAST({'NULL' if name in missing_columns else name} AS {dtype}) AS {name}"
            for name, dtype in self.schema.items()
        ]
        # Use a random attempt ID: a commit includes all finished tasks with its ID, even those left by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31 - 1) + 1
        }
        df.selectExpr(*cast_exprs).write.options(**attempt_options).mode(
            "append"
        ).parquet(self.path)


class Warehouse:
    """The header, detail and auxiliary tables in one folder. Supports only one writer at a time.

    The folder uses the standard data folder layout, so every report can run on it directly.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.headers = Table(
            spark,
            table_path(folder, "stored_transactions"),
            {**HEADERS_SCHEMA, **PROVENANCE_SCHEMA},
        )
        self.details = Table(
            spark,
            table_path(folder, "stored_details"),
            {**DETAILS_SCHEMA, **PROVENANCE_SCHEMA},
        )
        self.run_log = Table(spark, table_path(folder, "run_log"), RUN_LOG_SCHEMA)

    def create(self) -> None:
        """Create the header and detail tables if they do not exist, and complete any interrupted file swaps."""
        run_concurrently(self.spark, self.headers.create, self.details.create)
        self.finish_swaps()

    def finish_swaps(self) -> None:
        """Complete any merge, erasure or rollback that was interrupted while swapping files."""
        finish_swaps(self.spark, self.folder, self.in_writing_order)

    def days_logged(self, *statuses: str) -> Counter[date]:
        """Count the run log entries with any of the given statuses, per delivery date."""
        log_df = self.run_log.read()
        return Counter(
            row.delivery_date
            for row in log_df.filter(log_df.status.isin(*statuses)).collect()
        )

    @property
    def in_writing_order(self) -> list[str]:
        """The two table paths in write order: details first, since a header marks its transaction as complete."""
        return [self.details.path, self.headers.path]

    def require_unused(self) -> None:
        """Raise a ValueError if the folder already contains a warehouse table, which a new version would overwrite."""
        paths = [
            self.headers.path,
            self.details.path,
            *(table_path(self.folder, name) for name in AUXILIARY_TABLE_SCHEMAS),
        ]
        if existing_paths := [path for path in paths if exists(self.spark, path)]:
            raise ValueError(
                f"{existing_paths[0]} exists already; choose another folder"
            )

    def is_empty(self) -> bool:
        """Return whether there are no headers and no details, including orphans from an interrupted load."""
        return self.headers.read().isEmpty() and self.details.read().isEmpty()

    def append(self, headers: DataFrame, details: DataFrame) -> None:
        """Append complete transactions.

        There is no atomic commit across two tables, so details are written first and the header acts as the
        commit marker. After a failure between the writes, the transaction still counts as new and the next
        load adds its missing rows. Neither input's lineage may depend on these tables; stage the inputs first.
        """
        self.details.append(details)
        self.headers.append(headers)

    def copy_to(self, folder: str) -> "Warehouse":
        """Copy the headers and details to a new warehouse, for runs that must not modify this one."""
        return self._written_to(folder, self.headers.read(), self.details.read())

    def compact_to(self, folder: str) -> "Warehouse":
        """Write a compacted version of the warehouse to a new folder, with headers and details sorted by key.

        Daily appends leave many small files with overlapping key ranges. After compaction, a load's key lookup
        can skip all Parquet row groups outside its key range.
        """
        self.finish_swaps()
        headers = self.headers.read().orderBy(HEADER_KEY)
        details = self.details.read().orderBy(DETAIL_KEY)
        compacted = self._written_to(folder, headers, details)
        self.carry_side_tables_to(folder)
        return compacted

    def carry_side_tables_to(self, folder: str) -> None:
        """Copy any existing auxiliary tables, which loads and reports depend on, to a new warehouse version."""
        for name, schema in AUXILIARY_TABLE_SCHEMAS.items():
            if not exists(self.spark, table_path(self.folder, name)):
                continue
            if name in _PER_DELIVERY_TABLES:
                overwrite_partitions(
                    self.side_table(name), folder, name, "delivery_date"
                )
            else:
                save(self.side_table(name), folder, name)

    def side_table(self, name: str) -> DataFrame:
        """Read a table listed in ``AUXILIARY_TABLE_SCHEMAS``, or return an empty DataFrame if it does not exist."""
        return read_if_exists(
            self.spark, table_path(self.folder, name), AUXILIARY_TABLE_SCHEMAS[name]
        )

    def _written_to(
        self, folder: str, headers: DataFrame, details: DataFrame
    ) -> "Warehouse":
        target = Warehouse(self.spark, folder)
        target.require_unused()
        run_concurrently(
            self.spark,
            lambda: headers.write.parquet(target.headers.path),
            lambda: details.write.parquet(target.details.path),
        )
        return target
