"""Parquet tables with idempotent writes, keyed by batch ID.

Batch ``n`` is stored in ``batch=n`` and becomes visible only once its commit marker exists. Readers therefore
never see partial writes, and writes never modify earlier batches. Markers are grouped into folders of 1,000
batches and read newest first, so folders that precede the latest snapshot are never listed.

Appends use tiered compaction: every 32 batches are copied into one folder under ``_folds``, every 32 of those into
another, and so on. Both read and write amplification grow logarithmically with the number of batches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import inf
from posixpath import basename
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from tillflow.schemas import Schema, to_ddl
from tillflow.sources.storage import list_data_files, exists, touch, prepare_output_path
from tillflow.sources.tables import create_empty_df

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
# Followed by the first compacted batch ID. Sorts after the last batch's own marker, so readers see it first.
_COMPACTION_PREFIX = "fold-from-"


class _BatchRange(NamedTuple):
    """A data folder covering batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    folder: str


@dataclass(frozen=True)
class BatchedTable:
    """A table made up of all committed batches from the latest snapshot onward."""

    spark: SparkSession
    path: str
    schema: Schema
    fold_after: int = field(default=32, kw_only=True)

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return next((batch_range.last + 1 for batch_range in self._live_parts()), 0)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` as batch ``batch_id``, unless that batch is already committed."""
        self._write(rows, batch_id, _CHANGES)
        self._fold(batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as a full snapshot at ``batch_id``, unless that batch is already committed."""
        self._write(rows, batch_id, _SNAPSHOT)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``."""
        return self._read(
            [batch_range.folder for batch_range in self._live_parts(before)]
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._read([f"batch={batch_id}"])

    def _write(self, rows: DataFrame, batch_id: int, marker: str) -> None:
        writer = rows.select(*self.schema).write.mode("append")
        if any(
            exists(self.spark, self._marker(batch_id, marker_type))
            for marker_type in (_CHANGES, _SNAPSHOT)
        ):
            # A replayed micro-batch must still be computed, or the stream wouldn't save its state.
            writer.format("noop").save()
        else:
            writer.parquet(
                prepare_output_path(self.spark, self.path, f"batch={batch_id}")
            )
            touch(self.spark, self._marker(batch_id, marker))

    def _fold(self, batch_id: int) -> None:
        """Compact the longest aligned batch range that ends at ``batch_id`` and whose size is a power of ``fold_after``.

        This is only an optimization. If an interruption or skipped batch ID prevents it, the next tier covers the range.
        """
        range_size = 1
        while (
            self.fold_after > 1 and (batch_id + 1) % (range_size * self.fold_after) == 0
        ):
            range_size *= self.fold_after
        if range_size == 1:
            return
        batch_ranges = [
            batch_range
            for batch_range in self._live_parts(batch_id + 1)
            if batch_range.last > batch_id - range_size
        ]
        if len(batch_ranges) > 1:
            rows = self._read(
                [batch_range.folder for batch_range in batch_ranges]
            ).hint("rebalance")
            rows.write.parquet(
                prepare_output_path(self.spark, self.path, f"_folds/{batch_id}")
            )
            touch(
                self.spark,
                self._marker(batch_id, f"{_COMPACTION_PREFIX}{batch_ranges[-1].first}"),
            )

    def _marker(self, batch_id: int, marker_type: str) -> str:
        return (
            f"{self.path}/_complete/{batch_id // 1000:09}/{batch_id:012}.{marker_type}"
        )

    def _live_parts(self, before: int | None = None) -> Iterator[_BatchRange]:
        """Yield the batch ranges that make up the table, newest first."""
        marker_root = f"{self.path}/_complete"
        covered_from = inf if before is None else before
        for marker_folder in (
            sorted(list_data_files(self.spark, marker_root), reverse=True)
            if exists(self.spark, marker_root)
            else []
        ):
            if int(basename(marker_folder)) * 1000 < covered_from:
                for batch_range in map(
                    _parse_commit_marker,
                    sorted(list_data_files(self.spark, marker_folder), reverse=True),
                ):
                    if batch_range.last < covered_from:
                        covered_from = batch_range.first
                        yield batch_range

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )


def _parse_commit_marker(marker: str) -> _BatchRange:
    batch_id_str, marker_type = basename(marker).split(".")
    batch_id = int(batch_id_str)
    if marker_type.startswith(_COMPACTION_PREFIX):
        return _BatchRange(
            int(marker_type.removeprefix(_COMPACTION_PREFIX)),
            batch_id,
            f"_folds/{batch_id}",
        )
    return _BatchRange(
        0 if marker_type == _SNAPSHOT else batch_id, batch_id, f"batch={batch_id}"
    )


@dataclass(frozen=True)
class KeyedTable(BatchedTable):
    """A merge-on-read batched table. Reads return the latest row per key, so upserts write only changed rows.

    Once ``snapshot_after`` batches have accumulated, the next upsert compacts them into a snapshot to keep
    read cost bounded.
    """

    key: Sequence[str]
    snapshot_after: int = 32

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` as batch ``batch_id``. The input must have at most one row per key."""
        previous_ranges = list(self._live_parts(batch_id))
        if len(previous_ranges) < self.snapshot_after:
            self.append(rows, batch_id)
        else:
            changes = rows.select(*self.schema, lit(batch_id).alias("batch"))
            self.replace(
                self._latest(changes.unionByName(self._read_numbered(previous_ranges))),
                batch_id,
            )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to batches prior to ``before``."""
        batch_ranges = list(self._live_parts(before))
        rows = self._read_numbered(batch_ranges)
        return self._latest(rows) if len(batch_ranges) > 1 else rows.drop("batch")

    def _fold(self, batch_id: int) -> None:
        """Skip tiered compaction, which would lose the version order per key. Snapshots are used instead."""

    def _read_numbered(self, batch_ranges: list[_BatchRange]) -> DataFrame:
        schema = {**self.schema, "batch": "bigint"}
        if not batch_ranges:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{batch_range.folder}" for batch_range in batch_ranges)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in self.schema if name not in self.key))
        latest = rows.groupBy(*self.key).agg(
            max_by(value_struct, "batch").alias("latest")
        )
        return latest.select(*self.key, "latest.*").select(*self.schema)
