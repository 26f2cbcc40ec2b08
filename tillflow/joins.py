"""Broadcast and salted joins that tolerate arbitrary key skew on the large side.

AQE splits a skewed partition only if it is hundreds of megabytes, both sides come directly from a shuffle, and
the next operator doesn't reuse the join's partitioning. Most joins here don't qualify, so they don't rely on it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillflow.execution import materialize_with_metrics, get_parallelism

# Session config keys and defaults for the row and byte thresholds for broadcasting a lookup table.
BROADCAST_ROWS_CONF_KEY = "spark.tillflow.broadcastRows"
MAX_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES_CONF_KEY = "spark.tillflow.broadcastBytes"
MAX_BROADCAST_BYTES = 32 << 20

_SALT_BUCKETS_PER_TASK = 4
_SAMPLE_FRACTION = 0.01
# Fixed size of each field in a row, excluding variable-length data such as strings and array elements.
_SLOT_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, bounded by ``size`` rows and ``n_bytes`` bytes in total."""

    rows: DataFrame
    size: int
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and measure its size in the same pass. Spark can't estimate an aggregate's size and
        would otherwise shuffle the large side."""
        materialized_df, metrics = materialize_with_metrics(df, **_size_metrics(df))
        return cls(materialized_df, **metrics)

    @classmethod
    def of_written(cls, df: DataFrame) -> "Lookup":
        """Create a lookup without checkpointing, for data that is already on disk and cheap to rescan."""
        return cls(df, *df.agg(*_size_metrics(df).values()).first())

    @classmethod
    def of_at_most(cls, df: DataFrame, max_rows: int) -> "Lookup":
        """Create a lookup with a known maximum row count. The data is only scanned if the row size is variable."""
        row_bytes = _estimate_size_bytes(struct("*"), df.schema)
        return (
            cls(df, max_rows, max_rows * row_bytes)
            if isinstance(row_bytes, int)
            else cls.of(df)
        )

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        conf = self.rows.sparkSession.conf
        max_rows = int(conf.get(BROADCAST_ROWS_CONF_KEY, str(MAX_BROADCAST_ROWS)))
        max_bytes = int(conf.get(BROADCAST_BYTES_CONF_KEY, str(MAX_BROADCAST_BYTES)))
        return self.size <= max_rows and self.n_bytes <= max_bytes

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy with renamed columns so that it can be joined a second time."""
        return replace(self, rows=self.rows.toDF(*names))


def join_lookup(
    df: DataFrame,
    table: DataFrame | Lookup,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``table`` with a broadcast join if the table is small enough, otherwise with a salted join.

    Supports inner joins and all left join types. The salted join needs an extra scan of the join keys of ``df``.
    """
    lookup = table if isinstance(table, Lookup) else Lookup.of(table)
    join_keys = [on] if isinstance(on, str) else list(on)
    if lookup.is_small:
        return df.join(broadcast(lookup.rows), join_keys, how)
    return salted_join(df, lookup.rows, join_keys, how)


def join_null_safe(
    df: DataFrame, lookup: Lookup, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe ``join_lookup`` by packing the join keys into a struct, where nulls compare equal."""
    join_keys = [on] if isinstance(on, str) else list(on)
    packed = replace(
        lookup,
        rows=lookup.rows.withColumn("packed_key", struct(*join_keys)).drop(*join_keys),
    )
    return join_lookup(
        df.withColumn("packed_key", struct(*join_keys)), packed, "packed_key", how
    ).drop("packed_key")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join by spreading each hot key across salt buckets and replicating its lookup rows to every bucket.

    The salt is derived from the row's source partition ID. Unlike a hash it can separate identical rows, and unlike
    a random number it is deterministic across task retries.
    """
    key_hash = xxhash64(
        *(col(key).try_cast(df.schema[key].dataType) for key in join_keys)
    )
    hot_keys_df = broadcast(_find_hot_keys(df.select(key_hash.alias("hot_hash"))))

    def add_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = side_df.join(hot_keys_df, key_hash == col("hot_hash"), "left")
        return joined_df.withColumn("salt", expr(salt_expr)).drop(
            "hot_hash", "hot_slices"
        )

    salted_df = add_salt(df, "spark_partition_id() % coalesce(hot_slices, 1)")
    replicated_df = add_salt(
        lookup_df, "explode(sequence(0, coalesce(hot_slices, 1) - 1))"
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def _find_hot_keys(hashes_df: DataFrame) -> DataFrame:
    """Return the hash and bucket count of each key that needs more than one salt bucket.

    There are always fewer hot keys than buckets. Key frequencies are estimated from a sample, which affects
    only partitioning, never the join result.
    """
    num_buckets = _SALT_BUCKETS_PER_TASK * get_parallelism(hashes_df.sparkSession)
    sample_counts_df = (
        hashes_df.sample(_SAMPLE_FRACTION, seed=0).groupBy("hot_hash").count()
    )
    counts_df, metrics = materialize_with_metrics(
        sample_counts_df, sampled=F.sum("count")
    )
    buckets_df = counts_df.selectExpr(
        "hot_hash",
        f"int(ceil(count / {metrics['sampled'] or 1} * {num_buckets})) AS hot_slices",
    )
    return buckets_df.filter("hot_slices > 1")


def _size_metrics(df: DataFrame) -> dict[str, Column]:
    return {
        "size": count("*"),
        "n_bytes": zeroifnull(F.sum(lit(_estimate_size_bytes(struct("*"), df.schema)))),
    }


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's in-memory size in bytes, as an ``int`` for fixed-width types and a ``Column`` otherwise."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            _SLOT_BYTES,
        )
    if isinstance(data_type, MapType):
        key_bytes = _estimate_size_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _estimate_size_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return 2 * _SLOT_BYTES + coalesce(element_bytes, lit(0))
    if isinstance(data_type, StringType | BinaryType):
        return _SLOT_BYTES + coalesce(octet_length(value).cast("long"), lit(0))
    return _SLOT_BYTES
