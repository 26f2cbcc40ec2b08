"""Token id storage with per-document compression for random access.

A store is a directory on any file system accessible to both Spark and PyArrow:

``dictionary-<sha256>.bin``  a zstandard dictionary trained on serialized token id arrays
``frames/*.zst``             one frame per document, holding its token ids as little-endian unsigned integers
``index/``                   Parquet, one row per document: ``doc_id``, ``file``, the frame's byte ``offset`` and
                             ``length``, ``start`` (the global token offset), ``n_tokens``, ``id_bytes`` and
                             ``dictionary_sha256``

Documents are sorted by ascending ``doc_id``, both within each file and across files in name order. Only files
referenced by the index belong to the store: each task attempt writes to a unique file, and the index is written last.
"""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from tillflow.llm.compression import Codec, train_dictionary
from tillflow.llm.frames import (
    Batches,
    map_batches,
    cache_per_worker,
    checkpoint_and_cleanup,
    sanitize_text,
)
from tillflow.llm.word_encoder import WordEncoder
from tillflow.llm.words import binary_array, list_array, lengths_to_offsets, find_runs
from tillflow.sources.storage import exists, qualify_path, make_folder

# Maximum count and size of the documents used to train the dictionary. Long documents compress well without one.
DICTIONARY_SAMPLE_SIZE = 2_000
SHORT_DOCUMENT_BYTES = 8 << 10

_READ_BYTES = 2 << 20
_LOCATION_SCHEMA = "doc_id long, file string, offset long, length long, start long, n_tokens long, id_bytes int"


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_bytes: bytes,
    eos_id: int,
    sample_size: int = DICTIONARY_SAMPLE_SIZE,
) -> None:
    """Tokenize each full ``text`` with a serialized ``tokenizers`` tokenizer, append ``eos_id``, and write a new store.

    A null or empty text is encoded as just the EOS token. Rows with a null ``doc_id`` sort first, and rows with a
    duplicate ``doc_id`` are all kept, ordered by text hash. Empty input produces a store with an empty index.
    Raises ``FileExistsError`` if ``store_dir`` already exists.
    """
    spark = docs.sparkSession
    store_dir = qualify_path(spark, store_dir)
    if exists(spark, store_dir):
        raise FileExistsError(
            f"A token store needs a new folder, and {store_dir} exists"
        )
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    get_encoder = cache_per_worker(spark, WordEncoder, tokenizer_bytes, eos_id)
    dictionary = train_dictionary(_sample_records(texts_df, get_encoder, sample_size))
    digest = hashlib.sha256(dictionary).hexdigest()
    make_folder(spark, f"{store_dir}/frames")
    with _open_output_stream(f"{store_dir}/dictionary-{digest}.bin") as file:
        file.write(dictionary)

    def write_partition(batches: Batches) -> Batches:
        return _write_frames(
            batches, store_dir, get_encoder(), Codec(dictionary, checksums=True)
        )

    # Including the source partition id lets even identical rows spread across multiple files.
    sort_keys = ["doc_id", "text_hash", "origin"]
    keyed_df = texts_df.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    locations_df = checkpoint_and_cleanup(
        map_batches(
            keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
            write_partition,
            _LOCATION_SCHEMA,
        )
    )
    # One row per file, and therefore per task.
    file_offsets_df = locations_df.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_offsets_df = file_offsets_df.selectExpr(
        "file", "sum(total) OVER (ORDER BY file) - total AS before"
    )
    index_df = locations_df.join(broadcast(file_offsets_df), "file").withColumn(
        "start", col("start") + col("before")
    )
    index_df.select(
        *locations_df.columns, lit(digest).alias("dictionary_sha256")
    ).write.parquet(f"{store_dir}/index")


def read_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store's index. Filter or join it before calling ``read_tokens`` to read a subset of the documents."""
    return spark.read.parquet(f"{store_dir}/index")


def read_tokens(index_df: DataFrame, store_dir: str, packed: bool = False) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``ids`` for the given index rows, coalescing reads of adjacent frames.

    ``ids`` is an array or, if ``packed`` is set, a buffer of little-endian 32-bit integers as data loaders expect.
    Fails on a dictionary hash mismatch or a frame checksum mismatch.
    """
    store_dir = qualify_path(index_df.sparkSession, store_dir)

    def read_partition(batches: Batches) -> Batches:
        get_codec = cache(lambda digest: Codec(_read_dictionary(store_dir, digest)))
        for frame_range in chain.from_iterable(map(_contiguous_ranges, batches)):
            yield _read_frames(
                frame_range,
                store_dir,
                get_codec(frame_range["dictionary_sha256"][0].as_py()),
                packed,
            )

    locations_df = index_df.select(
        "doc_id",
        "file",
        "offset",
        "length",
        "start",
        "n_tokens",
        "id_bytes",
        "dictionary_sha256",
    )
    # Repartition because the index is much smaller than the frames, so its input splits would limit read parallelism.
    num_files = max(1, locations_df.select("file").distinct().count())
    partitioned_df = locations_df.repartitionByRange(
        num_files, "start"
    ).sortWithinPartitions("start")
    return map_batches(
        partitioned_df,
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )


def _sample_records(
    texts_df: DataFrame, get_encoder: Callable[[], WordEncoder], sample_size: int
) -> list[bytes]:
    def serialize(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "record": pa.array(
                        get_encoder().serialize(batch["text"]), pa.binary()
                    )
                }
            )

    fraction = min(1.0, sample_size / max(1, texts_df.count()))
    sample_df = (
        texts_df.select("text")
        .sample(fraction, seed=0)
        .filter(octet_length("text") <= SHORT_DOCUMENT_BYTES)
    )
    return (
        map_batches(sample_df, serialize, "record binary")
        .toArrow()["record"]
        .to_pylist()[:sample_size]
    )


def _write_frames(
    batches: Batches, store_dir: str, encoder: WordEncoder, codec: Codec
) -> Batches:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"frames/{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex}.zst"
    bytes_written = tokens_written = 0
    with _open_output_stream(f"{store_dir}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            records = encoder.serialize(batch["text"])
            frames = [codec.compress(record) for record in records]
            file.write(b"".join(frames))
            byte_offsets = bytes_written + lengths_to_offsets(
                np.array([len(frame) for frame in frames])
            )
            token_offsets = tokens_written + lengths_to_offsets(
                np.array([len(record) // encoder.id_bytes for record in records])
            )
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                    "id_bytes": np.full(len(batch), encoder.id_bytes, np.int32),
                }
            )


def _contiguous_ranges(places: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into ranges of contiguous frames with a bounded decompressed size."""
    file_ids = pc.dictionary_encode(places["file"]).indices.to_numpy()
    gaps = (
        places["offset"].to_numpy()
        - lengths_to_offsets(places["length"].to_numpy())[:-1]
    )
    cumulative_bytes = np.cumsum(
        places["n_tokens"].to_numpy() * places["id_bytes"].to_numpy()
    )
    for start, length in zip(
        *find_runs(file_ids, gaps, cumulative_bytes // _READ_BYTES)
    ):
        yield places.slice(start, length)


def _read_frames(
    frame_range: pa.RecordBatch, store_dir: str, codec: Codec, packed: bool
) -> pa.RecordBatch:
    [first_row] = frame_range[:1].to_pylist()
    offsets = lengths_to_offsets(frame_range["length"].to_numpy()).tolist()
    with _open(f"{store_dir}/{first_row['file']}") as file:
        frames = file.read_at(offsets[-1], first_row["offset"])
    records = [
        codec.decompress(frames[start:end]) for start, end in zip(offsets, offsets[1:])
    ]
    token_ids = np.frombuffer(b"".join(records), f"<u{first_row['id_bytes']}").astype(
        "<i4"
    )
    token_counts = np.array(
        [len(record) // first_row["id_bytes"] for record in records]
    )
    ids_per_doc = (
        binary_array(token_counts, token_ids)
        if packed
        else list_array(token_counts, token_ids)
    )
    return frame_range.select(["doc_id", "start"]).append_column("ids", ids_per_doc)


def _read_dictionary(store_dir: str, digest: str) -> bytes:
    with _open(f"{store_dir}/dictionary-{digest}.bin") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(
            f"The dictionary in {store_dir} is not the one that the ids were compressed with"
        )
    return dictionary


def _open_output_stream(uri: str) -> pa.NativeFile:
    fs, path = _resolve_path(uri)
    return fs.open_output_stream(path, compression=None)


def _open(uri: str) -> pa.NativeFile:
    fs, path = _resolve_path(uri)
    return fs.open_input_file(path)


def _resolve_path(uri: str) -> tuple[FileSystem, str]:
    """Convert a scheme-qualified, unescaped Hadoop path to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), os.path.normpath(path)
    return FileSystem.from_uri(
        urlsplit(uri)._replace(scheme={"s3a": "s3"}.get(scheme, scheme)).geturl()
    )
