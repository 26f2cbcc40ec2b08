"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tillflow.llm.frames import (
    cache_per_worker,
    struct_array,
    sanitize_text,
    with_arrow_columns,
)
from tillflow.llm.words import list_array

# Pre-tokenization pattern the rank files were trained with; each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15

# Unicode White_Space characters, matching tiktoken's definition of \s.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Matches a character that always ends a SPLIT_PATTERN match, regardless of the preceding text: non-whitespace
# followed by whitespace, or a Latin letter, digit, kana or ideograph followed by punctuation.
_CHUNK_BOUNDARY = re.compile(
    rf"[^{_SPACE}](?=[{_SPACE}])|[A-Za-z0-9\u3041-\u3096\u4e00-\u9fa5](?=[!-/:-@\[-`{{-~\u3001\u3002\uff0c])"
)
_SPACES = re.compile(f"[{_SPACE}]*")


class ByteEncoder:
    """Chunked encoder that matches tiktoken's full-text output but holds only one chunk's ids as Python objects."""

    def __init__(self, rank_file: bytes, chunk_chars: int = CHUNK_CHARS):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._splitting = tiktoken.Encoding(
            "split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        # BPE merges within a whitespace run only look up tokens made of whitespace bytes.
        whitespace_bytes = "".join(
            _SPACES.findall("".join(map(chr, range(0x3001))))
        ).encode()
        whitespace_ranks = {
            token: rank
            for token, rank in ranks.items()
            if not token.strip(whitespace_bytes)
        }
        self._blank = tiktoken.Encoding(
            "blank", pat_str=r"\s+", mergeable_ranks=whitespace_ranks, special_tokens={}
        )
        self._chunk_chars = chunk_chars

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate(
            [np.array(ids, np.int32) for ids in self._encode_chunks(text)]
        )

    def decode(self, ids: list[int]) -> bytes | None:
        try:
            return self._splitting.decode_bytes(ids)
        except (KeyError, OverflowError):
            return None

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self.encode(text) for text in texts.to_pylist()]
        return list_array(
            np.array([len(ids) for ids in encoded]), np.concatenate(encoded)
        )

    def decode_all(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values.fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        return pa.array(
            [self.decode(ids[start:end].tolist()) for start, end in pairwise(offsets)],
            pa.binary(),
        )

    def _encode_chunks(self, text: str) -> Iterator[list[int]]:
        start = 0
        while len(text) - start > self._chunk_chars:
            whitespace_end = _SPACES.match(text, start).end()
            if whitespace_end - start > 1:
                # A very long whitespace run would overflow the stack in the split pattern's lookahead. The run is a
                # single match, excluding its last character if more text follows.
                end = whitespace_end - (whitespace_end < len(text))
                yield self._blank.encode_ordinary(text[start:end])
            else:
                end = self._chunk_end(text, start)
                yield self._splitting.encode_ordinary(text[start:end])
            start = end
        yield self._splitting.encode_ordinary(text[start:])

    def _chunk_end(self, text: str, start: int) -> int:
        """Return the first safe split offset after the chunk's last non-whitespace character."""
        chunk = text[start : start + self._chunk_chars]
        trimmed_length = len(chunk) - _SPACES.match(chunk[::-1]).end()
        boundary = _CHUNK_BOUNDARY.search(text, start + max(trimmed_length - 1, 0))
        return boundary.end() if boundary else len(text)


def encode_texts(
    docs: DataFrame, rank_file: bytes, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, without special tokens. Null or empty text gives an empty array.

    Texts longer than ``chunk_chars`` are encoded in chunks, split only at boundaries that no token can span.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, ByteEncoder, rank_file, chunk_chars
    )

    def encode(texts: pa.Array) -> pa.Array:
        return struct_array(ids=get_encoder().encode_all(texts))

    return with_arrow_columns(docs, encode, "ids array<int>", sanitize_text())


def decode_ids(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Decode ``ids`` into ``decoded``, which is binary because a slice of token ids may start or end mid-character.

    A null ``ids`` array decodes to empty bytes. The result is null if any id is null or out of vocabulary.
    """
    get_encoder = cache_per_worker(docs.sparkSession, ByteEncoder, rank_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return struct_array(decoded=get_encoder().decode_all(id_lists))

    return with_arrow_columns(docs, decode, "decoded binary", "ids")


def encode_and_decode(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` for round-trip checks, using one Python worker per task, not two."""
    get_encoder = cache_per_worker(docs.sparkSession, ByteEncoder, rank_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode_all(texts)
        return struct_array(ids=ids, decoded=get_encoder().decode_all(ids))

    return with_arrow_columns(
        docs, round_trip, "ids array<int>, decoded binary", sanitize_text()
    )
