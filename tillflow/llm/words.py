"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

import numpy as np
import pyarrow as pa
import xxhash

# Lookup tables marking which byte values are part of a word.
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """The flattened words of a batch of texts. Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]`` (exclusive),
    and word ``j`` is ``data[starts[j]:ends[j]]``."""

    def __init__(self, data: bytes, text_offsets: np.ndarray, word_byte_table: bytes):
        in_word = np.frombuffer(data.translate(word_byte_table), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        self.data = data
        self.text_offsets = text_offsets
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def verbatim(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalization."""
        return cls(*_utf8_buffers(texts), _NOT_SPACE)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII only."""
        data, offsets = _utf8_buffers(texts)
        return cls(data.lower(), offsets, _ALPHANUMERIC)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def room(self) -> np.ndarray:
        """Return the number of words remaining in each word's text, including the word itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices`` as strings, or all words by default."""
        offsets = np.zeros(2 * len(self) + 1, np.int32)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        gaps_and_words = pa.StringArray.from_buffers(
            2 * len(self), pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        return gaps_and_words.take(
            2 * (np.arange(len(self)) if indices is None else indices) + 1
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            lengths.view(np.uint64) * _GOLDEN_GAMMA
            ^ chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ chunks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            pending = pending[remaining_bytes > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def shingles(self, size: int) -> np.ndarray:
        """Return a signed 64-bit hash of the ``size``-word shingle starting at each word, truncated at text ends."""
        hashes = self.hashes()
        combined = hashes.copy()
        for shift in range(1, min(size, len(self))):
            hashes *= _GOLDEN_GAMMA
            shifted = hashes[shift:].copy()
            cross_boundary = (self.bounds[1:, None] - np.arange(1, shift + 1)).ravel()
            shifted[
                cross_boundary[(cross_boundary >= 0) & (cross_boundary < len(shifted))]
            ] = 0
            combined[:-shift] += shifted
        return mix64(combined).view(np.int64)

    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return postings as arrays of signed word hash, text index and term frequency, sorted by hash."""
        return count_pairs(self.hashes().view(np.int64), self.owners())


def count_pairs(
    keys: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (key, document index) pairs and their counts. ``doc_indices`` must be ascending."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    doc_indices = doc_indices[order]
    starts, counts = find_runs(keys, doc_indices)
    return keys[starts], doc_indices[starts], counts.astype(np.int32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = values ^ values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements that are equal on all keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def binary_array(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Split ``values`` into slices of the given lengths, each packed as raw bytes that are opaque to Spark."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack_binary_array(
    packed: pa.BinaryArray | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Unpack the output of ``binary_array`` into a flat array of ``dtype``."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(packed) + 1, 4 * packed.offset)
    return np.frombuffer(data[offsets[0] : offsets[-1]], dtype)


def _utf8_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return b"", np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
