"""Tokenization with the ``tokenizers`` library, with a per-word cache to avoid re-encoding repeated words."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillflow.llm.words import Words

# About 100 MB per Python worker. Frequent words appear early, so the cache has no eviction.
MAX_CACHED_WORDS = 700_000
# Longer words rarely repeat, and in scripts without spaces a single word may be an entire text.
MAX_CACHED_WORD_BYTES = 48

_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 CAF\u00c9S - and \u6771\u4eac .\r\n"
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 200


class WordEncoder:
    """Serializes texts as token ids followed by an EOS id, without adding any other special tokens.

    Special token strings in the input are treated as plain text. If the tokenizer discards whitespace, each distinct
    word is encoded once and a text's ids are the concatenation of its words' ids. Otherwise texts are encoded whole.
    """

    def __init__(self, tokenizer_bytes: bytes, eos_id: int):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_bytes = (
            2 if max(eos_id, *self._tokenizer.get_vocab().values()) < 1 << 16 else 4
        )
        self._end = np.array(eos_id, f"<u{self.id_bytes}").tobytes()
        self._drops_space = self._encode(_PROBE_TEXT).tobytes() == b"".join(
            map(self._encode, _PROBE_TEXT.split())
        )
        self._separator = self._encode(_SEPARATOR)
        self._known: dict[bytes, bytes] = {}

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids as little-endian unsigned integers of ``id_bytes`` bytes."""
        if not self._drops_space:
            return [
                self._encode(text).tobytes() + self._end for text in texts.to_pylist()
            ]
        words = Words.verbatim(texts)
        dict_encoded = pc.dictionary_encode(words.strings().cast(pa.binary()))
        records = pa.array(
            self._look_up(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.binary(),
        )
        records_by_text = pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), records.take(dict_encoded.indices)
        )
        return [
            record + self._end
            for record in pc.binary_join(records_by_text, b"").to_pylist()
        ]

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        records = list(map(self._known.get, words))
        cache_misses = [i for i, record in enumerate(records) if record is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            new_words = [words[i] for i in indices]
            new_records = self._encode_each(new_words)
            if len(self._known) < MAX_CACHED_WORDS:
                self._known.update(
                    pair
                    for pair in zip(new_words, new_records)
                    if len(pair[0]) <= MAX_CACHED_WORD_BYTES
                )
            for i, record in zip(indices, new_records):
                records[i] = record
        return records

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        """Encode words in one separator-delimited call where possible, which costs half as much as a call per word."""
        if len(self._separator) == 1:
            token_ids = self._encode(f" {_SEPARATOR} ".encode().join(words).decode())
            sep_offsets = (
                np.flatnonzero(token_ids == self._separator) * self.id_bytes
            ).tolist()
            if len(sep_offsets) == len(words) - 1:
                buffer = token_ids.tobytes()
                sep_size = self.id_bytes
                return [
                    buffer[start + sep_size : end]
                    for start, end in zip(
                        [-sep_size, *sep_offsets], [*sep_offsets, len(buffer)]
                    )
                ]
        return [self._encode(word.decode()).tobytes() for word in words]

    def _encode(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, f"<u{self.id_bytes}")
