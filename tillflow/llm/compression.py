"""Zstandard compression with a shared dictionary, so that short records can be compressed individually."""

import zstandard

DICTIONARY_BYTES = 110 << 10
_MIN_SAMPLES = 16


def train_dictionary(samples: list[bytes], max_bytes: int = DICTIONARY_BYTES) -> bytes:
    """Train a dictionary of at most ``max_bytes``, falling back to the raw samples if there is too little data."""
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) <= max_bytes:
        return (b"untrained" + b"".join(samples))[:max_bytes]
    return zstandard.train_dictionary(max_bytes, samples, k=200, d=8).as_bytes()


class Codec:
    """Compresses and decompresses records, using one Zstandard frame per record."""

    def __init__(self, dictionary: bytes, level: int = 3, checksums: bool = False):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        self.compress = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=checksums, write_dict_id=False
        ).compress
        self.decompress = zstandard.ZstdDecompressor(zstd_dict).decompress
