"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(file_name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is only needed on the driver, since operators broadcast its contents (a few megabytes).
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name).read_bytes()
