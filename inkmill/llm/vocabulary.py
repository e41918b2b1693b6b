"""Tokenizer file loading. Files are read on the driver and broadcast, so executors need no copy."""

import os
from pathlib import Path


def read_vocabulary(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if tokenizer_dir is None:
        raise ValueError(f"name the folder of {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name).read_bytes()
