"""Utilities for locating and reading public tokenizer definitions."""

import os
from pathlib import Path


def read_tokenizer_definition(filename: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON file from `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`.

    Operators send the contents to the executors, so the file is only needed on the driver.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
