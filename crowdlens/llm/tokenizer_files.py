"""Locate and read vocabulary files for public tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at `path`, or `default_name` in the TOKENIZER_DIR directory if no path is given.

    Only the process that builds the query reads the file; the vocabulary is serialized to the tasks.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()
