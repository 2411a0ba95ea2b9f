"""Locate and read tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the local file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``.

    Only the machine that submits the job needs the file, as its content is serialized with tasks.
    """
    if path is not None:
        return Path(path).read_bytes()
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to find {default_name}."
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name).read_bytes()
