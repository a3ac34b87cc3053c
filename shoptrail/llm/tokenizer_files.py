"""Locate and read vocabulary files. They only need to exist on the machine submitting the job."""

import os
from pathlib import Path

# Vocabularies are broadcast to the executors. Publicly available ones are under 40 MB.
MAX_FILE_BYTES = 128 << 20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(directory) / filename)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES:,} bytes")
    return Path(path).read_bytes()
