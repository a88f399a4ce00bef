"""Load tokenizer files. The driver reads and broadcasts their contents, so executors need no local copy."""

import os
from pathlib import Path


def read_tokenizer(name: str, tokenizer_dir: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
