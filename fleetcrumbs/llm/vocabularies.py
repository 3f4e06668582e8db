"""Where tokenizer vocabularies lie."""

from __future__ import annotations

import os


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names.

    Tasks call this themselves, so every machine may keep its vocabularies in its own place.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
