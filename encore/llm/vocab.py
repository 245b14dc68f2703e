"""Vocabularies of byte-level tokenizers, read from a tokenizer's JSON file.

The file is read once where the job starts and travels to the tasks in their
closures (a few MB at most), so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import cached_property


def in_tokenizer_dir(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_chars() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """A byte-pair vocabulary: token texts and ids, merges in rank order and special tokens."""

    source: str = field(repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as handle:
            return cls(handle.read())

    @cached_property
    def parsed(self) -> dict:
        return json.loads(self.source)

    @property
    def ids(self) -> dict[str, int]:
        return self.parsed["model"]["vocab"]

    @property
    def merges(self) -> list[list[str]]:
        return [m.split(" ") if isinstance(m, str) else m for m in self.parsed["model"]["merges"]]

    @property
    def word_end(self) -> str:
        return self.parsed["model"]["end_of_word_suffix"] or ""

    @property
    def special(self) -> dict[str, int]:
        return {t["content"]: t["id"] for t in self.parsed["added_tokens"]}

    def __getstate__(self) -> dict:
        return {"source": self.source}

    def __setstate__(self, state: dict) -> None:
        object.__setattr__(self, "source", state["source"])
