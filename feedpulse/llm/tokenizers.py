"""Tokenizing many texts whose words mostly repeat: every different word is
tokenized once and remembered, within bounded memory."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

# Spark's tasks run side by side already; threads in each would only take memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: Different words that a worker remembers before it starts afresh.
REMEMBERED = 1_000_000

#: White space other than a space that stands next to one, and such that few programs know.
_ODD_SPACE = re.compile(r"[^\S ](?:(?= )|(?<= .)|(?<=[\x1c-\x1f\x85]))", re.DOTALL)


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer from its .json file, to be sent to tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition, without truncation and padding."""
    made = Tokenizer.from_str(definition)
    made.no_truncation()
    made.no_padding()
    return made


def special_strings(definition: str) -> list[str]:
    return [t.content for t in tokenizer(definition).get_added_tokens_decoder().values()]


def evenly_spaced(text: str) -> bool:
    """Whether cutting the text at spaces gives its words, none empty."""
    return not (text[:1] == " " or text[-1:] == " " or "  " in text or _ODD_SPACE.search(text))


class Memory(dict):
    """Results by word.  ``learn`` finds those of a whole set of new words."""

    def __init__(self, find: Callable[[list[str]], list]):
        super().__init__()
        self._find = find

    def learn(self, words: set[str]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        new = [w for w in words if w not in self]
        self.update(zip(new, self._find(new)))
