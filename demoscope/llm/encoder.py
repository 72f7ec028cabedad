"""A byte-level BPE tokenizer read from its vocabulary files."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern that belongs to the vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

RANKS, DEFINITION = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}

# The faster library runs out of stack on longer runs of white space.
_LONGEST_RUN = 100_000
_LONG_RUN = re.compile(rf"(?<!\s)\s{{{_LONGEST_RUN}}}")


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, else ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


class Encoder:
    """Token ids of whole texts of any length."""

    def __init__(self, folder: str):
        self._folder = folder
        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(
            "byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)
        self.byte_lengths = np.zeros(max(SPECIAL.values()) + 1, dtype=np.int64)
        for token, rank in [*ranks.items(), *SPECIAL.items()]:
            self.byte_lengths[rank] = len(token)

    @cached_property
    def _definition(self) -> Tokenizer:
        return Tokenizer.from_file(os.path.join(self._folder, DEFINITION))

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of ``text``; with ``special`` the string of a special token is that token, else plain text."""
        if len(text) >= _LONGEST_RUN and _LONG_RUN.search(text):
            self._definition.encode_special_tokens = not special
            ids = self._definition.encode(text, add_special_tokens=False).ids
        elif special:
            ids = self._encoding.encode(text, allowed_special="all")
        else:
            ids = self._encoding.encode_ordinary(text)
        return np.array(ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def encoder(folder: str) -> Encoder:
    """The encoder of a vocabulary folder, loaded once per Python process."""
    return Encoder(folder)
