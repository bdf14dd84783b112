"""Token ids of texts, by a byte-level BPE vocabulary in a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

from gleaner.llm.caching import Cached

# How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others
    as the letters from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@Cached
def _plain(vocabulary: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(vocabulary)


@Cached
def encoder(vocabulary: str) -> tuple[Callable[[str], list[int]], type]:
    """A function from text to ids, and the narrowest integer type that holds them.

    ``tiktoken`` encodes with the file's vocabulary, several times faster than
    ``tokenizers`` and with equal ids. It refuses a few texts, such as those with
    very long runs of white space; ``tokenizers`` encodes these."""
    import tiktoken

    with open(vocabulary, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    letters = _bytes_of_letters()
    ranks = {bytes(letters[c] for c in token): number
             for token, number in model["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except BaseException as error:  # a panic of the extension isn't an Exception
            if isinstance(error, (KeyboardInterrupt, SystemExit, MemoryError)):
                raise
            return _plain(vocabulary).encode(text, add_special_tokens=False).ids

    largest = max(*ranks.values(), *special.values())
    return encode, np.uint16 if largest < 1 << 16 else np.uint32
