"""Byte-level BPE token ids inside Spark tasks, from a tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary: printable bytes stand for
    themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def encoder(definition: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its token ids, for the JSON text of a byte-level BPE tokenizer.

    The ids are those of the ``tokenizers`` library without added special tokens; ``tiktoken``
    computes them several times faster. Texts it refuses (such as enormous runs of blanks)
    go to ``tokenizers`` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    parsed = json.loads(definition)
    letters = _bytes_of_letters()
    special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
    ranks = {bytes(letters[c] for c in word): i for word, i in parsed["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    exact = Tokenizer.from_str(definition)

    def encode(text: str) -> np.ndarray:
        try:
            return np.array(fast.encode(text, allowed_special="all"), "<u4")
        except (ValueError, RuntimeError):
            return np.array(exact.encode(text, add_special_tokens=False).ids, "<u4")

    return encode
