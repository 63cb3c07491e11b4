"""Token ids of texts, by the byte-level BPE vocabulary of a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import numpy as np

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0  # closes every document


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer file's text, to ship to the workers; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The printable letter that such vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids as ``uint32``, without special tokens added.

    In this vocabulary a token's id is also its merge rank, which lets ``tiktoken`` do the work several
    times faster than ``tokenizers``, with equal ids. Special tokens written out in a text count as
    themselves, as they do there.
    """
    import tiktoken
    spec = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in spec["added_tokens"] if t["special"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(encoding.encode(text, allowed_special="all"), np.uint32)
        return np.array(encoding.encode_ordinary(text), np.uint32)

    return encode
