"""Token ids of texts, from a public tokenizer's file."""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level vocabularies of this family cut a text before merging: the public split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER_FILE = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The path of the default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@functools.lru_cache(maxsize=4)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids; a special token's string gets that token's id, as the library gives it.

    Plain byte-level vocabularies run on the faster of the two installed
    engines, which gives the same ids; any other file runs on its own library.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = spec["pre_tokenizer"] or {}
    if spec["normalizer"] is None and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]:
        letters, special = _byte_of_letter(), {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {
            bytes(letters[letter] for letter in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        fast = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        return lambda text: np.array(fast.encode(text, allowed_special="all"), dtype="<u4")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")
