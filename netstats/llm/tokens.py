"""Byte-level BPE ids for documents, from a tokenizer file.

The vocabulary comes from a ``tokenizers`` JSON file. Encoding runs on the
``tiktoken`` engine, which gives the same ids several times faster; the loader
checks that the file's merge order is the id order that engine relies on.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

DEFAULT_FILE = "byte_bpe_50k.json"

# How byte-level BPE splits text into words before merging bytes.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
                 r"|\s++$|\s+(?!\S)|\s")

# White space of this length before a word is split off by hand, since the
# pattern would run out of stack on some hundred thousand characters.
LONG_SPACE = 1 << 16
_SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
_BEFORE_WORD = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}+(?=.)", re.DOTALL)


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default file in the folder named by ``TOKENIZER_DIR``.

    Called inside tasks, so that each machine uses its own setting.
    """
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the file's tokens."""
    visible = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level BPE tokenizer file, kept for the life of the process."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    if model["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = _byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i
             for token, i in model["vocab"].items() if token not in special}
    merged = [ranks[bytes(alphabet[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))]
              for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path} does not number its tokens in merge order")
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Ids of a whole text as a uint32 array; special tokens written in it count as such."""
    text = text or ""
    parts, start = [], 0
    for space in _BEFORE_WORD.finditer(text) if len(text) > LONG_SPACE else ():
        # The last white space of a run goes with the word behind it, but not with a special token.
        if not text.startswith(tuple(encoding.special_tokens_set), space.end()):
            parts.append(text[start:space.end() - 1])
            start = space.end() - 1
    ids = [encoding.encode_to_numpy(part, allowed_special="all") for part in (*parts, text[start:])]
    return ids[0] if len(ids) == 1 else np.concatenate(ids)
