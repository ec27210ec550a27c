"""Token ids of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: The one token of the vocabulary that is no merge of bytes.
SPECIAL = {"<|endoftext|>": 50256}


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once by each worker process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a text as unsigned 32-bit numbers; where the text spells the special token, it has that token's id."""
    if not text:
        return np.zeros(0, "<u4")
    return encoding(path).encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
