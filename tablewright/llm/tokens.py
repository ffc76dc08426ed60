"""Token ids of whole texts from public vocabulary files."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def default_folder() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


@functools.lru_cache(maxsize=1)
def encoder(folder: str) -> tiktoken.Encoding:
    """The 50,257-entry byte-level vocabulary, loaded once in each Python worker."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@functools.lru_cache(maxsize=1)
def patient_encoder(folder: str) -> Tokenizer:
    """The same vocabulary in a slower library, which splits runs of any length."""
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode(folder: str, text: str) -> np.ndarray:
    """Ids of a text; the end-of-text marker written in it is one token."""
    try:
        return encoder(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # about a million white space characters in a row
        return np.array(patient_encoder(folder).encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=1)
def token_bytes(folder: str) -> np.ndarray:
    """How many bytes of text each id stands for."""
    known = encoder(folder)
    return np.array([len(known.decode_single_token_bytes(i)) for i in range(known.n_vocab)])
