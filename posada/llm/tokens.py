"""Byte-level BPE token ids from a public vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

#: How the vocabulary's tokenizer cuts a text before merging bytes.
SPLIT_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
END_OF_TEXT = "<|endoftext|>"
#: Longer texts are encoded in parts, cut before a single space, where a token always ends.
PART_CHARS = 1 << 20
_BEFORE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_vocabulary(folder: str | None = None) -> bytes:
    """The rank file ``byte_bpe_50k.tiktoken`` in ``folder``, or in the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoder for a rank file's content; built once in each Python worker."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text; the end-of-text string is one token wherever it stands."""
    if len(text) > PART_CHARS:
        cut = _BEFORE_SPACE.search(text, PART_CHARS)
        ids = []
        while cut:
            ids += encode_part(encoding, text[:cut.start()])
            text = text[cut.start():]
            cut = _BEFORE_SPACE.search(text, PART_CHARS)
        return ids + encode_part(encoding, text)
    return encode_part(encoding, text)


def encode_part(encoding: tiktoken.Encoding, text: str) -> list[int]:
    if END_OF_TEXT in text:
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)
