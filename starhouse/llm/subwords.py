"""Worker-side tables that remember how a tokenizer encodes short chunks of text.

Tokenizers encode the same few chunks again and again.  The tables here are
dictionaries that call the tokenizer for a chunk they have not seen and keep the
answer, so most of a text costs one dictionary lookup per chunk.  They live in the
Python worker, hold at most ``MAX_CHUNKS`` entries and start afresh when full,
which changes speed only, never a result.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: Entries that a table holds before it starts afresh.  A worker may hold the tables of several
#: operators, at up to 150 bytes an entry.
MAX_CHUNKS = 300_000

#: Longer chunks are encoded each time, so that a table's memory stays bounded.
MAX_CHUNK_LENGTH = 64

#: A space between two visible characters: byte-level tokenizers never join
#: tokens across it, so the text can be encoded piece by piece.
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a JSON file, loaded once per Python process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a Spark task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkTable(dict):
    """chunk -> ``encode(chunk)``, computed when first asked for."""

    def __init__(self, encode, ready: dict | None = None):
        super().__init__(ready or {})
        self.encode = encode
        self.ready = ready or {}

    def __missing__(self, chunk):
        value = self.encode(chunk)
        if len(chunk) <= MAX_CHUNK_LENGTH:
            if len(self) >= MAX_CHUNKS + len(self.ready):
                self.clear()
                self.update(self.ready)
            self[chunk] = value
        return value


#: How byte-level tokenizers of this family split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Up to this character all Unicode versions agree on letters, digits and spaces.
LAST_LATIN = "\u024f"


class ByteLevelEncoder:
    """Token ids of whole texts for byte-level tokenizers, chunk by chunk.

    ``ids(text)`` equals ``tokenizer.encode(text, add_special_tokens=False).ids`` for the
    tokenizer of ``path``, as an array of unsigned 32-bit integers.  ``ranks_path`` names
    the same vocabulary as merge ranks, with which plain Latin chunks are encoded several
    times faster; the tokenizer itself encodes the others.
    """

    def __init__(self, path: str, ranks_path: str):
        import tiktoken

        tokenizer = load_tokenizer(path)
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        latin = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def encode(chunk: str) -> bytes:
            if chunk and max(chunk) <= LAST_LATIN and "<|" not in chunk:
                ids = latin.encode_ordinary(chunk)
            else:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids
            return array("I", ids).tobytes()

        self.encode = encode
        self.following = ChunkTable(lambda chunk: encode(" " + chunk))

    def ids(self, text: str) -> np.ndarray:
        first, *rest = BETWEEN_WORDS.split(text)
        return np.frombuffer(self.encode(first) + b"".join(map(self.following.__getitem__, rest)), dtype="<u4")


@lru_cache(maxsize=2)
def byte_level_encoder(path: str, ranks_path: str) -> ByteLevelEncoder:
    """One encoder, with its table, per Python process and tokenizer file."""
    return ByteLevelEncoder(path, ranks_path)
