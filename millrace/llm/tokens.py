"""Tokenize text with a byte-level BPE vocabulary stored in the ``tokenizers`` file format."""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex, and the bytes that the vocabulary does not remap.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_TOKEN_BOUNDARY = re.compile(r"(?<=[!-~])[ \n]")
_CHUNK_CHARS = 8192


def get_vocabulary_path(
    name: str = "byte_bpe_50k.json", folder: str | None = None
) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """Text encoder that matches ``tokenizers`` with ``add_special_tokens=False``.

    All token ids are less than ``size``. Plain byte-level vocabularies use ``tiktoken``, which
    produces the same ids four times as fast. Other vocabularies fall back to ``tokenizers``, as do
    very long words, on which ``tiktoken`` is slow.
    """

    size: int
    _vocabulary: str
    _fast: tiktoken.Encoding | None

    @classmethod
    def load(cls, path: str) -> "Encoder":
        tokenizer_json = Path(path).read_text("utf-8")
        config = json.loads(tokenizer_json)
        fast_encoding = None
        vocabulary = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        if _is_plain_byte_level(config):
            ranks = _build_token_ranks(vocabulary, added_tokens)
            fast_encoding = tiktoken.Encoding(
                path,
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=added_tokens,
            )
        return cls(
            max([len(vocabulary) - 1, *added_tokens.values()]) + 1,
            tokenizer_json,
            fast_encoding,
        )

    def shared(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Broadcast this encoder and return a getter. Each worker process builds it only once."""
        broadcast_state = spark.sparkContext.broadcast(
            (self.size, self._vocabulary, self._fast)
        )
        return lambda: Encoder(*broadcast_state.value)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text as a uint32 array."""
        chunks = _iter_chunks(text) if self._fast else [text]
        return np.concatenate(
            [np.empty(0, np.uint32), *map(self._encode_chunk, chunks)]
        )

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if self._fast and len(chunk) <= 2 * _CHUNK_CHARS:
            return self._fast.encode_to_numpy(
                chunk, allowed_special="all", disallowed_special=()
            )
        return np.array(
            self._general.encode(chunk, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary)


def _iter_chunks(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = _TOKEN_BOUNDARY.search(text, start + _CHUNK_CHARS)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _is_plain_byte_level(config: dict) -> bool:
    expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return (
        config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and expected.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )


def _build_token_ranks(
    vocabulary: dict[str, int], added_tokens: dict[str, int]
) -> dict[bytes, int]:
    unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        256 + index: byte for index, byte in enumerate(unprintable_bytes)
    }
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in added_tokens
    }
