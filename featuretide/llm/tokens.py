"""Text tokenization."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Long texts are encoded in segments of about this many characters, split at word boundaries.
TEXT_SEGMENT_CHARS = 2**14
WORD_END_PATTERN = re.compile(r"(?<=\S)[ \n]")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Encodes text as token ids using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE runs on ``tiktoken`` with the same vocabulary, which is several times
    faster. Texts containing a special token, and overly long segments, fall back to ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        config = json.loads(definition)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._ranked = (
            _build_tiktoken_encoding(config) if _is_plain_byte_level(config) else None
        )

    def encode(self, text: str) -> np.ndarray:
        if self._ranked is None or any(token in text for token in self._special):
            return self._encode_as_defined(text)
        encoded_segments = [
            (
                self._encode_as_defined(segment)
                if len(segment) > 2 * TEXT_SEGMENT_CHARS
                else self._ranked.encode_to_numpy(segment, disallowed_special=())
            )
            for segment in _split_text(text)
        ]
        return (
            np.concatenate(encoded_segments, dtype=ID_TYPE)
            if encoded_segments
            else np.empty(0, ID_TYPE)
        )

    def _encode_as_defined(self, text: str) -> np.ndarray:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )


def _split_text(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        boundary = WORD_END_PATTERN.search(text, start + TEXT_SEGMENT_CHARS)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _is_plain_byte_level(config: dict) -> bool:
    """Check if the tokenizer uses only byte-level pre-tokenization and merges in token id order."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if pre_tokenizer.get("type") != "ByteLevel" or pre_tokenizer["add_prefix_space"]:
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return pre_tokenizer.get("use_regex", True) and merged_ids == list(
        range(256, 256 + len(merged_ids))
    )


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    code_point_to_byte = dict(enumerate(non_printable_bytes, start=256))
    model = config["model"]
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
