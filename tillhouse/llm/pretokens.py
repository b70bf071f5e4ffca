"""Pre-tokenization for BPE: split text into pre-tokens according to a tokenizer file."""

from __future__ import annotations

import json
import re
import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    EncodedWords,
    from_binaries,
    lengths_to_offsets,
    to_binaries,
    to_lists,
)

# This byte never occurs in valid UTF-8, so it is an unambiguous prefix for special tokens.
SPECIAL_TOKEN_MARKER = b"\xff"

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
ALPHABET = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_CODEPOINT_TO_BYTE = {ord(symbol): byte for byte, symbol in enumerate(ALPHABET)}

# Normalizer and pre-tokenizer configs of tokenizers that lowercase text and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def token_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class Pretokenizer:
    """Applies the normalizer, pre-tokenizer and special tokens defined in a tokenizer file."""

    def __init__(self, spec: dict):
        added_tokens = spec["added_tokens"]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[flag] for token in added_tokens for flag in flags):
            raise ValueError("only added tokens that match literally are supported")
        self.specials = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._rules = {name: spec[name] for name in ("normalizer", "pre_tokenizer")}
        self._by_words = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLITTERS
            and all(re.fullmatch(r"<\S+", special) for special in self.specials)
        )

    def spans(self, texts: pa.Array) -> EncodedWords:
        """Return independently tokenizable spans: words if whitespace is discarded, else texts."""
        if self._by_words:
            return EncodedWords.of(texts)
        return EncodedWords(texts, np.arange(len(texts)), np.arange(len(texts) + 1))

    def pieces(self, spans: pa.Array) -> pa.ListArray:
        """Return the pre-tokens of each span as bytes."""
        is_simple = np.zeros(len(spans), bool)
        punctuation = string.punctuation.replace("<", "")
        if self._by_words:
            pattern = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{re.escape(punctuation)}]*$"
            is_simple = pc.match_substring_regex(spans, pattern).to_numpy(
                zero_copy_only=False
            )
        fallback_pretokens = [
            self._cut(span) for span in spans.filter(pa.array(~is_simple)).to_pylist()
        ]
        parts = [_split_simple_words(spans.filter(pa.array(is_simple)), punctuation)]
        parts.append(pa.array(fallback_pretokens, parts[0].type))
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.concat_arrays(parts).take(indices)

    def _cut(self, span: str) -> list[bytes]:
        pretokens = []
        for index, part in enumerate(self._special_pattern.split(span)):
            if index % 2:
                pretokens.append(SPECIAL_TOKEN_MARKER + part.encode())
            elif part:
                normalizer, pre_tokenizer = self._steps
                splits = pre_tokenizer.pre_tokenize_str(
                    part if normalizer is None else normalizer.normalize_str(part)
                )
                pretokens.extend(token_bytes(pretoken) for pretoken, _ in splits)
        return pretokens

    @cached_property
    def _special_pattern(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})")

    @cached_property
    def _steps(self) -> tuple:
        spec_without_merges = self._rules | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec_without_merges))
        return tokenizer.normalizer, tokenizer.pre_tokenizer


def _split_simple_words(words: pa.Array, punctuation: str) -> pa.ListArray:
    """Vectorized fast path for most words: Latin letters with optional trailing punctuation."""
    lowercased = pc.utf8_lower(words)
    prefix_lengths = pc.binary_length(
        pc.ascii_rtrim(lowercased, punctuation)
    ).to_numpy()
    data, offsets = from_binaries(lowercased)
    lengths = np.column_stack([prefix_lengths, np.diff(offsets) - prefix_lengths])
    pretokens = to_binaries(data, lengths_to_offsets(lengths[lengths > 0]))
    return to_lists(pretokens, lengths_to_offsets(1 + (lengths[:, 1] > 0)))
