"""Test byte-pair encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    create_test_df,
    generate_text,
)
from tests.support import assert_same_rows, physical_plan
from tillhouse.llm.bpe import (
    DEFAULT_TOKENIZER,
    Codec,
    decode_documents,
    encode_documents,
)
from tillhouse.llm.transducer import required_lookahead

TOKENIZER_FILES = [DEFAULT_TOKENIZER, "byte_bpe_50k.json"]
FRAGMENTS = [
    *"aethS '.!<|>\n\x1c\x85\xa0İßΣ²9é\u0301ÿÀ×日😀\0",
    "'ll",
    "</w>",
    "<|endoftext|>",
]


@cache
def coders(name: str = DEFAULT_TOKENIZER) -> tuple[Codec, Tokenizer]:
    path = Path(os.environ["TOKENIZER_DIR"], name)
    return Codec(path), Tokenizer.from_file(str(path))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return coders(name)[1].encode(text or "", add_special_tokens=False).ids


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    codec, reference = coders(name)
    expected = [reference_token_ids(text, name) for text in texts]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_matches_reference_on_arbitrary_text(name: str, texts: list[str]) -> None:
    assert_matches_reference_tokenizer(name, texts)


def test_matches_reference_on_latin_characters() -> None:
    assert_matches_reference_tokenizer(
        DEFAULT_TOKENIZER, [f"a{chr(n)} {chr(n)}a!" for n in range(0x250)]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_streams_words_longer_than_window(name: str) -> None:
    rng = random.Random(0)
    window = coders(name)[0].transducer.window
    long_words = [
        generate_text(seed, window // 3).replace(" ", "") for seed in range(30)
    ]
    assert min(map(len, long_words)) > window
    assert_matches_reference_tokenizer(name, long_words)
    edge_cases = ["a" * (window + n) for n in (-1, 0, 1)] + [
        "".join(rng.choices("!.-", k=5 * window))
    ]
    assert_matches_reference_tokenizer(name, edge_cases)


def apply_merges(text: str, merges: list[tuple[str, str]]) -> list[str]:
    delimited = "".join(f"[{symbol}]" for symbol in text)
    for left, right in merges:
        delimited = delimited.replace(f"[{left}][{right}]", f"[{left}{right}]")
    return delimited[1:-1].split("][")


def test_lookahead_covers_full_merge_chain() -> None:
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert apply_merges("abcd", merges)[0] != apply_merges("abcde", merges)[0]
    assert (required_lookahead(merges), required_lookahead(merges[::-1])) == (5, 2)
    with pytest.raises(ValueError, match="later merge"):
        required_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(20))
def test_input_beyond_lookahead_does_not_change_tokens(seed: int) -> None:
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 9:
        if "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    text = "".join(rng.choices(tokens, k=150))
    lookahead = required_lookahead(merges)
    full_tokens = apply_merges(text, merges)
    for end in range(1, len(text)):
        prefix_tokens = apply_merges(text[:end], merges)
        num_stable = int(
            (
                np.cumsum([len(token) for token in prefix_tokens]) <= end - lookahead
            ).sum()
        )
        assert prefix_tokens[:num_stable] == full_tokens[:num_stable]


def test_streaming_decode_buffers_incomplete_utf8_characters() -> None:
    codec = coders(TOKENIZER_FILES[1])[0]
    text = "a 語😀 b"
    ids = np.array(reference_token_ids(text, TOKENIZER_FILES[1]))
    chunks = list(codec.stream(ids.reshape(-1, 1)))
    assert "".join(chunks) == text
    assert "" in chunks[:-1]
    assert "".join(codec.stream([ids[:2]])) == "a \ufffd"


def test_encodes_edge_case_documents_without_shuffle(spark: SparkSession) -> None:
    encoded = encode_documents(documents(spark, EDGE_CASE_DOCUMENTS))
    assert_same_rows(
        encoded.collect(),
        [(doc_id, reference_token_ids(text)) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )
    assert "Exchange" not in physical_plan(encoded)
    assert encode_documents(documents(spark), round_trip=True).collect() == []


def test_decoding_restores_normalised_text_and_skips_unknown_ids(
    spark: SparkSession,
) -> None:
    rows = [
        (1, [-1, *reference_token_ids("Grüße,\nWorld"), None, 10**9]),
        (2, None),
        (None, []),
    ]
    decoded = decode_documents(
        create_test_df(spark, "doc_id long, ids array<int>", rows), restore=True
    )
    assert_same_rows(decoded.collect(), [(1, "grüße , world "), (2, ""), (None, "")])
