"""Byte-pair encoding (BPE) and decoding of documents, in one pass without a shuffle.

Token ids match the `tokenizers` library without added special tokens, truncation or padding.
Every input row produces one output row, including duplicates and rows with a null id. Null and
empty texts have no tokens, texts are never truncated, and empty input gives an empty result.
"""

from __future__ import annotations

import codecs
import json
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce

from tillhouse.llm.arrays import from_binaries, from_lists, to_lists
from tillhouse.llm.frames import named, select_texts
from tillhouse.llm.pretokens import (
    ALPHABET,
    SPECIAL_TOKEN_MARKER,
    Pretokenizer,
    token_bytes,
)
from tillhouse.llm.tasks import map_column
from tillhouse.llm.transducer import Transducer
from tillhouse.storage import Location

DEFAULT_TOKENIZER = "word_bpe_49k.json"
_IDS_PER_STEP = 8192


class Codec:
    """Encoder and decoder for a byte-level BPE model loaded from a `tokenizers` JSON file."""

    def __init__(self, path: Location | None = None):
        """Load the tokenizer at `path`, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        spec = json.loads(path.read_text(encoding="utf-8"))
        model = spec["model"]
        decoder_type = (spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.transducer = Transducer(model["vocab"], merges, ALPHABET, word_suffix)
        self._pretokenizer = Pretokenizer(spec)
        self._special_pieces = pa.array(
            [SPECIAL_TOKEN_MARKER + token.encode() for token in added_tokens],
            pa.binary(),
        )
        self._special_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        self._has_decoder = decoder_type is not None

        def decode_token(token: str) -> bytes:
            if token in added_tokens:
                return token.encode()
            stem = token.removesuffix(word_suffix)
            return token_bytes(stem) + b" " * (stem != token)

        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | added_tokens).items()
        }
        # The last entry is an empty placeholder for out-of-vocabulary ids.
        tokens = [
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2)
        ]
        self._restored = pa.array(map(decode_token, tokens), pa.binary())
        self._spelled = pa.array([token and f"{token} " for token in tokens]).cast(
            pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, encoding each distinct span and piece once per call."""
        spans = self._pretokenizer.spans(texts)
        span_pieces = self._pretokenizer.pieces(spans.vocabulary)
        pieces = span_pieces.flatten().dictionary_encode()
        bpe_ids = to_lists(*self.transducer.run(*from_binaries(pieces.dictionary)))
        special_idx = (
            pc.index_in(pieces.dictionary, self._special_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        lookup = np.where(
            special_idx < 0, np.arange(len(bpe_ids)), len(bpe_ids) + special_idx
        )
        ids_by_piece = pa.concat_arrays([bpe_ids, self._special_ids])
        ids_by_span = _gather_and_concat(
            ids_by_piece,
            lookup[pieces.indices.to_numpy()],
            span_pieces.offsets.to_numpy(),
        )
        return _gather_and_concat(ids_by_span, spans.codes, spans.offsets)

    def decode(self, ids: pa.ListArray, restore: bool = False) -> pa.Array:
        """Decode each list of token ids to text, as defined by the tokenizer file.

        If the file has no decoder, the raw tokens are joined with spaces. Set `restore` to get
        the normalised text instead, with a space after each word.
        """
        values, offsets = from_lists(ids)
        restore = restore or self._has_decoder
        decoded = []
        for start, end in pairwise(offsets.tolist()):
            chunk_bounds = [*range(start, end, _IDS_PER_STEP), end]
            text = "".join(
                self.stream((values[a:b] for a, b in pairwise(chunk_bounds)), restore)
            )
            decoded.append(text if restore else text[:-1])
        return pa.array(decoded, pa.string())

    def stream(
        self, chunks: Iterable[np.ndarray], restore: bool = True
    ) -> Iterator[str]:
        """Decode chunks of ids incrementally, buffering only an incomplete UTF-8 sequence."""
        table = self._restored if restore else self._spelled
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            indices = np.where((ids >= 0) & (ids < len(table)), ids, len(table) - 1)
            yield utf8_decoder.decode(from_binaries(table.take(indices))[0].tobytes())
        yield utf8_decoder.decode(b"", final=True)


def broadcast_codec(
    spark: SparkSession, tokenizer: Location | None
) -> Broadcast[Codec]:
    """Broadcast the codec to the executors. Its size depends only on the tokenizer file."""
    return spark.sparkContext.broadcast(Codec(tokenizer))


def encode_documents(
    docs: DataFrame,
    tokenizer: Location | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Encode documents as `doc_id, ids`. `round_trip` adds `decoded`, the ids decoded to text."""
    codec = broadcast_codec(docs.sparkSession, tokenizer)

    def encode(texts: pa.Array) -> dict:
        ids = codec.value.encode(texts)
        return (
            {"ids": ids, "decoded": codec.value.decode(ids)}
            if round_trip
            else {"ids": ids}
        )

    output_schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return map_column(
        select_texts(docs, id_col, text_col), "text", encode, output_schema
    )


def decode_documents(
    encoded_docs: DataFrame,
    tokenizer: Location | None = None,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    restore: bool = False,
) -> DataFrame:
    """Decode token ids and return `doc_id, text`; see `Codec.decode`.

    Null lists count as empty, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = broadcast_codec(encoded_docs.sparkSession, tokenizer)
    ids = coalesce(array_compact(named(ids_col).cast("array<long>")), array())
    df = encoded_docs.select(named(id_col).alias("doc_id"), ids.alias("ids"))

    def decode(id_lists: pa.Array) -> dict:
        return {"text": codec.value.decode(id_lists, restore)}

    return map_column(df, "ids", decode, "text string")


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them within each range of `offsets`."""
    gathered = lists.take(indices)
    return to_lists(gathered.flatten(), gathered.offsets.to_numpy()[offsets])
