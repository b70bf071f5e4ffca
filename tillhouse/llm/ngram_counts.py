"""Build and query a log-frequency Bloom filter of corpus-wide n-gram counts.

A text's tokens are its words, with A-Z lowercased, followed by a boundary token that also serves as
the context of the first word. Every n-gram is inserted with its exact count, so one seen once has
level 1. The filter grows with the corpus. It is broadcast if it fits within `broadcast_bytes`;
otherwise lookups are shuffled to its shards, with identical results.

Keys are larger than the text they come from, so they are shuffled as little as possible. A block of
texts sends each distinct key once and receives one byte per key. Keys sent for counting are looked
up in the same round trip. Shards are processed in passes, with only one pass's keys on disk at a
time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tillhouse.llm import arrays
from tillhouse.llm.bloom import LogFrequencyFilter, get_shard_ids
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.frames import stack
from tillhouse.storage import Workspace, checkpoint, discarding_shuffles, workspace

BROADCAST_BYTES = 128 << 20
_BOUNDARY = 1
_MIN_SHARDS = 64
_TEXT_BYTES_PER_SHARD = 2 << 20
_FETCH_BYTES = 8 << 20
# Each n-gram order allocates several per-token arrays, so use smaller slices than usual.
_COUNTING_BYTES, _PROBING_BYTES = 2 << 20, 1 << 20
# Each pass re-tokenizes the texts. With two, a pass's keys use no more disk than the later steps.
_NUM_PASSES = 2

_REQUEST_SCHEMA = "shard long, fingerprints binary, repeated binary, repeats binary, block long, weight long"
_RESPONSE_SCHEMA = "shard long, answers array<struct<block: long, levels: binary>>"

BatchSummarizer = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class NgramHasher:
    """Hashes texts into Bloom filter keys. A key's lowest bit is set only for unigrams."""

    order: int
    shards: int

    def keys(self, text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the n-gram keys indexed by order and final token, a mask of the n-grams that lie
        within their text, and the text offsets."""
        words = arrays.EncodedWords.of(pc.ascii_lower(text))
        hashes = tokens = np.insert(words.hashes(), words.offsets[1:], _BOUNDARY)
        offsets = words.offsets + np.arange(len(words.offsets))
        keys = np.empty((self.order, len(tokens)), np.uint64)
        in_bounds = np.ones(keys.shape, bool)
        for order in range(self.order):
            if order:
                hashes = arrays.extend_hashes(np.roll(hashes, 1), tokens)
            keys[order] = arrays.scale(hashes, self.shards) << 32
            keys[order] |= hashes & np.uint64(2**32 - 2)
            in_bounds[
                order + 2 :, np.minimum(offsets[:-1] + order, offsets[1:] - 1)
            ] = False
        keys[0] |= np.uint64(1)
        return keys, in_bounds, offsets

    def tally(self, text: pa.Array, turn: int, count_repeats: bool) -> dict:
        """Return the sorted distinct keys of the texts, one row per shard in pass `turn`.

        Most keys occur once. If `count_repeats` is set, `repeated` lists the others and `repeats`
        holds their number of additional occurrences.
        """
        keys, in_bounds, _ = self.keys(text)
        keys, counts = np.unique(
            keys[in_bounds & _is_in_pass(get_shard_ids(keys), turn)], return_counts=True
        )
        offsets = arrays.run_offsets(get_shard_ids(keys))
        repeat_indices = np.flatnonzero((counts > 1) & count_repeats)
        repeat_offsets = np.searchsorted(repeat_indices, offsets)
        return {
            "shard": get_shard_ids(keys[offsets[:-1]]),
            "fingerprints": arrays.to_binaries(keys.astype(np.uint32), offsets),
            "repeated": arrays.to_binaries(
                keys[repeat_indices].astype(np.uint32), repeat_offsets
            ),
            "repeats": arrays.to_binaries(
                (counts[repeat_indices] - 1).astype(np.uint32), repeat_offsets
            ),
        }

    def levels(self, text: pa.Array, lookup: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram levels indexed by order and final token, and the text offsets.

        An n-gram cannot be more frequent than its prefix or suffix. Applying that bound reduces
        both lookups and false positives.
        """
        keys, in_bounds, offsets = self.keys(text)
        levels = np.zeros(keys.shape, np.uint8)
        upper_bound = np.full(keys.shape[1], 255, np.uint8)
        for order in range(self.order):
            probe_indices = np.flatnonzero(in_bounds[order] & (upper_bound > 0))
            codes, distinct = pd.factorize(keys[order].take(probe_indices))
            levels[order][probe_indices] = lookup(distinct).take(codes)
            levels[order] = np.minimum(levels[order], upper_bound)
            upper_bound = np.minimum(levels[order], np.roll(levels[order], 1))
        return levels, offsets

    def placed(
        self, text: pa.Array, key_levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `levels`, but using precomputed levels for the texts' sorted distinct keys."""
        keys, in_bounds, offsets = self.keys(text)
        levels = np.zeros(keys.shape, np.uint8)
        levels[in_bounds] = key_levels.take(
            np.unique(keys[in_bounds], return_inverse=True)[1]
        )
        for lower_order, higher_order in pairwise(levels):
            np.minimum(
                higher_order,
                np.minimum(lower_order, np.roll(lower_order, 1)),
                out=higher_order,
            )
        return levels, offsets


@dataclass(frozen=True)
class _CompressedBlocks:
    """Compressed row batches, materialized so that responses join back to their source texts."""

    ngrams: NgramHasher
    stored: DataFrame

    @classmethod
    def of(
        cls, ngrams: NgramHasher, work: Workspace, *weighted_dfs: tuple[DataFrame, int]
    ) -> _CompressedBlocks:
        """Stage blocks from `(df, weight)` pairs, with weight 1 to count n-grams and 0 not to."""
        serialized = stack(
            map_batches(df, _serialize_blocks, "content binary").withColumn(
                "weight", lit(weight)
            )
            for df, weight in weighted_dfs
        )
        return cls(
            ngrams,
            work.stage(serialized.withColumn("block", monotonically_increasing_id())),
        )

    def ask(self, handler: Callable[[GroupedData, int], DataFrame]) -> DataFrame:
        """Call `handler(requests_by_shard, pass_index)` for each pass and union the responses.

        A block requests each key only once, so frequent n-grams do not become hot keys.
        """
        responses = []
        for pass_index in range(_NUM_PASSES):
            requests = map_batches(
                self.stored,
                partial(_build_shard_requests, self.ngrams, pass_index),
                _REQUEST_SCHEMA,
            )
            responses.append(checkpoint(handler(requests.groupBy("shard"), pass_index)))
        return stack(responses)

    def summarise(
        self, responses: DataFrame, summarizer: BatchSummarizer, schema: str
    ) -> DataFrame:
        ngrams = self.ngrams

        def summarize_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            batch = _deserialize_block(block["content"][0])
            levels, _ = arrays.from_binaries(block_responses.sort_by("shard")["levels"])
            return pa.table(summarizer(batch, *ngrams.placed(batch["text"], levels)))

        responses_by_block = responses.selectExpr("shard", "inline(answers)").groupBy(
            "block"
        )
        return (
            self.stored.groupBy("block")
            .cogroup(responses_by_block)
            .applyInArrow(summarize_block, schema)
        )


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts stored in a sharded Bloom filter.

    `table` holds the `bits` of each `shard`. `tokens` and `types` are the total and distinct token
    counts.
    """

    ngrams: NgramHasher
    table: DataFrame
    tokens: int
    types: int
    shared: Broadcast[LogFrequencyFilter] | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        held_out: DataFrame | None,
        order: int,
        work: Workspace,
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> tuple[NgramCounts, Callable[[BatchSummarizer, str], DataFrame]]:
        """Return the n-gram counts of every `text` in `df` and a precomputed `look_up` for them.

        The lookup is valid for the lifetime of `work`. It also covers `held_out`, which has the
        same columns but is not counted, unless that holds more text than the shards are sized for.
        """
        num_shards = max(
            _MIN_SHARDS, math.ceil(_total_text_bytes(df) / _TEXT_BYTES_PER_SHARD)
        )
        ngrams = NgramHasher(order, num_shards)
        weighted_dfs = [(df, 1)]
        if (
            held_out is not None
            and _total_text_bytes(held_out) <= num_shards * _TEXT_BYTES_PER_SHARD
        ):
            weighted_dfs.append((held_out, 0))
        blocks = _CompressedBlocks.of(ngrams, work, *weighted_dfs)
        schema = f"{_RESPONSE_SCHEMA}, bits binary, tokens long, types long"
        shard_results = blocks.ask(
            lambda asked, _: asked.applyInArrow(_build_shard, schema)
        )
        sum_exprs = (
            f"nvl(sum({expr}), 0)" for expr in ("tokens", "types", "length(bits)")
        )
        tokens, types, filter_bytes = shard_results.selectExpr(*sum_exprs).first()
        table = shard_results.select("shard", "bits")
        broadcast_filter = None
        if filter_bytes <= broadcast_bytes:
            broadcast_filter = df.sparkSession.sparkContext.broadcast(
                _collect_filter(table, num_shards)
            )
        return cls(ngrams, table, tokens, types, broadcast_filter), partial(
            blocks.summarise, shard_results
        )

    def look_up(
        self, df: DataFrame, summarizer: BatchSummarizer, schema: str
    ) -> DataFrame:
        """Apply `summarizer(batch, levels, offsets)` to each batch; see `NgramHasher.levels`."""
        ngrams = self.ngrams
        broadcast_filter = self.shared
        if broadcast_filter is None:
            return self._look_up_at_shards(df, summarizer, schema)

        def probe_batches(batches: Batches) -> Batches:
            for batch in arrays.slice_batches(batches, limit=_PROBING_BYTES):
                yield summarizer(
                    batch, *ngrams.levels(batch["text"], broadcast_filter.value.levels)
                )

        return map_batches(df, probe_batches, schema)

    def _look_up_at_shards(
        self, df: DataFrame, summarizer: BatchSummarizer, schema: str
    ) -> DataFrame:
        def handle_requests(asked: GroupedData, turn: int) -> DataFrame:
            pass_shards = self.table.where(_is_in_pass(col("shard"), turn))
            return asked.cogroup(pass_shards.groupBy("shard")).applyInArrow(
                _probe_shard, _RESPONSE_SCHEMA
            )

        with discarding_shuffles(df.sparkSession), workspace(df.sparkSession) as work:
            blocks = _CompressedBlocks.of(self.ngrams, work, (df, 0))
            return checkpoint(
                blocks.summarise(blocks.ask(handle_requests), summarizer, schema)
            )


def _total_text_bytes(df: DataFrame) -> int:
    return df.selectExpr("nvl(sum(octet_length(text) + 8L), 0)").first()[0]


def _is_in_pass(shard_ids: np.ndarray | Column, turn: int) -> np.ndarray | Column:
    return shard_ids % _NUM_PASSES == turn


def _serialize_blocks(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in arrays.slice_batches(batches, limit=_COUNTING_BYTES):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def _deserialize_block(content: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()


def _build_shard_requests(ngrams: NgramHasher, turn: int, batches: Batches) -> Batches:
    for batch in batches:
        for content, block_id, weight in zip(
            batch["content"], batch["block"], batch["weight"]
        ):
            requests = ngrams.tally(
                _deserialize_block(content)["text"], turn, weight.as_py() > 0
            )
            for name, value in (("block", block_id), ("weight", weight)):
                requests[name] = np.full_like(requests["shard"], value.as_py())
            yield pa.record_batch(requests)


def _build_shard(key: tuple, asked: pa.Table) -> pa.Table:
    shard = key[0].as_py()
    fingerprints, offsets = arrays.from_binaries(asked["fingerprints"], np.uint32)
    repeated, _ = arrays.from_binaries(asked["repeated"], np.uint32)
    repeat_counts, _ = arrays.from_binaries(asked["repeats"], np.uint32)
    codes, distinct = pd.factorize(np.concatenate([fingerprints, repeated]))
    weights = np.repeat(asked["weight"].to_numpy(), np.diff(offsets))
    keys = _reconstruct_keys(shard, distinct)
    counts = np.bincount(codes, np.concatenate([weights, repeat_counts]))
    bloom = LogFrequencyFilter.holding(shard, keys, counts)
    response = _build_shard_response(
        shard, asked, bloom.levels(keys).take(codes[: offsets[-1]]), offsets
    )
    unigram_counts = counts[(distinct & 1).astype(bool)]
    totals = {
        "tokens": [int(unigram_counts.sum())],
        "types": [np.count_nonzero(unigram_counts)],
    }
    return pa.table(response | {"bits": [bloom.words.tobytes()]} | totals)


def _probe_shard(key: tuple, asked: pa.Table, stored: pa.Table) -> pa.Table:
    shard = key[0].as_py()
    bits = stored["bits"][0].as_py() if len(stored) else bytes(8)
    fingerprints, offsets = arrays.from_binaries(asked["fingerprints"], np.uint32)
    bloom = LogFrequencyFilter.of_shard(shard, np.frombuffer(bits, np.uint64))
    return pa.table(
        _build_shard_response(
            shard, asked, bloom.levels(_reconstruct_keys(shard, fingerprints)), offsets
        )
    )


def _build_shard_response(
    shard: int, asked: pa.Table, levels: np.ndarray, offsets: np.ndarray
) -> dict:
    """Build a shard's response row, holding each block's levels in request order."""
    columns = [asked["block"].combine_chunks(), arrays.to_binaries(levels, offsets)]
    responses = pa.StructArray.from_arrays(columns, ["block", "levels"])
    return {
        "shard": [shard],
        "answers": arrays.to_lists(responses, np.array([0, len(responses)])),
    }


def _reconstruct_keys(shard: int, fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.astype(np.uint64) | np.uint64(shard << 32)


def _collect_filter(table: DataFrame, num_shards: int) -> LogFrequencyFilter:
    """Collect all shards into one preallocated filter, in chunks to limit driver memory use."""
    sizes = np.ones(num_shards, np.int64)
    for shard, size in table.selectExpr("shard", "length(bits) DIV 8").collect():
        sizes[shard] = size
    offsets = arrays.lengths_to_offsets(sizes)
    words = np.zeros(offsets[-1], np.uint64)
    num_chunks = math.ceil(words.nbytes / _FETCH_BYTES)
    for chunk in range(num_chunks):
        for shard, bits, *_ in table.where(
            col("shard") % num_chunks == chunk
        ).collect():
            words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(bits, np.uint64)
    return LogFrequencyFilter(words, offsets)
