"""Pack tokenized documents into few training sequences, splitting only oversized documents.

The whole corpus is a single bin-packing problem. Spark counts pieces by length, `bins` packs the
resulting histogram of at most `capacity` rows, and each piece is assigned a slot by its row number
among pieces of the same length.

A null or empty text yields only the separator, and no text is truncated. Every row is packed,
including duplicates and rows with a null id. Pieces of equal length are ordered by their column
values, so the result does not depend on partitioning. Empty input produces no sequences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, sort_array, struct, when

from tillhouse.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
    to_binaries,
)
from tillhouse.llm.bins import BinRun, pack_histogram
from tillhouse.llm.bpe import broadcast_codec
from tillhouse.llm.frames import named, select_texts
from tillhouse.llm.tasks import Batches, map_batches
from tillhouse.operators.numbering import number_slices, sorted_slices
from tillhouse.storage import Location, workspace

CAPACITY = 2048
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "fixed")
_MAX_BROADCAST_RUNS = 500_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Location | None = None,
    capacity: int = CAPACITY,
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append a separator and split into pieces of up to `capacity` tokens.

    Returns the columns `doc_id, piece, start, length, ids`. `ids` holds little-endian unsigned
    32-bit integers, the format that trainers read.
    """
    codec = broadcast_codec(docs.sparkSession, tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            ids, offsets = from_lists(codec.value.encode(batch["text"]))
            ids = np.insert(ids.astype("<u4"), offsets[1:], separator)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
            doc_indices = parent_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_binaries(ids, lengths_to_offsets(piece_lengths)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_texts(docs, id_col, text_col), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bin-pack rows by `length`, adding or overwriting `sequence_id`, `offset` and `fixed`.

    `fixed` marks the sequences determined by the dominance reduction. Raises ValueError if any
    length is null or outside the range 1 to `capacity`.
    """
    passthrough_cols = [
        named(name) for name in pieces.columns if name.lower() not in _PLACEMENT_COLUMNS
    ]
    items = pieces.select(
        col("length").cast("long"), struct(*passthrough_cols).alias("item")
    )
    with workspace(pieces.sparkSession) as work:
        staged = work.stage(items)
        valid_length = when(col("length").between(1, capacity), col("length"))
        histogram = dict(staged.groupBy(valid_length).count().collect())
        if None in histogram:
            raise ValueError(
                f"{histogram[None]} pieces have no length from 1 to {capacity}"
            )
        numbered = number_slices(sorted_slices(staged, ["length", "item"]), ["length"])
    plan = np.array(pack_histogram(histogram, capacity), np.int64).reshape(
        -1, len(BinRun._fields)
    )
    runs = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(BinRun._fields, plan.T)))
    )
    return (
        numbered.join(
            broadcast(runs) if len(plan) <= _MAX_BROADCAST_RUNS else runs, "length"
        )
        .where("position >= first_item AND position < first_item + bins * copies")
        .selectExpr(
            "item.*",
            "first_bin + (position - first_item) DIV copies AS sequence_id",
            "`offset` + (position - first_item) % copies * length AS `offset`",
            "boolean(fixed) AS fixed",
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training sequences: `sequence_id, doc_ids, lengths, ids`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        )
    )
