"""Best-fit packing of tokenized documents into training sequences, planned from a length histogram.

The plan depends only on the number of pieces of each length, so its size is bounded by the sequence length rather
than the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.functions.columns import column
from gridtarn.llm.arrays import lengths_to_offsets, pack_binary, concat_ranges
from gridtarn.llm.columns import PassthroughColumns, text_or_empty
from gridtarn.llm.ranks import (
    shuffle_hash,
    materialize_with_partition_id,
    with_exclusive_prefix_sum,
)
from gridtarn.llm.shipping import ship_package
from gridtarn.llm.tokenizing import TextEncoder, default_tokenizer_file
from gridtarn.llm.words import CHUNK_BYTES, text_chunks
from gridtarn.sources.frames import create_metadata_df

SEQUENCE_TOKENS = 4096


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length pieces to consecutive sequences, ``per_sequence`` each, from one offset."""

    length: int
    first_rank: int
    count: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    *,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split only documents that exceed ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian uint32 token ids.
    A null or empty text yields one piece containing only the EOS token. Each row is treated as a document, even if
    its id is null or duplicated. The tokenizer file is read on the driver, so executors do not need a copy.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    ship_package(documents.sparkSession)
    tokenizer_config = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast_config = documents.sparkSession.sparkContext.broadcast(tokenizer_config)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in text_chunks(batches, 2 * CHUNK_BYTES):
            encoder = encoder or TextEncoder(broadcast_config.value)
            yield _build_piece_batch(
                chunk["doc_id"], encoder.encode(chunk["text"]), capacity, eos_token_id
            )

    texts = documents.select(
        column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan best-fit-decreasing bin packing for ``histogram[length]`` pieces of each length.

    Sequences are filled in groups, using exactly as many as placing the pieces one at a time would. The plan size is
    bounded: each length adds at most three groups, and a group holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    plan: list[Placement] = []
    # Start with one empty sequence per piece, so some group always has enough capacity.
    groups = [_SequenceGroup(capacity, 0, sum(histogram.values()))]
    for length, num_pieces in sorted(histogram.items(), reverse=True):
        num_placed = 0
        while num_placed < num_pieces:
            group = groups.pop(bisect_left(groups, (length,)))
            # Once a sequence receives a piece, it remains the best fit until no more pieces of this length fit.
            per_sequence = min(group.room // length, num_pieces - num_placed)
            num_filled = min(group.sequences, (num_pieces - num_placed) // per_sequence)
            plan.append(
                Placement(
                    length,
                    num_placed,
                    per_sequence * num_filled,
                    per_sequence,
                    group.first,
                    capacity - group.room,
                )
            )
            num_placed += per_sequence * num_filled
            insort(
                groups,
                _SequenceGroup(
                    group.room - per_sequence * length, group.first, num_filled
                ),
            )
            if num_filled < group.sequences:
                insort(
                    groups,
                    _SequenceGroup(
                        group.room,
                        group.first + num_filled,
                        group.sequences - num_filled,
                    ),
                )
    return plan


def pack_pieces(pieces: DataFrame, *, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, leaving no gaps between pieces.

    Equal-length pieces are ordered by a hash of their columns, so the result is deterministic and adjacent pieces
    are uncorrelated. Duplicate rows get separate slots. Rows with a null or zero length get nulls in both columns;
    a negative length or one above ``capacity`` raises an error.
    """
    passthrough = PassthroughColumns(pieces)
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    hashable_cols = (
        column(name) for name, dtype in pieces.dtypes if "map<" not in dtype
    )
    hashed_df = materialize_with_partition_id(
        passthrough.beside(length=length, lot=shuffle_hash(*hashable_cols))
    )
    # Group out-of-range lengths under null to keep the histogram bounded; the planner then rejects them.
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(
        hashed_df.filter(F.col("length") != 0).groupBy(valid_length).count().collect()
    )
    plan_schema = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan_df = create_metadata_df(
        pieces.sparkSession, plan_best_fit(histogram, capacity), plan_schema
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    assigned_df = with_exclusive_prefix_sum(
        hashed_df, "rank", F.lit(1), "length", ["lot"]
    ).join(
        F.broadcast(plan_df.withColumnRenamed("length", "planned")),
        (F.col("length") == F.col("planned"))
        & (relative_rank >= 0)
        & (relative_rank < F.col("count")),
        "left",
    )
    return passthrough.restore(
        assigned_df,
        sequence_id=F.col("first_sequence")
        + F.call_function("div", relative_rank, F.col("per_sequence")),
        offset=F.col("first_offset")
        + relative_rank % F.col("per_sequence") * F.col("length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, lengths)``; lengths mark attention boundaries."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", token_ids, "parts.doc_id", "parts.length")
    )
    return sequences.toDF("sequence_id", "ids", "doc_ids", "lengths")


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_token_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_token_id
    ).astype("<u4", copy=False)
    piece_counts = token_counts // capacity + 1
    doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_idx] + 1 - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": lengths,
            "ids": pack_binary(token_ids, lengths_to_offsets(lengths)),
        }
    )
