"""Compute a lower bound on the number of shingles in each text that occur in no other row of the corpus.

This is the only step of the Jaccard join with a corpus-sized shuffle, so its payload is kept small. It checks only
shingles in the lower half of the hash range, which is enough to prune texts with original content. They are shuffled
as packed arrays of 32-bit fingerprints, bucketed by the remaining hash bits. Both optimizations can only
undercount, which may cause extra comparisons for a text but never a missed match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtarn.llm.arrays import pack_by_key, unpack_binary
from gridtarn.llm.shingles import ShingleSets
from gridtarn.llm.words import text_chunks

_SHINGLES_PER_BUCKET = 1_000_000
_MAX_CACHED_SHINGLES = 1_000_000
# Sentinel owner for a shingle that is already known to occur in multiple rows.
_MULTIPLE_OWNERS = 0


def count_unique_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``(text_hash, unique)`` counts for ``texts(text_hash, text)``, omitting texts whose count is 0.

    Each task emits a known duplicate shingle only once, so a very common shingle cannot skew its bucket.
    A task's output for each bucket is self-contained, so a retry can safely chunk its rows differently.
    """
    num_buckets = total_shingles // (2 * _SHINGLES_PER_BUCKET) + 1

    def emit_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        duplicates = np.zeros(0, np.int64)
        for chunk in text_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], width)
            tokens, owners = _find_unique_candidates(
                shingle_sets, chunk["text_hash"].to_numpy(), duplicates
            )
            cached = (
                duplicates if len(duplicates) < _MAX_CACHED_SHINGLES else duplicates[:0]
            )
            duplicates = np.sort(np.append(cached, tokens[owners == _MULTIPLE_OWNERS]))
            bucket = (~tokens >> 32) * num_buckets >> 31
            yield pa.record_batch(
                pack_by_key(
                    "bucket",
                    bucket,
                    owners=owners,
                    fingerprints=tokens.astype(np.uint32),
                )
            )

    def count_singletons(blocks: pa.Table) -> pa.Table:
        owners = unpack_binary(blocks["owners"], np.int64)
        fingerprints = unpack_binary(blocks["fingerprints"], np.uint32)
        order = np.argsort(fingerprints)
        _, is_singleton = _first_and_singleton_masks(fingerprints[order])
        singleton_owners = owners[order[is_singleton]]
        text_hashes, counts = np.unique(
            singleton_owners[singleton_owners != _MULTIPLE_OWNERS], return_counts=True
        )
        return pa.table(
            pack_by_key(
                "home",
                text_hashes % num_buckets,
                owners=text_hashes,
                unique=counts.astype(np.int32),
            )
        )

    candidates = texts.mapInArrow(
        emit_fingerprints, "bucket bigint, owners binary, fingerprints binary"
    )
    # A text's partial counts can span as many buckets as it has shingles, so they are also shuffled as packed arrays.
    partial_counts = candidates.groupBy("bucket").applyInArrow(
        count_singletons, "home bigint, owners binary, unique binary"
    )
    return partial_counts.groupBy("home").applyInArrow(
        _sum_counts_by_text, "text_hash bigint, unique bigint"
    )


def _find_unique_candidates(
    shingle_sets: ShingleSets, text_hashes: np.ndarray, duplicates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct lower-half shingle hashes not already in ``duplicates``, and their owners, in text order."""
    is_sampled = shingle_sets.tokens < 0
    tokens = shingle_sets.tokens[is_sampled]
    owners = np.repeat(text_hashes, shingle_sets.sizes)[is_sampled]
    order = np.argsort(tokens)
    is_first, is_singleton = _first_and_singleton_masks(tokens[order])
    is_known_duplicate = (
        np.append(duplicates, 0)[np.searchsorted(duplicates, tokens[order])]
        == tokens[order]
    )
    owners[order[~is_singleton]] = _MULTIPLE_OWNERS
    should_emit = np.ones(len(tokens), bool)
    should_emit[order[~is_first | is_known_duplicate]] = False
    return tokens[should_emit], owners[should_emit]


def _first_and_singleton_masks(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the first occurrence of each value and for values that occur exactly once."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return is_boundary[:-1], is_boundary[:-1] & is_boundary[1:]


def _sum_counts_by_text(counts: pa.Table) -> pa.Table:
    text_hashes, group_ids = np.unique(
        unpack_binary(counts["owners"], np.int64), return_inverse=True
    )
    totals = np.bincount(group_ids, unpack_binary(counts["unique"], np.int32)).astype(
        np.int64
    )
    return pa.table({"text_hash": text_hashes, "unique": totals})
