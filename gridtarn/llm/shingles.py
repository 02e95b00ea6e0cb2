"""Word n-gram (shingle) sets for a batch of texts, stored as 64-bit hashes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from gridtarn.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    splitmix64,
)
from gridtarn.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of text ``i`` are ``tokens[offsets[i]:offsets[i + 1]]``, in ascending order.

    A text shorter than the shingle width yields one shingle of all its words. A text with no words yields none.
    """

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = Words.of(texts)
        return cls.of_hashes(
            words.vocabulary_hashes()[words.codes], words.offsets, width
        )

    @classmethod
    def of_hashes(
        cls, word_hashes: np.ndarray, word_offsets: np.ndarray, width: int
    ) -> "ShingleSets":
        """Build shingle sets from one non-zero unsigned 64-bit hash per word."""
        word_counts = np.diff(word_offsets)
        # Zero-pad each text so that a short text's shingle does not extend into the next text.
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], width - 1), 0)
        num_windows = max(len(padded) - width + 1, 0)
        hashes = np.zeros(num_windows, np.uint64)
        for i in range(width):
            hashes ^= hashes >> 32
            hashes += padded[i : i + num_windows]
            hashes *= _HASH_MULTIPLIER
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        starts = word_offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
        tokens = splitmix64(hashes[concat_ranges(starts, shingle_counts)]).view(
            np.int64
        )

        offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        is_first = np.ones(len(tokens), bool)
        is_first[1:] = tokens[1:] != tokens[:-1]
        is_first[offsets[:-1][shingle_counts > 0]] = True
        return cls(
            tokens[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> pa.Array:
        """Return a 16-byte digest per text. Equal shingle sets have equal digests."""
        shingle_sets = (
            self.tokens[start:end] for start, end in pairwise(self.offsets.tolist())
        )
        return pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary())
