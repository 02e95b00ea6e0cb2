"""Task-local Jaccard similarity join: prefix filtering under multiple token orderings, followed by verification.

Two sets that meet the similarity threshold share a prefix token under any global token ordering. Each ordering
therefore gives a filter with no false negatives, and only pairs that pass every filter are verified.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gridtarn.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    splitmix64,
)


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold in percent. Its bounds use integer arithmetic and accept NumPy arrays or Spark columns."""

    percent: int

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be above 0 and at most 100 percent")

    def holds(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def within_reach(self, overlap, size):
        """Return whether a set sharing at most ``overlap`` tokens with another could meet the threshold."""
        return 100 * overlap >= self.percent * size

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - self.percent) // 100 + 1


class _PrefixIndex:
    """Forward and inverted indexes of the sets' prefix tokens under one ordering."""

    def __init__(self, prefixes: np.ndarray, lengths: np.ndarray, vocab_size: int):
        self._prefixes = prefixes
        self._offsets = lengths_to_offsets(lengths)
        self._holders = np.repeat(np.arange(len(lengths)), lengths)[
            np.argsort(prefixes)
        ]
        self._counts = np.bincount(prefixes, minlength=vocab_size)
        self._starts = lengths_to_offsets(self._counts)

    def sharing_with(self, set_idx: int) -> np.ndarray:
        """Return a mask of the sets whose prefix overlaps the prefix of set ``set_idx``."""
        prefix = self._prefixes[self._offsets[set_idx] : self._offsets[set_idx + 1]]
        mask = np.zeros(len(self._offsets) - 1, bool)
        mask[
            self._holders[concat_ranges(self._starts[prefix], self._counts[prefix])]
        ] = True
        return mask


class Tile:
    """A block of non-empty token sets, indexed for a similarity join.

    Each set must be sorted by the first global ordering, with its rare tokens (counted in ``rare_counts``) first.
    The other orderings also put common tokens last, but break ties with different hashes.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        rare_counts: np.ndarray,
        similarity: Similarity,
        num_orderings: int,
    ):
        self._similarity = similarity
        self._sizes = sizes
        self._offsets = lengths_to_offsets(sizes)
        vocab, self._codes = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(vocab), bool)
        lengths = similarity.prefix_lengths(sizes)
        prefix_idx = concat_ranges(self._offsets[:-1], lengths)
        self._indexes = [_PrefixIndex(self._codes[prefix_idx], lengths, len(vocab))]
        segment_ids = np.repeat(
            np.arange(2 * len(sizes)),
            np.column_stack([rare_counts, sizes - rare_counts]).ravel(),
        )
        for seed in range(1, num_orderings):
            rank_to_code = np.argsort(
                splitmix64(vocab.view(np.uint64) + np.uint64(seed))
            )
            sorted_keys = np.sort(
                segment_ids * len(vocab) + np.argsort(rank_to_code)[self._codes]
            )
            self._indexes.append(
                _PrefixIndex(
                    rank_to_code[sorted_keys[prefix_idx] % len(vocab)],
                    lengths,
                    len(vocab),
                )
            )

    def candidates(self, set_idx: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices of sets in ``mask`` that pass the size filter and all prefix filters for ``set_idx``."""
        size = self._sizes[set_idx]
        mask = mask & self._similarity.holds(
            np.minimum(self._sizes, size), size, self._sizes
        )
        for index in self._indexes:
            if mask.any():
                mask &= index.sharing_with(set_idx)
        return np.flatnonzero(mask)

    def verify(self, set_idx: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return the index and intersection size of each candidate that meets the threshold with ``set_idx``."""
        token_codes = self._codes[self._offsets[set_idx] : self._offsets[set_idx + 1]]
        sizes = self._sizes[candidates]
        self._marks[token_codes] = True
        overlaps = segment_sums(
            self._marks[self._codes[concat_ranges(self._offsets[candidates], sizes)]],
            lengths_to_offsets(sizes),
        )
        self._marks[token_codes] = False
        is_similar = self._similarity.holds(overlaps, len(token_codes), sizes)
        return zip(
            candidates[is_similar].tolist(), overlaps[is_similar].tolist(), strict=True
        )

    def all_links(self, join_sides: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(set_idx, other_idx, overlap)`` for every similar pair from different join sides."""
        for set_idx in range(len(join_sides)):
            for other_idx, overlap in self.verify(
                set_idx, self.candidates(set_idx, join_sides > join_sides[set_idx])
            ):
                yield set_idx, other_idx, overlap

    def spanning_links(
        self, join_sides: np.ndarray, components: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield a spanning forest of ``all_links``, treating each of the given ``components`` as already connected.

        Pairs already in the same component are skipped, so a cluster of near-duplicates takes linear time.
        """
        components = components.copy()
        for set_idx in range(len(join_sides)):
            pending = self.candidates(
                set_idx,
                (join_sides > join_sides[set_idx])
                & (components != components[set_idx]),
            )
            batch_size = 8
            while len(pending):
                for other_idx, overlap in self.verify(set_idx, pending[:batch_size]):
                    if components[other_idx] != components[set_idx]:
                        components[components == components[other_idx]] = components[
                            set_idx
                        ]
                        yield set_idx, other_idx, overlap
                pending = pending[batch_size:][
                    components[pending[batch_size:]] != components[set_idx]
                ]
                batch_size *= 8
