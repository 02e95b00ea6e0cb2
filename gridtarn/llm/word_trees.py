"""Hierarchical softmax trees with one leaf per word, for word groups of any size.

Leaves are ordered by group and descending mass, and each node is a range of leaves. Child masses are derived
from run-length encoded leaf masses, so memory scales with a group's distinct counts, not its number of words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gridtarn.llm.arrays import lengths_to_offsets, splitmix64


@dataclass(frozen=True)
class TreeStep:
    """One traversal step for the ``tokens`` not yet at a leaf. ``nodes`` indexes into ``keys`` and ``biases``."""

    tokens: np.ndarray
    nodes: np.ndarray
    outcomes: np.ndarray
    keys: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class WordTrees:
    """One tree per word group.

    Group ``g`` starts at leaf ``starts[g]``. ``sums[i]`` is the cumulative mass of the leaves before ``borders[i]``.
    """

    starts: np.ndarray
    borders: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(
        cls,
        groups: np.ndarray,
        masses: np.ndarray,
        run_lengths: np.ndarray,
        residual_masses: np.ndarray,
    ) -> tuple["WordTrees", np.ndarray]:
        """Build the trees from runs of equal-mass words and return them with each run's first leaf.

        Tied runs keep their input order. Each group ends with an extra leaf that represents its remaining words.
        """
        num_runs = len(groups)
        ones = np.ones(len(residual_masses), np.int64)
        order = np.lexsort(
            (np.append(-masses, ones), np.append(groups, np.arange(len(ones))))
        )
        masses = np.append(masses, residual_masses)[order]
        run_lengths = np.append(run_lengths, ones)[order]
        offsets = lengths_to_offsets(run_lengths)
        cumulative_mass = np.append(0, np.cumsum(masses * run_lengths))
        first_leaves = offsets[np.argsort(order)]
        is_boundary = np.concatenate([[True], masses[1:] != masses[:-1], [True]])
        return (
            cls(
                np.append(0, first_leaves[num_runs:] + 1),
                offsets[is_boundary].astype(np.float64),
                cumulative_mass[is_boundary],
            ),
            first_leaves[:num_runs],
        )

    @property
    def rest_leaves(self) -> np.ndarray:
        return self.starts[1:] - 1

    def choices(self, leaves: np.ndarray, fanout: int) -> Iterator[TreeStep]:
        """Yield the ``fanout``-way steps from each token's group root to its leaf, skipping negative leaves."""
        tokens = np.flatnonzero(leaves >= 0)
        unique_leaves, codes = np.unique(leaves[tokens], return_inverse=True)
        groups = np.searchsorted(self.starts, unique_leaves, "right")
        low = self.starts[groups - 1]
        high = self.starts[groups]
        while (is_internal := high - low > 1).any():
            is_active = is_internal[codes]
            tokens = tokens[is_active]
            codes = (np.cumsum(is_internal) - 1)[codes[is_active]]
            unique_leaves = unique_leaves[is_internal]
            low = low[is_internal]
            high = high[is_internal]
            is_first = np.append(True, low[1:] != low[:-1])
            nodes = np.cumsum(is_first) - 1
            low = low[is_first]
            high = high[is_first]
            splits, biases = self._children(low, high, fanout)
            split_indices = np.searchsorted(splits, unique_leaves, "right") - 1
            keys = splitmix64(
                splitmix64(low.astype(np.uint64)) + high.astype(np.uint64)
            ).astype(np.uint32)
            yield TreeStep(
                tokens,
                nodes[codes],
                (split_indices - nodes * (fanout + 1))[codes],
                keys,
                biases,
            )
            low = splits[split_indices]
            high = splits[split_indices + 1]

    def _children(
        self, low: np.ndarray, high: np.ndarray, fanout: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each range into smaller ones of similar mass; return the split points and child log probabilities."""
        start_mass = np.interp(low, self.borders, self.sums)
        end_mass = np.interp(high, self.borders, self.sums)
        split_indices = np.arange(fanout + 1)
        node_masses = (end_mass - start_mass)[:, None]
        splits = np.rint(
            np.interp(
                start_mass[:, None] + node_masses * (split_indices / fanout),
                self.sums,
                self.borders,
            )
        )
        splits = np.minimum(
            np.maximum(splits, low[:, None] + split_indices), high[:, None] - 1
        )
        splits[:, 0], splits[:, -1] = low, high
        probabilities = (
            np.diff(np.interp(splits, self.borders, self.sums)) / node_masses
        ).astype(np.float32)
        return splits.astype(np.int64).ravel(), np.log(np.maximum(probabilities, 1e-30))
