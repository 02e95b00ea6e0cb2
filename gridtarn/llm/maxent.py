"""Maximum-entropy next-symbol model with hashed features and a class-factored softmax.

A symbol's probability is the probability of its class times its probability within the class (Goodman 2001), and
classes may be split into subclasses in the same way. At each level, every history feature is hashed together
with the class selected so far to one row of a weight table, which holds that feature's weight for each outcome
(Mikolov et al. 2011). A token therefore accesses only a few short rows, and the table size is independent of the
corpus. When many words share a symbol, the hierarchy continues through ``WordTrees`` down to the individual word.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from gridtarn.llm.arrays import concat_ranges, splitmix64
from gridtarn.llm.word_trees import WordTrees

# Feature templates, as lags from the predicted symbol: bigram, trigram and two skip-grams.
TEMPLATES = ((1,), (1, 2), (2,), (3,))

_BATCH_SIZE = 8192
_CACHE_LINE_BYTES = 64
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def history_features(
    values: np.ndarray,
    offsets: np.ndarray,
    templates: tuple[tuple[int, ...], ...] = TEMPLATES,
) -> np.ndarray:
    """Hash the preceding 64-bit ``values`` for each template and token. ``offsets`` are the text boundaries."""
    history = {
        lag: _lag_values(values, offsets, lag) for lag in set(sum(templates, ()))
    }
    features = np.empty((len(templates), len(values)), np.uint32)
    for index, template in enumerate(templates):
        feature = splitmix64(np.array([index + 1], np.uint64))
        for lag in template:
            feature = splitmix64(feature + history[lag])
        features[index] = feature
    return features


@dataclass(frozen=True)
class Level:
    """One softmax level for a sequence of tokens: each feature's weight row, the ``biases`` row and the outcome."""

    rows: np.ndarray
    biases: np.ndarray
    bias_rows: np.ndarray
    outcomes: np.ndarray

    def __len__(self) -> int:
        return len(self.outcomes)

    def __getitem__(self, tokens: slice) -> "Level":
        return Level(
            self.rows[:, tokens],
            self.biases,
            self.bias_rows[tokens],
            self.outcomes[tokens],
        )


@dataclass(frozen=True)
class MaxEnt:
    """A hierarchical softmax. A symbol's base-``width`` digits are its class, any subclasses, and its index in the last.

    The biases are the symbols' log priors, so the weights learn only the contribution of the history.
    Bias row 0 is the root, and outcome ``o`` in row ``r`` leads to row ``r * width + 1 + o``.
    """

    weights: np.ndarray
    biases: np.ndarray
    depth: int

    @classmethod
    def untrained(cls, masses: np.ndarray, table_bits: int) -> "MaxEnt":
        """Build a model that ignores history. ``masses`` has a positive mass per symbol and one axis per level."""
        width = len(masses)
        class_masses = np.vstack(
            [
                masses.reshape(width**level, width, -1).sum(axis=2)
                for level in range(masses.ndim)
            ]
        )
        biases = np.log(class_masses / class_masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        return cls(np.zeros((2**table_bits, width), np.float32), biases, masses.ndim)

    def copy(self) -> "MaxEnt":
        """Return a copy with its own cache-aligned weights, so each row spans as few cache lines as possible."""
        buffer = np.empty(self.weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
        weights = np.ndarray(
            self.weights.shape,
            self.weights.dtype,
            buffer,
            -buffer.ctypes.data % _CACHE_LINE_BYTES,
        )
        weights[:] = self.weights
        return replace(self, weights=weights)

    def log_probabilities(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        features: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each symbol. ``offsets`` are the text boundaries.

        If ``features`` is omitted, history features are computed from the symbols themselves.
        """
        features = history_features(symbols, offsets) if features is None else features
        return sum(map(self._logs, self._levels(symbols, features)))

    def leaf_log_probabilities(
        self, trees: WordTrees, leaves: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each leaf within its group, or 0 for a negative leaf index."""
        log_probs = np.zeros(len(leaves))
        for tokens, level in self._leaf_levels(trees, leaves, features):
            log_probs[tokens] += self._logs(level)
        return log_probs

    def descend(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        update_counts: np.ndarray,
        learning_rate: float,
        features: np.ndarray | None = None,
    ) -> None:
        """Run one pass of minibatch gradient descent in place, accumulating per-row counts in ``update_counts``.

        A row's step size decays with the square root of its update count. It is also bounded by the inverse of the
        row's updates per batch, so that their sum does not overshoot.
        """
        features = history_features(symbols, offsets) if features is None else features
        order = _strided_indices(len(symbols))
        self._descend(
            self._levels(symbols[order], features.take(order, axis=1)),
            update_counts,
            learning_rate,
        )

    def descend_to_leaves(
        self,
        trees: WordTrees,
        leaves: np.ndarray,
        features: np.ndarray,
        update_counts: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Run gradient descent as in ``descend``, on the levels within the groups of ``trees``."""
        order = _strided_indices(len(leaves))
        if levels := [
            level
            for _, level in self._leaf_levels(
                trees, leaves[order], features.take(order, axis=1)
            )
        ]:
            self._descend(levels, update_counts, learning_rate)

    def _descend(
        self, levels: list[Level], update_counts: np.ndarray, learning_rate: float
    ) -> None:
        num_batches = len(levels[0]) // _BATCH_SIZE + 1
        num_features = len(levels[0].rows)
        pass_counts = np.zeros(len(update_counts), np.uint32)
        for level in levels:
            np.add.at(pass_counts, level.rows.ravel(), np.uint32(1))
        update_counts += pass_counts
        step_sizes = np.empty(len(update_counts), np.float32)
        for start in range(0, len(update_counts), _BATCH_SIZE):
            block = slice(start, start + _BATCH_SIZE)
            step_sizes[block] = 1 / (
                np.sqrt(update_counts[block] + 100) / (10 * learning_rate)
                + num_features * pass_counts[block] / (2 * num_batches)
            )
        # Updating two weights at a time, as one complex number, halves the cost of the scatter-add. With tokens
        # on the last axis, NumPy's inner loops run over a batch rather than a short row.
        weight_pairs = self.weights.view(np.complex64).T
        for batch_index in range(num_batches):
            for level in levels:
                batch = level[
                    batch_index
                    * len(level)
                    // num_batches : (batch_index + 1)
                    * len(level)
                    // num_batches
                ]
                gradients, normalizers = self._odds(batch)
                gradients.ravel()[
                    np.arange(0, gradients.size, gradients.shape[1]) + batch.outcomes
                ] -= normalizers
                gradient_pairs = gradients.view(np.complex64).T.copy()
                for rows in batch.rows.astype(np.intp):
                    factors = (
                        step_sizes.take(rows, mode="wrap") / -normalizers
                    ).astype(np.complex64)
                    for weight_pair, gradient_pair in zip(
                        weight_pairs, gradient_pairs, strict=True
                    ):
                        np.add.at(weight_pair, rows, gradient_pair * factors)

    def _logs(self, level: Level) -> np.ndarray:
        log_probs = np.empty(len(level))
        for start in range(0, len(level), _BATCH_SIZE):
            batch = level[start : start + _BATCH_SIZE]
            exp_logits, normalizers = self._odds(batch)
            target_exp_logits = exp_logits.take(
                np.arange(0, exp_logits.size, exp_logits.shape[1]) + batch.outcomes
            )
            log_probs[start : start + _BATCH_SIZE] = np.log(
                target_exp_logits / normalizers
            )
        return log_probs

    def _odds(self, level: Level) -> tuple[np.ndarray, np.ndarray]:
        logits = level.biases.take(level.bias_rows, axis=0)
        for rows in level.rows:
            logits += self.weights.take(rows, axis=0, mode="wrap")
        exp_logits = np.exp(np.clip(logits, -40, 40, out=logits), out=logits)
        return exp_logits, np.einsum("ij->i", exp_logits)

    def _levels(self, symbols: np.ndarray, features: np.ndarray) -> list[Level]:
        table_size, width = self.weights.shape
        digits = np.indices((width,) * self.depth, np.uint32).reshape(self.depth, -1)
        levels = []
        bias_rows = np.zeros(len(symbols), np.uint32)
        for outcomes in digits.take(symbols, axis=1):
            levels.append(
                Level(
                    _mix_bits(features + bias_rows) & table_size - 1,
                    self.biases,
                    bias_rows,
                    outcomes,
                )
            )
            bias_rows = bias_rows * width + 1 + outcomes
        return levels

    def _leaf_levels(
        self, trees: WordTrees, leaves: np.ndarray, features: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Level]]:
        table_size, width = self.weights.shape
        for choice in trees.choices(leaves, width):
            rows = (
                _mix_bits(
                    features.take(choice.tokens, axis=1) + choice.keys[choice.nodes]
                )
                & table_size - 1
            )
            yield choice.tokens, Level(
                rows, choice.biases, choice.nodes, choice.outcomes
            )


def _strided_indices(num_tokens: int) -> np.ndarray:
    """Return token indices in strided order, so each batch draws from all texts and no single text dominates it."""
    num_batches = num_tokens // _BATCH_SIZE + 1
    order = (
        np.arange(num_batches * _BATCH_SIZE).reshape(_BATCH_SIZE, num_batches).T.ravel()
    )
    return order[order < num_tokens]


def _lag_values(values: np.ndarray, offsets: np.ndarray, lag: int) -> np.ndarray:
    """Return 1 plus the value ``lag`` positions earlier in the same text, or 0 if there is none."""
    lagged = np.roll(values, lag).astype(np.uint64) + 1
    lagged[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag))] = 0
    return lagged


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> 15)
