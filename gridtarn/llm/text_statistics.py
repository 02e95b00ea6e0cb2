"""Document-level features that distinguish prose from low-quality text, transformed to be approximately normal."""

import string
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtarn.llm.arrays import lengths_to_offsets, segment_sums, unpack_binary
from gridtarn.llm.shingles import ShingleSets
from gridtarn.llm.words import Words

_SENTENCE_MARKS = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "sentence_marks": _SENTENCE_MARKS,
    "symbols": "".join(sorted(set(string.punctuation) - set(_SENTENCE_MARKS))),
    "digits": string.digits,
    "line_breaks": "\n",
}

# Each prior is the ratio's approximate value in prose. Ratios are smoothed with pseudocounts worth _ADDED_WORDS words
# of such prose, since very short texts would otherwise have extreme ratios by chance.
_PRIOR_BYTE_RATIOS = {
    "upper_case": 0.02,
    "sentence_marks": 0.03,
    "symbols": 0,
    "digits": 0,
    "line_breaks": 0.005,
}
_PRIOR_WORD_RATIOS = {
    "short_words": 0.4,
    "doubled_words": 0.01,
    "repeated_words": 0.1,
    "repeated_triples": 0,
}
_ADDED_WORDS, _USUAL_WORD_BYTES = 16, 5
_SHORT_WORD_BYTES = 3

STATISTICS = (*_PRIOR_BYTE_RATIOS, *_PRIOR_WORD_RATIOS, "words", "word_length")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per non-null text and one column per name in ``STATISTICS``. Empty texts get the priors.

    Ratios use the variance-stabilizing arcsine square root transform. Sizes are log-transformed.
    """
    text_lengths = pc.binary_length(texts).to_numpy()
    words = Words.of(texts)
    word_counts = words.counts
    word_hashes = words.codes.astype(np.uint64) + 1
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.offsets[:-1][word_counts > 0]] = False
    feature_counts = [
        segment_sums(word_lengths <= _SHORT_WORD_BYTES, words.offsets),
        segment_sums(repeats_previous, words.offsets),
        word_counts - ShingleSets.of_hashes(word_hashes, words.offsets, 1).sizes,
        np.maximum(
            word_counts
            - 2
            - ShingleSets.of_hashes(word_hashes, words.offsets, 3).sizes,
            0,
        ),
    ]
    prior_bytes = _ADDED_WORDS * _USUAL_WORD_BYTES
    return np.column_stack(
        [
            _arcsine_smoothed_ratios(
                _count_byte_classes(texts, text_lengths),
                text_lengths,
                _PRIOR_BYTE_RATIOS,
                prior_bytes,
            ),
            _arcsine_smoothed_ratios(
                np.column_stack(feature_counts),
                word_counts,
                _PRIOR_WORD_RATIOS,
                _ADDED_WORDS,
            ),
            np.log(word_counts + _ADDED_WORDS),
            np.log(
                (segment_sums(word_lengths, words.offsets) + prior_bytes)
                / (word_counts + _ADDED_WORDS)
            ),
        ]
    )


def _arcsine_smoothed_ratios(
    counts: np.ndarray, totals: np.ndarray, priors: dict[str, float], prior_weight: int
) -> np.ndarray:
    return np.arcsin(
        np.sqrt(
            (counts + prior_weight * np.array(list(priors.values())))
            / (totals[:, None] + prior_weight)
        )
    )


@cache
def _build_byte_class_lookup() -> np.ndarray:
    lookup = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES.values()):
        lookup[list(characters.encode())] = class_id
    return lookup


def _count_byte_classes(texts: pa.Array, text_lengths: np.ndarray) -> np.ndarray:
    class_ids = _build_byte_class_lookup()[
        unpack_binary(texts.cast(pa.binary()), np.uint8)
    ]
    match_positions = np.flatnonzero(class_ids < len(_BYTE_CLASSES))
    matches_per_text = np.diff(
        np.searchsorted(match_positions, lengths_to_offsets(text_lengths))
    )
    bins = (
        np.repeat(np.arange(len(texts)) * len(_BYTE_CLASSES), matches_per_text)
        + class_ids[match_positions]
    )
    return np.bincount(bins, minlength=len(texts) * len(_BYTE_CLASSES)).reshape(
        len(texts), len(_BYTE_CLASSES)
    )
