"""Vectorized word tokenization of Arrow text batches, with no per-word Python overhead."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridtarn.llm.arrays import lengths_to_offsets, splitmix64, slices_by_weight

# Bytes of text a task processes at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2 * 1024 * 1024

_BYTE_PREFIX_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their non-null ``text`` column. A text over ``limit`` gets its own chunk."""
    for batch in batches:
        for row_slice in slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokenized texts. The words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = True) -> "Words":
        """Tokenize non-null texts on ASCII whitespace, lowercasing ASCII letters first if ``lower`` is set."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts) if lower else texts)
        # Skip empty texts, which would otherwise yield one empty token.
        is_non_empty = pc.binary_length(trimmed).to_numpy() > 0
        tokens = pc.ascii_split_whitespace(trimmed.filter(is_non_empty))
        counts = np.zeros(len(texts), np.int64)
        counts[is_non_empty] = pc.list_value_length(tokens).to_numpy()
        encoded = tokens.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each distinct word, stable across batches.

        Most words fit in two 64-bit integers and are hashed with vectorized NumPy operations. Only words over
        16 bytes are hashed individually.
        """
        lengths = pc.binary_length(self.vocabulary).to_numpy()
        starts = lengths_to_offsets(lengths)
        word_bytes = np.frombuffer(
            self.vocabulary.buffers()[2] or b"", np.uint8, starts[-1]
        )
        windows = np.ndarray(
            starts[-1] + 9,
            "<u8",
            np.append(word_bytes, np.zeros(16, np.uint8)),
            strides=1,
        )
        hashes = splitmix64(lengths.astype(np.uint64))
        for byte_offset in (0, 8):
            hashes = splitmix64(
                hashes
                ^ windows[starts[:-1] + byte_offset]
                & _BYTE_PREFIX_MASKS[np.clip(lengths - byte_offset, 0, 8)]
            )
        long_words = (
            self.vocabulary.filter(lengths > 16)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes[lengths > 16] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_words)
        )
        return hashes
