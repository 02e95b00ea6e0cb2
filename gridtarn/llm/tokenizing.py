"""Encode batches of texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridtarn.llm.arrays import list_array, slices_by_weight
from gridtarn.llm.words import Words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Latin letters, then ASCII punctuation other than the apostrophe, which would start a contraction.
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[!-&(-/:-@]*)$"
_PROBE_TEXT = "The  quick,\tbrown Fox's ÉLAN!!\nStraße 12b -- naïve... the end?"
_STEMS_PER_TEXT = 64
# Limit the input per call, because the tokenizer allocates hundreds of bytes per token.
_BYTES_PER_CALL = 64 * 1024
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


def default_tokenizer_file() -> str:
    """Return the default vocabulary's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "give a tokenizer file, or set TOKENIZER_DIR to the folder that holds "
            + DEFAULT_VOCABULARY
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class TextEncoder:
    """Batch encoder that produces the same ids as tokenizing each full text, without adding special tokens.

    A vocabulary that has end-of-word markers, ignores case and drops whitespace encodes words independently of
    context. In that case each distinct word is tokenized once and the ids are gathered with Arrow, which is several
    times faster. Other vocabularies fall back to tokenizing the full texts.
    """

    def __init__(self, definition: str):
        self._tokenizer, self._word_ends = _load_tokenizer(definition)
        self._stems = _TokenCache()
        self._rests = _TokenCache()
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._word_ends.any() and self._encode_by_word(probe).equals(
            self._encode_whole(probe)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch_slice in slices_by_weight(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            decoded = [
                text.decode(errors="replace")
                for text in texts[batch_slice].cast(pa.binary()).to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts.cast(pa.string()), lower=False)
        stems, suffixes = pc.extract_regex(
            words.vocabulary, _PLAIN_WORD_PATTERN
        ).flatten()
        stem_ids = self._stems.get(
            pc.utf8_lower(stems).fill_null(""), self._encode_stems
        )
        part_ids = pa.concat_arrays(
            [
                stem_ids,
                self._rests.get(
                    pc.coalesce(suffixes, words.vocabulary), self._encode_whole
                ),
            ]
        )
        vocab_size = len(words.vocabulary)
        interleaved_indices = np.arange(2 * vocab_size).reshape(2, vocab_size).T.ravel()
        ids_by_word = _gather_and_concat(
            part_ids, interleaved_indices, np.arange(0, 2 * vocab_size + 1, 2)
        )
        return _gather_and_concat(ids_by_word, words.codes, words.offsets)

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode alphabetic stems in space-joined batches, then split the ids at end-of-word tokens."""
        batch_offsets = np.append(np.arange(0, len(stems), _STEMS_PER_TEXT), len(stems))
        ids = self._encode_whole(
            pc.binary_join(list_array(stems, batch_offsets), " ")
        ).flatten()
        return list_array(
            ids, np.append(0, np.flatnonzero(self._word_ends[ids.to_numpy()]) + 1)
        )


class _TokenCache:
    """Cache of token ids by string, cleared when it exceeds ``_LIMIT`` entries."""

    _LIMIT = 1_000_000

    def __init__(self) -> None:
        self._forget()

    def get(
        self, strings: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        if len(self._strings) > self._LIMIT:
            self._forget()
        num_cached = len(self._strings)
        # Dictionary codes are assigned in order of first appearance, so cached strings keep their indices.
        encoded = pa.concat_arrays([self._strings, strings]).dictionary_encode()
        self._strings = encoded.dictionary
        self._ids = pa.concat_arrays([self._ids, encode(self._strings[num_cached:])])
        return self._ids.take(encoded.indices[num_cached:])

    def _forget(self) -> None:
        self._strings, self._ids = pa.array([""]), pa.array([[]], _TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray]:
    """Return the tokenizer and an end-of-word mask indexed by token id. Both are cached across a worker's tasks."""
    # A task has one core. By default the library starts a thread, with its own memory, for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return tokenizer, is_word_end


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each segment defined by ``offsets``."""
    gathered = lists.take(indices)
    return list_array(gathered.values, gathered.offsets.to_numpy()[offsets])
