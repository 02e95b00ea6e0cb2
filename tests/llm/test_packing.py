import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtarn.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_best_fit,
)
from gridtarn.llm.tokenizing import TextEncoder, _TokenCache, default_tokenizer_file
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, frame

FRAGMENTS = [*"aBsÉßÿÞ×İΣ1'.!-_@ \t\n\xa0\x1c\x85\u0301\u030a😀語", "the", "'ll", "W"]
FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(default_tokenizer_file()).read_text())


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_encoder_handles_full_cache_and_whitespace_preserving_vocabulary(
    tokenizer, encoder, monkeypatch
):
    monkeypatch.setattr(_TokenCache, "_LIMIT", 5)
    for text in (prose(1, 200), prose(1, 300)):
        assert encoder.encode(pa.array([text]))[0].as_py() == tokenizer.encode(text).ids
    byte_bpe_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    expected = Tokenizer.from_str(byte_bpe_json).encode("A  b\n").ids
    assert TextEncoder(byte_bpe_json).encode(pa.array(["A  b\n"])).to_pylist() == [
        expected
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_histogram_plan_matches_naive_best_fit_decreasing(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [i for i, load in enumerate(bin_loads) if load + length <= 30]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    planned_loads = Counter()
    for step in plan_best_fit(Counter(lengths), 30):
        for sequence_id in range(
            step.first_sequence, step.first_sequence + step.count // step.per_sequence
        ):
            assert planned_loads[sequence_id] == step.first_offset
            planned_loads[sequence_id] += step.per_sequence * step.length
    assert sorted(planned_loads.values()) == sorted(bin_loads)
    assert sorted(planned_loads) == list(range(len(bin_loads)))


def test_plan_size_does_not_grow_with_piece_counts():
    assert (
        len(
            plan_best_fit(
                {length: 10**9 + length**2 for length in range(1, 4097)}, 4096
            )
        )
        < 20_000
    )


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, any_size):
    rows = [(n, prose(n, n % 40)) for n in range(120)] + [
        (200 + n, "the same") for n in range(80)
    ]
    rows += [
        (300, None),
        (301, "a " * 63),
        (302, "a " * 64),
        (303, prose(3, 30_000)),
        (None, "x"),
        (5, prose(5, 5)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            add_conflicting_columns(documents(spark, rows), "length"), capacity=64
        ),
        capacity=64,
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    encoded = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1]) for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(actual) == to_multiset(expected)
    total_tokens = sum(len(ids) for _, ids in encoded)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= total_tokens / 64 + 3


def test_packing_handles_edge_cases_and_conflicting_columns(spark):
    pieces_df = frame(
        spark,
        "doc_id bigint, piece int, length int",
        [(1, 0, 4), (1, 0, 4), (2, 0, None), (None, None, 0)],
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces_df, "rank", "lot", "count", "offset"), capacity=8
    )
    assert to_multiset(packed_df.select("sequence_id", "offset")) == to_multiset(
        [(0, 0), (0, 4), (None, None), (None, None)]
    )
    assert_conflicting_columns_preserved(
        packed_df.first().asDict(), "rank", "lot", "count"
    )
    with pytest.raises(ValueError, match="between 1 and 3"):
        pack_pieces(pieces_df, capacity=3)


def test_packing_handles_empty_input(spark):
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []
