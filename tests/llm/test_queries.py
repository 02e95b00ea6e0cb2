import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gridtarn.llm import queries
from gridtarn.llm.__main__ import main
from gridtarn.llm.tokenizing import default_tokenizer_file
from tests.llm.samples import words_of
from tests.llm.test_pii import PII_PATTERNS, brute_force_spans
from tests.llm.test_vector_search import brute_force_knn, distances
from tests.support import assert_matches_reference_sql, to_multiset


@pytest.fixture(scope="module")
def texts(sample_extract):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_extract}/documents.parquet").to_pylist()
    }


def expected_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_components,
        queries.highest_inner_products,
        queries.url_verdicts,
    ],
)
def test_results_match_reference_sql(spark, sample_extract, query):
    assert_matches_reference_sql(spark, query, sample_extract)


def test_personal_data_spans(spark, sample_extract, texts):
    actual = queries.personal_data_spans(spark, sample_extract).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = brute_force_spans(texts[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_extract, texts
):
    actual = queries.language_model_scores(spark, sample_extract).collect()
    train_tokens = sum(
        len(words_of(text)) + 1
        for doc_id, text in texts.items()
        if expected_fold(doc_id) != 1
    )
    expected = [(doc_id, expected_fold(doc_id) == 1, train_tokens) for doc_id in texts]
    assert to_multiset(
        (row.doc_id, row.held_out, row.train_tokens) for row in actual
    ) == to_multiset(expected)
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out) > 0.97 * sum(
        row.base_score for row in held_out
    )


def test_packed_pieces(spark, sample_extract, texts):
    encodings = Tokenizer.from_file(default_tokenizer_file()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    expected = [
        (doc_id, start, zlib.crc32(ids[start : start + 4096]))
        for doc_id, ids in token_ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    ]
    actual = queries.packed_pieces(spark, sample_extract).collect()
    assert to_multiset(
        (row.doc_id, row.start, row.ids_crc32) for row in actual
    ) == to_multiset(expected)
    assert (
        len({row.sequence_id for row in actual})
        <= sum(map(len, token_ids_by_doc.values())) / 4096 * 1.01 + 1
    )


def test_quality_model_accuracy_on_held_out_labels(spark, sample_extract):
    labels_df = spark.read.parquet(f"{sample_extract}/labels.parquet")
    actual = (
        queries.quality_scores(spark, sample_extract)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(row.held_out == (expected_fold(row.doc_id) == 0) for row in actual)
    assert (
        np.mean([row.predicted == row.quality for row in actual if row.held_out])
        >= 0.97
    )


def test_source_mix(spark, sample_extract, texts):
    actual = queries.source_mix(spark, sample_extract).collect()
    sampled_words = Counter()
    assert to_multiset((row.doc_id, row.size) for row in actual) == to_multiset(
        (doc_id, len(words_of(text))) for doc_id, text in texts.items()
    )
    for row in actual:
        sampled_words[row.source, row.target] += row.taken
    assert all(
        abs(word_count - target) <= 0.5
        for (_, target), word_count in sampled_words.items()
    )


def test_nearest_neighbours_recall(spark, sample_extract):
    vectors = np.array(
        pq.read_table(f"{sample_extract}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    expected = {
        (row[0], row[2])
        for row in brute_force_knn(
            vectors, range(0, len(vectors), 100), 10, distances, 1
        )
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_neighbours(spark, sample_extract).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_document_shards(spark, sample_extract, texts):
    actual = queries.document_shards(spark, sample_extract).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in actual) == to_multiset(expected)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(8)
    ]
    assert max(shard_sizes) - min(shard_sizes) < 0.1 * max(shard_sizes)


def test_cli_writes_query_result(spark, sample_extract, tmp_path, configure):
    configure("spark.sql.session.timeZone", "UTC")
    main(["url_verdicts", sample_extract, str(tmp_path / "verdicts")])
    assert to_multiset(spark.read.parquet(str(tmp_path / "verdicts"))) == to_multiset(
        queries.url_verdicts(spark, sample_extract)
    )
