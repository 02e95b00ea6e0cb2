"""All texts and addresses in this module are synthetic test data."""

import pytest

import corpus_pipeline
from gridtarn.sources.scratch import materialize
from tests.llm.samples import prose, add_conflicting_columns
from tests.llm.test_quality import LABEL_SCHEMA, make_corpus
from tests.support import to_multiset, frame, write_parquet_file

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def data_dir(spark, tmp_path):
    write_parquet_file(
        frame(spark, LABEL_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in range(80)]),
        tmp_path / "labels.parquet",
    )
    return tmp_path


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    original = prose(1000, 200)
    pii_text = f"{prose(1001, 90)} Ask kim@example.com now."
    duplicate_rows = [
        (200, original),
        (201, original),
        (202, original + " Indeed."),
        (203, pii_text),
        (203, pii_text),
    ]
    rows = [
        (n, text, "en", "small" if n > 190 else "large", len(text))
        for n, text in make_corpus(range(100)) + duplicate_rows
    ]
    rows += [
        (300, None, None, None, None),
        (301, "", "en", None, 0),
        (None, prose(1002, 20_000), None, "large", None),
    ]
    docs_df = add_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, rows),
        "score",
        "text_key",
        "spans",
        "slot",
        "length",
    )
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(data_dir)))
        results[name] = docs_df.collect()

    ids = {
        name: to_multiset((row.doc_id,) for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert to_multiset(row[:1] for row in rows) - ids["quality"] == to_multiset(
        (seed,) for seed in range(0, 100, 4)
    )
    assert ids["quality"] - ids["near_duplicates"] == to_multiset(
        [(201,), (202,), (203,)]
    )
    (redacted_row,) = set(results["personal_data"]) - set(results["near_duplicates"])
    assert redacted_row.text.endswith(
        "Ask [EMAIL] now."
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert ids["personal_data"] == ids["near_duplicates"]
    assert results["mixing"].count(redacted_row) == 3 and set(results["mixing"]) < set(
        results["personal_data"]
    )
    assert (
        to_multiset((row.doc_id,) for row in results["packing"] if row.piece == 0)
        == ids["mixing"]
    )


def test_pipeline_handles_empty_corpus(spark, data_dir):
    write_parquet_file(
        frame(spark, DOCUMENT_SCHEMA, []), data_dir / "documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(data_dir))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.collect() == []
