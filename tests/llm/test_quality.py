import numpy as np
import pyarrow as pa
import pytest

from gridtarn.llm.quality import Gaussian, fit_quality_model, keep_good, score_quality
from gridtarn.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, frame, get_query_plan

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, count):
    """Generate low-quality text: symbol noise, all caps or a repeated word, depending on the seed."""
    words = generate_words(seed, count)
    return [
        " $$$ ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:1] * count),
    ][seed % 3]


def make_corpus(seeds):
    return [
        (seed, (prose if seed % 4 else junk)(seed, 20 + seed * 7 % 300))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = frame(
        spark, LABEL_SCHEMA, [(seed, int(seed % 4 > 0)) for seed in range(200)]
    )
    return fit_quality_model(documents(spark, make_corpus(range(260))), labels_df)


def test_log_density_with_cached_factor_matches_closed_form():
    rng = np.random.default_rng(0)
    mean = rng.normal(size=4)
    points = rng.normal(size=(5, 4))
    covariance = np.cov(rng.normal(size=(4, 30)))
    distances = np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )
    expected = -(distances + np.log(np.linalg.det(2 * np.pi * covariance))) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = ["", "a a", "a", " ", prose(1, 50), junk(1, 50), "語" * 9]
    batch_stats = text_statistics(pa.array(texts))
    assert (
        batch_stats.shape == (len(texts), len(STATISTICS))
        and np.isfinite(batch_stats).all()
    )
    assert batch_stats == pytest.approx(
        np.vstack([text_statistics(pa.array([text])) for text in texts])
    )


def test_fit_matches_moments_of_documents_with_valid_labels(spark, as_if_large):
    rows = make_corpus(range(60))
    labels = [(seed, int(seed % 4 > 0)) for seed in range(50)] * 2 + [
        (55, None),
        (None, 1),
        (56, 7),
        (999, 0),
    ]
    fitted = fit_quality_model(
        documents(spark, rows),
        frame(spark, LABEL_SCHEMA, labels),
        pooling=0,
        shrinkage=0,
    )
    good_stats = text_statistics(
        pa.array([text for seed, text in rows[:50] if seed % 4])
    )
    expected = Gaussian.of(
        good_stats.mean(axis=0),
        np.cov(good_stats.T, bias=True) + 1e-3 * np.eye(len(STATISTICS)),
    )
    assert fitted.good.log_density(good_stats) == pytest.approx(
        expected.log_density(good_stats)
    )
    assert fitted.log_prior_odds == pytest.approx(np.log(38 / 14))


def test_labels_are_downsampled_by_id_regardless_of_order(spark):
    docs_df = documents(spark, make_corpus(range(400)))
    labels = [(seed, 1) for seed in range(400)]
    forward_model, reversed_model = (
        fit_quality_model(
            docs_df, frame(spark, LABEL_SCHEMA, label_rows), max_labels=100
        )
        for label_rows in (labels, labels[::-1])
    )
    assert 75 < np.exp(forward_model.log_prior_odds) - 1 < 125
    assert forward_model.good.mean == pytest.approx(reversed_model.good.mean)
    with pytest.raises(ValueError, match="max_labels"):
        fit_quality_model(docs_df, frame(spark, LABEL_SCHEMA, labels), max_labels=0)


def test_held_out_documents_are_classified_correctly(spark, model):
    filtered_df = keep_good(
        add_conflicting_columns(
            documents(spark, make_corpus(range(200, 400))), "score", "predicted"
        ),
        model,
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        seed for seed in range(200, 400) if seed % 4
    ]
    assert_conflicting_columns_preserved(
        filtered_df.first().asDict(), "score", "predicted"
    )
    assert get_query_plan(filtered_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_query_plan(filtered_df)


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "x"),
        (3, prose(1, 400_000)),
        (4, prose(1, 2000) + junk(3, 300_000)),
        (2, ""),
    ]
    scored = (
        score_quality(add_conflicting_columns(documents(spark, rows), "score"), model)
        .drop("text")
        .collect()
    )
    assert len(scored) == 6 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert scored[0].score == scored[1].score and (
        scored[3].predicted,
        scored[4].predicted,
    ) == (1, 0)


@pytest.mark.parametrize("labels, prior", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = documents(spark, make_corpus(range(5)))
    fitted = fit_quality_model(docs_df, frame(spark, LABEL_SCHEMA, labels))
    assert [
        row.score for row in score_quality(docs_df, fitted).collect()
    ] == pytest.approx([prior] * 5)
    assert not to_multiset(score_quality(documents(spark, []), fitted))
