import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridtarn.llm import language_model
from gridtarn.llm.language_model import train_language_model
from gridtarn.llm.maxent import MaxEnt
from gridtarn.llm.weight_updates import UPDATE_SCHEMA, mean_update, build_update_batch
from tests.llm.samples import (
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)


def generate_markov_text(seed, length=120):
    """Generate words from a noisy first-order Markov chain."""
    rng = random.Random(seed)
    vocabulary = generate_words(0, 30)
    state = seed
    words = []
    for _ in range(length):
        state = (7 * state + 3) % 30 if rng.random() < 0.9 else rng.randrange(30)
        words.append(vocabulary[state])
    return words


def test_probabilities_sum_to_one_and_skip_features_are_learnt():
    rng = np.random.default_rng(0)
    # The fourth symbol of each text repeats the first, a dependency that only a skip feature can capture.
    texts = rng.integers(0, 16, (30_000, 4))
    texts[:, 3] = texts[:, 0]
    network = MaxEnt.untrained(np.ones((4, 4)), 14)
    network.descend(
        texts.ravel(), np.arange(0, texts.size + 1, 4), np.zeros(2**14, np.int64), 0.1
    )
    continuations = np.array([[5, 9, 2, last] for last in range(16)]).ravel()
    probabilities = np.exp(
        network.log_probabilities(continuations, np.arange(0, 65, 4))[3::4]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[5] > 0.7


def test_counts_and_base_scores_match_brute_force(spark, any_size):
    train_rows = [
        (n, " ".join(generate_words(n % 9, 60) + generate_words(n, 30)))
        for n in range(40)
    ]
    train_rows += [(50, None), (51, "É é THE the"), (51, "É é THE the")]
    rows = [
        *train_rows,
        (60, ""),
        (None, "unseen the"),
        (61, " ".join(generate_words(3, 400_000))),
    ]
    model = train_language_model(
        add_conflicting_columns(documents(spark, train_rows), "word", "count"),
        depth=1,
        listed_words=16,
    )
    scored = model.score(
        add_conflicting_columns(documents(spark, rows), "score", "text_key")
    ).collect()

    counts = Counter(
        token for _, text in train_rows for token in [*words_of(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert model.train_tokens == counts.total() and Counter(
        row.doc_id for row in scored
    ) == Counter(n for n, _ in rows)
    for row in scored:
        tokens = [*words_of(dict(rows)[row.doc_id]), None]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
        assert -math.inf < row.score < 0


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    model = train_language_model(
        documents(spark, [(n, " ".join(generate_markov_text(n))) for n in range(600)])
    )
    words = generate_markov_text(9999, 500)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.5 * original.base_score
        and shuffled.score < shuffled.base_score
    )
    assert original.perplexity == pytest.approx(10 ** (-original.score / 501))


@pytest.mark.parametrize("listed_words", [2**20, 0])
def test_rare_words_with_same_suffix_are_distinguished_as_context_and_target(
    spark, listed_words
):
    # Synthetic vocabulary: 4,000 filler words are more frequent than the four that share a suffix.
    fillers = " ".join(f"filler{n}" for n in range(4000))
    train_texts = [fillers] * 41 + ["walking talking", "singing ringing"] * 40
    model = train_language_model(
        documents(spark, enumerate(train_texts)).coalesce(1), listed_words=listed_words
    )
    texts = ["walking talking", "singing ringing", "walking ringing", "singing talking"]
    scored = model.score(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [row.base_score for row in scored] == pytest.approx(
        [scored[0].base_score] * 4
    )
    # Both pairs of texts have the same words in the same positions, so only the context can distinguish them.
    assert (
        np.mean([row.score for row in scored[:2]])
        > np.mean([row.score for row in scored[2:]]) + 0.1
    )


def test_word_probabilities_sum_to_one_after_training(spark, as_if_large):
    texts = [
        " ".join(generate_markov_text(n) + generate_words(n % 7, 40)) for n in range(60)
    ]
    model = train_language_model(
        documents(spark, enumerate(texts)), depth=1, steps=1, listed_words=100
    )
    lexicon = model.lexicon
    rare_words = model.rare_words
    network = model.network
    rare_leaves = [row.leaf for row in rare_words.leaves.frame.collect()]
    assert len(lexicon.hashes) + len(rare_leaves) == model.word_counts.rows
    lexicon_leaves = lexicon.leaves[lexicon.leaves >= 0]
    context = lexicon.read(pa.array(texts[:1]))[0].features()[0][:, [130]]
    for maxent, trees, leaves in [
        (network, lexicon.trees, lexicon_leaves),
        (rare_words.network, rare_words.trees, rare_leaves),
    ]:
        all_leaves = np.arange(trees.starts[-1])
        assert len(leaves) and sorted([*leaves, *trees.rest_leaves]) == list(all_leaves)
        log_probs = maxent.leaf_log_probabilities(
            trees, all_leaves, context.repeat(len(all_leaves), axis=1)
        )
        assert np.add.reduceat(np.exp(log_probs), trees.starts[:-1]) == pytest.approx(
            1, abs=1e-5
        )


@pytest.mark.parametrize("listed_words", [2**20, 100])
def test_untrained_model_matches_smoothed_unigrams_for_any_path_length(
    spark, listed_words
):
    words = generate_words(1, 3000) + generate_words(2, 50) * 9
    train_df = documents(spark, [(1, " ".join(words))])
    model = train_language_model(
        train_df, depth=1, steps=1, learning_rate=1e-12, listed_words=listed_words
    )
    counts = Counter([*words, None])
    eval_words = [*words[::40], "unknown"]
    smoothed_total = counts.total() + 0.5 * (len(counts) + 4)
    expected = [
        math.log10((counts[word] + 0.5) * 1.5 / smoothed_total**2)
        for word in eval_words
    ]
    scored = (
        model.score(documents(spark, enumerate(eval_words))).orderBy("doc_id").collect()
    )
    assert [row.score for row in scored] == pytest.approx(expected, abs=1e-5)


def test_untrained_model_matches_smoothed_unigrams(spark):
    # Six tokens (four distinct), plus one unknown word for each of the two suffix classes.
    model = train_language_model(
        documents(spark, [(1, "a a a b c")]), classes=2, depth=2, learning_rate=1e-12
    )
    (row,) = model.score(documents(spark, [(1, "a c z")])).collect()
    assert row.score == pytest.approx(
        math.log10(3.5 * 1.5 * 0.5 * 1.5 / 9**4), abs=1e-5
    )


def test_mean_update_is_weighted_by_usage_across_tasks_and_groups(spark):
    def generate_updates(batches):
        for row_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            yield build_update_batch(
                np.full((128, 2), row_id), np.append(np.full(127, row_id), 0)
            )

    updates_df = spark.range(1, 5, numPartitions=4).mapInArrow(
        generate_updates, UPDATE_SCHEMA
    )
    mean = mean_update(
        updates_df.withColumn("team", F.spark_partition_id() % 2), (128, 2)
    )
    assert (
        mean[:127] == pytest.approx((1 + 4 + 9 + 16) / 10, rel=1e-3)
        and not mean[127].any()
    )


def test_mean_update_uses_one_shuffle_for_single_task_group(spark, configure):
    def generate_updates(batches):
        for row_id in (
            row_id for batch in batches for row_id in batch["id"].to_pylist()
        ):
            yield build_update_batch(np.full((128, 2), row_id), np.full(128, row_id))

    configure("spark.sql.adaptive.enabled", "false")
    mean = mean_update(
        spark.range(1, 5, numPartitions=4).mapInArrow(generate_updates, UPDATE_SCHEMA),
        (128, 2),
        tasks=4,
    )
    assert mean == pytest.approx((1 + 4 + 9 + 16) / 10, rel=1e-3)
    tracker = spark.sparkContext.statusTracker()
    assert len(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds) == 2


def test_update_table_count_scales_with_tokens_not_partitions(
    spark, any_size, monkeypatch
):
    def count_update_tables(num_rows, num_partitions):
        table_counts = []

        def mean_update_spy(updates_df, *args):
            table_counts.append(updates_df.filter("block = 0").count())
            return mean_update(updates_df, *args)

        monkeypatch.setattr(language_model, "mean_update", mean_update_spy)
        # Each text has ten tokens, of which only the ID is rare.
        texts_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
            "concat('a b c d e f g h ', id) AS text"
        )
        train_language_model(texts_df, depth=1, table_bits=8, steps=1, listed_words=16)
        return table_counts

    assert count_update_tables(300, 3) == count_update_tables(300, 40) == [3, 1]
    assert count_update_tables(1500, 40) == [15, 2]


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    (row,) = model.score(documents(spark, [(1, "a b")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and row.perplexity == pytest.approx(512, rel=1e-4)
