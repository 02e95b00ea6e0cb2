import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridtarn.llm.arrays import segment_sums
from gridtarn.llm.jaccard import JaccardJoin
from gridtarn.llm.prefix_filter import Similarity, Tile
from gridtarn.llm.shingles import ShingleSets
from gridtarn.llm.unique_shingles import count_unique_shingles
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_words,
    add_conflicting_columns,
    words_of,
)
from tests.support import to_multiset


def make_shingle_set(text, width=5):
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_components(rows):
    sets = [make_shingle_set(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= 80 * (len(sets[i]) + len(sets[j]) - overlap):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids = {
        group: [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        for group in groups
    }
    return [
        (row[0], len(shingles), min(ids[group], default=None))
        for row, shingles, group in zip(rows, sets, groups)
    ]


def apply_random_edits(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def make_near_duplicate_corpus():
    """Build clusters near the similarity threshold, a chain of successive edits, and texts that share boilerplate."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_words(seed, 120), rng, rng.randint(0, 3))
        for seed in range(3)
        for _ in range(30)
    ]
    texts.append(generate_words(10, 100))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], rng, 2))
    texts += [
        generate_words(11, 60) + generate_words(100 + n, rng.randint(4, 30))
        for n in range(40)
    ]
    texts += [generate_words(200 + n, rng.randint(1, 50)) for n in range(20)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize("block_shingles, large", [(500_000, False), (300, True)])
def test_components_match_brute_force(spark, request, block_shingles, large):
    if large:
        request.getfixturevalue("as_if_large")
    rows = make_near_duplicate_corpus()
    components_df = JaccardJoin(block_shingles=block_shingles).components(
        documents(spark, rows)
    )
    expected = brute_force_components(rows)
    assert 40 < len({component for _, _, component in expected}) < 120
    assert to_multiset(components_df) == to_multiset(expected)


def test_pairs_include_all_edges_between_distinct_texts(spark):
    rows = [*make_near_duplicate_corpus(), (900, None)]
    canonical_ids = {
        make_shingle_set(text, 3): doc_id for doc_id, text in reversed(rows)
    }
    expected = [
        (
            *sorted((canonical_ids[left], canonical_ids[right])),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if 100 * len(left & right) >= 85 * len(left | right)
    ]
    edges_df, members_df = JaccardJoin(width=3, percent=85, block_shingles=900).pairs(
        documents(spark, rows)
    )
    assert to_multiset(edges_df) == to_multiset(expected)
    assert to_multiset(members_df) == to_multiset(
        (doc_id, canonical_ids[make_shingle_set(text, 3)]) for doc_id, text in rows
    )


def test_components_handle_edge_cases_and_exact_threshold(spark):
    nine_words = "a b c d e f g h i"
    long_doc_words = generate_words(5, 450_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n\t"),
        (5, "One two"),
        (6, "ONE\ttwo "),
        (7, "one two three"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, nine_words),
        (11, nine_words[:-2]),
        (12, nine_words[:-4]),
        (13, "x y"),
        (13, "x y"),
    ]
    rows += [
        (None, "x y"),
        (None, "alone"),
        (13, "other"),
        (20, " ".join(long_doc_words)),
        (21, " ".join(long_doc_words[:400_000])),
    ]
    components_df = JaccardJoin().components(
        add_conflicting_columns(
            documents(spark, rows), "set_key", "n_shingles", "group"
        )
    )
    expected = brute_force_components(rows)
    assert {
        (1, 0, 1),
        (2, 0, 2),
        (6, 1, 5),
        (9, 1, 9),
        (11, 4, 10),
        (12, 3, 12),
        (None, 1, 13),
    } <= set(expected)
    assert to_multiset(components_df) == to_multiset(expected)


def test_deduplicate_keeps_one_row_per_component(spark):
    words = generate_words(1, 100)
    text = " ".join(words)
    near_duplicate = " ".join([*words, "more"])
    rows = [
        (7, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (3, text),
        (None, text),
        (8, None),
        (8, None),
        (None, "x"),
        (None, "x"),
    ]
    rows += [(9, "alone"), (11, "b"), (10, "B")]
    deduplicated = (
        JaccardJoin()
        .deduplicate(
            add_conflicting_columns(documents(spark, rows), "text_key", "firsts")
        )
        .toArrow()
    )
    expected = [(3, near_duplicate), (3, text)], [
        (8, None),
        (8, None),
        (None, "x"),
        (9, "alone"),
        (10, "B"),
    ]
    assert to_multiset(deduplicated.select(["doc_id", "text"])) in [
        to_multiset([tied_row, *expected[1]]) for tied_row in expected[0]
    ]
    assert_conflicting_columns_preserved(
        deduplicated.to_pylist()[0], "text_key", "firsts"
    )


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(documents(spark, [])).collect() == []


def test_unique_shingles_are_counted_across_chunks_tasks_and_buckets(spark):
    passage = generate_words(0, 3000)
    texts = [
        " ".join(
            passage * 30 + generate_words(n % 37 + 1, 200) + generate_words(n + 99, 50)
        )
        for n in range(40)
    ]
    sets = ShingleSets.of(pa.array(texts), 5)
    tokens, doc_frequencies = np.unique(sets.tokens, return_counts=True)
    is_counted = (sets.tokens < 0) & np.isin(sets.tokens, tokens[doc_frequencies == 1])
    texts_df = (
        documents(spark, enumerate([*texts, "", "a", "a"], 1))
        .toDF("text_hash", "text")
        .repartition(3)
    )
    assert to_multiset(count_unique_shingles(texts_df, 5, 10**7)) == to_multiset(
        enumerate(segment_sums(is_counted, sets.offsets), 1)
    )


def test_additional_orderings_prune_candidates_without_losing_edges():
    rng = np.random.default_rng(0)
    sets = [np.sort(rng.choice(60, 20, replace=False)) for _ in range(80)]
    sets.append(np.append(sets[0], 99))
    sizes = np.array(list(map(len, sets)))
    all_members_mask = np.ones(len(sets), bool)
    tiles = [
        Tile(np.concatenate(sets), sizes, sizes, Similarity(80), num_orderings)
        for num_orderings in (1, 2, 4)
    ]
    counts = [
        sum(
            len(tile.candidates(member, all_members_mask))
            for member in range(len(sets))
        )
        for tile in tiles
    ]
    assert counts[0] > counts[1] > counts[2]
    assert all(
        list(tile.all_links(np.arange(len(sets)))) == [(0, 80, 20)] for tile in tiles
    )


def test_near_duplicates_are_connected_without_comparing_all_pairs(monkeypatch):
    sets = [np.append(np.arange(50), 100 + i) for i in range(500)]
    sizes = np.full(500, 51)
    verified = []
    original_verify = Tile.verify
    monkeypatch.setattr(
        Tile,
        "verify",
        lambda tile, member, candidates: verified.extend(candidates)
        or original_verify(tile, member, candidates),
    )
    tile = Tile(np.concatenate(sets), sizes, sizes, Similarity(80), 3)
    assert (
        len(list(tile.spanning_links(np.arange(500), np.arange(500))))
        == len(verified)
        == 499
    )
