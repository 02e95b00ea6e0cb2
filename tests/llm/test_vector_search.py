import numpy as np
import pytest

from gridtarn.llm.neighbours import build_index, search_index
from gridtarn.llm.norm_buckets import NormBuckets, top_inner_products
from gridtarn.llm.small_world import NO_NODE, SmallWorld
from gridtarn.sources.scratch import materialize
from tests.llm.samples import add_conflicting_columns
from tests.support import to_multiset, frame

INVALID_VECTOR_ROWS = [
    (1, None),
    (2, [1.0, None]),
    (3, [np.nan, 1.0]),
    (4, [-np.inf, 0.0]),
    (None, [1.0, 1.0]),
]


def table(spark, rows):
    rows = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return add_conflicting_columns(
        frame(spark, "vec_id bigint, embedding array<double>", rows),
        "norm",
        "shard",
        "score",
    )


def brute_force_knn(vectors, query_ids, k, score_fn, sign):
    expected = []
    for query_id in query_ids:
        scores = score_fn(vectors, vectors[query_id])
        top_ids = [
            vec_id
            for vec_id in np.argsort(sign * scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected += [
            (query_id, rank + 1, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids)
        ]
    return expected


def distances(vectors, query):
    return np.linalg.norm(vectors - query, axis=1)


def test_top_inner_products_match_brute_force_across_shards_blocks_and_ties(
    spark, any_size
):
    rng = np.random.default_rng(0)
    vectors = np.floor(rng.normal(size=(900, 8)) * rng.lognormal(0.5, 1, (900, 1)))
    vectors[100:400], vectors[:20] = (
        vectors[np.linalg.norm(vectors, axis=1).argmax()],
        0,
    )
    queries_df = table(
        spark, [(vec_id, vectors[vec_id]) for vec_id in range(0, 900, 10)]
    )
    result_df = top_inner_products(
        queries_df, table(spark, enumerate(vectors)), 5, shard_rows=100, query_rows=40
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(vectors, range(0, 900, 10), 5, np.dot, -1)
    )


def test_length_and_coordinate_pruning_skip_most_inner_products():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 16)) * rng.lognormal(0, 0.5, (5000, 1))
    queries = rng.normal(size=(50, 16))
    buckets = NormBuckets(np.arange(5000), vectors)
    ids, _ = buckets.search(queries, 5, np.full(50, -np.inf))
    assert (ids == np.argsort(-queries @ vectors.T, axis=1)[:, :5]).all()
    assert (
        buckets.counts.by_length
        and buckets.counts.by_coordinates
        and buckets.counts.candidates < 0.05 * 50 * 5000
    )


def test_top_inner_products_handles_invalid_duplicate_and_empty_input(spark):
    df = table(
        spark,
        [
            *INVALID_VECTOR_ROWS,
            (5, [2.0, 1.0]),
            (5, [2.0, 1.0]),
            (6, [-3.0]),
            (7, [0.0, 0.0]),
        ],
    )
    expected = [
        (5, 1, 7, 0),
        (5, 2, 6, -6),
        (6, 1, 7, 0),
        (6, 2, 5, -6),
        (7, 1, 5, 0),
        (7, 2, 6, 0),
    ]
    assert to_multiset(top_inner_products(df, df, 5, shard_rows=1)) == to_multiset(
        expected
    )
    assert not to_multiset(top_inner_products(df, table(spark, []), 5))
    assert not to_multiset(top_inner_products(table(spark, []), df, 5))


@pytest.mark.parametrize("shape", ["uniform", "clusters"])
def test_single_graph_recall_against_brute_force(shape):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4100, 64))
    if shape == "clusters":
        points = (
            1000 + points[rng.zipf(1.5, 4100) % 50] + 1e-3 * rng.normal(size=(4100, 64))
        )
    queries, points = points[:100], points[100:]
    graph = SmallWorld.build(points, 16, 64)
    top_ids = SmallWorld(points, 16, graph.neighbours).search(queries, 128)[:, :10]
    hits = [
        len(set(ids) & set(np.argsort(distances(points, query))[:10]))
        for ids, query in zip(top_ids, queries)
    ]
    assert np.mean(hits) >= 9.5
    assert [layer.shape for layer in graph.layers] == [(4000, 32), (250, 16), (15, 16)]
    assert all(
        (layer[:, 0] != NO_NODE).all() and layer.max() < len(layer)
        for layer in graph.layers
    )


def test_search_index_merges_shards_and_breaks_ties_by_lowest_id(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(1500, 24))
    vectors[1::3] = vectors[1]
    build_index(table(spark, enumerate(vectors)), shard_rows=400).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert len(index_df.inputFiles()) == index_df.count() == 4
    assert sorted(
        vec_id for row in index_df.collect() for ids in row.ids for vec_id in ids
    ) == list(range(1500))
    queries_df = table(
        spark, [(vec_id, vectors[vec_id]) for vec_id in range(0, 1500, 20)]
    )
    actual = search_index(index_df, queries_df, 10, query_rows=30).collect()
    expected = brute_force_knn(vectors, range(0, 1500, 20), 10, distances, 1)
    assert (
        len(actual) == len(expected)
        and len({row[:3] for row in actual} & {row[:3] for row in expected}) >= 740
    )
    exact_distances = [
        np.linalg.norm(vectors[row.query_id] - vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_distances, rel=1e-14)


def test_search_index_handles_invalid_duplicate_and_empty_input(spark):
    df = table(
        spark,
        [
            *INVALID_VECTOR_ROWS,
            (5, [3.0, 4.0]),
            (5, [3.0, 4.0]),
            (6, [3.0]),
            (7, [3.0, 4.0]),
        ],
    )
    index_df = materialize(build_index(df, shard_rows=1))
    expected = [
        (5, 1, 7, 0),
        (5, 2, 6, 4),
        (6, 1, 5, 4),
        (6, 2, 7, 4),
        (7, 1, 5, 0),
        (7, 2, 6, 4),
    ]
    assert to_multiset(search_index(index_df, df, 10)) == to_multiset(expected)
    assert not to_multiset(search_index(index_df, table(spark, []), 10))
    assert not to_multiset(search_index(build_index(table(spark, [])), df, 10))
