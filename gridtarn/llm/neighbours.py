"""Approximate nearest neighbour search by Euclidean distance, using one small-world graph per shard.

The index is a regular table with one row per shard, so it can be persisted and reused. Each input row is assigned
to one random shard of bounded size. Every query block is searched against every shard, and the results are merged.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.llm.arrays import list_array, lengths_to_offsets, concat_ranges
from gridtarn.llm.shipping import ship_package
from gridtarn.llm.small_world import NO_NODE, SmallWorld
from gridtarn.llm.vectors import (
    HITS_SCHEMA,
    as_matrices,
    top_k_hits,
    block_by_id,
    block_count,
    explode_blocks,
    hits_table,
    select_valid_vectors,
)
from gridtarn.sources.scratch import snapshot

# Each node's vector and sorted row ids, followed by the flattened adjacency lists of all layers.
_INDEX_SCHEMA = "shard int, degree int, points array<array<double>>, ids array<array<bigint>>, neighbours array<int>"
_QUERY_BATCH_SIZE = 256


def build_index(
    items: DataFrame,
    *,
    degree: int = 16,
    beam_width: int = 64,
    shard_rows: int = 8192,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build a sharded graph index over the rows returned by ``select_valid_vectors``.

    Duplicate vectors share one node so that a search cannot get stuck among them. The graphs are independent of
    row order, so task retries are deterministic.
    """
    if degree < 2 or beam_width < degree:
        raise ValueError(
            "the degree must be at least 2, and the beam at least the degree"
        )

    def build_shard(rows: pa.Table) -> pa.Table:
        (vectors,) = as_matrices(rows["embedding"])
        unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        order = np.random.default_rng(0).permutation(len(unique_vectors))
        points = unique_vectors[order]
        row_to_node = np.argsort(order)[inverse]
        ids = rows["vec_id"].to_numpy()
        arrays = {
            "points": list_array(
                points.ravel(), np.arange(len(points) + 1) * points.shape[1]
            ),
            "ids": list_array(
                ids[np.lexsort((ids, row_to_node))],
                lengths_to_offsets(np.bincount(row_to_node)),
            ),
            "neighbours": SmallWorld.build(points, degree, beam_width).neighbours,
        }
        columns = {
            name: list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "degree": pa.array([degree], pa.int32()),
                **columns,
            }
        )

    ship_package(items.sparkSession)
    valid_items = snapshot(select_valid_vectors(items, id_column, vector_column))
    num_shards = block_count(valid_items, shard_rows)
    # Shards are small but compute-heavy, so prevent Spark from coalescing them into one task.
    sharded_df = valid_items.frame.withColumn(
        "shard", block_by_id(num_shards)
    ).repartitionById(num_shards, "shard")
    return sharded_df.groupBy("shard").applyInArrow(build_shard, _INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam_width: int = 192,
    exclude_same_id: bool = True,
    query_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` approximate nearest neighbours per query.

    Materialize the index first. The score is the double-precision Euclidean distance between the original vectors;
    ties go to the smaller id. Queries are filtered by ``select_valid_vectors``, and vectors with fewer dimensions
    are zero-padded. An empty index returns no rows. A larger ``beam_width`` improves recall but is slower.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = query_block["vec_id"].to_numpy()
        ids = np.zeros((len(query_ids), k), np.int64)
        distances = np.full((len(query_ids), k), np.inf)
        if len(shard):
            query_vectors, points = as_matrices(
                query_block["embedding"], pa.chunked_array([shard["points"][0].values])
            )
            graph = SmallWorld(
                points,
                shard["degree"][0].as_py(),
                shard["neighbours"][0].values.to_numpy(),
            )
            for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
                batch = slice(start, start + _QUERY_BATCH_SIZE)
                nodes = graph.search(query_vectors[batch], max(beam_width, k + 1))
                candidates = _compute_exact_distances(
                    query_vectors[batch], nodes, points, shard["ids"][0].values, k + 1
                )
                _update_top_k(
                    *candidates,
                    query_ids[batch] if exclude_same_id else None,
                    ids[batch],
                    distances[batch],
                )
        return hits_table(query_ids, ids, distances)

    ship_package(index.sparkSession)
    valid_queries = snapshot(select_valid_vectors(queries, id_column, vector_column))
    num_blocks = block_count(valid_queries, query_rows)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_tiles = valid_queries.frame.withColumn(
        "block", block_by_id(num_blocks)
    ).withColumn("shard", explode_blocks(num_shards))
    replicated_index = index.withColumn("block", explode_blocks(num_blocks))
    hits = (
        query_tiles.groupBy("shard", "block")
        .cogroup(replicated_index.groupBy("shard", "block"))
        .applyInArrow(search_shard, HITS_SCHEMA)
    )
    return top_k_hits(hits, k, F.asc("score"))


def _compute_exact_distances(
    queries: np.ndarray,
    nodes: np.ndarray,
    points: np.ndarray,
    ids: pa.ListArray,
    max_ids_per_node: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, row ids and exact distances for the candidate nodes.

    Rows that share a node tie on distance, so only the smallest ``max_ids_per_node`` ids are needed.
    """
    distances = np.column_stack(
        [np.linalg.norm(points[node_idx] - queries, axis=1) for node_idx in nodes.T]
    )
    query_idx, positions = np.nonzero(nodes != NO_NODE)
    offsets = ids.offsets.to_numpy()
    counts = np.minimum(np.diff(offsets), max_ids_per_node)[nodes[query_idx, positions]]
    candidate_ids = ids.values.to_numpy()[
        concat_ranges(offsets[nodes[query_idx, positions]], counts)
    ]
    return (
        np.repeat(query_idx, counts),
        candidate_ids,
        np.repeat(distances[query_idx, positions], counts),
    )


def _update_top_k(
    query_idx: np.ndarray,
    ids: np.ndarray,
    distances: np.ndarray,
    excluded_ids: np.ndarray | None,
    best_ids: np.ndarray,
    best_distances: np.ndarray,
) -> None:
    order = np.lexsort((ids, distances, query_idx))
    if excluded_ids is not None:
        order = order[ids[order] != excluded_ids[query_idx[order]]]
    ranks = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    order = order[ranks < best_ids.shape[1]]
    ranks = ranks[ranks < best_ids.shape[1]]
    best_ids[query_idx[order], ranks], best_distances[query_idx[order], ranks] = (
        ids[order],
        distances[order],
    )
