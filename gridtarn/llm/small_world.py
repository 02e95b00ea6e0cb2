"""Hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin 2018) for one shard, stored in flat arrays.

Nodes are numbered in random order, and layer ``l`` holds the first ``n / degree**l`` of them. Node 0 is therefore
the entry point, and the adjacency lists of all layers fit in one array of fixed-width rows that needs no index.
Inserts and queries are batched, so each search step is one vectorized numpy operation over the whole batch.
"""

import numpy as np

from gridtarn.llm.arrays import concat_ranges

NO_NODE = -1

_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4
# Each beam entry packs a squared distance, a node id and an "expanded" flag into one int64 that sorts by distance.
_NO_ENTRY = np.iinfo(np.int64).max


class SmallWorld:
    """HNSW graph over distinct ``points``, with ``2 * degree`` neighbours per node in layer 0 and ``degree`` above."""

    def __init__(
        self, points: np.ndarray, degree: int, neighbours: np.ndarray | None = None
    ):
        # Single precision is enough for graph traversal once the points are centred and scaled.
        self._centre = np.median(points, axis=0)
        self._scale = np.abs(points - self._centre).max() or 1.0
        self._points = self._normalised(points)
        layer_sizes = [len(points)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        slot_counts = [
            size * degree * (1 if layer else 2)
            for layer, size in enumerate(layer_sizes)
        ]
        self.neighbours = (
            np.full(sum(slot_counts), NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        flat_layers = np.split(self.neighbours, np.cumsum(slot_counts)[:-1])
        self.layers = [
            flat.reshape(size, -1)
            for flat, size in zip(flat_layers, layer_sizes, strict=True)
        ]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build the graph by inserting the points in order.

        Batches are kept small relative to the graph because nodes in the same batch cannot link to each other.
        """
        graph, num_inserted = cls(points, degree), 1
        while num_inserted < len(points):
            nodes = np.arange(
                num_inserted,
                min(
                    len(points), num_inserted + min(_BATCH_SIZE, num_inserted // 4 + 1)
                ),
            )
            entry_points = np.zeros(len(nodes), np.int64)
            for layer in reversed(graph.layers):
                in_layer = nodes < len(layer)
                candidates, distances = graph._search_layer(
                    layer,
                    graph._points[nodes],
                    entry_points,
                    beam_width if in_layer[0] else 1,
                )
                if in_layer[0]:
                    selected = graph._diverse(
                        nodes[in_layer],
                        candidates[in_layer],
                        distances[in_layer],
                        degree,
                    )
                    graph._connect(layer, nodes[in_layer], selected)
                entry_points = candidates[:, 0]
            num_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the ``beam_width`` nearest nodes found per query, sorted by distance and padded with ``NO_NODE``."""
        results = [np.zeros((0, beam_width), np.int64)]
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = self._normalised(queries[start : start + _BATCH_SIZE])
            entry_points = np.zeros(len(batch), np.int64)
            for layer in reversed(self.layers[1:]):
                entry_points = self._search_layer(
                    layer, batch, entry_points, _EXPANSION_BATCH_SIZE
                )[0][:, 0]
            results.append(
                self._search_layer(self.layers[0], batch, entry_points, beam_width)[0]
            )
        return np.concatenate(results)

    def _normalised(self, points: np.ndarray) -> np.ndarray:
        return np.clip((points - self._centre) / self._scale, -1e15, 1e15).astype(
            np.float32
        )

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        differences = self._points.take(nodes, axis=0)
        differences -= queries
        return np.einsum("...d,...d->...", differences, differences)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search until each query's beam is fully expanded; return its nodes and squared distances."""

        def pack_entries(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            distances = self._distances(queries.take(query_ids, axis=0), nodes)
            return distances.view(np.int32).astype(np.int64) << 32 | nodes << 1

        active = np.arange(len(queries))
        beams = np.full((len(queries), beam_width), _NO_ENTRY)
        beams[:, 0] = pack_entries(active, entry_points)
        # NO_NODE (-1) indexes the extra last column, so padding always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[active, entry_points] = visited[:, NO_NODE] = True
        while len(active):
            active_beams = beams[active]
            candidates = np.full(
                (len(active), min(beam_width, _EXPANSION_BATCH_SIZE), layer.shape[1]),
                _NO_ENTRY,
            )
            for step in range(candidates.shape[1]):
                nearest = np.argmin(active_beams & 1, axis=1)
                expanding = np.flatnonzero(
                    active_beams[np.arange(len(active)), nearest] & 1 == 0
                )
                active_beams[expanding, nearest[expanding]] |= 1
                neighbours = layer[
                    (active_beams[expanding, nearest[expanding]] & 0xFFFFFFFF) >> 1
                ]
                rows, cols = np.nonzero(~visited[active[expanding, None], neighbours])
                beam_rows, nodes = expanding[rows], neighbours[rows, cols]
                visited[active[beam_rows], nodes] = True
                candidates[beam_rows, step, cols] = pack_entries(
                    active[beam_rows], nodes
                )
            beams[active] = np.sort(
                np.hstack([active_beams, candidates.reshape(len(active), -1)]), axis=1
            )[:, :beam_width]
            active = active[(beams[active] & 1 == 0).any(axis=1)]
        is_found = beams != _NO_ENTRY
        distances = (beams >> 32).astype(np.int32).view(np.float32)
        return np.where(is_found, (beams & 0xFFFFFFFF) >> 1, NO_NODE), np.where(
            is_found, distances, np.inf
        )

    def _diverse(
        self,
        nodes: np.ndarray,
        candidates: np.ndarray,
        distances: np.ndarray,
        count: int,
    ) -> np.ndarray:
        """Select candidates, nearest first, that are closer to the node than to any already selected neighbour.

        Such edges point in diverse directions and out of dense clusters. The nearest pruned candidates fill any
        remaining slots.
        """
        edge_vectors = self._points.take(candidates, axis=0) - self._points[nodes, None]
        occludes = (
            2 * (edge_vectors @ edge_vectors.transpose(0, 2, 1)) > distances[:, :, None]
        )
        is_selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(
                occludes[:, i, i + 1 :] & is_selected[:, i, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(~is_selected, axis=1, kind="stable")[:, :count],
            axis=1,
        )

    def _connect(
        self, layer: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add bidirectional edges between new nodes and their selected neighbours, pruning lists that overflow."""
        layer[nodes, : selected.shape[1]] = selected
        rows, cols = np.nonzero(selected != NO_NODE)
        by_target = np.argsort(selected[rows, cols], kind="stable")
        targets, num_new = np.unique(selected[rows, cols], return_counts=True)
        max_degree = layer.shape[1]
        degrees = (layer[targets] != NO_NODE).sum(axis=1)
        adjacency = np.full(
            (len(targets), max(max_degree, (degrees + num_new).max())),
            NO_NODE,
            np.int32,
        )
        adjacency[:, :max_degree] = layer[targets]
        adjacency[
            np.repeat(np.arange(len(targets)), num_new), concat_ranges(degrees, num_new)
        ] = nodes[rows[by_target]]
        layer[targets] = adjacency[:, :max_degree]

        overflowing = np.flatnonzero(degrees + num_new > max_degree)
        overflowing = overflowing[np.argsort((degrees + num_new)[overflowing])]
        for start in range(0, len(overflowing), _BATCH_SIZE):
            batch = overflowing[start : start + _BATCH_SIZE]
            self._thin_out(
                layer,
                targets[batch],
                adjacency[batch, : (degrees + num_new)[batch].max()],
            )

    def _thin_out(
        self, layer: np.ndarray, nodes: np.ndarray, adjacency: np.ndarray
    ) -> None:
        distances = np.where(
            adjacency == NO_NODE,
            np.inf,
            self._distances(self._points[nodes, None], adjacency),
        )
        order = np.argsort(distances, axis=1)
        nearest_first = (
            np.take_along_axis(values, order, axis=1)
            for values in (adjacency, distances)
        )
        layer[nodes] = self._diverse(nodes, *nearest_first, layer.shape[1])
