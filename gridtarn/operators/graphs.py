"""Hierarchy traversal and connected components in a logarithmic number of iterations.

No step builds the transitive closure, and each iteration is materialized in the shared scratch directory. All
lookups use ``lookup_join`` to handle skew, as one node may be the parent or neighbour of a third of the others.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtarn.operators.joins import lookup_join
from gridtarn.operators.union import union_by_name
from gridtarn.sources.scratch import Snapshot, materialize, snapshot


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for each node in ``edges_df(node, parent)``.

    Expects one row per node. A parent that is not itself a node is treated as null. Root and depth are null for
    nodes in or below a cycle. Only internal nodes take part in pointer jumping, where each iteration replaces a
    node's pointer with its target's pointer. Every node then derives its result from its parent.
    """
    nodes_df = materialize(edges_df)
    is_root = F.col("parent").isNull()
    state = _snapshot_pointers(
        _internal_nodes(nodes_df).select(
            "node",
            F.coalesce("parent", "node").alias("up"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            is_root.alias("done"),
        )
    )
    # Depths are contiguous, so if an iteration resolves no nodes, the remaining ones can never reach a root.
    prev_open_count, latest = None, state
    while latest.metrics["open"] not in (0, prev_open_count):
        prev_open_count = latest.metrics["open"]
        targets = state.viewed_as(
            state.frame.toDF("up", "next_up", "next_depth", "next_done")
        )
        advanced_df = lookup_join(
            latest.frame.filter(~F.col("done")), targets, ["up"]
        ).select("node", "next_up", F.col("depth") + F.col("next_depth"), "next_done")
        # Resolved nodes remain in earlier snapshots and are not rewritten.
        latest = _snapshot_pointers(advanced_df.toDF(*state.frame.columns))
        state = state.viewed_as(state.frame.filter("done")).union(latest)

    parent_roots_df = state.frame.select(
        F.col("node").alias("parent"),
        F.col("up").alias("root"),
        (F.col("depth") + 1).alias("depth"),
        "done",
    )
    has_no_parent = F.col("done").isNull()
    return lookup_join(
        nodes_df, state.viewed_as(parent_roots_df), ["parent"], "left"
    ).select(
        "node",
        F.when(has_no_parent, F.col("node"))
        .when(F.col("done"), F.col("root"))
        .alias("root"),
        F.when(has_no_parent, 0).when(F.col("done"), F.col("depth")).alias("depth"),
    )


def subtree_totals(edges_df: DataFrame) -> DataFrame:
    """Roll up ``edges_df(node, parent, weight)`` into ``(node, descendants, weight, total_weight)``.

    Only nodes with descendants are returned. Before iteration k, ``up`` is the ancestor 2^k hops away and a node's
    sums cover descendants fewer than 2^k hops away. Propagating the sums to ``up`` doubles both distances. A cycle
    would count nodes repeatedly, so a node on a cycle gets the totals of its whole component instead.
    """
    nodes_df = materialize(edges_df)
    initial_df = materialize(_aggregate_leaves_into_parents(nodes_df))
    state = snapshot(
        initial_df.select(
            "node",
            F.col("parent").alias("up"),
            F.col("node").alias("low"),
            "size",
            "total",
        )
    )
    # Fewer nodes receive sums in each iteration, until only those on cycles remain. ``low``, the minimum node ID
    # between a node and its ``up``, must also converge before the loop ends because it serves as the cycle ID.
    prev_reached_count = None
    finished_dfs, snapshots = [], [state]
    is_active = F.col("reached") | F.col("up").isNotNull()
    while True:
        state = snapshot(
            _propagate_to_ancestors(state),
            reached=F.count_if("reached"),
            unsettled=F.count_if("unsettled"),
        )
        snapshots.append(state)
        if (
            state.metrics["reached"] in (0, prev_reached_count)
            and not state.metrics["unsettled"]
        ):
            break
        prev_reached_count = state.metrics["reached"]
        finished_dfs.append(state.frame.filter(~is_active))
        state = state.viewed_as(state.frame.filter(is_active))

    totals_df = union_by_name(
        [*finished_dfs, state.frame.filter(~F.col("reached"))]
    ).select("node", "size", "total")
    if state.metrics["reached"]:
        totals_df = totals_df.union(_cycle_totals(state, initial_df))
    totals_df = materialize(totals_df.filter(F.col("size") > 1))
    for state_snapshot in snapshots:
        state_snapshot.discard()
    return totals_df.join(initial_df.select("node", "weight"), "node").select(
        "node",
        (F.col("size") - 1).cast("bigint").alias("descendants"),
        "weight",
        F.col("total").cast("bigint").alias("total_weight"),
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of ``edges_df(node, other)`` and return ``(node, label)``.

    The label is an arbitrary node of the component. Nodes with no edge to another node are omitted. In each
    iteration, every node points to the node with the minimum hash among itself and its neighbours, then merges
    into its target's target. Hash order is random, so a path contracts to about a third of its length and a hub
    quickly merges with all its neighbours. Label propagation would need one iteration per hop.
    """
    remaining_edges = snapshot(_distinct_edges(edges_df))
    mappings = []
    while remaining_edges.rows or not mappings:
        with remaining_edges as graph, snapshot(
            _min_hash_neighbours(graph.frame)
        ) as targets:
            next_targets = targets.viewed_as(targets.frame.toDF("target", "label"))
            mapping = snapshot(
                lookup_join(targets.frame, next_targets, ["target"]).drop("target")
            )
            contracted_df = graph.frame
            for endpoint in ("node", "other"):
                contracted_df = lookup_join(
                    contracted_df,
                    mapping.viewed_as(mapping.frame.toDF(endpoint, f"new_{endpoint}")),
                    [endpoint],
                )
            remaining_edges = snapshot(
                _distinct_edges(
                    contracted_df.select("new_node", "new_other").toDF("node", "other")
                )
            )
        mappings.append(mapping)

    # Compose the mappings in reverse so that each join is only as large as that iteration's graph.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        later_labels = labels.viewed_as(labels.frame.toDF("label", "later_label"))
        joined_df = lookup_join(mapping.frame, later_labels, ["label"], "left")
        labels = mapping.viewed_as(
            joined_df.select("node", F.coalesce("later_label", "label").alias("label"))
        )
    return labels.frame


def _snapshot_pointers(pointers_df: DataFrame) -> Snapshot:
    return snapshot(pointers_df, open=F.count_if(~F.col("done")))


def _internal_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes that have children. A dangling ``parent`` becomes null; all other parents are in the result."""
    parent_ids_df = nodes_df.select(F.col("parent").alias("node")).distinct()
    parents = snapshot(nodes_df.join(parent_ids_df, "node", "left_semi"))
    known_parents = parents.viewed_as(
        parents.frame.select(
            F.col("node").alias("parent"), F.col("node").alias("known")
        )
    )
    joined_df = lookup_join(parents.frame, known_parents, ["parent"], "left")
    return joined_df.withColumn("parent", F.col("known")).drop("known")


def _aggregate_leaves_into_parents(nodes_df: DataFrame) -> DataFrame:
    """Return the internal nodes, with ``size`` and ``total`` summed over each node and its leaf children."""
    parents_df = _internal_nodes(nodes_df)
    weight = F.col("weight").cast("decimal(38,0)")
    one = F.lit(1).cast("decimal(38,0)")
    contributions = [
        parents_df.withColumns({"size": one, "total": weight}),
        nodes_df.select(
            F.col("parent").alias("node"), one.alias("size"), weight.alias("total")
        ),
        parents_df.select(
            F.col("parent").alias("node"),
            (-one).alias("size"),
            (-weight).alias("total"),
        ),
    ]
    totals_df = (
        union_by_name(contributions)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("parent", "weight")),
            *(F.sum(name).alias(name) for name in ("size", "total")),
        )
    )
    return totals_df.filter(F.col("weight").isNotNull())


def _propagate_to_ancestors(state: Snapshot) -> DataFrame:
    nodes_df = state.frame.select("node", "up", "low", "size", "total")
    targets = state.viewed_as(
        nodes_df.select("node", "up", "low").toDF("up", "next_up", "next_low")
    )
    current_df = lookup_join(nodes_df, targets, ["up"], "left").drop("up")
    propagated_df = nodes_df.filter(F.col("up").isNotNull()).select(
        F.col("up").alias("node"), "size", "total"
    )
    is_reached = F.count("*") > 1
    return (
        union_by_name([current_df, propagated_df])
        .groupBy("node")
        .agg(
            F.max("next_up").alias("up"),
            F.least(F.max("low"), F.max("next_low")).alias("low"),
            F.sum("size").alias("size"),
            F.sum("total").alias("total"),
            is_reached.alias("reached"),
            (is_reached & (F.max("next_low") < F.max("low"))).alias("unsettled"),
        )
    )


def _cycle_totals(state: Snapshot, initial_df: DataFrame) -> DataFrame:
    """Return the size and total of the whole component for each node on a cycle."""
    cycle_nodes_df = state.frame.filter("reached").select(
        "node", F.col("low").alias("cycle")
    )
    members_df = lookup_join(
        state.frame.select("node", "up"),
        state.viewed_as(cycle_nodes_df.toDF("up", "cycle")),
        ["up"],
    )
    totals_df = (
        members_df.join(initial_df, "node")
        .groupBy("cycle")
        .agg(*(F.sum(name).alias(name) for name in ("size", "total")))
    )
    return lookup_join(cycle_nodes_df, state.viewed_as(totals_df), ["cycle"]).select(
        "node", "size", "total"
    )


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    return (
        edges_df.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _min_hash_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``target``: the node with the minimum hash among itself and its neighbours."""
    min_hash_node = F.when(
        F.xxhash64("node") < F.xxhash64("other"), F.col("node")
    ).otherwise(F.col("other"))
    candidates_df = edges_df.select(
        F.explode(F.array("node", "other")).alias("end"), min_hash_node.alias("target")
    )
    return candidates_df.groupBy(F.col("end").alias("node")).agg(
        F.min_by("target", F.xxhash64("target")).alias("target")
    )
