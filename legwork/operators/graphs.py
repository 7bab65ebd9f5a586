"""Undirected graph algorithms implemented with joins and aggregations.

They all take ``edges`` with the columns (node, neighbour, weight) and every edge in both directions,
as produced by ``symmetrize_edges``. Incoming messages are partially aggregated before the shuffle and
outgoing messages go through ``skew_join``, so a high-degree node is never handled by a single task.
Iterative algorithms materialize their state to shared storage and run until convergence.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legwork.operators.joins import ROWS_PER_SALT_BUCKET, broadcast_if_small, skew_join
from legwork.scratch import checkpoint, materialize

CHECKPOINT_INTERVAL = 5
# Two communities are close if the edges between them hold at least this fraction of each one's weight.
CLOSE_SHARE = 0.05


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Return materialized edges in both directions for weighted node ``pairs``, each listed once, without self-loops."""
    src, dst, weight = map(F.col, pairs.columns)
    directions = [
        F.struct(a.alias("node"), b.alias("neighbour"))
        for a, b in [(src, dst), (dst, src)]
    ]
    return materialize(
        pairs.select(F.inline(F.array(*directions)), weight.alias("weight"))
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return (node, degree) for every node with at least one edge."""
    return edges.groupBy("node").agg(F.count("*").alias("degree"))


def orient_edges_by_degree(edges: DataFrame) -> DataFrame:
    """Return each edge once as (node, neighbour), directed from the lower-degree to the higher-degree endpoint.

    This bounds the out-degree by sqrt(2 * m) for m undirected edges, and leaves hubs almost no outgoing edges.
    """
    with_degrees = _join_node_attributes(edges, compute_degrees(edges))
    is_forward = F.struct("degree", "node") < F.struct("neighbour_degree", "neighbour")
    return with_degrees.filter(is_forward).select("node", "neighbour")


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return (node, degree, n_triangles).

    Each triangle is found once, by intersecting the oriented adjacency lists of its two lower-degree nodes.
    """
    adjacency = checkpoint(
        orient_edges_by_degree(edges)
        .groupBy("node")
        .agg(F.collect_list("neighbour").alias("above"))
    )
    joined = skew_join(
        adjacency.withColumn("middle", F.explode("above")),
        adjacency.toDF("middle", "above_middle"),
        "middle",
    )
    triangles = joined.select(
        "node",
        "middle",
        F.explode(F.array_intersect("above", "above_middle")).alias("top"),
    )
    triangle_nodes = triangles.select(
        F.explode(F.array("node", "middle", "top")).alias("node")
    )
    counts = triangle_nodes.groupBy("node").agg(F.count("*").alias("n_triangles"))
    return (
        compute_degrees(edges).join(counts, "node", "left").fillna(0, ["n_triangles"])
    )


def compute_weighted_pagerank(
    edges: DataFrame, n_passes: int, damping: float
) -> DataFrame:
    """Return (node, degree, score) after ``n_passes`` iterations of weighted PageRank, with scores initialized to 1.

    Edges are collected once into adjacency lists of bounded length, so each iteration sorts and joins
    lists instead of individual edges.
    """
    totals = materialize(
        edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    salt = F.pmod(
        F.xxhash64("neighbour"), F.ceil(F.col("degree") / ROWS_PER_SALT_BUCKET)
    )
    out_edge = F.struct(
        "neighbour", (F.col("weight") / F.col("strength")).alias("share")
    )
    adjacency = (
        skew_join(edges, totals, "node")
        .groupBy("node", salt)
        .agg(F.collect_list(out_edge).alias("links"))
    )
    adjacency = materialize(adjacency.select("node", "links"))
    score = (1 - damping) + damping * F.sum(F.col("score") * F.col("share"))
    scores = totals.select("node", "degree", F.lit(1.0).alias("score"))
    for iteration in range(1, n_passes + 1):
        contributions = skew_join(adjacency, scores, "node").select(
            "score", F.inline("links")
        )
        by_target = contributions.groupBy(F.col("neighbour").alias("node"))
        scores = by_target.agg(F.count("*").alias("degree"), score.alias("score"))
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores


def compute_hop_distances(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return (node, hops, source) for nodes reachable from the one-column ``sources``; ties go to the smallest source."""
    start = (
        sources.toDF("node")
        .distinct()
        .select("node", F.lit(0).alias("hops"), F.col("node").alias("source"))
    )
    levels = [materialize(start)]
    while not levels[-1].isEmpty():
        candidates = skew_join(edges, levels[-1], "node").groupBy(
            F.col("neighbour").alias("node")
        )
        candidates = candidates.agg(
            (F.min("hops") + 1).alias("hops"), F.min("source").alias("source")
        )
        # In an undirected graph, a visited neighbour must be in one of the last two BFS levels.
        levels.append(
            materialize(
                candidates.join(
                    reduce(DataFrame.union, levels[-2:]), "node", "left_anti"
                )
            )
        )
    return reduce(DataFrame.union, levels)


def core_numbers(edges: DataFrame) -> DataFrame:
    """Return (node, degree, core), where core is the largest k such that the node is in a subgraph of minimum degree k.

    Each node's value starts at its degree and is repeatedly lowered to the h-index of its neighbours'
    values (Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013). Only
    neighbours of changed nodes are recomputed.
    """
    # A node's neighbours have few distinct values, so this window covers a small histogram even for a hub.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("core"))
    )
    updates = {
        "core": F.least("core", "h_index"),
        "fell": F.col("h_index") < F.col("core"),
    }
    cores = materialize(compute_degrees(edges).withColumn("core", F.col("degree")))
    active_edges = edges
    while True:
        messages = skew_join(
            active_edges,
            cores.select(F.col("node").alias("neighbour"), "core"),
            "neighbour",
        )
        candidates = (
            messages.groupBy("node", "core")
            .count()
            .select("node", F.least("core", cumulative_count).alias("level"))
        )
        h_index = candidates.groupBy("node").agg(F.max("level").alias("h_index"))
        cores = materialize(
            cores.join(h_index, "node", "left").withColumns(updates).drop("h_index")
        )
        changed_nodes = cores.filter("fell").select("node")
        n_changed = changed_nodes.count()
        if not n_changed:
            return cores.drop("fell")
        # Broadcast explicitly: adaptive execution would only detect the small side after shuffling all edges.
        active_nodes = skew_join(
            edges, broadcast_if_small(changed_nodes, n_changed), "node", "left_semi"
        )
        active_nodes = materialize(
            active_nodes.select(F.col("neighbour").alias("node")).distinct()
        )
        active_edges = skew_join(
            edges,
            broadcast_if_small(active_nodes, active_nodes.count()),
            "node",
            "left_semi",
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label, size), where the label is the smallest node of the component.

    Each iteration points every node to its smallest neighbour and contracts the resulting trees into
    single nodes. This takes a logarithmic number of iterations, even on a long chain.
    """
    remaining = edges.select("node", "neighbour")
    merges = []
    while True:
        roots = _find_roots(
            remaining.groupBy("node").agg(
                F.least("node", F.min("neighbour")).alias("label")
            )
        )
        merges.append(roots)
        remaining = materialize(
            _relabel_edges(remaining, roots)
            .filter(F.col("node") != F.col("neighbour"))
            .distinct()
        )
        if remaining.isEmpty():
            return _with_component_sizes(reduce(_apply_merges, merges))


def communities(edges: DataFrame, min_gain: float) -> DataFrame:
    """Return (node, label, size) for connected communities, where the label is the community's smallest node.

    Every node is first clustered with its heaviest neighbour. Communities that are each other's best match
    are then merged until no merge would raise the weighted modularity by more than ``min_gain``. In a large
    graph, merging the two halves of a small community gains far less than that, so close communities
    (see ``CLOSE_SHARE``) are merged at any positive gain.
    """
    labels = renames = _cluster_by_heaviest_neighbour(edges)
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    community_edges = edges
    while True:
        grouped = _relabel_edges(community_edges, renames).groupBy("node", "neighbour")
        community_edges = materialize(grouped.agg(F.sum("weight").alias("weight")))
        renames = materialize(
            _find_best_merges(
                community_edges.withColumn("weight", F.col("weight") / total_weight),
                min_gain,
            )
        )
        if renames.isEmpty():
            return _with_component_sizes(labels)
        labels = materialize(_apply_merges(labels, renames))


def _cluster_by_heaviest_neighbour(edges: DataFrame) -> DataFrame:
    """Return (node, label) after clustering each node with its heaviest neighbour; ties go to the smallest neighbour."""
    heaviest = F.min_by("neighbour", F.struct(-F.col("weight"), "neighbour"))
    pointers = materialize(edges.groupBy("node").agg(heaviest.alias("label")))
    # Each cluster has one pair of nodes that point to each other. Making the smaller one the root breaks the cycle.
    is_root = (F.col("next_label") == F.col("node")) & (F.col("node") < F.col("label"))
    parent = F.when(is_root, F.col("node")).otherwise(F.col("label"))
    return _find_roots(_with_next_label(pointers).select("node", parent.alias("label")))


def _find_best_merges(community_edges: DataFrame, min_gain: float) -> DataFrame:
    """Return (node, label) for communities that are each other's best match by modularity gain.

    Each row maps the larger id to the smaller. Edge weights must sum to 1.
    """
    with_strengths = _join_node_attributes(
        community_edges, _compute_weighted_degrees(community_edges)
    )
    gain = 2 * (F.col("weight") - F.col("strength") * F.col("neighbour_strength"))
    pair = F.struct(
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("label"),
    )
    are_close = F.col("weight") >= CLOSE_SHARE * F.greatest(
        "strength", "neighbour_strength"
    )
    candidates = with_strengths.filter(
        (F.col("node") != F.col("neighbour"))
        & (gain > F.when(are_close, 0).otherwise(min_gain))
    )
    best_matches = candidates.groupBy("node").agg(
        F.max_by(pair, F.struct(gain, pair)).alias("pair")
    )
    return (
        best_matches.groupBy("pair")
        .count()
        .filter(F.col("count") == 2)
        .select("pair.*")
    )


def _find_roots(forest: DataFrame) -> DataFrame:
    """Resolve each node of a (node, label) forest to its root by pointer jumping, halving every path per iteration."""
    forest = materialize(forest)
    updates = {
        "label": F.col("next_label"),
        "moved": F.col("next_label") != F.col("label"),
    }
    while True:
        updated = materialize(
            _with_next_label(forest).withColumns(updates).drop("next_label")
        )
        forest = updated.select("node", "label")
        if updated.filter("moved").isEmpty():
            return forest


def _with_next_label(pointers: DataFrame) -> DataFrame:
    return skew_join(pointers, pointers.toDF("label", "next_label"), "label")


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.sum("weight").alias("strength"))


def _join_node_attributes(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join a (node, <attribute>) table to both endpoints of each edge, as <attribute> and neighbour_<attribute>."""
    neighbour_attributes = attributes.toDF(
        "neighbour", f"neighbour_{attributes.columns[1]}"
    )
    return skew_join(
        skew_join(edges, attributes, "node"), neighbour_attributes, "neighbour"
    )


def _remap_values(df: DataFrame, column: str, renames: DataFrame) -> DataFrame:
    """Map ``column`` through the (node, label) table ``renames``, leaving unmatched values unchanged."""
    joined = skew_join(df, renames.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)


def _relabel_edges(edges: DataFrame, renames: DataFrame) -> DataFrame:
    return _remap_values(_remap_values(edges, "node", renames), "neighbour", renames)


def _apply_merges(labels: DataFrame, renames: DataFrame) -> DataFrame:
    return _remap_values(labels, "label", renames)


def _with_component_sizes(labels: DataFrame) -> DataFrame:
    """Relabel each component with its smallest node and add its size."""
    components = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    return skew_join(labels, components, "label").select(
        "node", F.col("smallest").alias("label"), "size"
    )
