"""Graph algorithms implemented as iterative joins and aggregations.

Node tables have a ``node`` column and edge tables have ``src`` and ``dst``. Graphs made of cliques
are instead represented as a membership table of distinct ``group`` and ``node`` pairs.
Every loop writes its state to the shared checkpoint directory, which truncates lineage and limits
recomputation after an executor failure to one step.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.joins import null_safe_join, union_all
from earshot.operators.ranking import first_per_group
from earshot.session import checkpoint, materialize_to_parquet

_PAGERANK_CHECKPOINT_INTERVAL = 9


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge followed by its reverse."""
    reverse = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    attribute_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reverse)), *attribute_cols
    )


def connected_components(nodes: DataFrame, undirected_edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum node ID in each node's connected component.

    Uses the alternating large-star and small-star algorithm of Kiveris et al. (2014). The edge
    count never increases, and in practice the iteration count is logarithmic in component size.
    """
    oriented = undirected_edges.select(
        F.greatest("src", "dst"), F.least("src", "dst")
    ).toDF("src", "dst")
    edges = materialize_to_parquet(
        oriented.filter(F.col("src") != F.col("dst")).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    labelled = nodes.join(edges.toDF("node", "component"), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the distinct ``neighbours`` that share a group with each node.

    A node's largest group is counted from its size. Only its other groups are joined, to find
    neighbours outside the largest, which avoids a quadratic self-join on a very large group.
    """
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    with_sizes = null_safe_join(members, group_sizes, ["group"])
    largest_groups = first_per_group(with_sizes, ["node"], [F.desc("size"), "group"])
    largest_groups = largest_groups.withColumnRenamed("group", "largest")
    peers = members.select("group", F.col("node").alias("other"))
    other_groups = null_safe_join(members, largest_groups, ["node"]).filter(
        F.col("group") != F.col("largest")
    )
    pairs = (
        null_safe_join(other_groups, peers, ["group"])
        .select("node", "largest", "other")
        .distinct()
    )
    extra_pairs = null_safe_join(
        pairs, peers.toDF("largest", "other"), ["largest", "other"], "anti"
    )
    return (
        largest_groups.select("node", (F.col("size") - 1).alias("neighbours"))
        .union(extra_pairs.select("node", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def shortest_paths(sources: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``hops`` and the minimum predecessor ``via`` for each node reachable from ``sources``.

    Runs a breadth-first search in which nodes sharing a group are one hop apart. Each group is
    visited once and then pruned from the membership table, so the input shrinks every iteration.
    """
    via = F.lit(None).cast(sources.schema["node"].dataType).alias("via")
    levels = [
        materialize_to_parquet(sources.select("node", F.lit(0).alias("hops"), via))
    ]
    unvisited = members
    while not levels[-1].isEmpty():
        frontier = null_safe_join(
            unvisited, levels[-1].select("node"), ["node"], "semi"
        )
        frontier_groups = frontier.groupBy("group").agg(F.min("node").alias("via"))
        marked = materialize_to_parquet(
            null_safe_join(unvisited, frontier_groups, ["group"], "left")
        )
        # Groups of earlier levels are already pruned, so only the last level's nodes can reappear.
        reached = (
            marked.dropna(subset="via").groupBy("node").agg(F.min("via").alias("via"))
        )
        next_level = reached.join(levels[-1], "node", "anti")
        levels.append(
            materialize_to_parquet(
                next_level.select("node", F.lit(len(levels)).alias("hops"), "via")
            )
        )
        unvisited = marked.filter(F.col("via").isNull()).drop("via")
    return union_all(levels)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each node's PageRank ``score`` over edges that have a ``weight``.

    Dangling nodes always teleport. The teleport mass per node is computed once per checkpoint and
    held constant in between, which changes the scale of the scores but not their proportions.
    Iteration stops when a bound on the total error falls below ``tolerance``.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
    transition_prob = (damping * F.col("weight") / F.col("leaving")).alias("share")
    transitions = materialize_to_parquet(
        null_safe_join(edges, out_weights, ["src"]).select(
            "src", "dst", transition_prob
        )
    )
    teleport_prob = (
        F.when(F.col("leaving").isNull(), 1.0).otherwise(1 - damping).alias("jumps")
    )
    nodes = materialize_to_parquet(
        nodes.toDF("src").join(out_weights, "src", "left").select("src", teleport_prob)
    )
    score = F.col("score")
    contribution = (score * F.col("share")).alias("score")
    score_sum = F.sum(score).alias("score")
    scores = nodes.select("src", F.lit(1.0).alias("score"))
    teleport_mass = 1 - damping
    while True:
        teleport_scores = nodes.select("src", F.lit(teleport_mass).alias("score"))
        for _ in range(_PAGERANK_CHECKPOINT_INTERVAL):
            prev_scores = scores
            contributions = null_safe_join(transitions, scores, ["src"]).select(
                "dst", contribution
            )
            scores = teleport_scores.union(contributions).groupBy("src").agg(score_sum)
        state = checkpoint(
            scores.join(prev_scores.toDF("src", "before"), "src").join(nodes, "src")
        )
        total_mass, l1_delta, teleport_mass = state.agg(
            F.sum(score),
            F.sum(F.abs(score - F.col("before"))),
            F.avg(score * F.col("jumps")),
        ).first()
        if (
            not total_mass
            or l1_delta * damping / (1 - damping) < tolerance * total_mass
        ):
            return state.select("src", score / (total_mass or 1.0)).toDF(
                "node", "score"
            )
        scores = state.select("src", "score")


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each node in a symmetric, weighted edge list.

    Nodes move to the neighbouring community with the largest modularity gain, as in the first
    phase of the Louvain method. Updates are synchronous, so each iteration allows moves in only one
    direction of the community hash order; otherwise pairs would swap indefinitely. An iteration is
    accepted only if it improves modularity, and the search stops when neither direction does.
    """
    strengths = edges.groupBy("src").agg(F.sum("weight")).toDF("node", "strength")
    members = checkpoint(strengths.withColumn("community", F.col("node")))
    total_weight = members.agg(F.sum("strength")).first()[0] or 1

    def evaluate(assignments: DataFrame) -> tuple[DataFrame, float]:
        state = materialize_to_parquet(
            _with_best_community(assignments, edges, total_weight)
        )
        return state, round(
            (state.agg(F.sum("gain")).first()[0] or 0) / total_weight, 10
        )

    (best_state, modularity), stalled_iterations = evaluate(members), 0
    for to_lower_hash in cycle([True, False]):
        can_move = (F.xxhash64("best") < F.xxhash64("community")) == to_lower_hash
        next_community = (
            F.when(can_move, F.col("best"))
            .otherwise(F.col("community"))
            .alias("community")
        )
        new_state, new_modularity = evaluate(
            best_state.select("node", "strength", next_community)
        )
        if new_modularity > modularity:
            best_state = new_state
            modularity = new_modularity
            stalled_iterations = 0
        elif (stalled_iterations := stalled_iterations + 1) == 2:
            break
    return best_state.select("node", "community")


def _with_min_neighbour(edges: DataFrame, adjacency: DataFrame) -> DataFrame:
    return null_safe_join(
        edges, adjacency.groupBy("src").agg(F.min("dst").alias("lowest")), ["src"]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return _with_min_neighbour(reversed_edges, symmetrize_edges(edges)).select(
        F.col("dst").alias("src"), F.least("src", "lowest").alias("dst")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("dst") == F.col("lowest"), F.col("src")).otherwise(F.col("dst"))
    edges_with_min = _with_min_neighbour(edges, edges)
    return edges_with_min.select(
        node.alias("src"), F.col("lowest").alias("dst")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    in_chain = ((F.min("dst") < F.col("src")) & (F.count("*") > 1)).alias("in_chain")
    return (
        symmetrize_edges(edges)
        .groupBy("src")
        .agg(in_chain)
        .filter("in_chain")
        .isEmpty()
    )


def _with_best_community(
    members: DataFrame, edges: DataFrame, total_weight: float
) -> DataFrame:
    """Add ``best``, the current or neighbouring community with the largest modularity gain.

    ``gain`` is for the node's current community. Up to a constant, the gains sum to the modularity.
    """
    dst_communities = members.select(
        F.col("node").alias("dst"), F.col("community").alias("option")
    )
    candidate_weights = (
        null_safe_join(edges, dst_communities, ["dst"])
        .select(F.col("src").alias("node"), "option", "weight")
        .union(members.select("node", "community", F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("pull"))
    )
    volumes = members.groupBy(F.col("community").alias("option")).agg(
        F.sum("strength").alias("volume")
    )
    is_move = F.col("option") != F.col("community")
    volume_without_node = F.col("volume") - F.when(is_move, 0).otherwise(
        F.col("strength")
    )
    gain = F.col("pull") - F.col("strength") * (volume_without_node / total_weight)
    return (
        null_safe_join(
            null_safe_join(candidate_weights, volumes, ["option"]), members, ["node"]
        )
        .groupBy(*members.columns)
        .agg(
            F.min_by("option", F.struct(-gain, is_move, "option")).alias("best"),
            F.sum(F.when(~is_move, gain)).alias("gain"),
        )
    )
