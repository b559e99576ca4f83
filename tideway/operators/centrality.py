"""PageRank on an undirected graph (Brin and Page, 1998)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    stack,
    xxhash64,
)

from tideway.session import materialize, get_shuffle_partitions

# Nodes with a degree below this threshold aren't worth sharding.
MIN_SHARD_LINKS = 50_000
# Checkpointing the scores bounds both the plan size and the recomputation after executor loss.
_CHECKPOINT_INTERVAL = 5


def page_rank(
    edges_df: DataFrame,
    iterations: int,
    damping: float = 0.85,
    min_shard_links: int = MIN_SHARD_LINKS,
) -> DataFrame:
    """Return the degree (``links``) and ``score`` of each ``node`` in a two-column edge list.

    Edge direction, duplicate edges and self-loops are ignored. Scores start uniform and sum to 1.

    A hub, a node with more edges than the per-task average, is split into shards that each get a
    copy of its score. Edges are materialized once to shared storage, so executor loss never
    rebuilds the graph, and the iterations between checkpoints reuse a single shuffle of the edges.
    """
    arcs_df = materialize(_symmetrize_edges(edges_df), "arcs")
    nodes_df = materialize(
        arcs_df.groupBy("node").agg(count("*").alias("links")), "nodes"
    )
    node_count, arc_count = nodes_df.agg(count("*"), F.sum("links")).first()
    if not node_count:
        return nodes_df.withColumn("score", lit(0.0))

    links_per_shard = max(
        min_shard_links, arc_count // get_shuffle_partitions(edges_df.sparkSession)
    )
    num_shards = ceil(col("links") / links_per_shard)
    # Each hub holds more than one partition's share of the arcs, so there are fewer hubs than
    # partitions and they are safe to broadcast.
    hubs_df = nodes_df.filter(num_shards > 1).select("node", num_shards.alias("shards"))
    shard = pmod(xxhash64("neighbour"), coalesce("shards", lit(1)))
    arcs_df = arcs_df.join(broadcast(hubs_df), "node", "left").select(
        "node", shard.alias("shard"), "neighbour"
    )

    scores_df = nodes_df.withColumn("score", lit(1 / node_count))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df, "scores")
        contributions_df = scores_df.select(
            "node",
            explode(sequence(lit(0), num_shards - 1)).alias("shard"),
            (col("score") / col("links")).alias("share"),
        )
        # Each edge yields one contribution, so counting them gives the degree without another join.
        scores_df = (
            arcs_df.join(contributions_df, ["node", "shard"])
            .groupBy(col("neighbour").alias("node"))
            .agg(
                count("*").alias("links"),
                ((1 - damping) / node_count + damping * F.sum("share")).alias("score"),
            )
        )
    return scores_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    src, dst = (col(name) for name in edges_df.columns)
    undirected_df = (
        edges_df.filter(src != dst)
        .select(least(src, dst).alias("low"), greatest(src, dst).alias("high"))
        .distinct()
    )
    return undirected_df.select(
        stack(lit(2), "low", "high", "high", "low").alias("node", "neighbour")
    )
