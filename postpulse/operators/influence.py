"""PageRank over the user-to-author reaction graph.

Each user's score is a common *base* score plus the contributions from incoming edges. Any base
gives the same proportions, so scores are normalised only at the end. Most users have no incoming
edges and stay at the base. Their contributions are therefore aggregated once, and only the
authors' scores are updated iteratively.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.engagement import deduplicate_reactions, join_posts
from postpulse.operators.relational import union_all
from postpulse.operators.skew import get_hot_key_threshold, join_skewed
from postpulse.session import cached, get_shuffle_partitions
from postpulse.storage.workspace import materialize, create_temporary_folder

DAMPING_FACTOR = 0.85

# Iteration stops when no score's relative change since the last checkpoint exceeds this value.
TOLERANCE = 5e-8

_STEPS_PER_CHECKPOINT = 5
_EDGES_PER_TASK = 200_000


def influence_rank(
    posts: DataFrame,
    interactions: DataFrame,
    damping: float = DAMPING_FACTOR,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return `n_received`, `n_made` and `influence` (summing to 1) for each user in the graph.

    Each reaction is an edge from the reacting user to the post's author; self-reactions and edges
    with a closed account at either end are excluded. The influence of dangling nodes (users who
    never react) is redistributed uniformly.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    edges = materialize(_build_edges(posts, interactions))
    degrees = materialize(_compute_user_degrees(edges))
    graph_stats = degrees.selectExpr(
        "count(*) AS n_users",
        "sum(n_made) FILTER (WHERE n_received > 0) AS n_links",
        "max(n_shards) FILTER (WHERE n_received > 0) AS most_shards",
    ).collect()[0]
    counts = degrees.select("user_id", "n_received", "n_made")
    if not graph_stats.n_users:
        return counts.withColumn("influence", F.lit(1.0))

    weighted_edges = join_skewed(edges, degrees, ["user_id"], "author_id").withColumns(
        {
            "share": damping * F.col("n_links") / F.col("n_made"),
            "shard": F.pmod(F.xxhash64("author_id"), "n_shards"),
        }
    )
    authors = materialize(
        _authors(degrees, weighted_edges.filter("n_received = 0"), damping)
    )
    # If no author needs sharding, omitting the shard key saves one of the two shuffles per step.
    join_keys = ["user_id", "shard"] if graph_stats.most_shards > 1 else ["user_id"]
    n_partitions = min(
        get_shuffle_partitions(posts.sparkSession),
        graph_stats.n_links // _EDGES_PER_TASK + 1,
    )
    author_edges = weighted_edges.filter("n_received > 0").select(
        *join_keys, "author_id", "share"
    )
    # Cache the edges partitioned and sorted by join key, so all steps share one shuffle and sort.
    with cached(
        author_edges.repartition(n_partitions, *join_keys).sortWithinPartitions(
            *join_keys
        )
    ) as cached_edges:
        graph = _Graph(authors, cached_edges, join_keys, graph_stats.n_users, damping)
        scores, base_score, total_score = graph.converge(tolerance)
    return counts.join(scores.select("user_id", "score"), "user_id", "left").select(
        *counts.columns,
        (F.coalesce("score", F.lit(base_score)) / total_score).alias("influence"),
    )


def _build_edges(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    reactions = deduplicate_reactions(interactions, "post_id", "user_id")
    return (
        join_posts(
            reactions, posts.select("post_id", F.col("user_id").alias("author_id"))
        )
        .filter(F.col("user_id") != F.col("author_id"))
        .groupBy("user_id", "author_id")
        .agg(F.count("*").alias("n_links"))
    )


def _compute_user_degrees(edges: DataFrame) -> DataFrame:
    """Compute each user's weighted in- and out-degree, and the shard count for their outgoing edges."""
    endpoints = [
        edges.selectExpr("user_id", "0L AS n_received", "n_links AS n_made"),
        edges.selectExpr(
            "author_id AS user_id", "n_links AS n_received", "0L AS n_made"
        ),
    ]
    return (
        union_all(endpoints)
        .groupBy("user_id")
        .agg(
            F.expr("sum(n_received) AS n_received"),
            F.expr("sum(n_made) AS n_made"),
            F.expr(
                f"count_if(n_made > 0) div {get_hot_key_threshold(edges)} + 1 AS n_shards"
            ),
        )
    )


def _authors(
    degrees: DataFrame, non_author_edges: DataFrame, damping: float
) -> DataFrame:
    """Compute the per-author coefficients that stay constant across iterations.

    `bases` is the author's own base score plus contributions from non-authors, as a multiple of the
    base score. `unspent` is the fraction of their score not propagated along outgoing edges.
    """
    target_id = F.col("author_id").alias("user_id")
    contributions = non_author_edges.groupBy(target_id).agg(
        F.sum("share").alias("gift")
    )
    return (
        degrees.filter("n_received > 0")
        .join(contributions, "user_id", "left")
        .select(
            "user_id",
            "n_shards",
            F.expr("1 + coalesce(gift, 0) AS bases"),
            (1 - damping * F.signum("n_made")).alias("unspent"),
        )
    )


@dataclass(frozen=True)
class _Graph:
    """The author subgraph of a graph with `n_users` nodes. Its `edges` join to scores on `keys`."""

    authors: DataFrame
    edges: DataFrame
    keys: list[str]
    n_users: int
    damping: float

    def converge(self, tolerance: float) -> tuple[DataFrame, float, float]:
        """Iterate to convergence; return author scores, the base score and the total over all users.

        The base score is fixed between checkpoints, so those steps run as one query. At each
        checkpoint it is reset to the mean score not propagated along edges, which converges fastest.
        """
        scores = self.authors.withColumn("score", F.col("bases") / (1 - self.damping))
        base_score = 1.0
        previous_dir = None
        while True:
            checkpoint = scores.select(
                *self.authors.columns, F.col("score").alias("previous")
            )
            for _ in range(_STEPS_PER_CHECKPOINT - 1):
                scores = self._step(scores, self.authors, base_score)
            checkpoint_dir = create_temporary_folder(scores.sparkSession)
            scores = (checkpoint_dir / "scores").write_table(
                self._step(scores, checkpoint, base_score)
            )
            if previous_dir:
                previous_dir.discard()
            n_authors, author_total, unpropagated, max_change = scores.selectExpr(
                "count(*)",
                "sum(score)",
                "sum(score * unspent)",
                "max(abs(1 - previous / score))",
            ).collect()[0]
            non_author_total = base_score * (self.n_users - n_authors)
            if max_change <= tolerance:
                return scores, base_score, author_total + non_author_total
            base_score = (
                unpropagated + non_author_total * (1 - self.damping)
            ) / self.n_users
            previous_dir = checkpoint_dir

    def _step(
        self, scores: DataFrame, vertices: DataFrame, base_score: float
    ) -> DataFrame:
        """Run one PageRank iteration from `scores` and return `vertices` with their updated `score`."""
        shard_exprs = (
            ["explode(sequence(0, n_shards - 1)) AS shard"]
            if "shard" in self.keys
            else []
        )
        scored_edges = self.edges.join(
            scores.selectExpr("user_id", "score", *shard_exprs), self.keys
        )
        contributions = [
            vertices.withColumn("score", base_score * F.col("bases")),
            scored_edges.selectExpr("author_id AS user_id", "share * score AS score"),
        ]
        attributes = [
            F.max(name).alias(name) for name in vertices.columns if name != "user_id"
        ]
        return (
            union_all(contributions)
            .groupBy("user_id")
            .agg(*attributes, F.sum("score").alias("score"))
        )
