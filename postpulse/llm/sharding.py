"""Partition a corpus into balanced shards that co-locate linked documents.

Linked documents are initially distributed evenly. In each round of label propagation, a document
counts its neighbours per shard and requests the most common shard with free capacity. Moves are
accepted in order of gain until the shard is full. All members of a group are neighbours, but they
are counted per shard and never expanded into pairs. Unlinked documents do not affect the edge cut,
so they are assigned last to balance the shards.
"""

import logging
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.rows import wrap_rows_with_id, unwrap_rows
from postpulse.operators.relational import union_all
from postpulse.operators.running import with_running_totals
from postpulse.operators.skew import join_skewed
from postpulse.storage.workspace import materialize

_LINKED, _LARGE, _SMALL = range(3)
_NO_VOTER = 2**63 - 1

_log = logging.getLogger(__name__)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: str | None = None,
    links: DataFrame | None = None,
    slack: float = 0.01,
    max_rounds: int | None = None,
) -> DataFrame:
    """Add `shard` and `slot` (consecutive from 0 within each shard) to rows that have a `size`.

    Rows are linked if they share a value in the `group` column, or if `links` pairs their ids as
    `doc_id` and `other_id`. No move grows a shard beyond `1 + slack` times the mean size, so a
    group that is too large for one shard fills several in turn. Iteration continues while the edge
    cut improves; a warning is logged if `max_rounds` is set and stops it earlier.

    A null group or id creates no link, and a size that is null or below 1 counts as 1. Rows are
    never split, so a row larger than the shard capacity produces an oversized shard. Duplicate rows
    are assigned separately, and ties are broken by input order. Existing `shard` and `slot` columns
    are replaced and all others are preserved. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = wrap_rows_with_id(
        docs,
        size=F.greatest(F.col("size").cast("bigint"), F.lit(1)),
        group=F.col(group) if group else F.lit(None).cast("int"),
    )
    edges = None if links is None else materialize(_build_symmetric_edges(rows, links))
    n_rows = rows.count()
    nodes = materialize(_with_shuffled_positions(rows, edges, n_rows))
    size_by_kind = dict(nodes.groupBy("kind").sum("size").collect())

    def distribute_nodes(kind: int, loads: np.ndarray) -> DataFrame:
        shard = _shard_at(
            F.col("position"), _water_filling_shares(loads, size_by_kind.get(kind, 0))
        )
        return nodes.filter(F.col("kind") == kind).select(
            "id", "size", "hub", shard.alias("shard")
        )

    capacity = (1 + slack) * sum(size_by_kind.values()) / n_shards
    labels = _propagate_labels(
        distribute_nodes(_LINKED, np.zeros(n_shards)),
        edges,
        n_shards,
        capacity,
        max_rounds,
    )
    # Assign small documents last to correct any imbalance caused by the large ones.
    for kind in (_LARGE, _SMALL):
        labels = labels.unionByName(
            distribute_nodes(kind, _compute_shard_loads(labels, n_shards))
        )
    numbered = with_running_totals(
        labels, ["shard"], ["id"], {"place": F.lit(1)}, n_rows=n_rows
    )
    assignments = numbered.select("id", "shard", (F.col("place") - 1).alias("slot"))
    return unwrap_rows(rows.join(assignments, "id"), ["shard", "slot"])


def _build_symmetric_edges(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Convert links to distinct (`id`, `neighbour`) edges in both directions, without self-loops."""
    first_row_ids = rows.groupBy("row.doc_id").agg(F.min("id").alias("id"))
    with_source_id = join_skewed(
        links.select("doc_id", "other_id"), first_row_ids, ["doc_id"], "other_id"
    )
    edges = join_skewed(
        with_source_id,
        first_row_ids.toDF("other_id", "neighbour"),
        ["other_id"],
        "doc_id",
    )
    symmetrize_expr = "stack(2, id, neighbour, neighbour, id) AS (id, neighbour)"
    return edges.filter("id != neighbour").selectExpr(symmetrize_expr).distinct()


def _with_shuffled_positions(
    rows: DataFrame, edges: DataFrame | None, n_rows: int
) -> DataFrame:
    """Classify each row by `kind` and give it a pseudo-random `position` within that kind.

    `position` is the row's midpoint in the running total of sizes, ordered by hash. `hub` is the id
    of the first row in its group, or its own id if it has no group.
    """
    size = F.col("size")
    nodes = rows.select("id", "size", "group")
    group_stats = nodes.groupBy("group").agg(
        F.min("id").alias("hub"), F.count("*").alias("n")
    )
    nodes = join_skewed(nodes, group_stats.filter("n > 1"), ["group"], "id", "left")
    is_linked = "n > 1"
    if edges is not None:
        nodes = nodes.join(edges.groupBy("id").count(), "id", "left")
        is_linked += " OR count > 0"
    unlinked_kind = F.when(size > rows.agg(F.avg("size")).scalar(), _LARGE).otherwise(
        _SMALL
    )
    classified = nodes.select(
        "id",
        "size",
        F.coalesce("hub", "id").alias("hub"),
        F.when(F.expr(is_linked), _LINKED).otherwise(unlinked_kind).alias("kind"),
        F.hash("id").alias("lot"),
    )
    cumulative = with_running_totals(
        materialize(classified), ["kind"], ["lot", "id"], {"end": size}, n_rows=n_rows
    )
    return cumulative.select(
        "id", "size", "hub", "kind", (F.col("end") - size / 2).alias("position")
    )


def _compute_shard_loads(labels: DataFrame, n_shards: int) -> np.ndarray:
    size_by_shard = dict(labels.groupBy("shard").sum("size").collect())
    return np.array([size_by_shard.get(shard, 0) for shard in range(n_shards)], float)


def _water_filling_shares(loads: np.ndarray, amount: float) -> np.ndarray:
    """Split `amount` across shards by filling the least loaded ones up to a common level."""
    level = np.min((np.sort(loads).cumsum() + amount) / np.arange(1, len(loads) + 1))
    return np.maximum(level - loads, 0)


def _shard_at(position: Column, shares: np.ndarray) -> Column:
    """Return the shard whose range in the cumulative `shares` contains `position`."""
    upper_bounds = F.lit(shares.cumsum()[:-1].tolist()).cast("array<double>")
    return F.size(F.filter(upper_bounds, lambda bound: bound <= position))


def _propagate_labels(
    labels: DataFrame,
    edges: DataFrame | None,
    n_shards: int,
    capacity: float,
    max_rounds: int | None,
) -> DataFrame:
    """Return the labels with the lowest edge cut, stopping after two rounds without improvement."""
    needs_move = F.col("wish") != F.col("shard")
    best_labels = labels
    best_score = -1
    best_round = 0
    for round_index in count():
        free_capacity = F.lit(
            (capacity - _compute_shard_loads(labels, n_shards)).tolist()
        )
        preferences = materialize(
            _choose_preferred_shards(
                _compute_votes(labels, edges, free_capacity), free_capacity
            )
        )
        labels = preferences.select(*labels.columns)
        uncut_edges = F.expr("coalesce(sum(cast(at_home AS decimal(28))), 0)")
        score, n_pending = preferences.agg(uncut_edges, F.count_if(needs_move)).first()
        if score > best_score:
            best_labels = labels
            best_score = score
            best_round = round_index
        if not n_pending or round_index == best_round + 2:
            return best_labels
        if round_index == max_rounds:
            _log.warning(
                "%d documents still wish to move after %d rounds",
                n_pending,
                round_index,
            )
            return best_labels

        # Move the endpoints of an edge in alternate rounds, or they would keep swapping shards.
        is_eligible = needs_move & F.coalesce(
            F.col("follows") == (round_index % 2 == 0), F.lit(True)
        )
        gain_order = ["loss", "hub", "id"]
        totals = {"queued": F.col("size")}
        queue = with_running_totals(
            preferences.filter(is_eligible),
            ["wish"],
            gain_order,
            totals,
            n_rows=n_pending,
        )
        is_accepted = F.col("queued") <= free_capacity[F.col("wish")]
        updated = queue.withColumn(
            "shard", F.when(is_accepted, F.col("wish")).otherwise(F.col("shard"))
        )
        labels = (
            preferences.filter(~is_eligible)
            .select(*labels.columns)
            .union(updated.select(*labels.columns))
        )
        labels = materialize(labels)


def _compute_votes(
    labels: DataFrame, edges: DataFrame | None, free_capacity: Column
) -> DataFrame:
    """Return each document's `votes`: for its shard, for its group's target, and per linked `voter`.

    The votes for its current shard include the document itself, and carry its attributes in `own`.
    """
    members = join_skewed(
        labels, _choose_group_targets(labels, free_capacity), ["hub", "shard"], "id"
    )
    own_struct = "struct(size, hub, shard, at_home)"
    votes = members.selectExpr(
        "id",
        f"stack(2, shard, at_home, {own_struct}, goal, at_goal, null) AS (shard, votes, own)",
    ).withColumn("voter", F.lit(None).cast("bigint"))
    votes = votes.filter(F.isnotnull("shard"))
    if edges is None:
        return votes
    neighbour_votes = labels.selectExpr(
        "id AS neighbour", "id AS voter", "shard", "1L AS votes"
    )
    return union_all(
        [
            votes,
            join_skewed(edges, neighbour_votes, ["neighbour"], "id").drop("neighbour"),
        ]
    )


def _choose_group_targets(labels: DataFrame, free_capacity: Column) -> DataFrame:
    """Choose a target shard for each group, returning one row per group and current shard.

    `at_home` is the member count in the current shard, `goal` is the target (null if it is the
    current shard), and `at_goal` is the expected member count in the target.

    A group prefers a shard it already occupies that can fit its remaining members, then any shard
    that can fit the whole group. Otherwise it targets the non-full shard with most of its members.
    """
    shard_stats = labels.groupBy("hub", "shard").agg(
        F.count("*").alias("at_home"),
        F.sum("size").alias("held"),
        F.min("size").alias("least"),
    )
    group_window = Window.partitionBy("hub")
    available = free_capacity[F.col("shard")]
    total = F.col("total")
    best = F.col("best")
    fallback_shards = F.col("refuges")
    priority = F.struct(
        ((available >= total - F.col("held")) | (total == F.col("held"))).alias(
            "takes_rest"
        ),
        (available >= F.col("least")).alias("has_room"),
        "at_home",
        F.hash("hub", "shard").alias("lot"),
        "shard",
    )
    fitting_shards = F.transform(
        free_capacity, lambda space, shard: F.when(space >= total, shard)
    )
    group_stats = shard_stats.withColumns(
        {
            "total": F.sum("held").over(group_window),
            "members": F.sum("at_home").over(group_window),
        }
    ).withColumns(
        {
            "best": F.max(priority).over(group_window),
            "refuges": F.array_compact(fitting_shards),
        }
    )

    fallback_shard = F.get(
        fallback_shards,
        F.pmod(F.hash("hub"), F.greatest(F.size(fallback_shards), F.lit(1))),
    )
    whole_group_target = F.when(best["takes_rest"], best["shard"]).otherwise(
        fallback_shard
    )
    return group_stats.select(
        "hub",
        "shard",
        "at_home",
        F.nullif(F.coalesce(whole_group_target, best["shard"]), F.col("shard")).alias(
            "goal"
        ),
        F.nvl2(whole_group_target, "members", best["at_home"] + 1).alias("at_goal"),
    )


def _choose_preferred_shards(votes: DataFrame, free_capacity: Column) -> DataFrame:
    """Set `wish` to each document's top-voted shard, among its own and those with capacity for it.

    Ties are broken against full shards, which no neighbour could move to, then by lowest voter id.
    `loss` is the number of votes lost by moving, and is at most 0. `follows` is true if a linked
    document has a lower id, and null if there are no links.
    """
    vote_counts = votes.groupBy("id", "shard").agg(
        F.sum("votes").alias("votes"),
        F.min("voter").alias("voter"),
        F.first("own", ignorenulls=True).alias("own"),
    )
    is_current_shard = F.isnotnull("own")
    min_voter = F.least(
        "voter", F.when(is_current_shard, F.col("id")).otherwise(_NO_VOTER)
    )
    options = vote_counts.groupBy("id").agg(
        *[F.max(F.col("own")[name]).alias(name) for name in ("size", "hub", "shard")],
        F.max(F.when(is_current_shard, F.col("votes"))).alias("at_home"),
        F.collect_list(F.struct("votes", min_voter.alias("voter"), "shard")).alias(
            "options"
        ),
        (F.min("voter") < F.col("id")).alias("follows"),
    )

    def build_sort_key(option: Column) -> Column:
        is_full = free_capacity[option["shard"]] < F.col("size")
        sort_fields = (-option["votes"]).alias("against"), is_full, option["voter"]
        sort_key = F.struct(*sort_fields, option["shard"].alias("shard"))
        return F.when(~is_full | (option["shard"] == F.col("shard")), sort_key)

    # A document with no neighbours in its full shard can move, at no cost, to one they can join.
    least_loaded_shard = (
        (F.array_position(free_capacity, F.array_max(free_capacity)) - 1)
        .cast("int")
        .alias("shard")
    )
    fallback_option = F.struct(
        F.expr("1L AS votes"), F.lit(_NO_VOTER).alias("voter"), least_loaded_shard
    )
    sort_keys = F.transform(F.array_append("options", fallback_option), build_sort_key)
    with_best_option = options.withColumn("best", F.array_min(sort_keys))
    return with_best_option.selectExpr(
        "* EXCEPT (options, best)",
        "best.shard AS wish",
        "at_home + best.against AS loss",
    )
