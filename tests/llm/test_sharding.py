"""Tests that shards are balanced and linked documents are co-located where capacity allows."""

import itertools
import random
from collections import Counter, defaultdict

from postpulse.llm.sharding import assign_shards

ROW_SCHEMA = "doc_id bigint, size bigint, family string"


def validate_and_get_shard_sizes(rows, n_shards):
    """Assert that slots are contiguous within each shard, then return the shard sizes."""
    by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(n_shards)
    ]
    assert sum(map(len, by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in by_shard
    )
    return [sum(row.size or 1 for row in shard_rows) for shard_rows in by_shard]


def test_groups_within_shard_capacity_are_not_split(table):
    rng = random.Random(0)
    families = [f"f{n // 3}" for n in range(150)] + [None] * 850
    rows = [(n, rng.randint(1, 40), family) for n, family in enumerate(families)]
    assignments = assign_shards(table(ROW_SCHEMA, rows), 4, group="family").collect()
    shard_sizes = validate_and_get_shard_sizes(assignments, 4)
    assert max(shard_sizes) - min(shard_sizes) <= 40
    assert len({(row.family, row.shard) for row in assignments if row.family}) == 50


def test_oversized_group_fills_shard_without_exceeding_capacity(table, hot_keys):
    rows = [(n, 10, None if n % 3 else "hot") for n in range(960)]
    assignments = assign_shards(
        table(ROW_SCHEMA, rows), 8, group="family", max_rounds=2
    ).collect()
    assert all(
        1180 <= size <= 1212 for size in validate_and_get_shard_sizes(assignments, 8)
    )
    assert max(Counter(row.shard for row in assignments if row.family).values()) == 121


def test_pairs_are_colocated_when_large_group_fills_shards(table, caplog):
    families = ["hot"] * 1000 + [f"f{n // 2}" for n in range(800)] + [None] * 1200
    random.Random(2).shuffle(families)
    rows = [(n, 10, family) for n, family in enumerate(families)]
    assignments = assign_shards(table(ROW_SCHEMA, rows), 8, group="family").collect()
    assert all(
        3700 <= size <= 3787 for size in validate_and_get_shard_sizes(assignments, 8)
    )
    shard_counts = Counter(
        family for family, _ in {(r.family, r.shard) for r in assignments if r.family}
    )
    assert shard_counts.pop("hot") <= 4 and set(shard_counts.values()) == {1}
    assert "still wish" not in caplog.text


def test_small_graph_edge_cut_matches_brute_force_minimum(table):
    families = [*"aaaaaabb", None, None]
    links = [(8, 9)]
    edges = [
        (a, b) for b in range(8) for a in range(b) if families[a] == families[b]
    ] + links

    def count_cut_edges(shard_by_doc):
        return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)

    candidates = itertools.product(range(3), repeat=len(families))
    min_cut = min(
        count_cut_edges(candidate)
        for candidate in candidates
        if max(Counter(candidate).values()) <= 4
    )
    docs = table(ROW_SCHEMA, [(n, 1, family) for n, family in enumerate(families)])
    links_df = table("doc_id bigint, other_id bigint", links)
    assignments = assign_shards(docs, 3, "family", links_df, slack=0.25).collect()
    assert max(validate_and_get_shard_sizes(assignments, 3)) <= 4
    assert count_cut_edges({row.doc_id: row.shard for row in assignments}) == min_cut


def test_label_propagation_cuts_few_edges_in_clustered_graph(table):
    rng = random.Random(1)
    links = [
        (a, b) for a in range(400) for b in range(a // 8 * 8, a) if rng.random() < 0.7
    ]
    links_df = table(
        "doc_id bigint, other_id bigint", [*links, (1, None), (2, 2), (3, 9999)]
    )
    docs = table(ROW_SCHEMA, [(n, 1, None) for n in range(400)])
    assignments = assign_shards(
        docs, 4, links=links_df, slack=0.25, max_rounds=7
    ).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    assert max(validate_and_get_shard_sizes(assignments, 4)) <= 125
    # Random shard assignment would cut 75% of the edges.
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.2 * len(links)


def test_edge_case_rows_and_column_name_collisions(table):
    rows = [
        (None, 5, "a"),
        (1, None, "a"),
        (2, 5, None),
        (2, 5, None),
        (3, 10**6, None),
    ]
    docs = table(ROW_SCHEMA, rows).selectExpr(
        "*", "'x' AS id", "'y' AS kind", "-1 AS SHARD"
    )
    result = assign_shards(docs, 3, group="family")
    assert result.columns == ["doc_id", "size", "family", "id", "kind", "shard", "slot"]
    assignments = result.collect()
    shards_by_family = defaultdict(set)
    assert Counter(row[:3] for row in assignments) == Counter(
        rows
    ) and validate_and_get_shard_sizes(assignments, 3)
    for row in assignments:
        shards_by_family[row.family].add(row.shard)
    assert len(shards_by_family["a"]) == 1


def test_empty_table(table):
    assert assign_shards(table(ROW_SCHEMA, []), 8, group="family").collect() == []
