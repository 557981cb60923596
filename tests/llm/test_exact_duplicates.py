"""Tests that exact duplicate groups match a dict-based reference, even with hash collisions."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.llm.exact_duplicates import (
    ASCII_WHITE_SPACE,
    DeduplicationRule,
    drop_exact_duplicates,
    exact_duplicate_groups,
    md5_bytes,
)
from postpulse.session import overridden
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows
from tests.support.compare import assert_rows_equal

# A published pair of different texts with the same MD5 hash (Stevens, 2024).
MD5_COLLISION_TEXTS = [
    "TEXTCOLLBYfGiJUETHQ4hAcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
    "TEXTCOLLBYfGiJUETHQ4hEcKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak",
]


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        sort_key = (-len(text or ""), doc_id is None, doc_id)
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(sort_key)
    for content, members in groups.items():
        digest = hashlib.sha256(content.encode()).hexdigest()
        canonical = min(members)
        for member in members:
            yield member[-1], canonical[-1], len(members), member == canonical, digest


@pytest.mark.parametrize("digest", [md5_bytes, lambda content: F.length(content)])
def test_groups_match_brute_force_despite_hash_collisions(table, digest):
    rng = random.Random(0)
    alphabet = ["a", "A", "é", "\U0001f600", "\xa0", *ASCII_WHITE_SPACE]
    rows = [(n, "".join(rng.choices(alphabet, k=rng.randrange(6)))) for n in range(600)]
    rows += make_edge_case_rows()
    docs = table(DOC_SCHEMA, rows).selectExpr(
        "*", "1 AS content", "2 AS digest", "3 AS lot"
    )
    result = exact_duplicate_groups(
        docs, DeduplicationRule(ASCII_WHITE_SPACE, True, digest)
    )
    assert_rows_equal(result, brute_force_exact_duplicates(rows))


def test_md5_collision_does_not_merge_distinct_texts(table):
    assert (
        len({hashlib.md5(text.encode()).digest() for text in MD5_COLLISION_TEXTS}) == 1
    )
    docs = table(DOC_SCHEMA, enumerate([*MD5_COLLISION_TEXTS, MD5_COLLISION_TEXTS[1]]))
    expected = [(0, 0, 1, True), (1, 1, 2, True), (2, 1, 2, False)]
    assert_rows_equal(exact_duplicate_groups(docs).drop("text_sha256"), expected)
    assert_rows_equal(drop_exact_duplicates(docs), enumerate(MD5_COLLISION_TEXTS))


def test_keeps_smallest_id_and_preserves_all_columns(table):
    rows = [*make_edge_case_rows(), (9500, "x"), (None, "x"), (9501, "x ")]
    docs = table(DOC_SCHEMA, rows).selectExpr("*", "1 AS row", "2 AS precedence")
    expected = {
        (*row, 1, 2) for row in [*make_edge_case_rows(), (9501, "x ")] if row[0] != 9002
    }
    assert_rows_equal(drop_exact_duplicates(docs), expected)


def test_skewed_group_is_spread_across_partitions_without_python_udfs(spark, capsys):
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, -1, id)) AS text"
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = exact_duplicate_groups(docs)
        per_partition = result.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("group_size") == 2000)
        )
        duplicate_counts = [count for _, count in per_partition.collect()]
        result.explain()
    assert sum(duplicate_counts) == 2000 and max(duplicate_counts) < 1000
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_empty_table(table):
    assert exact_duplicate_groups(table(DOC_SCHEMA, [])).collect() == []
    assert drop_exact_duplicates(table(DOC_SCHEMA, [])).collect() == []
