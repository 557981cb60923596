"""Skew-aware operators distribute hot keys across tasks and match a standard window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.operators import running
from postpulse.operators.running import with_running_totals
from postpulse.operators.skew import join_skewed
from tests.support.compare import assert_rows_equal

NUM_ROWS = 6000

pytestmark = pytest.mark.usefixtures("hot_keys")


@pytest.fixture
def rows(spark):
    """Return skewed rows: half have key 0, a quarter have a null key, and most tie on `tick`."""
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN null ELSE id % 401 END AS key",
        "greatest(0, hash(id) % 50) AS tick",
        "nullif(abs(hash(id, 1)) % 1000, 0) * nullif(id % 3, 0) AS amount",
    )


def largest_task_share(df, column):
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.max(column)
    )
    return max(row.n for row in partition_sizes.collect()) / NUM_ROWS


def compute_running_totals(df):
    amount = F.col("amount")
    return with_running_totals(
        df, ["key"], ["tick", "id"], {"total": amount}, {"peak": amount}
    )


@pytest.mark.parametrize("max_cuts", [running.MAX_CUTS, 4])
def test_running_totals_match_standard_window(rows, monkeypatch, max_cuts):
    monkeypatch.setattr(running, "MAX_CUTS", max_cuts)
    window = Window.partitionBy("key").orderBy("tick", "id")
    total = F.coalesce(F.sum("amount").over(window), F.lit(0))
    assert_rows_equal(
        compute_running_totals(rows),
        rows.select("*", total, F.max("amount").over(window)),
    )


@pytest.mark.usefixtures("plain_shuffles")
def test_running_totals_distribute_hot_key_across_partitions(rows):
    assert largest_task_share(compute_running_totals(rows), "total") < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_standard_join(spark, rows, how):
    lookup = spark.range(0, 300, 3).selectExpr("id AS key", "-id AS found")
    joined = join_skewed(rows, lookup, ["key"], "id", how)
    assert_rows_equal(joined, rows.join(lookup, "key", how))


def test_skewed_join_supports_null_safe_matching(rows, table):
    lookup = table("key bigint, found bigint", [(None, 1)])
    assert (
        join_skewed(rows, lookup, ["key"], "id", match_nulls=True).count()
        == NUM_ROWS // 4
    )


@pytest.mark.usefixtures("plain_shuffles")
def test_skewed_join_distributes_hot_key_across_partitions(spark, rows):
    lookup = spark.range(401).selectExpr("id AS key", "-id AS found")
    assert largest_task_share(rows.join(lookup, "key", "left"), "found") > 0.5
    assert (
        largest_task_share(join_skewed(rows, lookup, ["key"], "id", "left"), "found")
        < 0.2
    )
