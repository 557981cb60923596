"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.relational import join_null_safe
from postpulse.session import get_shuffle_partitions, create_local_df

# A key with more rows than this is spread over several tasks.
HOT_KEY_ROWS_SETTING = "spark.postpulse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 32_768

# Expected number of sampled rows for a key at the hot key threshold.
MIN_HOT_KEY_SAMPLES = 8

# A hot key must also hold more than 1 / MAX_HOT_KEYS of the rows, which caps the hot key count.
MAX_HOT_KEYS = 16_384


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count above which a key is hot, from the DataFrame's session config."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def sample_for_hot_keys(
    df: DataFrame, id_column: str, hot_key_threshold: int
) -> DataFrame:
    """Return a deterministic sample for detecting hot keys.

    The sample only affects partitioning, never results. Hashing a single column lets Spark push
    the filter down through joins to the scans.
    """
    fraction = MIN_HOT_KEY_SAMPLES / hot_key_threshold
    return df.filter(F.xxhash64(id_column) / 2.0**64 + 0.5 <= fraction)


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    id_column: str,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, salting any hot keys in `df`.

    Rows with a hot key are hashed into shards by `id_column`, and the matching `lookup` row is
    replicated to each shard. Other keys are joined as usual. Hot key detection eagerly runs a
    small Spark job.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            join_null_safe(left, right, on, how)
            if match_nulls
            else left.join(right, on, how)
        )

    hot_keys = _find_hot_keys(df, keys, id_column)
    if not hot_keys:
        return join(df, lookup, list(keys))

    shard_counts = F.broadcast(
        create_local_df(df.sparkSession, hot_keys, "_key bigint, _shards int")
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        with_shard_counts = side.withColumn("_key", F.xxhash64(*keys)).join(
            shard_counts, "_key", "left"
        )
        return with_shard_counts.fillna(1, ["_shards"]).select(
            *side.columns, F.expr(salt_expr).alias("_shard")
        )

    salted_df = add_salt(df, f"int(pmod(xxhash64({id_column}), _shards))")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, _shards - 1))")
    return join(salted_df, replicated_lookup, [*keys, "_shard"]).drop("_shard")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], id_column: str
) -> list[tuple[int, int]]:
    """Return a (key hash, shard count) pair for each hot key."""
    sample = sample_for_hot_keys(df, id_column, get_hot_key_threshold(df))
    key_counts = sample.groupBy(F.xxhash64(*keys)).count()
    count_threshold = key_counts.agg(F.sum("count") / MAX_HOT_KEYS).scalar()
    hot_keys = key_counts.filter(
        F.col("count") > F.greatest(count_threshold, F.lit(MIN_HOT_KEY_SAMPLES))
    )
    # Several shards per partition smooth out uneven hash distribution; more would not help.
    max_shards = 8 * get_shuffle_partitions(df.sparkSession)
    return [
        (key, min(n // MIN_HOT_KEY_SAMPLES + 1, max_shards))
        for key, n in hot_keys.collect()
    ]
