"""Union, join and reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import create_local_df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def inline_named_rows(
    name_column: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build a generator column that emits one row per entry of `rows`.

    Each row has the entry's key in `name_column`, followed by its named values.
    """
    structs = [
        F.struct(
            F.lit(name).alias(name_column),
            *[value.alias(column) for column, value in values.items()],
        )
        for name, values in rows.items()
    ]
    return F.inline(F.array(*structs))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys` using null-safe equality, so null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def fill_missing_keys(
    summary: DataFrame, keys: Mapping[str, Sequence], zero: Sequence[str]
) -> DataFrame:
    """Return `summary` with a row for every combination of the given key values.

    Added rows have 0 in the `zero` columns and null elsewhere. The summary must have at most one
    row per combination, which bounds the broadcast size.
    """
    dtypes = dict(summary.dtypes)
    schema = ", ".join(f"{key} {dtypes[key]}" for key in keys)
    expected_keys = create_local_df(
        summary.sparkSession, product(*keys.values()), schema
    )
    return expected_keys.join(F.broadcast(summary), list(keys), "left").fillna(
        0, list(zero)
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the row with the greatest `order` values for each key; nulls sort first.

    Partial aggregation reduces the rows before the shuffle, so skewed keys are safe.
    """
    value_columns = [name for name in df.columns if name != key]
    latest_record = F.max_by(F.struct(*value_columns), F.struct(*order))
    return df.groupBy(key).agg(latest_record.alias("_winner")).select(key, "_winner.*")
