"""Helpers that pass input rows through joins and windows without column name collisions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.storage.workspace import materialize


def wrap_rows_with_id(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `row` struct, and add a unique `id` and the given `columns`.

    The ids distinguish duplicate rows. They are materialized, so task retries cannot change them.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    row_id = F.monotonically_increasing_id().alias("id")
    return materialize(df.select(F.struct("*").alias("row"), row_id, *aliased_columns))


def unwrap_rows(df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    """Flatten the `row` struct and append `added_columns`, replacing fields of the same name."""
    added_names = {name.lower() for name in added_columns}
    row_fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in row_fields], *added_columns
    )
