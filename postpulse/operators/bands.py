"""Bucket posts into bands by text length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.posts import content_length
from postpulse.operators.frequency import QUARTILES, frequency_table, quantile
from postpulse.storage.workspace import materialize

LENGTH_BANDS = range(1, len(QUARTILES) + 2)


def assign_length_bands(posts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return `post_id`, `extra_columns` and `length_band`, which is null if `content` is null.

    The band is 1 plus the number of length quartiles, over all posts, strictly below the post's
    length. Lengths are materialised, so the text is scanned once even if the result is reused.
    """
    length_columns = content_length().alias("length"), F.isnull("content").alias("mute")
    lengths = materialize(posts.select("post_id", *extra_columns, *length_columns))
    quartiles = frequency_table(lengths, ["length"]).agg(
        F.array(*map(quantile, QUARTILES))
    )
    band = 1 + F.size(
        F.filter("quartiles", lambda quartile: quartile < F.col("length"))
    )
    return lengths.withColumn("quartiles", quartiles.scalar()).select(
        "post_id", *extra_columns, F.when(~F.col("mute"), band).alias("length_band")
    )
