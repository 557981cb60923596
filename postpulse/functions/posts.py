"""Row-level column expressions for posts and interactions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.numeric import zero_if_null
from postpulse.functions.periods import hours_interval

FIRST_DAY_HOURS = 24
LATE_AFTER_HOURS = 24


def content_length() -> Column:
    """Count the Unicode code points in `content`, without trimming or normalising; 0 if null."""
    return zero_if_null(F.length("content")).cast("long")


def split_bucket(salt: str) -> Column:
    """Hash `post_id` and the salt into a deterministic bucket from 0 to 99."""
    digest = F.md5(F.concat(F.lit(salt), F.col("post_id").cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def is_reaction() -> Column:
    """Return whether `kind` is exactly 'like' or 'comment', or null if `kind` is null."""
    return F.col("kind").isin("like", "comment")


def is_late() -> Column:
    """Return whether an interaction was collected more than 24 hours after its event time."""
    return F.col("collected_at") > F.col("ts") + hours_interval(LATE_AFTER_HOURS)


def first_day_end() -> Column:
    """Return the exclusive end of a post's first 24 hours."""
    return F.col("created_at") + hours_interval(FIRST_DAY_HOURS)


def in_first_day() -> Column:
    """Return whether `ts` is in the half-open interval [`created_at`, `created_at` + 24 hours)."""
    return (F.col("ts") >= F.col("created_at")) & (F.col("ts") < first_day_end())
