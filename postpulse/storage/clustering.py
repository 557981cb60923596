"""Tables sorted by an integer key, so that looking up a few keys reads only a few pages.

Parquet records the least and greatest value of every page. A filter on ranges of a sorted key
therefore skips nearly all of a table, however large it has grown.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.storage.workspace import materialize

SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

# Gaps are looked for in a histogram of all keys, which has about this many cells.
_NUM_KEY_BINS = 4096
_MAX_RANGES = 64

# A gap is not worth another range unless it spans one part in this many of those keys.
_MIN_RANGE_GAP = 256


def cluster_by_key(df: DataFrame) -> DataFrame:
    """The rows in the order of their first column, ready to be written with `SMALL_PAGES`."""
    return df.repartitionByRange(df.columns[0]).sortWithinPartitions(df.columns[0])


def build_lookup_table(df: DataFrame) -> DataFrame:
    """A materialised copy for repeated lookups by its first column, through `near_keys`."""
    return materialize(cluster_by_key(df), options=SMALL_PAGE_OPTIONS)


def build_key_range_filter(rows: DataFrame, key: str) -> Column:
    """A filter of a few ranges that hold every `key` of `rows`. Finding them runs a job at once.

    The ranges leave out the widest gaps between the keys. So they skip most of a table if the keys
    are few or lie close together, and nothing if they are many and scattered.
    """
    extents = _get_key_bounds_per_bin(rows.select(key).dropna(), key)
    if not extents:
        return F.lit(False)
    lows, highs = zip(*extents)
    gaps = {n: lows[n] - highs[n - 1] - 1 for n in range(1, len(lows))}
    wide = [n for n, gap in gaps.items() if gap * _MIN_RANGE_GAP > highs[-1] - lows[0]]
    spans = pairwise([0, *sorted(nlargest(_MAX_RANGES - 1, wide, gaps.get)), len(lows)])
    ranges = [f"{key} >= {lows[a]}L AND {key} <= {highs[b - 1]}L" for a, b in spans]
    return F.expr(" OR ".join(ranges))


def lookup_by_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of a sorted table whose `key` occurs in `keys`, read from the pages near those."""
    return table.filter(build_key_range_filter(keys, key)).join(
        keys.select(key).distinct(), key, "left_semi"
    )


def _get_key_bounds_per_bin(keys: DataFrame, key: str) -> list[tuple[int, int]]:
    """In order, the least and greatest key of each filled cell. No cell can hide a wide gap."""
    lowest, highest, n_keys = keys.agg(F.min(key), F.max(key), F.count(key)).first()
    if n_keys <= 2:
        return [(own, own) for own in sorted({lowest, highest} - {None})]
    cell = F.shiftright(key, ((highest - lowest) // _NUM_KEY_BINS).bit_length())
    return sorted(
        row[1:] for row in keys.groupBy(cell).agg(F.min(key), F.max(key)).collect()
    )
