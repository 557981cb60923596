"""Exact substring deduplication across documents, keeping the first occurrence of each passage.

Candidate segments are partitioned into buckets (see `anchors`). Each task builds an enhanced
suffix array for a few buckets at a time and extracts their maximal repeats, with all occurrences,
from its interval tree (see `suffix_array`).

A skewed bucket too large for one array, e.g. for a line in a third of all documents, is salted into
slices. Each slice is deduplicated locally, leaving only its first occurrence of each window. Those
are then compared across slices, so the result stays exact. To list repeats, see `repeat_groups`.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.anchors import find_shared_segments
from postpulse.llm.arrays import Ragged, concat_ranges
from postpulse.llm.rows import unwrap_rows
from postpulse.llm.suffix_array import maximal_repeats
from postpulse.llm.tasks import (
    Columns,
    low_footprint_execution,
    map_groups,
    estimate_partitions,
    total_text_bytes,
)
from postpulse.operators.skew import join_skewed
from postpulse.storage.workspace import materialize

MIN_LENGTH = 50
SLICE_BYTES = 1 << 20

# Small buckets are batched into one suffix array up to this size, which still fits in CPU cache.
_ARRAY_BYTES = 40 << 10

# `variant` is a hash of the text that distinguishes different rows with the same ID.
ROW_KEY = ["doc_id", "variant"]

# Returns the sorted, non-overlapping (start, end) byte ranges of the items in a text.
ItemFinder = Callable[[bytes], list[tuple[int, int]]]


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    slice_bytes: int = SLICE_BYTES,
    indivisible: ItemFinder | None = None,
) -> DataFrame:
    """Remove substrings of at least `min_length` bytes that also occur under a smaller `doc_id`.

    Adds `kept` (the remaining bytes), `n_removed` and `n_spans` (maximal removed runs). `text` is
    set to the remaining text, dropping characters split by a removal. Repeats are detected on the
    original input and never span documents. A removal that touches an item found by `indivisible`
    is extended to the whole item, so it leaves no fragment that a later scan would miss.

    Texts of any length are searched in full, long ones in segments. A null text stays null, with
    an empty `kept`. Rows with the same ID are not deduplicated against each other, and rows with a
    null ID are excluded from matching. Existing columns with the output names are overwritten and
    all others are preserved. Empty input produces empty output.
    """
    spark = docs.sparkSession
    texts_df = select_searchable_rows(docs, min_length)
    text_bytes = total_text_bytes(texts_df)
    num_partitions = estimate_partitions(spark, text_bytes)
    with low_footprint_execution(spark, num_partitions):
        scan_df = materialize(
            _scan_buckets(texts_df, min_length, slice_bytes, text_bytes)
        )
        kept_ranges_df = materialize(
            _compute_kept_ranges(_resolve_cross_slice_removals(scan_df))
        )

    wrapped_df = docs.select(
        F.struct("*").alias("row"), "doc_id", F.hash("text").alias("variant")
    )
    text = F.col("row.text")
    parts = F.col("parts")
    is_unchanged = F.isnull("parts")
    joined_df = wrapped_df.repartition(num_partitions, *ROW_KEY).join(
        kept_ranges_df, ROW_KEY, "left"
    )
    if indivisible:
        joined_df = joined_df.withColumn(
            "remainders", _trim_partial_items(text, F.col("remainders"), indivisible)
        )
    joined_df = joined_df.withColumn(
        "parts",
        transform_excerpts(
            text, F.col("remainders"), lambda _, part: part.cast("string")
        ),
    )
    valid_parts = F.transform(
        parts, lambda part: F.btrim(F.make_valid_utf8(part), F.lit("�"))
    )
    kept_bytes = F.coalesce(F.array_join(parts, ""), text, F.lit("")).cast("binary")
    deduped_text = F.when(is_unchanged, text).otherwise(F.array_join(valid_parts, ""))
    result_df = joined_df.withColumn("kept", kept_bytes).withColumns(
        {
            "row": F.col("row").withField("text", deduped_text),
            "n_removed": F.coalesce(
                F.octet_length(text) - F.length("kept"), F.lit(0)
            ).cast("long"),
            "n_spans": F.when(is_unchanged, 0)
            .otherwise(F.size(parts) - 1)
            .cast("long"),
        }
    )
    return unwrap_rows(result_df, ["kept", "n_removed", "n_spans"])


def select_searchable_rows(docs: DataFrame, min_length: int) -> DataFrame:
    """Select `ROW_KEY` and `text` for the rows to search, dropping null IDs and texts."""
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    return docs.select("doc_id", F.hash("text").alias("variant"), "text").dropna()


def _scan_buckets(
    docs: DataFrame, min_length: int, slice_bytes: int, text_bytes: int
) -> DataFrame:
    """Find the ranges to remove within each bucket, or within each slice of a `sliced` bucket."""
    func = partial(_find_removals, min_length=min_length)
    schema = "doc_id bigint, variant int, start int, end int, unsettled binary"
    return map_buckets(docs, min_length, slice_bytes, text_bytes, func, schema)


def map_buckets(
    docs: DataFrame,
    min_length: int,
    slice_bytes: int,
    text_bytes: int,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the shared segments, in batches of a few complete buckets or slices.

    Each segment has the `ROW_KEY` columns, `start`, `bytes` and a `sliced` flag for its bucket.
    """
    length = F.col("windows") + (min_length - 1)
    segments_df = find_shared_segments(docs, min_length, text_bytes)
    segments_df = materialize(segments_df.withColumn("length", length))
    slice_counts_df = segments_df.groupBy("bucket").agg(
        F.ceil(F.sum("length") / slice_bytes).alias("slices")
    )
    # Materialise the few oversized buckets so Spark knows the table size and can broadcast it.
    oversized_df = materialize(slice_counts_df.filter("slices > 1"))
    salt = F.pmod(F.xxhash64(*ROW_KEY, "start"), F.col("slices"))
    segment = F.struct(
        "start",
        "length",
        F.xxhash64("bucket", salt).alias("bucket"),
        F.isnotnull("slices").alias("sliced"),
    )
    doc_segments_df = (
        join_skewed(segments_df, oversized_df, ["bucket"], "doc_id", "left")
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(segment).alias("segments"))
    )
    segments_with_bytes = transform_excerpts(
        F.col("text"), F.col("segments"), lambda s, part: s.withField("bytes", part)
    )
    exploded_df = docs.join(doc_segments_df, ROW_KEY).select(
        *ROW_KEY, F.inline_outer(segments_with_bytes)
    )
    return map_groups(exploded_df, "bucket", func, schema, batch_bytes=_ARRAY_BYTES)


def transform_excerpts(
    text: Column, spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(span, span_bytes)` to each (`start`, `length`) byte range in `spans`."""

    def transform_spans(content: Column) -> Column:
        return F.transform(
            spans, lambda span: func(span, content.substr(span.start + 1, span.length))
        )

    # Bind the bytes to a lambda argument so they are evaluated once per row, not once per span.
    return F.transform(F.array(text.cast("binary")), transform_spans)[0]


def _resolve_cross_slice_removals(scan_df: DataFrame) -> DataFrame:
    """Union the per-slice removals with windows that occur under a smaller ID in another slice."""
    windows_df = scan_df.dropna().withColumn("place", F.xxhash64("doc_id", "start"))
    id_bounds_df = windows_df.groupBy("unsettled").agg(
        F.min("doc_id").alias("first"), F.max("doc_id")
    )
    repeated_df = id_bounds_df.filter(F.col("first") < F.col("max(doc_id)"))
    duplicates_df = join_skewed(windows_df, repeated_df, ["unsettled"], "place").filter(
        "doc_id > first"
    )
    return scan_df.filter(F.isnull("unsettled")).union(
        duplicates_df.select(*scan_df.columns)
    )


def _trim_partial_items(
    text: Column, kept_ranges: Column, find_items: ItemFinder
) -> Column:
    """Trim kept ranges to exclude items that touch a removal. Only scans texts with removals."""
    schema = "array<struct<start: int, length: int>>"
    arrow_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def trim_spans(content: bytes, spans: list[dict]) -> Iterator[tuple[int, int]]:
        starts, ends = zip((0, 0), *find_items(content), (len(content), len(content)))
        for i, span in enumerate(spans):
            start = span["start"]
            end = min(span["start"] + span["length"], len(content))
            follows_removal = i > 0
            precedes_removal = i < len(spans) - 1
            if follows_removal:
                start = max(start, ends[bisect_right(starts, start) - 1])
            if precedes_removal:
                end = min(end, starts[bisect_left(ends, end)])
            if start < end or not (follows_removal and precedes_removal):
                yield start, max(end - start, 0)

    @F.arrow_udf(schema)
    def trim_udf(contents: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(contents, span_lists.to_pylist())
        return pa.array(
            [
                spans and list(trim_spans(content.as_py(), spans))
                for content, spans in rows
            ],
            arrow_type,
        )

    bytes_to_scan = F.when(kept_ranges.isNotNull(), text.cast("binary"))
    return trim_udf.asNondeterministic()(bytes_to_scan, kept_ranges)


def _compute_kept_ranges(removals_df: DataFrame) -> DataFrame:
    """For each row with removals, return the ranges before each merged removal and after the last."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_max_end = F.col("reach")
    gap_start = F.coalesce("reach", F.lit(0))
    gap = F.struct(
        gap_start.alias("start"), (F.col("start") - gap_start).alias("length")
    )
    gaps = F.collect_list(
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), gap)
    )
    tail = F.struct(
        F.max("end").alias("start"), (2**31 - 2 - F.max("end")).alias("length")
    )
    return (
        removals_df.withColumn("reach", F.max("end").over(preceding_window))
        .groupBy(*ROW_KEY)
        .agg(F.array_append(F.sort_array(gaps), tail).alias("remainders"))
    )


def _find_removals(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[Columns]:
    """Yield ranges that also occur under a smaller ID, then windows to compare across slices."""
    for batch in batches:
        segments = Ragged.of_bytes(batch["bytes"])
        columns = batch.select([*ROW_KEY, "start", "sliced"]).columns
        doc_id, variant, doc_offset, is_sliced = map(np.asarray, columns)
        shift = doc_offset - segments.starts

        tree = maximal_repeats(segments, min_length)
        lengths = tree.longest_seen_earlier(doc_id)
        match_idx = np.flatnonzero(lengths)
        match_idx = match_idx[
            np.lexsort([tree.offset[match_idx], tree.segment[match_idx]])
        ]
        segment = tree.segment[match_idx]
        start = segments.starts[segment] + tree.offset[match_idx]
        end = np.maximum.accumulate(start + lengths[match_idx])
        extends_range = np.diff(end, prepend=0) > 0
        segment = segment[extends_range]
        start = start[extends_range]
        end = end[extends_range]
        removals = start + shift[segment], end + shift[segment], pa.nulls(len(segment))
        yield doc_id[segment], variant[segment], *removals

        if is_sliced.any():
            counts = (segments.lengths - min_length + 1) * is_sliced
            offsets = concat_ranges(segments.starts, counts)
            segment = np.repeat(np.arange(len(counts)), counts)
            is_unresolved = (
                offsets + min_length
                > np.append(0, end)[np.searchsorted(start, offsets, "right")]
            )
            offsets = offsets[is_unresolved]
            segment = segment[is_unresolved]
            content = np.lib.stride_tricks.sliding_window_view(
                segments.values, min_length
            )[offsets]
            windows = Ragged.of_lengths(
                content.ravel(), np.full(len(offsets), min_length)
            ).to_binary()
            offsets += shift[segment]
            yield doc_id[segment], variant[
                segment
            ], offsets, offsets + min_length, windows
