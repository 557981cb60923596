"""Partition the search for repeated substrings into buckets that each fit in one suffix array.

A window is a substring of the minimum repeat length. Its anchor is its minimizer: the smallest hash
of the n-grams it contains. Identical windows therefore have the same anchor, and adjacent windows
usually do too. Only anchors are shuffled to find those that occur in multiple documents. All
windows with such an anchor go to one bucket, keyed by the position of the anchor's first
occurrence. A duplicated passage thus stays contiguous and is co-located with its original, and
unique text is never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.arrays import (
    Ragged,
    splitmix64,
    pack_byte_ngrams,
    concat_ranges,
    run_offsets,
)
from postpulse.llm.records import RECORD_BLOCK_SCHEMA, RecordShuffle
from postpulse.llm.tasks import Columns, map_batches, iter_text_chunks
from postpulse.operators.skew import MIN_HOT_KEY_SAMPLES, get_hot_key_threshold
from postpulse.session import get_shuffle_partitions

# A run of consecutive windows. `key` holds its anchor, or its bucket once `placed` is set.
_WINDOW_RUN_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("variant", np.int32),
        ("start", np.int32),
        ("group", np.uint32),
        ("key", np.uint32),
        ("windows", np.uint16),
        ("placed", bool),
    ],
    align=True,
)

# Bytes of the original document covered by one bucket, and the maximum windows per segment.
_BUCKET_SPAN_BYTES = 8 << 10
_SEGMENT_WINDOWS = 32 << 10

# Bytes of input text per shuffle group, and the width of the anchor key within a group. Key
# collisions are harmless: they only send some extra text to the suffix arrays.
_GROUP_TEXT_BYTES = 8 << 20
_KEY_BITS = 30

# Caps the size of the broadcast of hot anchors (those too frequent for a single task).
_MAX_HOT_ANCHORS = 1 << 20

_CHUNK_BYTES = 128 << 10


@dataclass(frozen=True)
class _WindowRuns:
    """Columnar batch of runs of consecutive windows that share an anchor."""

    anchor: np.ndarray
    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def find_shared_segments(
    docs: DataFrame, window_size: int, text_bytes: int
) -> DataFrame:
    """Find segments of `docs` (`doc_id`, `variant`, `text`) that may also occur under another id.

    The result has columns `doc_id`, `variant`, `start`, `windows` and `bucket`. Every occurrence of
    a window shared by two ids is in exactly one segment, and all occurrences get the same bucket.
    """
    spark = docs.sparkSession
    num_groups = max(4 * get_shuffle_partitions(spark), text_bytes // _GROUP_TEXT_BYTES)
    shuffle = RecordShuffle(_WINDOW_RUN_DTYPE, num_groups)
    hot_buckets = spark.sparkContext.broadcast(_find_hot_anchors(docs, window_size))

    def shuffle_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return shuffle.send(
            _to_shuffle_records(r, hot_buckets.value, num_groups)
            for r in _iter_window_runs(batches, window_size)
        )

    def shuffle_by_document(anchor_groups: Iterator[np.ndarray]) -> Iterator[Columns]:
        return shuffle.send(
            _assign_shared_buckets(records, num_groups) for records in anchor_groups
        )

    shared_df = shuffle.receive(
        map_batches(docs, shuffle_by_anchor, RECORD_BLOCK_SCHEMA),
        shuffle_by_document,
        RECORD_BLOCK_SCHEMA,
    )
    schema = "doc_id bigint, variant int, start int, windows int, bucket bigint"
    return shuffle.receive(
        shared_df, lambda doc_groups: map(_merge_adjacent_runs, doc_groups), schema
    )


def _find_hot_anchors(docs: DataFrame, window_size: int) -> pd.Series:
    """Detect hot anchors by sampling and map each to a bucket. They bypass the shared-anchor check.

    This only mitigates skew: any choice of anchors and buckets yields the same repeats.
    """

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            (r.anchor.view(np.int64), r.doc_id, r.start)
            for r in _iter_window_runs(batches, window_size)
        )

    sample_df = docs.sample(
        min(MIN_HOT_KEY_SAMPLES / get_hot_key_threshold(docs), 1.0), seed=0
    )
    hot_anchors_df = (
        map_batches(
            sample_df, extract_anchors, "anchor bigint, doc_id bigint, start bigint"
        )
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
        .where(F.col("n") > MIN_HOT_KEY_SAMPLES)
        .orderBy(F.desc("n"))
        .limit(_MAX_HOT_ANCHORS)
        .select("anchor", "first.*")
    )
    anchor, doc_id, start = map(np.asarray, hot_anchors_df.toArrow().columns)
    return pd.Series(_position_bucket(doc_id, start), anchor.view(np.uint64))


def _iter_window_runs(
    batches: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[_WindowRuns]:
    for batch in batches:
        doc_ids = np.asarray(batch["doc_id"])
        variants = np.asarray(batch["variant"])
        is_duplicate = pd.MultiIndex.from_arrays([doc_ids, variants]).duplicated()
        for rows, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            window_counts = (
                np.maximum(texts.lengths - window_size + 1, 0) * ~is_duplicate[rows]
            )
            if not window_counts.any():
                continue
            anchors = _compute_anchors(texts, window_size)
            is_boundary = np.zeros(len(texts.values) + 1, bool)
            is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
            segment_counts = -(-window_counts // _SEGMENT_WINDOWS)
            is_boundary[
                np.repeat(texts.starts, segment_counts)
                + _SEGMENT_WINDOWS * concat_ranges(0, segment_counts)
            ] = True
            is_boundary[texts.starts + window_counts] = True

            bounds = np.flatnonzero(is_boundary)
            row = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
            start = bounds[:-1] - texts.offsets[row]
            valid_idx = np.flatnonzero(start < window_counts[row])
            doc_keys = doc_ids[rows][row[valid_idx]], variants[rows][row[valid_idx]]
            spans = start[valid_idx], np.diff(bounds)[valid_idx]
            yield _WindowRuns(splitmix64(anchors[bounds[valid_idx]]), *doc_keys, *spans)


def _compute_anchors(texts: Ragged, window_size: int) -> np.ndarray:
    """Return the minimum n-gram hash of the window at each byte, with n about half the window."""
    ngram_size = max((window_size - 1) // 2, 1)
    word_size = min(ngram_size, 8)
    num_ngrams = len(texts.values) - ngram_size + 1
    words = pack_byte_ngrams(texts.values, "<u8") << np.uint64(64 - 8 * word_size)
    words ^= words >> np.uint64(29)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in [
        *range(0, ngram_size - word_size, word_size),
        ngram_size - word_size,
    ]:
        hashes += words[offset : offset + num_ngrams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    covered_bytes = ngram_size
    while covered_bytes < window_size:
        step = min(covered_bytes - ngram_size + 1, window_size - covered_bytes)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    return hashes


def _position_bucket(doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    return splitmix64(
        splitmix64(doc_id) + (start // _BUCKET_SPAN_BYTES).astype(np.uint64)
    ).astype(np.uint32)


def _to_shuffle_records(
    runs: _WindowRuns, hot_buckets: pd.Series, num_groups: int
) -> np.ndarray:
    """Partition runs by anchor. Hot anchors get their bucket now and are spread by `doc_id`."""
    records = np.zeros(len(runs.anchor), _WINDOW_RUN_DTYPE)
    for name in ("doc_id", "variant", "start", "windows"):
        records[name] = getattr(runs, name)
    records["group"] = (runs.anchor >> np.uint64(32)).astype(np.uint32) % num_groups
    records["key"] = runs.anchor & np.uint64(2**_KEY_BITS - 1)

    hot_idx = hot_buckets.index.get_indexer(runs.anchor)
    records["placed"] = is_hot = hot_idx >= 0
    records["key"][is_hot] = hot_buckets.to_numpy()[hot_idx[is_hot]]
    records["group"][is_hot] = splitmix64(runs.doc_id[is_hot]) % num_groups
    return records


def _assign_shared_buckets(records: np.ndarray, num_groups: int) -> np.ndarray:
    """Keep runs whose anchor is hot or shared across ids, bucketed and partitioned by document."""
    unassigned_idx = np.flatnonzero(~records["placed"])
    sorted_keys = np.sort(
        records["key"][unassigned_idx].astype(np.int64) << 32 | unassigned_idx
    )
    sizes = np.diff(run_offsets(sorted_keys >> 32))
    candidates = records.take(sorted_keys[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF)

    bounds = run_offsets(candidates["key"])
    doc_id = candidates["doc_id"]
    key_offsets, sizes = bounds[:-1], np.diff(bounds)
    first_doc = np.minimum.reduceat(doc_id, key_offsets)
    first_doc_starts = np.where(
        doc_id == np.repeat(first_doc, sizes), candidates["start"], 2**31 - 1
    )
    candidates["key"] = np.repeat(
        _position_bucket(first_doc, np.minimum.reduceat(first_doc_starts, key_offsets)),
        sizes,
    )
    is_shared = np.repeat(np.maximum.reduceat(doc_id, key_offsets) > first_doc, sizes)

    assigned = np.concatenate(
        [records[records["placed"]], candidates[is_shared]], dtype=_WINDOW_RUN_DTYPE
    )
    assigned["group"] = (
        splitmix64(assigned["doc_id"] + assigned["variant"]) % num_groups
    )
    return assigned


def _merge_adjacent_runs(records: np.ndarray) -> Columns:
    """Merge adjacent runs assigned to the same bucket into segments."""
    records = records.take(
        np.lexsort([records[name] for name in ("start", "variant", "doc_id")])
    )
    distinct_idx = run_offsets(records["doc_id"], records["variant"], records["start"])[
        :-1
    ]
    records = records.take(distinct_idx)
    start = records["start"]
    end = records["start"] + records["windows"]
    cumulative_gap = np.cumsum(start - np.roll(end, 1), dtype=np.int64)
    segment_offsets = run_offsets(
        records["doc_id"],
        records["variant"],
        records["key"],
        cumulative_gap,
        start // _SEGMENT_WINDOWS,
    )
    first_runs = records.take(segment_offsets[:-1])
    window_counts = end[segment_offsets[1:] - 1] - first_runs["start"]
    return (
        first_runs["doc_id"],
        first_runs["variant"],
        first_runs["start"],
        window_counts,
        first_runs["key"],
    )
