"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Each round range-sorts the pending pieces together with the gaps (the free space in each sequence)
by descending size. Assignment then reduces to bracket matching, with gaps as opening brackets and
pieces as closing ones: each piece gets the tightest gap not taken by a higher-ranked piece. The
nesting depth is a running total, and matching pairs are adjacent within a depth level, so each task
processes only a slice of the sorted data. The gaps are then reduced by the space used, and
unmatched pieces are retried in the next round.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import Ragged, concat_ranges
from postpulse.llm.bpe import ENCODING_CHUNK_BYTES, BytePairEncoding
from postpulse.llm.rows import wrap_rows_with_id, unwrap_rows
from postpulse.llm.tasks import map_batches, iter_text_chunks
from postpulse.operators.relational import union_all
from postpulse.operators.running import with_running_totals
from postpulse.storage.workspace import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenized_pieces(
    docs: DataFrame, encoding: BytePairEncoding, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. The result has `doc_id`, `piece`
    (zero-based), `start`, `length` and `ids`; other input columns are ignored. A null or empty text
    yields only `end_id`. Each row is a separate document, even if its id is null or duplicated.
    """
    _check_capacity(capacity)
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def tokenize_and_split(batches):
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], ENCODING_CHUNK_BYTES):
                ids = broadcast_encoding.value.encode(texts)
                piece_counts = ids.lengths // capacity + 1
                doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
                piece_idx = concat_ranges(0, piece_counts)
                stop = (ids.lengths % capacity + 1)[doc_idx] + piece_idx * capacity
                length = np.minimum(stop, capacity)
                pieces = Ragged.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), length
                )
                doc_ids = batch["doc_id"][rows].take(doc_idx)
                yield doc_ids, piece_idx, stop - length, length, pieces.to_binary()

    return map_batches(
        docs.select("doc_id", "text"), tokenize_and_split, _PIECES_SCHEMA
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows into sequences by `length`, adding `sequence_id` and `offset`.

    The pieces in a sequence are contiguous from offset 0 and total at most `capacity`. Ties in
    length are broken by input order, and duplicate rows are packed separately. Rows whose length is
    null or outside [1, `capacity`] get nulls. Existing `sequence_id` and `offset` columns are
    replaced, and all others pass through. Empty input returns no rows.
    """
    _check_capacity(capacity)
    spark = pieces.sparkSession
    size = F.col("size")
    is_piece = F.col("is_piece")
    rows = wrap_rows_with_id(pieces, size=F.col("length").cast("bigint"))

    # Pieces that fill a whole sequence get odd sequence ids. Shared sequences get even ids.
    full_sequence_cols = (2 * F.col("id") + 1).alias("sequence_id"), F.lit(0).cast(
        "bigint"
    ).alias("offset")
    assignments = [rows.filter(size == capacity).select("id", *full_sequence_cols)]
    state = rows.filter(size.between(1, capacity - 1)).selectExpr(
        "id", "size", "true AS is_piece"
    )
    n_opened = 0
    while True:
        piece_counts, gap_counts = _count_sizes(state, capacity)
        if not piece_counts.any():
            break
        gap_counts[capacity] += (
            n_new := _min_additional_sequences(piece_counts, gap_counts)
        )
        new_sequences = spark.range(2 * n_opened, 2 * (n_opened + n_new), 2)
        n_opened += n_new
        candidates = state.filter(
            size >= int(np.flatnonzero(piece_counts)[0])
        ).unionByName(
            new_sequences.withColumns(
                {"size": F.lit(capacity).cast("bigint"), "is_piece": F.lit(False)}
            )
        )
        round_result = materialize(
            _fill_gaps(
                _match_pieces_to_gaps(candidates, piece_counts, gap_counts), capacity
            )
        )
        is_assigned = is_piece & F.isnotnull("sequence_id")
        assignments.append(
            round_result.filter(is_assigned).select("id", "sequence_id", "offset")
        )
        state = round_result.filter(~is_assigned).select("id", "size", "is_piece")
    return unwrap_rows(
        rows.join(union_all(assignments), "id", "left"), ["sequence_id", "offset"]
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its pieces' concatenated `ids`, `doc_ids` and `lengths`.

    Unassigned pieces are dropped, other columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.dropna(subset="sequence_id").groupBy("sequence_id")
    return sequences.agg(sorted_pieces.alias("pieces")).select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("capacity must be at least 1")


def _count_sizes(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return histograms of the pending piece sizes and the gap sizes."""
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in state.groupBy("is_piece", "size").count().collect():
        (piece_counts if is_piece else gap_counts)[size] = count
    return piece_counts, gap_counts


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, so that none is opened unnecessarily.

    Pieces of at least a given length fit only in gaps of at least that length, which gives one
    bound by total size and one by count. Sequences are opened first for pieces longer than half the
    capacity, then for those longer than a third, so that shorter pieces try the leftover gaps first.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    n_new = 0
    lengths = np.flatnonzero(piece_counts)
    threshold = next(
        cutoff for cutoff in (capacity / 2, capacity / 3, 0) if lengths[-1] > cutoff
    )
    for min_length in lengths[lengths > threshold].tolist():
        excess_tokens = int(
            (piece_counts[min_length:] - gap_counts[min_length:]) @ sizes[min_length:]
        )
        excess_pieces = int(
            piece_counts[min_length:].sum()
            - gap_counts[min_length:] @ (sizes[min_length:] // min_length)
        )
        n_new = max(
            n_new,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // min_length)),
        )
    return n_new


def _compute_slot_limits(
    piece_counts: np.ndarray, gap_counts: np.ndarray
) -> tuple[int, int]:
    """Return the longest pending piece length and the maximum slots per gap needed this round.

    A gap accepts as many pieces per round as would fit if all had the longest length. This keeps
    the number of rounds low when pieces are much shorter than sequences.
    """
    max_length = int(np.flatnonzero(piece_counts)[-1])
    slots = np.arange(len(gap_counts)) // max_length
    max_slots = 1
    while (
        max_slots < slots[-1]
        and gap_counts @ np.minimum(slots, max_slots) < piece_counts.sum()
    ):
        max_slots *= 2
    return max_length, max_slots


def _match_pieces_to_gaps(
    state: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Add `sequence_id`: a gap's own id, or the id of a piece's matched gap (null if unmatched)."""
    is_piece = F.col("is_piece")
    depth = F.col("depth")
    max_length, max_slots = _compute_slot_limits(piece_counts, gap_counts)
    slots = F.greatest(
        F.lit(1), F.least(F.floor(F.col("size") / max_length), F.lit(max_slots))
    )
    with_depth = with_running_totals(
        state.withColumn("shortness", -F.col("size")),
        by=[],
        order=["shortness", "is_piece", "id"],
        sums={"depth": F.when(is_piece, -1).otherwise(slots)},
        n_rows=int(piece_counts.sum() + gap_counts.sum()),
    )
    # The running depth crosses each level at most twice per size, which bounds the window partitions.
    levels = F.when(is_piece, F.array(depth + 1)).otherwise(
        F.sequence(depth - slots + 1, depth)
    )
    matched_gap_id = F.lag("id").over(
        Window.partitionBy("level").orderBy("shortness", "is_piece")
    )
    return (
        with_depth.withColumn("level", F.explode(levels))
        .withColumn(
            "sequence_id", F.when(is_piece, matched_gap_id).otherwise(F.col("id"))
        )
        .filter(is_piece | (F.col("level") == depth))
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign an `offset` to each matched piece, and reduce each gap by the space used."""
    is_piece, size = F.col("is_piece"), F.col("size")
    unmatched_id = F.when(F.isnull("sequence_id"), F.col("id"))
    sequence_window = Window.partitionBy("sequence_id", "unmatched").orderBy(
        "is_piece", "id"
    )
    free_space = F.sum(F.when(is_piece, -size).otherwise(size))
    free_space_after = free_space.over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return matched.withColumn("unmatched", unmatched_id).select(
        "id",
        "is_piece",
        "sequence_id",
        (capacity - free_space_after - size).alias("offset"),
        F.when(is_piece, size).otherwise(free_space.over(full_window)).alias("size"),
    )
