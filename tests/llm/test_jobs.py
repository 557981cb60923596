"""End-to-end tests for the built-in jobs on the sample corpus."""

import hashlib
import zlib
from collections import defaultdict
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from postpulse.llm import jobs
from postpulse.llm.pii_patterns import KINDS, pattern_spans
from tests.llm.test_repeats import brute_force_remove_repeats as without_repeats
from tests.support.compare import assert_rows_equal


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def read_column_by_id(sample_dir, table, column):
    rows = pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


def test_bpe_round_trip_digests_match_library(
    spark, sample_dir, texts, library_tokenizer
):
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(library_tokenizer.encode(text).ids, "<u4")
        expected.append(
            (doc_id, len(ids), sha256(ids.tobytes()), sha256(text.encode()))
        )
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)


def test_packed_chunks_reconstruct_every_document(
    spark, sample_dir, texts, library_tokenizer
):
    ids = {
        n: np.array([*library_tokenizer.encode(t).ids, 2], "<u4")
        for n, t in texts.items()
    }
    chunks = jobs.best_fit_packing(spark, sample_dir).collect()
    cursors = {}
    seq_lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row.piece):
        assert (row.piece, row.start) == cursors.get(row.doc_id, (0, 0))
        cursors[row.doc_id] = row.piece + 1, row.start + row.length
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start :][: row.length])
    assert {n: end for n, (_, end) in cursors.items()} == {
        n: len(tokens) for n, tokens in ids.items()
    }
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == seq_lengths[row.sequence_id] <= 1024 - row.length
        seq_lengths[row.sequence_id] += row.length


def test_balanced_shards_cover_all_documents_and_colocate_duplicates(
    spark, table, texts, folder
):
    texts = texts | {-1: None, -2: ""}
    (folder / "documents.parquet").write_table(
        table("doc_id bigint, text string", texts.items())
    )
    result = jobs.balanced_shards(spark, folder.path).toPandas()
    shard_by_content = {}
    for row in result.itertuples():
        content = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 1, zlib.crc32(content))
        assert (
            shard_by_content.setdefault(content, row.shard) == row.shard
            and row.law == "bytes"
        )
    shard_sizes = result.groupby("shard")["size"].sum()
    assert (
        len(result) == len(texts)
        and len(shard_sizes) == 8
        and shard_sizes.max() < 1.02 * shard_sizes.min()
    )


def test_repeated_passage_removal_matches_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(deduplicated) + n_removed,
            n_removed,
            n_spans,
            sha256(deduplicated),
        )
        for doc_id, deduplicated, n_removed, n_spans in without_repeats(
            texts.items(), 50
        )
    ]
    assert_rows_equal(jobs.repeated_passages(spark, sample_dir), expected)


def test_reports_pii_spans_and_counts(spark, sample_dir, texts):
    for doc_id, *counts, digest, spans in jobs.personal_data_spans(
        spark, sample_dir
    ).collect():
        matches = pattern_spans(texts[doc_id])
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert counts == [sum(span.kind == kind for span in matches) for kind in KINDS]
        assert digest == sha256(",".join(expected_spans).encode())
        assert set(expected_spans) <= set(spans.split(","))


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, sample_dir, texts, job, label):
    rows = job(spark, sample_dir).collect()
    labels = read_column_by_id(sample_dir, "labels", label)
    assert len(rows) == len(texts)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.95


@pytest.mark.parametrize(
    "name", ["hard_negatives", "source_divergence", "exact_duplicates"]
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    result = getattr(jobs, name)(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(jobs.get_reference_sql(name))
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
