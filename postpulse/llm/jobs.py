"""Predefined corpus jobs. Each takes a SparkSession and an input directory and returns a DataFrame."""

from importlib.resources import files
from string import Template

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    bpe,
    divergence,
    near_duplicates,
    packing,
    pii,
    quality,
    repeats,
    sharding,
    top_k,
    toxicity,
)
from postpulse.llm.exact_duplicates import (
    ASCII_WHITE_SPACE,
    DeduplicationRule,
    exact_duplicate_groups,
)
from postpulse.llm.fingerprints import compute_fingerprints
from postpulse.llm.hard_negatives import mine_hard_negatives
from postpulse.llm.order_minhash import OrderMinHash
from postpulse.llm.pii_patterns import KINDS
from postpulse.llm.repeat_groups import repeat_groups
from postpulse.llm.tables import read_corpus_table, read_training_labels
from postpulse.llm.training import is_held_out
from postpulse.llm.vectors import quantize

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.5
VECTOR_SCALE = 256


def get_reference_sql(job: str, embeddings: str = "embeddings") -> str:
    """Return a job's reference implementation in plain DuckDB SQL, not optimized for scale."""
    sql_template = files(__package__).joinpath(f"{job}.sql").read_text("utf-8")
    return Template(sql_template).substitute(embeddings=embeddings)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each text, returning its token count and the SHA-256 of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.with_token_ids(
        docs, bpe.BytePairEncoding.load(vocabulary), verify=True
    ).select(
        "doc_id",
        (F.length("ids") / bpe.ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(
    spark: SparkSession,
    data_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: str | None = None,
) -> DataFrame:
    """Bin-pack documents into training sequences, splitting only those that exceed `capacity`."""
    return packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), capacity, vocabulary
    )


def packing_manifest(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None
) -> DataFrame:
    """Return the sequence id, offset and token checksum of each document piece."""
    encoding = bpe.BytePairEncoding.load(vocabulary)
    pieces = packing.tokenized_pieces(docs, encoding, capacity, END_OF_DOCUMENT)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_best_fit(checksummed, capacity)


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50
) -> DataFrame:
    """Find the exact top-k neighbors of each embedding whose id is divisible by `every`."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), VECTOR_SCALE)
    return top_k.top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def hard_negatives(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """Mine positives and hard negatives for each embedding whose id is divisible by `every`."""
    return training_triples(
        read_corpus_table(spark, data_dir, "embeddings", "label bigint"), every
    )


def training_triples(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Mine five positives per anchor, each with five negatives at 80% to 100% of its score."""
    vectors = quantize(embeddings, VECTOR_SCALE, keep=["label"])
    return mine_hard_negatives(vectors, embeddings.filter(F.col("vec_id") % every == 0))


def source_divergence(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = divergence.MIN_DOCUMENTS,
    top: int = 10,
) -> DataFrame:
    """Report the divergence between sources per language, and their overrepresented terms."""
    docs = read_corpus_table(
        spark, data_dir, "documents", "lang string", "source string"
    )
    return divergence.audit_sources(docs, min_documents, top)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that are equal up to whitespace, and flag the longest in each group to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return exact_duplicate_groups(
        docs, DeduplicationRule(ASCII_WHITE_SPACE, keep_longest=True)
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.assign_shards(docs, shards, group="text_hash").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(
    spark: SparkSession, data_dir: str, cutoff: float = 0.3
) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return model.score(docs).select(*_prediction_columns(cutoff))


def toxicity_scores(
    spark: SparkSession, data_dir: str, cutoff: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Fit a toxicity model on the training split, score every document and list its toxic spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, data_dir, "toxic")
    )
    spans = _format_spans("toxic_spans", "start", "end").alias("toxic_spans")
    return model.score(docs).select(*_prediction_columns(cutoff), spans)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts of the pattern-based matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    kinds = F.col("pattern_spans.kind")
    span_fields = ("kind", "start", "end")
    counts = {
        kind: F.size(kinds) - F.size(F.array_remove(kinds, kind)) for kind in KINDS
    }
    return pii.find_personal_data(docs, pii.fit_tagger(docs)).select(
        "doc_id",
        *[count.cast("bigint").alias(f"n_{kind}") for kind, count in counts.items()],
        F.sha2(_format_spans("pattern_spans", *span_fields), 256).alias("base_sha256"),
        _format_spans("spans", *span_fields).alias("spans"),
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Label each document with the minimum id among its exact and near duplicates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs, OrderMinHash(threshold))


def repeated_passages(
    spark: SparkSession, data_dir: str, min_length: int = repeats.MIN_LENGTH
) -> DataFrame:
    """Remove passages that occur in earlier documents, and report removal stats per document."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_length
    ).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def maximal_repeats(
    spark: SparkSession, data_dir: str, min_length: int = repeats.MIN_LENGTH
) -> DataFrame:
    """List every maximal passage shared between documents, with all its occurrences."""
    return repeat_groups(read_corpus_table(spark, data_dir, "documents"), min_length)


def document_fingerprints(
    spark: SparkSession, data_dir: str, samples: int = 64
) -> DataFrame:
    """Compute a fingerprint per document for estimating pairwise similarity."""
    return compute_fingerprints(
        read_corpus_table(spark, data_dir, "documents"), samples=samples
    )


def _prediction_columns(cutoff: float) -> list[Column | str]:
    predicted = (F.col("score") >= cutoff).cast("int").alias("predicted")
    return ["doc_id", is_held_out().alias("held_out"), "score", predicted]


def _format_spans(spans: str, *fields: str) -> Column:
    """Serialize spans as a comma-separated string, with colons between each span's fields."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
    )
    return F.array_join(formatted, ",")
