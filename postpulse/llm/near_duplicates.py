"""Near-duplicate detection: link texts that share an Order MinHash sketch and pass alignment.

Candidate pairs are never materialized. Texts are compared in groups, large groups are split into
blocks of bounded size, and each block emits only the links that merge two duplicate classes.

1. Sketch buckets with the same minimum digest form a group. Only compact signatures are compared
   at this stage, which filters out most texts that merely share a passage. The remaining
   candidates are connected into clusters.
2. The texts in each cluster are aligned. Clusters are disjoint, so each text is shuffled once.
3. A multi-block group or cluster may still contain several classes, for example when many pages
   share the same boilerplate. These texts are regrouped by prefix filtering on their rarest
   unigrams and bigrams, of which near duplicates must share at least one, and the resulting groups
   are compared exhaustively.

Every candidate pair is therefore aligned, already in the same class, or pruned by a distance bound.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import Ragged, run_offsets
from postpulse.llm.components import connected_components
from postpulse.llm.edit_bounds import (
    hash_ngrams,
    occurrence_labelled,
    parity_signatures,
)
from postpulse.llm.order_minhash import Links, OrderMinHash
from postpulse.llm.tasks import (
    Columns,
    low_footprint_execution,
    map_batches,
    map_groups,
    iter_text_chunks,
    with_text_columns,
)
from postpulse.llm.words import Words
from postpulse.operators.skew import join_skewed
from postpulse.storage.workspace import materialize, create_temporary_folder

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the content size, so that the block size also bounds compute cost.
# Comparing thousands of signatures takes as long as aligning one text or ranking its words.
_SIGNATURE_OVERHEAD = 128
_TEXT_OVERHEAD = 4 << 10

_HAS_MULTIPLE_BLOCKS = "blocks > 1"
_HAS_MULTIPLE_ROOTS = "min(root) != max(root)"


def near_duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its connected component.

    Identical texts are always linked, and texts without words are linked only to identical texts.
    Null text is treated as empty. Texts of any length are aligned in full, in time that scales with
    length times edit distance. Each row is classified by its own text, even if its id is null or
    duplicated. Other columns are ignored, and empty input returns no rows.
    """
    rows, representatives = _assign_classes(docs, method, block_bytes)
    class_ids = representatives.select("root", F.col("doc_id").alias("class_id"))
    return join_skewed(rows, class_ids, ["root"], "doc_id").select("doc_id", "class_id")


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one minimum-id row, with all its columns, per class of `near_duplicate_classes`."""
    _, representatives = _assign_classes(docs, method, block_bytes)
    return _select_representative_rows(docs, representatives)


def _select_representative_rows(
    docs: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Select one row of `docs` per (`doc_id`, `digest`). The struct join key is null-safe."""
    key = F.struct("doc_id", _text_digest().alias("digest"))
    # The key set grows with the corpus, so force a sort-merge join instead of a broadcast.
    keys = representatives.select(F.struct("doc_id", "digest").alias("key")).hint(
        "merge"
    )
    matched = docs.select(F.struct("*").alias("row"), key.alias("key")).join(
        keys, "key", "semi"
    )
    return matched.dropDuplicates(["key"]).select("row.*")


def _text_digest() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _assign_classes(
    docs: DataFrame, method: OrderMinHash, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return `doc_id`, `digest` and `root` for all rows, and for each class's representative."""
    docs = docs.select("doc_id", "text", _text_digest().alias("digest"))
    with low_footprint_execution(docs.sparkSession):
        roots = _find_duplicate_components(docs, method, block_bytes)
        rows = materialize(_with_roots(docs.drop("text"), roots, "doc_id"))
    representatives = rows.groupBy("root").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first")
    )
    return rows, materialize(
        representatives.select("root", "first.doc_id", "first.digest")
    )


def _find_duplicate_components(
    docs: DataFrame, method: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Find the connected components of the duplicate graph, with one node per text digest."""
    sketch_dir = create_temporary_folder(docs.sparkSession)
    sketches = (sketch_dir / "rows").write_table(_sketch_distinct_texts(docs, method))
    signatures = sketches.select("digest", "n_words", "content")
    buckets = sketches.select("digest", F.explode("sketch").alias("bucket"))
    add_block_counts = partial(_with_block_counts, block_bytes=block_bytes)
    groups = add_block_counts(
        _group_by_leader(buckets, "count(*) > 1"), signatures, _SIGNATURE_OVERHEAD
    )
    candidates = connected_components(
        _compare_tiles(
            _within_block_tiles(groups),
            signatures,
            partial(_find_candidate_links, method),
        )
    )

    clusters = candidates.toDF("digest", "leader").union(
        candidates.select("root", "root").distinct()
    )
    pending_digests = clusters.select("digest").union(
        groups.filter(_HAS_MULTIPLE_BLOCKS).select("digest")
    )
    pending_keys = materialize(
        sketches.select("digest", "doc_id").join(pending_digests, "digest", "semi")
    )
    # Delete the sketches to free up space before shuffling the texts.
    sketch_dir.discard()
    texts = materialize(
        _select_representative_rows(docs, pending_keys).selectExpr(
            "digest", "text AS content"
        )
    )
    align = partial(
        _compare_tiles, contents=texts, compare=partial(_verify_links, method)
    )
    clusters = add_block_counts(clusters, texts, _TEXT_OVERHEAD)
    # Blocks overlap only in their cluster's minimum digest, so links point directly to the roots.
    roots = materialize(align(_within_block_tiles(clusters)))

    unresolved = _find_unresolved_members(groups.union(clusters), roots)
    if unresolved.isEmpty():
        return roots
    prefix_buckets = materialize(
        _prefix_filter_buckets(materialize(unresolved.join(texts, "digest")), method)
    )
    groups = add_block_counts(
        _group_by_leader(prefix_buckets, _HAS_MULTIPLE_ROOTS), texts, _TEXT_OVERHEAD
    )
    for build_tiles, members in (
        (_within_block_tiles, groups),
        (_cross_block_tiles, groups.filter(_HAS_MULTIPLE_BLOCKS)),
    ):
        if not members.isEmpty():
            tiles = build_tiles(materialize(_with_roots(members, roots, "leader")))
            links = materialize(align(tiles, costly=True))
            roots = (
                roots if links.isEmpty() else connected_components(roots.union(links))
            )
    return roots


def _sketch_distinct_texts(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each distinct text's minimum `doc_id`, `n_words`, `sketch` and signature (`content`)."""

    def compute_features(texts: Ragged) -> Columns:
        words = Words.of(texts).hashes()
        return words.lengths, method.sketch(words), parity_signatures(words).to_binary()

    schema = "n_words int, sketch array<bigint>, content binary"
    features = with_text_columns(docs, compute_features, schema)
    feature_aggs = [
        F.first(name).alias(name) for name in ("n_words", "sketch", "content")
    ]
    return features.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *feature_aggs
    )


def _with_roots(rows: DataFrame, roots: DataFrame, id_column: str) -> DataFrame:
    root_lookup = roots.toDF("digest", "root")
    joined = join_skewed(rows.drop("root"), root_lookup, ["digest"], id_column, "left")
    return joined.withColumn("root", F.coalesce("root", "digest"))


def _group_by_leader(buckets: DataFrame, bucket_filter: str) -> DataFrame:
    """Return distinct (`digest`, `leader`) pairs for the buckets that satisfy `bucket_filter`.

    A bucket's leader is its minimum digest.
    """
    leaders = buckets.groupBy("bucket").agg(
        F.expr("min(digest) leader"), F.expr(f"{bucket_filter} open")
    )
    joined = join_skewed(buckets, leaders.filter("open"), ["bucket"], "digest")
    return joined.select("digest", "leader").distinct()


def _with_block_counts(
    members: DataFrame, contents: DataFrame, overhead: int, block_bytes: int
) -> DataFrame:
    """Add the number of `blocks` each group needs, and initialize `root` to each member's digest."""
    block_fraction = (F.octet_length("content") + overhead) / block_bytes
    weighted = materialize(
        members.join(contents.select("digest", block_fraction.alias("share")), "digest")
    )
    block_counts = weighted.groupBy("leader").agg(
        F.ceil(F.sum("share")).alias("blocks")
    )
    joined = join_skewed(weighted, block_counts, ["leader"], "digest")
    return materialize(
        joined.selectExpr("digest", "leader", "blocks", "digest AS root")
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `digest` and `root` for texts in groups with multiple blocks and multiple classes."""
    multi_block = materialize(
        _with_roots(members.filter(_HAS_MULTIPLE_BLOCKS), roots, "leader")
    )
    multi_class = (
        multi_block.groupBy("leader")
        .agg(F.expr(f"{_HAS_MULTIPLE_ROOTS} AS divided"))
        .filter("divided")
    )
    unresolved = join_skewed(multi_block, multi_class, ["leader"], "digest")
    return materialize(unresolved.select("digest", "root").distinct())


def _prefix_filter_buckets(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Emit a `bucket` for each token in a text's prefix of rarest unigrams and bigrams.

    The prefix holds more tokens than the allowed edits can change, and all texts use the same token
    order. For any two near duplicates, the prefix that ends first therefore contains a token that
    is also in the other text's prefix.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["content"]):
                words = Words.of(chunk).hashes()
                for ngram_size in (1, 2):
                    tokens = [
                        occurrence_labelled(hash_ngrams(text_words, ngram_size))
                        for text_words in words
                    ]
                    text_idx = np.repeat(np.arange(len(words)), list(map(len, tokens)))
                    key_columns = (
                        batch[name][rows].take(text_idx) for name in ("digest", "root")
                    )
                    max_changed_tokens = method.most_edits(ngram_size * words.lengths)[
                        text_idx
                    ]
                    hashes = np.concatenate(tokens).view(np.int64)
                    yield *key_columns, np.full(
                        len(text_idx), ngram_size
                    ), max_changed_tokens, hashes

    schema = "digest bigint, root bigint, size int, spoilable int, bucket bigint"
    tokens = map_batches(texts, tokenize, schema)
    shared_tokens = tokens.groupBy("bucket").count().filter("count > 1")
    rarest_first = Window.partitionBy("digest").orderBy("count", "bucket")
    preceding = rarest_first.rowsBetween(Window.unboundedPreceding, -1)
    rank = F.when(
        F.col("size") == 1, F.count_if(F.col("size") == 1).over(preceding)
    ).otherwise(F.count_if(F.col("size") == 2).over(preceding))
    return (
        join_skewed(tokens, shared_tokens, ["bucket"], "digest", "left")
        .withColumn("is_last", rank == F.col("spoilable"))
        .withColumn("is_listed", F.count_if("is_last").over(preceding) == 0)
        .filter("is_listed AND count > 1")
        .select("digest", "root", "bucket")
    )


def _within_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each group's leader to all of the group's tiles."""
    hashed_block = "array(pmod(xxhash64(digest, leader), blocks))"
    block = F.expr(
        f"explode(if(digest = leader, sequence(0, blocks - 1), {hashed_block}))"
    )
    return members.withColumn("block", block).selectExpr(
        "xxhash64(leader, block) AS tile", "digest", "root", "true AS probes"
    )


def _cross_block_tiles(split: DataFrame) -> DataFrame:
    """Build tiles that compare the texts outside a group's largest class with each of its blocks."""
    class_sizes = split.groupBy("leader", "blocks", "root").count()
    group_stats = class_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest"),
        F.ceil(F.max("blocks") * (1 - F.max("count") / F.sum("count"))).alias(
            "outer_blocks"
        ),
    )
    members = join_skewed(
        split, group_stats.filter("outer_blocks > 0"), ["leader"], "digest"
    )
    member_hash = F.xxhash64("digest", "leader")

    def assign_tiles(
        rows: DataFrame, hash_col: str, replicate_col: str, probes: bool
    ) -> DataFrame:
        all_blocks = F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1))
        replicated = rows.withColumn(
            hash_col, F.pmod(member_hash, hash_col)
        ).withColumn(replicate_col, all_blocks)
        tile = F.xxhash64("leader", "blocks", "outer_blocks")
        return replicated.select(
            tile.alias("tile"), "digest", "root", F.lit(probes).alias("probes")
        )

    probe_side = assign_tiles(
        members.filter("root != largest"), "outer_blocks", "blocks", probes=True
    )
    return probe_side.union(
        assign_tiles(members, "blocks", "outer_blocks", probes=False)
    )


def _compare_tiles(
    tiles: DataFrame,
    contents: DataFrame,
    compare: Callable[[pa.RecordBatch, list[np.ndarray]], Links],
    costly: bool = False,
) -> DataFrame:
    """Return the links found by `compare`, which takes a batch and the row indices of each tile."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for unsorted_batch in batches:
            # The emitted links depend on row order, so sort to keep task retries deterministic.
            batch = unsorted_batch.sort_by(
                [(key, "ascending") for key in ("tile", "digest", "probes")]
            )
            tile_offsets = run_offsets(np.asarray(batch["tile"]))
            links = list(
                compare(batch, np.split(np.arange(len(batch)), tile_offsets[1:-1]))
            )
            yield np.array(links, np.int64).reshape(-1, 2).T.copy()

    # A group's leader is replicated to all of its tiles, making it a hot key in very large groups.
    joined = join_skewed(tiles, contents, ["digest"], "tile")
    return map_groups(
        joined, "tile", compare_batches, "a bigint, b bigint", costly=costly
    )


def _find_candidate_links(
    method: OrderMinHash, batch: pa.RecordBatch, tiles: list[np.ndarray]
) -> Links:
    signatures = Ragged.of_bytes(batch["content"]).view(np.uint64)
    n_words = np.asarray(batch["n_words"])
    roots = np.asarray(batch["root"])
    for rows in tiles:
        yield from method.possible_links(
            signatures.take(rows), n_words[rows], roots[rows]
        )


def _verify_links(
    method: OrderMinHash, batch: pa.RecordBatch, tiles: list[np.ndarray]
) -> Links:
    words = Words.of(Ragged.of_bytes(batch["content"])).hashes()
    roots = np.asarray(batch["root"])
    probes = np.asarray(batch["probes"])
    for rows in tiles:
        yield from method.links(words.take(rows), roots[rows], probes[rows])
