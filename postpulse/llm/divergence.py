"""Audit vocabulary divergence between the sources of a corpus.

A group is a (language, source) pair. Its smoothed share (relative frequency) of each common term is
stored as an integer in parts per billion, so all results are exact. The divergence of two shares p
and q is floor((p - q)^2 / (p + q)).

Most terms do not occur in most sources, so the group-term matrix is stored sparsely. It is
partitioned into blocks of sources and strips of terms. Each task builds the quadtrees of two blocks
over one strip and traverses them together (see `quadtree`), and Spark sums the per-strip results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.arrays import Ragged, run_offsets
from postpulse.llm.quadtree import Quadtree, row_distances
from postpulse.llm.tasks import (
    Columns,
    map_batches,
    low_footprint_execution,
    iter_text_chunks,
)
from postpulse.llm.words import find_runs
from postpulse.operators.skew import join_skewed
from postpulse.session import get_shuffle_partitions
from postpulse.storage.workspace import materialize

MIN_DOCUMENTS = 10
SHARE_SCALE = 10**9
PSEUDO_COUNT = 2

BLOCK_SOURCES = 48
STRIP_CELLS = 1 << 17

# Use several strips per task to reduce skew from hash partitioning.
_STRIPS_PER_TASK = 8
_MIN_STRIP_CELLS = 512


@dataclass(frozen=True)
class TermShares:
    """The sparse group-term matrix of a corpus, stored as two materialized DataFrames.

    `groups` has `lang`, `source`, the group's `n_cells`, the language's `n_terms` and the default
    `share` for absent terms. `cells` has `lang`, `source`, `term`, `share` and `language_share`.
    """

    groups: DataFrame
    cells: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> "TermShares":
        """Build the matrix from terms that occur in at least `min_documents` rows of their language.

        Terms are runs of lowercased ASCII letters and non-ASCII characters. A null `text`, `lang`
        or `source` is treated as an empty string, and groups without terms are retained. Texts are
        never truncated, and duplicate rows are counted separately. Other columns are ignored, and
        empty input produces no groups.
        """
        input_cols = ("lang", "source", "text")
        docs = docs.select(
            *[F.coalesce(name, F.lit("")).alias(name) for name in input_cols]
        )
        with low_footprint_execution(docs.sparkSession):
            counts = materialize(_count_common_terms(docs, min_documents))

        lang_window = Window.partitionBy("lang")
        groups = materialize(
            counts.unionByName(docs.drop("text"), allowMissingColumns=True)
            .groupBy("lang", "source")
            .agg(
                F.expr("coalesce(sum(n), 0) AS total"),
                F.count("term").alias("n_cells"),
                F.count_if("leads").alias("n_led"),
            )
            .withColumn("n_terms", F.sum("n_led").over(lang_window))
            .withColumn("language_total", F.sum("total").over(lang_window))
        )
        cells = join_skewed(counts, groups, ["lang", "source"], "term").select(
            "lang",
            "source",
            "term",
            _smoothed_share("n", "total").alias("share"),
            _smoothed_share("language_n", "language_total").alias("language_share"),
        )
        group_cols = (
            "lang",
            "source",
            "n_cells",
            "n_terms",
            _smoothed_share("0", "total").alias("share"),
        )
        return cls(groups.select(*group_cols), materialize(cells))

    def source_divergences(
        self, block_sources: int = BLOCK_SOURCES, strip_cells: int = STRIP_CELLS
    ) -> DataFrame:
        """Compute pairwise divergences between the sources of each language, summed over all terms.

        Returns `lang`, `source`, `item` (the other source), `value` and `rank` (1-based, by
        descending value, then by item). A task holds two blocks in memory at a time, each with
        about `block_sources` sources and up to about `strip_cells` cells.
        """
        tile_keys = ["lang", "strip", "first_block", "second_block"]
        n_partitions = get_shuffle_partitions(self.cells.sparkSession)
        balanced_strip_cells = max(
            self.cells.count() // (_STRIPS_PER_TASK * n_partitions), _MIN_STRIP_CELLS
        )
        partial_sums = (
            self._tiles(block_sources, min(strip_cells, balanced_strip_cells))
            .repartition(n_partitions, *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                _compare_blocks, "lang string, a string, b string, value bigint"
            )
        )
        totals = partial_sums.groupBy("lang", "a", "b").agg(
            F.sum("value").alias("value")
        )
        return _with_rank(
            totals.selectExpr("lang", "stack(2, a, b, b, a) AS (source, item)", "value")
        )

    def distinctive_terms(self, top: int = 10) -> DataFrame:
        """Return each group's `top` most overrepresented terms relative to its language.

        The schema matches `source_divergences`, with the term in `item`.
        """
        excess = "(share - language_share)"
        overrepresented = self.cells.filter(f"{excess} > 0").selectExpr(
            "lang",
            "source",
            "term AS item",
            f"{excess} * {excess} div (share + language_share) AS value",
        )
        # Spark applies the rank limit before the shuffle, so even a large source shuffles few rows.
        return _with_rank(overrepresented).filter(F.col("rank") <= top)

    def _tiles(self, block_sources: int, strip_cells: int) -> DataFrame:
        """Replicate cells and group rows (with a null `term`) to every tile that needs them."""
        lang_window = Window.partitionBy("lang")
        block_window = Window.partitionBy("lang", "block")
        max_block_cells = F.greatest(F.max("block_cells").over(lang_window), F.lit(1))
        groups = materialize(
            self.groups.withColumn(
                "blocks", F.ceil(F.count("*").over(lang_window) / block_sources)
            )
            .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
            .withColumn("block_cells", F.sum("n_cells").over(block_window))
            .withColumn("strips", F.ceil(max_block_cells / strip_cells))
        )
        layout = groups.select("lang", "source", "block", "blocks", "strips")
        cells = join_skewed(self.cells, layout, ["lang", "source"], "term")
        cells = cells.withColumn("strip", F.pmod(F.xxhash64("term"), "strips"))
        group_rows = groups.withColumn(
            "strip", F.expr("explode(sequence(0, strips - 1))")
        )
        return (
            cells.unionByName(group_rows, allowMissingColumns=True)
            .withColumn("partner", F.expr("explode(sequence(0, blocks - 1))"))
            .selectExpr(
                "lang",
                "strip",
                "least(block, partner) AS first_block",
                "greatest(block, partner) AS second_block",
                *("block", "source", "term", "share", "n_terms"),
            )
        )


def audit_sources(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = 10
) -> DataFrame:
    """Return the union of both `TermShares` reports, with `part` set to 'pair' or 'term'."""
    shares = TermShares.of(docs, min_documents)
    pairs = shares.source_divergences().withColumn("part", F.lit("pair"))
    terms = shares.distinctive_terms(top).withColumn("part", F.lit("term"))
    return pairs.union(terms).select("lang", "source", "part", "item", "value", "rank")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Compute the triangular discrimination of positive shares, rounded down."""
    return np.square(p - q) // (p + q)


def _smoothed_share(count: str, total: str) -> Column:
    """Compute a smoothed, nonzero share. Uses decimal to avoid long overflow on large corpora."""
    scaled = f"cast({count} + {PSEUDO_COUNT} AS decimal(20)) * {SHARE_SCALE}"
    return F.expr(
        f"1 + {scaled} div greatest({total} + {PSEUDO_COUNT} * n_terms, {PSEUDO_COUNT})"
    )


def _with_rank(df: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return df.withColumn("rank", F.row_number().over(rank_window))


def _count_common_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count common terms per group (`n`) and language (`language_n`); `leads` flags one row per term."""
    schema = "lang string, source string, term binary, n bigint, n_documents bigint"
    counts = (
        map_batches(docs, _count_terms, schema)
        .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
        .agg(F.sum("n").alias("n"), F.sum("n_documents").alias("n_documents"))
    )
    term_window = Window.partitionBy("lang", "term")
    totals = {
        "n_documents": F.sum("n_documents").over(term_window),
        "language_n": F.sum("n").over(term_window),
        "leads": F.col("source") == F.min("source").over(term_window),
    }
    return counts.withColumns(totals).filter(F.col("n_documents") >= min_documents)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the term frequency and document frequency for each chunk, group and term."""
    for unsorted_batch in batches:
        batch = unsorted_batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        for rows, texts in iter_text_chunks(batch["text"]):
            lang = batch["lang"][rows]
            source = batch["source"][rows]
            bounds = run_offsets(
                _dictionary_encode(lang)[0], _dictionary_encode(source)[0]
            )
            doc_to_group = np.repeat(bounds[:-1], np.diff(bounds))

            lowered = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
            is_term_byte = (lowered >= 0x80) | (lowered >= ord("a")) & (
                lowered <= ord("z")
            )
            starts, stops = find_runs(is_term_byte, texts.offsets)
            words = Ragged.of_lengths(lowered[is_term_byte], stops - starts)
            term_ids, vocab = _dictionary_encode(words.to_binary())
            doc_indices = Ragged(
                term_ids, np.searchsorted(starts, texts.offsets)
            ).row_numbers()

            term, doc = np.divmod(
                np.sort(term_ids * len(texts) + doc_indices), len(texts)
            )
            doc_runs = run_offsets(term, doc)
            term = term[doc_runs[:-1]]
            group = doc_to_group[doc[doc_runs[:-1]]]
            group_runs = run_offsets(term, group)
            term = term[group_runs[:-1]]
            group = group[group_runs[:-1]]
            key_cols = lang.take(group), source.take(group), vocab.take(term)
            yield *key_cols, np.diff(doc_runs[group_runs]), np.diff(group_runs)


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return integer codes, assigned in order of first appearance, and the distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _compare_blocks(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute one strip's contribution to the divergence of each source pair from two blocks."""
    lang, strip, *blocks = (scalar.as_py() for scalar in key)
    # Sorting by source gives terms used by few sources adjacent ids, which leaves more quadrants empty.
    tile = tile.sort_by("source")
    is_cell = pc.field("term").is_valid()
    groups = tile.filter(~is_cell)
    cells = tile.filter(is_cell)
    columns, terms = _dictionary_encode(cells["term"].combine_chunks())
    sides = [groups.filter(pc.field("block") == block) for block in blocks]
    shape = max(map(len, sides)), len(terms)

    def build_quadtree(side: pa.Table) -> Quadtree:
        rows = pc.index_in(cells["source"], side["source"]).fill_null(-1).to_numpy()
        in_block = rows >= 0
        shares = cells["share"].to_numpy()
        return Quadtree.of(
            rows[in_block],
            columns[in_block],
            shares[in_block],
            side["share"].to_numpy(),
            shape,
        )

    left, right = map(build_quadtree, sides)
    # Strip 0 adds the absent-term divergence for all terms; each strip subtracts it for those it covers.
    n_absent = (groups["n_terms"][0].as_py() if strip == 0 else 0) - left.width
    values = row_distances(left, right, divergence)
    values += n_absent * divergence(left.defaults[:, None], right.defaults)

    pair_mask = np.ones(values.shape, bool)
    a, b = np.nonzero(np.triu(pair_mask, 1) if blocks[0] == blocks[1] else pair_mask)
    source_cols = {"a": sides[0]["source"].take(a), "b": sides[1]["source"].take(b)}
    return pa.table(
        {"lang": pa.repeat(lang, len(a)), **source_cols, "value": values[a, b]}
    )
