"""Shared training utilities for the learned operators: bounded sampling and an optimiser.

A model is fitted in a single task, on at most `max_documents` untruncated texts totalling at most
`max_bytes`. It is then broadcast and applied to every document across the cluster.
"""

import pickle
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.arrays import Ragged
from postpulse.llm.tasks import map_batches
from postpulse.operators.relational import union_all
from postpulse.session import create_local_df
from postpulse.storage.workspace import materialize, scratch_scope

MAX_DOCUMENTS = 4_000
MAX_BYTES = 10 << 20

Model = TypeVar("Model")
Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class LabelledTexts:
    """Sampled texts with binary labels, weighted by how many labelled documents each represents."""

    texts: Ragged
    labels: np.ndarray
    weights: np.ndarray


def is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the holdout set. Null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def sample_labelled(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> LabelledTexts:
    """Return a deterministic sample of labelled documents, stratified by `label`.

    Each class contributes up to half of `max_documents`. Labels other than 0 and 1 are ignored,
    and an id that has both is labelled 1.
    """
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    label_counts = dict(doc_labels.groupBy("label").count().collect())
    class_samples = (
        _sample_rows(doc_labels.filter(F.col("label") == label), max_documents // 2)
        for label in (0, 1)
    )
    label_by_id = dict(union_all(class_samples).collect())
    ids, texts = _collect_texts(docs, list(label_by_id), max_bytes)
    sample_labels = np.array([label_by_id[doc_id] for doc_id in ids], np.int64)
    class_sizes = np.array([label_counts.get(label, 0) for label in (0, 1)])
    return LabelledTexts(
        texts,
        sample_labels,
        class_sizes[sample_labels]
        / np.bincount(sample_labels, minlength=2)[sample_labels],
    )


def sample_texts(docs: DataFrame, max_documents: int, max_bytes: int) -> Ragged:
    """Return a deterministic sample of texts from documents with a non-null id."""
    sampled_rows = _sample_rows(docs.select("doc_id").dropna(), max_documents).collect()
    return _collect_texts(docs, list({row.doc_id for row in sampled_rows}), max_bytes)[
        1
    ]


def _sample_rows(df: DataFrame, count: int) -> DataFrame:
    return df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)


@scratch_scope()
def _collect_texts(
    docs: DataFrame, ids: list[int], max_bytes: int
) -> tuple[list[int], Ragged]:
    """Collect the ids and texts that fit in `max_bytes`, keeping the maximum text per id."""

    def filter_by_ids(df: DataFrame, doc_ids: list[int]) -> DataFrame:
        ids_df = create_local_df(docs.sparkSession, zip(doc_ids), "doc_id bigint")
        return df.join(F.broadcast(ids_df), "doc_id", "semi")

    text = F.coalesce(F.max("text"), F.lit("")).alias("text")
    texts_df = materialize(
        filter_by_ids(docs.select("doc_id", "text"), ids).groupBy("doc_id").agg(text)
    )
    sizes = texts_df.select(
        F.hash("doc_id"), "doc_id", F.octet_length("text")
    ).collect()
    selected_ids = []
    for _, doc_id, size in sorted(sizes):
        if size <= max_bytes:
            selected_ids.append(doc_id)
            max_bytes -= size
    table = filter_by_ids(texts_df, selected_ids).toArrow().sort_by("doc_id")
    return table["doc_id"].to_pylist(), Ragged.of_bytes(table["text"].combine_chunks())


def fit_on_executor(spark: SparkSession, fit: Callable[[], Model]) -> Model:
    """Run `fit` on an executor, which has enough working memory, and collect the small model."""

    def fit_partition(batches):
        return ([[pickle.dumps(fit())]] for _ in batches)

    (row,) = map_batches(
        spark.range(1, numPartitions=1), fit_partition, "model binary"
    ).collect()
    return pickle.loads(row.model)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) over named arrays.

    The learning rate decays linearly to zero over the last third of the steps.
    """

    def __init__(self, weights: Weights, learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0
        self._moments = {
            name: np.zeros((2, *array.shape)) for name, array in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Update the weights in place, given the gradients of the loss."""
        learning_rate = self._rate * min(1.0, 3 * (1 - self._taken / self._steps))
        self._taken += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.02 * (np.square(gradient) - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.98**self._taken)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._taken) / denominator
            )
