"""Document quality scoring with a byte-level convolutional neural network.

Each text is split into overlapping chunks. The byte embeddings of each chunk are convolved with
learned filters and max-pooled. The pooled activations are averaged over the chunks, so all parts
of a text have equal weight, and a logistic output layer converts them to a probability.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from postpulse.llm.arrays import Ragged, pack_byte_ngrams, sigmoid, sliding_windows
from postpulse.llm.tasks import with_text_columns
from postpulse.llm.training import (
    MAX_BYTES,
    MAX_DOCUMENTS,
    Adam,
    LabelledTexts,
    Weights,
    fit_on_executor,
    sample_labelled,
)

# Chunks overlap by the filter width, so each window of a text is convolved exactly once.
_STRIDE, _WIDTH = 128, 8
_FILTERS, _DIMENSIONS = 32, 5

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF

# Convolution filters cannot detect repetition, so an extra input channel flags positions whose
# 4-gram also occurs at most this many bytes earlier.
_REPEAT_LOOKBACK = 24

_CHUNK_BATCH_SIZE = 128
_BATCH_DOCUMENTS, _BATCH_CHUNKS = 48, 3

# Very short texts are rare, so augment each batch by truncating the chunks of this many documents.
_SHORTENED_DOCUMENTS = 7


@dataclass(frozen=True)
class QualityModel:
    """A trained document quality classifier."""

    weights: Weights

    def probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the probability that each UTF-8 text is high quality."""
        chunks = _split_into_chunks(texts)
        logits = np.empty(len(chunks.values))
        for batch_start in range(0, len(logits), _CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
            logits[batch] = _chunk_logits(self.weights, chunks.values[batch])
        return sigmoid(Ragged(logits, chunks.offsets).sums() / chunks.lengths)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability that the full `text` is high quality.

        The score depends only on the row's text, and null is treated as empty. An existing `score`
        column is overwritten and all others are preserved. Empty input produces empty output.
        """
        return with_text_columns(
            docs, lambda texts: [self.probabilities(texts)], "score double"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    steps: int = 400,
) -> QualityModel:
    """Train a quality model from `labels` (`doc_id` and `label`, where 1 means high quality).

    The sample is limited to `max_documents` texts and `max_bytes` in total. Null IDs and labels are
    ignored. If there are no labelled texts, the model scores every document 0.5.
    """
    sample = sample_labelled(docs, labels, max_documents, max_bytes)
    return fit_on_executor(docs.sparkSession, lambda: train_network(sample, steps))


def train_network(sample: LabelledTexts, steps: int) -> QualityModel:
    """Train the network to minimise log loss, sampling a few chunks per text at each step."""
    rng = np.random.default_rng(0)
    fan_in = _WIDTH * (_DIMENSIONS + 1)
    weights = {
        "embedding": rng.normal(0, 0.1, (256, _DIMENSIONS)).astype(np.float32),
        "filters": rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)).astype(np.float32),
        "thresholds": np.zeros(_FILTERS, np.float32),
        "output": np.zeros(_FILTERS, np.float32),
        "bias": np.zeros(1, np.float32),
    }
    if len(sample.texts):
        chunks = _split_into_chunks(sample.texts)
        optimiser = Adam(weights, 0.06, steps)
        sampling_probs = sample.weights / sample.weights.sum()
        for _ in range(steps):
            text_idx = rng.choice(len(chunks), _BATCH_DOCUMENTS, p=sampling_probs)
            bounds = chunks.offsets[text_idx, None], chunks.offsets[text_idx + 1, None]
            chunk_idx = rng.integers(*bounds, (_BATCH_DOCUMENTS, _BATCH_CHUNKS))
            batch = chunks.values[chunk_idx]
            for text_chunks in batch[:_SHORTENED_DOCUMENTS]:
                text_chunks[:, rng.integers(2 * _WIDTH, _STRIDE) :] = _PADDING
            optimiser.step(_compute_gradients(weights, batch, sample.labels[text_idx]))
    return QualityModel(weights)


def _split_into_chunks(texts: Ragged) -> Ragged:
    return sliding_windows(texts, _STRIDE, 0, _WIDTH, _PADDING)


def _embed(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Return the input channels (embedding and repeat flag) for each byte of each chunk."""
    ngrams = (
        pack_byte_ngrams(chunks.ravel(), np.uint32)
        .reshape(chunks.shape)[:, :-3]
        .T.copy()
    )
    is_repeat = np.zeros(chunks.shape[::-1], bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag:-3] |= ngrams[lag:] == ngrams[:-lag]
    channels = np.pad(weights["embedding"], ((0, 0), (0, 1))).take(chunks, axis=0)
    channels[..., -1] = is_repeat.T & (chunks != _PADDING)
    return channels


def _chunk_logits(weights: Weights, chunks: np.ndarray) -> np.ndarray:
    """Compute the logit of each chunk.

    Windows that start one filter width apart are contiguous in memory, so they need no copying.
    """
    filters = weights["filters"]
    n_channels = _DIMENSIONS + 1
    flat = np.append(_embed(weights, chunks), np.zeros(len(filters), filters.dtype))
    running_max = None
    for offset in range(_WIDTH):
        windows = flat[offset * n_channels : (offset - _WIDTH) * n_channels].reshape(
            -1, len(filters)
        )
        activations = windows @ filters
        running_max = (
            activations
            if running_max is None
            else np.maximum(running_max, activations, out=running_max)
        )
    # Drop the last window at each offset because it extends into the next chunk.
    pooled = running_max.reshape(len(chunks), -1, _FILTERS)[:, :-1].max(axis=1)
    return (
        np.maximum(pooled - weights["thresholds"], 0) @ weights["output"]
        + weights["bias"]
    )


def _compute_gradients(
    weights: Weights, batch: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean log loss for a batch with a fixed number of chunks per text."""
    n_texts, chunks_per_text, _ = batch.shape
    chunks = batch.reshape(n_texts * chunks_per_text, -1)
    embedded = _embed(weights, chunks).reshape(len(chunks), -1)
    all_windows = np.lib.stride_tricks.sliding_window_view(
        embedded, len(weights["filters"]), axis=1
    )
    windows = np.ascontiguousarray(all_windows[:, :: _DIMENSIONS + 1][:, :_STRIDE])
    activations = weights["filters"].T @ windows.transpose(0, 2, 1)
    max_idx = activations.argmax(axis=2)
    pooled = np.maximum(activations.max(axis=2) - weights["thresholds"], 0)
    logits = (pooled @ weights["output"]).reshape(n_texts, chunks_per_text).mean(
        axis=1
    ) + weights["bias"]

    d_logit = np.repeat(
        (sigmoid(logits) - labels) / len(chunks), chunks_per_text
    ).astype(pooled.dtype)
    d_max = d_logit[:, None] * weights["output"] * (pooled > 0)
    chunk_idx = np.arange(len(chunks))[:, None]
    max_window_bytes = chunks[
        chunk_idx[..., None], max_idx[..., None] + np.arange(_WIDTH)
    ]
    n_taps = _FILTERS * _WIDTH
    flat_idx = max_window_bytes.reshape(-1, n_taps).astype(
        np.int64
    ) * n_taps + np.arange(n_taps)
    d_tap = np.bincount(
        flat_idx.ravel(), np.repeat(d_max, _WIDTH), 256 * n_taps
    ).reshape(256, n_taps)
    return {
        "embedding": d_tap @ weights["filters"].T.reshape(n_taps, -1)[:, :_DIMENSIONS],
        "filters": np.einsum("cfi,cf->if", windows[chunk_idx, max_idx], d_max),
        "thresholds": -d_max.sum(axis=0),
        "output": d_logit @ pooled,
        "bias": d_logit.sum(keepdims=True),
    }
