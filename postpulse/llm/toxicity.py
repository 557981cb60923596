"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word as clean or toxic. Its features are the word and its prefixes, so inflected
forms share weights. With two tags, the transition matrix reduces to a single weight for two
consecutive toxic words. Forward-backward gives each word's marginal probability. Their sum is the
expected number of toxic words, which logistic regression converts to the document score.

Labels exist only at the document level, so training uses weak supervision. A word is tagged toxic
if its document is toxic and it has a cue: a feature significantly overrepresented in toxic
documents.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.arrays import (
    Ragged,
    splitmix64,
    run_offsets,
    sigmoid,
    sorted_distinct,
)
from postpulse.llm.tasks import with_text_columns
from postpulse.llm.training import (
    MAX_BYTES,
    MAX_DOCUMENTS,
    Adam,
    LabelledTexts,
    fit_on_executor,
    sample_labelled,
)
from postpulse.llm.words import Words, is_character_start

_PREFIX_LENGTHS = np.arange(3, 9)
_NO_FEATURE = np.uint64(0)

# Minimum ratio of a cue's frequency in toxic documents to its frequency in the others.
_CUE_LIFT = 16

# Bottom-k sketch of trigram hashes. Documents sharing half of it count once in cue selection.
_DEDUP_SKETCH_SIZE = 8

# Added to the document length, so that one word cannot give a very short text a high toxic density.
_LENGTH_PRIOR = 100

_BATCH_WORDS = 1 << 16
_LANE_WORDS = 64
_MAX_LOGIT = 30
_L2_PENALTY = 0.3

_SCHEMA = "score double, toxic_spans array<struct<start: bigint, end: bigint, probability: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF and its score calibration. The last entry of `weights` is zero, for unknown features."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    transition: float
    calibration: np.ndarray

    def marginals(self, words: Words) -> Ragged:
        """Return the marginal probability that each word of each text is toxic."""
        logits = (
            self.weights[_lookup_feature_indices(self.features, words)].sum(axis=0)
            + self.bias
        )
        tokens = words.tokens
        word_marginals, _ = forward_backward(
            Ragged(logits[tokens.values], tokens.offsets), self.transition
        )
        return Ragged(word_marginals, tokens.offsets)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole `text` is toxic, and `toxic_spans`.

        A span is a run of words with a toxic probability above 0.5, given as code point offsets
        with an exclusive end. Each row is scored on its text alone; a null or empty text scores the
        same as one without toxic words. Existing `score` and `toxic_spans` columns are replaced and
        all others are preserved. Empty input produces empty output.
        """

        def score_texts(texts: Ragged) -> list:
            words = Words.of(texts)
            marginals = self.marginals(words)
            scores = sigmoid(
                (_calibration_features(marginals) * self.calibration).sum(axis=1)
            )
            return [scores, _extract_toxic_spans(texts, words, marginals)]

        return with_text_columns(docs, score_texts, _SCHEMA)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_bytes: int = MAX_BYTES,
    steps: int = 100,
) -> ToxicityModel:
    """Train a toxicity model on `labels` (`doc_id` and `label`, where 1 means toxic).

    Samples at most `max_documents` texts, up to `max_bytes` in total. Null ids and labels are
    ignored. If the sample contains no cue, no word is tagged toxic and every document's score is
    the fraction of toxic labels. With no labels at all, every score is below 0.5.
    """
    sample = sample_labelled(docs, labels, max_documents, max_bytes)
    return fit_on_executor(docs.sparkSession, lambda: train_crf(sample, steps))


def train_crf(sample: LabelledTexts, steps: int) -> ToxicityModel:
    """Tag the sample's words, fit the CRF by maximum likelihood, and calibrate the scores."""
    words = Words.of(sample.texts)
    in_toxic_text = np.repeat(sample.labels == 1, words.tokens.lengths)
    tags = _has_toxic_cue(words, sample.labels)[words.tokens.values] & in_toxic_text
    model = _fit_crf_weights(words, Ragged(tags, words.tokens.offsets), steps)
    return replace(
        model,
        calibration=_calibrate(_calibration_features(model.marginals(words)), sample),
    )


def forward_backward(
    logits: Ragged, transition: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per word, the probability that it is toxic and that it and the previous word both are."""
    odds = np.exp(np.clip(logits.values, -_MAX_LOGIT, _MAX_LOGIT))
    has_previous = np.ones(len(odds) + 1, bool)
    has_previous[logits.offsets] = False
    transition_factors = np.where(has_previous, np.exp(transition), 1.0)
    forward = _forward_odds(odds, transition_factors[:-1])
    backward = _forward_odds(odds[::-1], transition_factors[:0:-1])[::-1]

    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pair_odds = prev_forward * transition_factors[:-1] * backward
    return marginal_odds / (1 + marginal_odds), has_previous[:-1] * pair_odds / (
        1 + prev_forward + backward + pair_odds
    )


def _forward_odds(odds: np.ndarray, transition_factors: np.ndarray) -> np.ndarray:
    """Run the forward recursion, returning the odds that each word is toxic given the words up to it.

    The sequence is split into fixed-length lanes for vectorization. A lane is recomputed whenever
    the previous lane's final value changes, so the result is identical to a sequential pass.
    """
    odds_by_lane, factors_by_lane = (
        np.pad(values, (0, -len(values) % _LANE_WORDS)).reshape(-1, _LANE_WORDS)
        for values in (odds, transition_factors)
    )
    result = np.empty_like(odds_by_lane)
    incoming_odds = np.zeros(len(odds_by_lane))
    stale_lanes = np.arange(len(incoming_odds))
    while len(stale_lanes):
        lanes = odds_by_lane[stale_lanes].T.copy()
        previous = incoming_odds[stale_lanes]
        for current, factor in zip(lanes, factors_by_lane[stale_lanes].T):
            current *= (1 + factor * previous) / (1 + previous)
            previous = current
        result[stale_lanes] = lanes.T
        stale_lanes = np.flatnonzero(incoming_odds[1:] != result[:-1, -1]) + 1
        incoming_odds[stale_lanes] = result[stale_lanes - 1, -1]
    return result.ravel()[: len(odds)]


def _hash_features(words: Words) -> np.ndarray:
    """Hash each vocabulary entry's features: one row per prefix length, then one for the full word."""
    vocabulary = words.vocabulary
    char_offsets = np.flatnonzero(
        np.append(is_character_start(vocabulary.values), True)
    )
    bounds = np.searchsorted(char_offsets, vocabulary.offsets)
    ends = np.vstack([bounds[:-1] + _PREFIX_LENGTHS[:, None], bounds[1:]])
    hashes = words.prefix_hashes(
        char_offsets[np.minimum(ends, bounds[1:])] - vocabulary.starts
    )
    hashes[ends > bounds[1:]] = _NO_FEATURE
    hashes[-1] = ~hashes[-1]
    return hashes


def _lookup_feature_indices(features: pd.Index, words: Words) -> np.ndarray:
    return np.array(
        [features.get_indexer(hashes) for hashes in _hash_features(words)], np.int32
    )


def _has_toxic_cue(words: Words, labels: np.ndarray) -> np.ndarray:
    """Return a mask of the vocabulary entries with a feature that is predictive of toxic documents."""
    unique_indices = _deduplicate_similar_texts(words.hashes())
    tokens = words.tokens.take(unique_indices)
    is_toxic = labels[unique_indices] == 1
    has_cue = np.zeros(len(words.vocabulary), bool)
    for hashes in _hash_features(words):
        feature_ids, unique_hashes = pd.factorize(hashes)
        occurrences = sorted_distinct(
            tokens.row_numbers() << 32 | feature_ids[tokens.values]
        )
        in_toxic_text = is_toxic[occurrences >> 32]
        if in_toxic_text.all() or not in_toxic_text.any():
            continue
        occurrences &= 0xFFFFFFFF
        toxic_rate = in_toxic_text.mean()
        toxic_counts = np.bincount(
            occurrences[in_toxic_text], minlength=len(unique_hashes)
        )
        clean_counts = np.bincount(
            occurrences[~in_toxic_text], minlength=len(unique_hashes)
        )

        # Likelihood-ratio test, corrected for multiple comparisons across the features.
        total_counts = np.maximum(toxic_counts + clean_counts, 1)
        log_likelihood_ratio = toxic_counts * np.log(
            np.maximum(toxic_counts, 1) / (total_counts * toxic_rate)
        )
        log_likelihood_ratio += clean_counts * np.log(
            np.maximum(clean_counts, 1) / (total_counts * (1 - toxic_rate))
        )
        is_cue = (log_likelihood_ratio > np.log(len(unique_hashes))) & (
            unique_hashes != _NO_FEATURE
        )
        is_cue &= toxic_counts / toxic_rate >= _CUE_LIFT * clean_counts / (
            1 - toxic_rate
        )
        has_cue |= is_cue[feature_ids]
    return has_cue


def _deduplicate_similar_texts(texts: Ragged) -> np.ndarray:
    """Return the index of the first text in each cluster of near-duplicates.

    Without deduplication, every word of a repeated toxic text would look like a cue.
    """
    text_index_by_hash: dict[int, int] = {}
    unique_indices = []
    for index, text in enumerate(texts):
        sketch = sorted_distinct(
            splitmix64(splitmix64(text[:-2]) + 3 * text[1:-1] + text[2:])
        )[:_DEDUP_SKETCH_SIZE]
        matches = [
            text_index_by_hash[value]
            for value in sketch.tolist()
            if value in text_index_by_hash
        ]
        if 2 * max(map(matches.count, matches), default=0) < max(len(sketch), 1):
            unique_indices.append(index)
            text_index_by_hash |= dict.fromkeys(sketch.tolist(), index)
    return np.array(unique_indices, np.int64)


def _fit_crf_weights(words: Words, tags: Ragged, steps: int) -> ToxicityModel:
    """Fit the CRF with Adam. Only features of words tagged toxic get a weight, to keep it small."""
    tokens = words.tokens
    rng = np.random.default_rng(0)
    toxic_hashes = sorted_distinct(
        _hash_features(words)[:, tokens.values[tags.values]].ravel()
    )
    features = pd.Index(toxic_hashes[toxic_hashes != _NO_FEATURE])
    feature_indices = _lookup_feature_indices(features, words) % (len(features) + 1)
    weights = np.zeros(len(features) + 1)
    bias = np.array(-10.0)
    transition = np.array(0.0)
    optimiser = Adam(
        {"weights": weights[:-1], "bias": bias, "transition": transition}, 0.5, steps
    )
    for _ in range(steps if len(features) else 0):
        shuffled = rng.permutation(len(tokens))
        batch_indices = shuffled[
            : np.searchsorted(tokens.lengths[shuffled].cumsum(), _BATCH_WORDS) + 1
        ]
        batch = tokens.take(batch_indices)
        targets = tags.take(batch_indices).values
        active_features = feature_indices[:, batch.values]
        logits = Ragged(weights[active_features].sum(axis=0) + bias, batch.offsets)
        word_marginals, pair_marginals = forward_backward(logits, transition)
        pair_targets = targets[1:] & targets[:-1] & (np.diff(batch.row_numbers()) == 0)
        error = word_marginals - targets
        optimiser.step(
            {
                "weights": sum(
                    np.bincount(row, error, len(weights)) for row in active_features
                )[:-1],
                "bias": error.sum(),
                "transition": pair_marginals.sum()
                - pair_targets.sum()
                + _L2_PENALTY * transition,
            }
        )
    return ToxicityModel(features, weights, float(bias), float(transition), np.zeros(3))


def _calibration_features(marginals: Ragged) -> np.ndarray:
    """Return, per text, an intercept and the log1p expected toxic word count and rate per 100 words."""
    expected_counts = marginals.sums()
    density = 100 * expected_counts / (marginals.lengths + _LENGTH_PRIOR)
    return np.column_stack(
        [np.ones(len(expected_counts)), np.log1p(expected_counts), np.log1p(density)]
    )


def _calibrate(features: np.ndarray, sample: LabelledTexts) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, with one clean, empty text as a prior."""
    design = np.vstack([features, [1, 0, 0]])
    labels = np.append(sample.labels, 0)
    weights = np.append(
        sample.weights * len(features) / max(sample.weights.sum(), 1), 1
    )
    penalty = _L2_PENALTY * np.diag([0.01, 1, 1])
    coefficients = np.zeros(3)
    for _ in range(30):
        fitted = sigmoid(design @ coefficients)
        gradient = design.T @ (weights * (fitted - labels)) + penalty @ coefficients
        hessian = (design.T * weights * fitted * (1 - fitted)) @ design + penalty
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


def _extract_toxic_spans(texts: Ragged, words: Words, marginals: Ragged) -> pa.Array:
    flagged = np.flatnonzero(marginals.values > 0.5)
    text_indices = np.searchsorted(marginals.offsets, flagged, "right") - 1
    runs = run_offsets(text_indices, flagged - np.arange(len(flagged)))
    first_words = flagged[runs[:-1]]
    last_words = flagged[runs[1:] - 1]
    text_indices = text_indices[runs[:-1]]

    byte_offsets = np.array(
        [
            texts.offsets[text_indices],
            words.starts[first_words],
            words.stops[last_words],
        ]
    )
    continuation_offsets = np.flatnonzero(~is_character_start(texts.values))
    text_start, start, end = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    probability = np.maximum.reduceat(marginals.values[flagged], runs[:-1])
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, probability],
        ["start", "end", "probability"],
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )
