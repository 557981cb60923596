"""A character-level BiLSTM-CRF tagger, with training and inference implemented in NumPy.

Arrays have shape (step, direction, unit, window). A single matrix multiplication advances both
directions for a batch of windows, and each gate is a contiguous block.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

from postpulse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_offsets,
    sliding_windows,
)
from postpulse.llm.pii_examples import Example
from postpulse.llm.pii_patterns import KINDS, Span
from postpulse.llm.training import Adam, Weights

# Tag 0 means outside any span. The remaining tags follow the order of `KINDS`.
_NUM_TAGS = len(KINDS) + 1
_DIMENSIONS, _UNITS = 7, 8

# Each ASCII character has its own token ID; all non-ASCII characters share one.
_BEYOND_ASCII, _PADDING = 128, 129

# A window predicts tags for the characters in its stride, with a context margin on each side.
_STRIDE, _MARGIN = 320, 32
_WINDOW_BATCH_SIZE = 384
_TRAINING_STEPS_PER_WINDOW = 64
_TRAINING_WINDOWS = 64


@dataclass(frozen=True)
class Tagger:
    """A trained BiLSTM-CRF PII tagger."""

    weights: Weights

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each full text.

        Overlapping windows are decoded independently. Each character takes its tag from the
        window with the most context around it. Spans are extracted from the full tag sequence,
        so they may cross any number of windows.
        """
        windows = sliding_windows(
            _encode_characters(texts), _STRIDE, _MARGIN, _MARGIN, _PADDING
        )
        tags = np.empty((len(windows.values), _STRIDE), np.uint8)
        for batch_start in range(0, len(tags), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            emissions, _ = _forward_pass(self.weights, windows.values[batch].T)
            tags[batch] = viterbi(emissions, self.weights["transitions"])[
                _MARGIN:-_MARGIN
            ].T
        tags_by_text = zip(Ragged(tags, windows.offsets), texts)
        return [
            _tags_to_spans(text_tags.ravel()[: len(text)])
            for text_tags, text in tags_by_text
        ]


def train_tagger(examples: Iterable[Example], steps: int) -> Tagger:
    """Train a tagger by maximum likelihood, oversampling windows around labelled spans."""
    texts, spans = zip(*examples)
    tokens = _encode_characters(texts)
    tags = np.zeros(len(tokens.values), np.uint8)
    for offset, text_spans in zip(tokens.starts, spans):
        for kind, start, end in text_spans:
            tags[offset + start : offset + end] = KINDS.index(kind) + 1
    pad_idx = np.repeat(tokens.starts, _MARGIN // 2)
    tokens = np.insert(tokens.values, pad_idx, _PADDING)
    tags = np.insert(tags, pad_idx, 0)
    # Also oversample digits outside any span, since they are the hardest negatives.
    oversample_idx = np.flatnonzero(
        (tags > 0) | (tokens >= ord("0")) & (tokens <= ord("9"))
    )

    rng = np.random.default_rng(0)
    seq_len = _TRAINING_STEPS_PER_WINDOW
    weights = _init_weights(rng)
    optimiser = Adam(weights, 0.03, steps)
    for _ in range(steps):
        centres = rng.integers(len(tokens), size=_TRAINING_WINDOWS)
        if len(oversample_idx):
            centres = np.where(
                centres % 4, rng.choice(oversample_idx, len(centres)), centres
            )
        window_idx = (centres + np.arange(seq_len)[:, None] - seq_len // 2) % len(
            tokens
        )
        optimiser.step(
            _compute_gradients(weights, tokens[window_idx], tags[window_idx])
        )
    return Tagger(weights)


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode emissions of shape (step, tag, window) into the best tags, of shape (step, window)."""
    # Scores are relative to the all-outside path. Most windows then end with a best score of zero
    # and can skip backtracking.
    scores = emissions - emissions[:, :1]
    transitions = transitions - transitions[0, 0]
    for previous, current in zip(scores, scores[1:]):
        current += (previous[:, None] + transitions[..., None]).max(axis=0)
    tagged_idx = np.flatnonzero(scores[-1].max(axis=0) > 0)
    path = np.zeros(scores.shape[::2], np.uint8)
    next_transitions = 0
    for step in reversed(range(len(scores) if len(tagged_idx) else 0)):
        path[step, tagged_idx] = tag = (
            scores[step][:, tagged_idx] + next_transitions
        ).argmax(axis=0)
        next_transitions = transitions[:, tag]
    return path


def _encode_characters(texts: Sequence[str]) -> Ragged:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    tokens = np.minimum(code_points, _BEYOND_ASCII).astype(np.uint8)
    return Ragged(tokens, lengths_to_offsets([len(text) for text in texts]))


def _tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Convert runs of tagged characters to spans, resolving conflicting kinds by majority vote."""
    bounds = run_offsets(tags > 0).tolist() if tags.any() else []
    return [
        Span(KINDS[np.bincount(tags[start:end]).argmax() - 1], start, end)
        for start, end in zip(bounds, bounds[1:])
        if tags[start]
    ]


def _init_weights(rng: np.random.Generator) -> Weights:
    # All letters share one initial embedding, and all digits share another.
    characters = [*map(chr, range(_BEYOND_ASCII)), "a", "\n"]
    char_classes = [
        ord("a" if c.isalpha() else "0" if c.isdigit() else c) for c in characters
    ]
    gates = rng.normal(0, 0.2, (2, 4 * _UNITS, _DIMENSIONS + 1 + _UNITS))
    gates[:, _UNITS : 2 * _UNITS, _DIMENSIONS] = 0.7
    weights = {
        "embedding": rng.normal(0, 1, (_DIMENSIONS, _BEYOND_ASCII))[:, char_classes],
        "gates": gates,
        "output": rng.normal(0, 0.2, (2, _NUM_TAGS, _UNITS)),
        "bias": np.zeros((_NUM_TAGS, 1)),
        "transitions": 4 * np.eye(_NUM_TAGS),
    }
    return {
        name: np.ascontiguousarray(array, np.float32) for name, array in weights.items()
    }


def _forward_pass(
    weights: Weights, tokens: np.ndarray, cache: list | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the emissions and per-step LSTM inputs for tokens of shape (step, window).

    Each input concatenates the character embedding, a constant 1 and the previous hidden state.
    """
    (steps, n_windows), dtype = tokens.shape, weights["gates"].dtype
    inputs = np.empty((steps + 1, 2, _DIMENSIONS + 1 + _UNITS, n_windows), dtype)
    embedded = weights["embedding"].take(tokens, axis=1).swapaxes(0, 1)
    inputs[:-1, 0, :_DIMENSIONS], inputs[:-1, 1, :_DIMENSIONS] = (
        embedded,
        embedded[::-1],
    )
    inputs[:, :, _DIMENSIONS], inputs[0, :, -_UNITS:] = 1, 0

    gate_weights = weights["gates"].reshape(2, 4, _UNITS, -1).swapaxes(0, 1)
    cell = np.zeros((2, _UNITS, n_windows), dtype)
    for step in range(steps):
        gates = gate_weights @ inputs[step]
        input_gate, forget_gate, output_gate, candidate = np.tanh(gates, out=gates)
        gates[:3] *= 0.5
        gates[:3] += 0.5
        prev_cell = cell
        cell = forget_gate * cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        np.multiply(output_gate, tanh_cell, out=inputs[step + 1, :, -_UNITS:])
        if cache is not None:
            cache.append((gates, prev_cell, tanh_cell))
    logits = weights["output"] @ inputs[1:, :, -_UNITS:]
    return logits[:, 0] + logits[::-1, 1] + weights["bias"], inputs


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts with the forward-backward algorithm."""
    unary = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions)
    unary = np.maximum(unary, 1e-20)
    forward, backward = unary.copy(), unary.copy()
    for messages, matrix in ((forward, pairwise.T), (backward[::-1], pairwise)):
        for previous, current in zip(messages, messages[1:]):
            current *= matrix @ previous
            current /= current.sum(axis=0)
    marginals = forward / unary * backward
    normalisers = ((pairwise.T @ forward[:-1]) * backward[1:]).sum(
        axis=1, keepdims=True
    )
    transition_counts = pairwise * (
        forward[:-1] @ (backward[1:] / normalisers).swapaxes(1, 2)
    ).sum(axis=0)
    return marginals / marginals.sum(axis=1, keepdims=True), transition_counts


def _compute_gradients(
    weights: Weights, tokens: np.ndarray, tags: np.ndarray
) -> Weights:
    """Compute gradients of the negative log-likelihood of `tags` by backpropagation through time."""
    cache: list = []
    emissions, inputs = _forward_pass(weights, tokens, cache)
    d_emissions, d_transitions = _forward_backward(emissions, weights["transitions"])
    d_emissions -= tags[:, None] == np.arange(_NUM_TAGS)[:, None]
    np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
    d_logits = np.stack([d_emissions, d_emissions[::-1]], axis=1)
    d_hidden = weights["output"].swapaxes(1, 2) @ d_logits

    # Compute the local derivative of the cell or hidden state with respect to each gate, then
    # multiply by the upstream gradients.
    gates, prev_cell, tanh_cell = map(np.array, zip(*cache))
    input_gate, forget_gate, output_gate, candidate = gates.swapaxes(0, 1)
    derivatives = [
        2 * gate * (1 - gate) for gate in (input_gate, forget_gate, output_gate)
    ] + [1 - candidate**2]
    d_gates = np.stack(
        [
            d * x
            for d, x in zip(derivatives, (candidate, prev_cell, tanh_cell, input_gate))
        ],
        2,
    )
    d_gates_flat = d_gates.reshape(len(cache), 2, 4 * _UNITS, -1)
    dh_dc = output_gate * (1 - tanh_cell**2)
    recurrent_weights = weights["gates"][..., -_UNITS:].swapaxes(1, 2)
    d_hidden_next, d_cell = 0, 0
    for step in reversed(range(len(cache))):
        d_state = d_hidden[step] + d_hidden_next
        d_cell = d_cell + d_state * dh_dc[step]
        d_gates[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
        d_hidden_next = recurrent_weights @ d_gates_flat[step]
        d_cell = d_cell * forget_gate[step]

    d_inputs = weights["gates"][..., :_DIMENSIONS].swapaxes(1, 2) @ d_gates_flat
    d_embedded = (
        (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1).reshape(_DIMENSIONS, -1)
    )
    return {
        "embedding": np.array(
            [np.bincount(tokens.ravel(), d, _PADDING + 1) for d in d_embedded]
        ),
        "gates": (d_gates_flat @ inputs[:-1].swapaxes(2, 3)).sum(axis=0),
        "output": (d_logits @ inputs[1:, :, -_UNITS:].swapaxes(2, 3)).sum(axis=0),
        "bias": d_emissions.sum(axis=(0, 2))[:, None],
        "transitions": d_transitions,
    }
