"""A log-bilinear model of symbol sequences, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific matrix. A
symbol's score is its log prior, plus a bias, plus the dot product of its embedding with the predicted vector.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from vaultpulse.llm.arrays import concat_ranges, sigmoid

# End-of-sequence symbol, also used to left-pad the context.
BOUNDARY = 0

# Each group of `_GROUP` examples shares `_NOISE` noise samples, so scoring reduces to small matrix products.
_GROUP, _NOISE = 32, 16
_MAX_BATCH, _MIN_STEPS = 2048, 64
_SCORING_ROWS = 256
# Clip scores to this magnitude so that their exponentials fit in float32.
_MAX_SCORE = 60.0


def build_examples(
    symbols: np.ndarray, offsets: np.ndarray, context: int
) -> np.ndarray:
    """Build one row per symbol and per sequence end: the preceding `context` symbols, then the target."""
    lengths = np.diff(offsets)
    starts = offsets[:-1] + context * np.arange(1, len(offsets))
    padded = np.full(len(symbols) + context * len(offsets), BOUNDARY, np.int32)
    padded[concat_ranges(starts, lengths)] = symbols
    return sliding_window_view(padded, context + 1)[
        concat_ranges(starts - context, lengths + 1)
    ]


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add `values` to `table[rows]` in place. Avoids `np.add.at`, which is much slower on arrays sent to a task."""
    flat_indices = rows.reshape(-1, 1).astype(np.intp) * table.shape[1] + np.arange(
        table.shape[1]
    )
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. `parameters` is a single flat vector so that models can be averaged across tasks."""

    prior: np.ndarray
    context: int
    width: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, prior: np.ndarray, context: int, width: int, seed: int
    ) -> LogBilinear:
        """Create a model that predicts `prior` regardless of context."""
        n_parameters = len(prior) * (2 * width + 1) + context * width**2
        model = cls(prior, context, width, np.zeros(n_parameters, np.float32))
        inputs, positions, _, _ = model.parts(model.parameters)
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        positions[:] = np.tile(np.eye(width), (context, 1)) / np.sqrt(context)
        return model

    def parts(self, vector: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, stacked position matrices, output embeddings and biases."""
        n_symbols = len(self.prior)
        rows = vector[:-n_symbols].reshape(-1, self.width)
        return (
            rows[:n_symbols],
            rows[n_symbols:-n_symbols],
            rows[-n_symbols:],
            vector[-n_symbols:],
        )

    def log_probabilities(self, examples: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each example's target, using a softmax over all symbols."""
        inputs, positions, outputs, biases = self.parts(self.parameters)
        weights = np.vstack([outputs.T, biases + np.log(self.prior)]).astype(np.float32)
        predicted = np.ones((_SCORING_ROWS, self.width + 1), np.float32)
        ones = np.ones(len(self.prior), np.float32)
        log_probs = np.empty(len(examples), np.float32)
        for start in range(0, len(examples), _SCORING_ROWS):
            batch = examples[start : start + _SCORING_ROWS]
            batch_size = len(batch)
            predicted[:batch_size, :-1] = (
                inputs.take(batch[:, :-1], axis=0).reshape(batch_size, -1) @ positions
            )
            scores = predicted[:batch_size] @ weights
            scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
            target_scores = scores[np.arange(batch_size), batch[:, -1]]
            log_probs[start : start + batch_size] = target_scores - np.log(
                np.exp(scores, out=scores) @ ones
            )
        return log_probs

    def gradient(self, examples: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean NCE loss. Each row of `noise` is shared by one group of examples."""
        inputs, positions, outputs, biases = self.parts(self.parameters)
        contexts = examples[:, :-1]
        targets = examples[:, -1]
        context_vectors = inputs.take(contexts, axis=0).reshape(len(examples), -1)
        predicted = context_vectors @ positions
        grouped = predicted.reshape(len(noise), -1, self.width)
        true_vectors = outputs.take(targets, axis=0)
        noise_vectors = outputs.take(noise, axis=0)
        # Noise is sampled from the prior, so the prior cancels out of the data-versus-noise log odds.
        nce_biases = biases - np.float32(np.log(noise.shape[1]))
        true_errors = (
            sigmoid(
                np.einsum("ij,ij->i", predicted, true_vectors) + nce_biases[targets]
            )[:, None]
            - 1
        )
        noise_errors = sigmoid(
            grouped @ noise_vectors.swapaxes(1, 2) + nce_biases[noise][:, None]
        )
        d_predicted = true_errors * true_vectors + (
            noise_errors @ noise_vectors
        ).reshape(predicted.shape)

        gradient = np.zeros_like(self.parameters)
        d_inputs, d_positions, d_outputs, d_biases = self.parts(gradient)
        _scatter_add(d_inputs, contexts, d_predicted @ positions.T)
        d_positions[:] = context_vectors.T @ d_predicted
        _scatter_add(d_outputs, targets, true_errors * predicted)
        _scatter_add(d_outputs, noise, noise_errors.swapaxes(1, 2) @ grouped)
        _scatter_add(d_biases[:, None], targets, true_errors)
        _scatter_add(d_biases[:, None], noise, noise_errors.sum(axis=1))
        return gradient / len(examples)

    def trained(
        self, chunks: Iterable[np.ndarray], learning_rate: float
    ) -> tuple[LogBilinear, int]:
        """Train a copy with Adam for one pass over `chunks`, and return it with the number of examples."""
        model = replace(self, parameters=self.parameters.copy())
        mean = np.zeros_like(self.parameters)
        variance = np.zeros_like(self.parameters)
        n_examples = step = 0
        for examples in chunks:
            n_examples += len(examples)
            rng = np.random.default_rng([n_examples, int(examples[:, -1].sum())])
            n_groups = int(
                np.clip(len(examples) // (_MIN_STEPS * _GROUP), 1, _MAX_BATCH // _GROUP)
            )
            n_batches = -(-len(examples) // (n_groups * _GROUP))
            batches = np.resize(
                rng.permutation(len(examples)), (n_batches, n_groups * _GROUP)
            )
            noise_samples = rng.choice(
                len(self.prior), (n_batches, n_groups, _NOISE), p=self.prior
            )
            for batch, noise in zip(batches, noise_samples):
                step += 1
                gradient = model.gradient(examples.take(batch, axis=0), noise)
                mean += 0.1 * (gradient - mean)
                variance += 0.01 * (gradient**2 - variance)
                step_size = (
                    learning_rate
                    * (1 - 0.99**step) ** 0.5
                    / (1 - 0.9**step)
                    / (1 + step / 50) ** 0.5
                )
                model.parameters[:] -= step_size * mean / (np.sqrt(variance) + 1e-6)
        return model, n_examples
