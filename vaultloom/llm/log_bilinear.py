"""Log-bilinear next-symbol model trained with noise-contrastive estimation (NCE).

Context embeddings are multiplied by position-specific matrices and summed to give a predicted embedding. A
symbol's logit is the dot product of its output embedding with that prediction, plus a bias. Training only
discriminates the target from a few noise samples; scoring uses the full softmax. See Mnih and Teh, "A
fast and simple algorithm for training neural probabilistic language models" (2012).
"""

from __future__ import annotations

import numpy as np

_TOKENS_PER_STEP = 1024
_NOISE_SAMPLES = 8
# Each minibatch is split into groups that share noise samples, so noise logits reduce to a matrix multiplication.
_TOKENS_PER_GROUP = 32
_LEARNING_RATE = 0.08
_SCORE_BATCH_TOKENS = 256


class LogBilinear:
    """Log-bilinear model with all parameters in one flat ``weights`` array, so they can be averaged across tasks."""

    def __init__(
        self,
        frequencies: np.ndarray,
        context: int,
        width: int,
        weights: np.ndarray | None = None,
    ) -> None:
        """Use ``frequencies`` as the noise distribution, and as the initial prediction if ``weights`` is omitted."""
        self.frequencies = frequencies
        self.context = context
        self.width = width
        n_symbols = len(frequencies)
        if weights is None:
            embeddings = np.random.default_rng(0).normal(0, 0.05, 2 * n_symbols * width)
            weights = np.concatenate(
                (
                    embeddings,
                    np.tile(np.eye(width).ravel(), context) / context,
                    np.log(frequencies),
                )
            )
        self.weights = weights.astype(np.float32)
        self._squares = np.full_like(self.weights, 1e-3)

    def with_weights(self, weights: np.ndarray) -> LogBilinear:
        return LogBilinear(self.frequencies, self.context, self.width, weights)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context, normalized over all symbols."""
        input_emb, output_emb, context_weights, biases = self._parts(self.weights)
        # Append a constant input of 1 so the matrix multiplication also adds the biases.
        output_weights = np.vstack((output_emb.T, biases))
        ones = np.ones(len(biases), np.float32)
        predicted = np.ones((_SCORE_BATCH_TOKENS, self.width + 1), np.float32)
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _SCORE_BATCH_TOKENS):
            batch = slice(start, start + _SCORE_BATCH_TOKENS)
            n = len(targets[batch])
            predicted[:n, :-1] = (
                input_emb.take(contexts[batch], axis=0).reshape(n, -1) @ context_weights
            )
            logits = predicted[:n] @ output_weights
            logits -= logits.max(axis=1, keepdims=True)
            target_logits = logits[np.arange(n), targets[batch]]
            log_probs[batch] = target_logits - np.log(np.exp(logits, out=logits) @ ones)
        return log_probs

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of minibatch Adagrad over the examples in random order."""
        order = rng.permutation(len(targets))
        order = np.resize(order, len(order) + -len(order) % _TOKENS_PER_GROUP)
        noise = rng.choice(
            len(self.frequencies),
            (len(order) // _TOKENS_PER_GROUP, _NOISE_SAMPLES),
            p=self.frequencies,
        )
        for start in range(0, len(order), _TOKENS_PER_STEP):
            batch_idx = order[start : start + _TOKENS_PER_STEP]
            batch_noise = noise[
                start
                // _TOKENS_PER_GROUP : (start + _TOKENS_PER_STEP)
                // _TOKENS_PER_GROUP
            ]
            gradient = self.gradient(
                contexts.take(batch_idx, axis=0), targets.take(batch_idx), batch_noise
            )
            self._squares += gradient * gradient
            self.weights -= _LEARNING_RATE * gradient / np.sqrt(self._squares)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss. ``noise`` has one row of samples per group of ``targets``."""
        input_emb, output_emb, context_weights, biases = self._parts(self.weights)
        nce_biases = biases - np.log(
            noise.shape[1] * self.frequencies, dtype=np.float32
        )
        context_emb = input_emb.take(contexts, axis=0).reshape(len(targets), -1)
        predicted = context_emb @ context_weights
        grouped_predictions = predicted.reshape(len(noise), -1, self.width)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)

        target_errors = (
            _sigmoid(
                np.einsum("ij,ij->i", predicted, target_emb) + nce_biases[targets]
            )[:, None]
            - 1
        )
        noise_errors = _sigmoid(
            grouped_predictions @ noise_emb.transpose(0, 2, 1)
            + nce_biases[noise][:, None, :]
        )
        grad_predicted = target_errors * target_emb + (
            noise_errors @ noise_emb
        ).reshape(predicted.shape)

        gradient = np.zeros_like(self.weights)
        grad_input_emb, grad_output_emb, grad_context_weights, grad_biases = (
            self._parts(gradient)
        )
        _scatter_add(grad_input_emb, contexts, grad_predicted @ context_weights.T)
        _scatter_add(grad_output_emb, targets, target_errors * predicted)
        _scatter_add(
            grad_output_emb,
            noise,
            noise_errors.transpose(0, 2, 1) @ grouped_predictions,
        )
        grad_context_weights += context_emb.T @ grad_predicted
        np.add.at(grad_biases, targets, target_errors.ravel())
        np.add.at(grad_biases, noise.ravel(), noise_errors.sum(axis=1).ravel())
        return gradient

    def _parts(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input embeddings, output embeddings, stacked context matrices and biases."""
        n_symbols = len(self.frequencies)
        rows = params[:-n_symbols].reshape(-1, self.width)
        return (
            rows[:n_symbols],
            rows[n_symbols : 2 * n_symbols],
            rows[2 * n_symbols :],
            params[-n_symbols:],
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, row_idx: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to ``table`` in place at ``row_idx``, accumulating over duplicate indices.

    The arrays are flattened because ``np.add.at`` is only fast in one dimension.
    """
    flat_idx = np.arange(table.size).reshape(table.shape).take(row_idx.ravel(), axis=0)
    np.add.at(table.reshape(-1), flat_idx.ravel(), values.ravel())
