"""A small feed-forward network that predicts a masked token from its left and right context."""

from dataclasses import dataclass

import numpy as np

# Adam's moment decay rates, and the epsilon that prevents division by zero (Kingma and Ba, 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8

# Logits are clipped to this magnitude so that exp() cannot overflow or underflow in float32.
_MAX_LOGIT = 30.0

# Added to every gradient, so that the moments of an unused embedding never decay into slow subnormal numbers.
_GRADIENT_FLOOR = 1e-15


@dataclass(frozen=True)
class WindowNetwork:
    """An MLP with concatenated embeddings of ``reach`` tokens per side, one tanh layer and a softmax output.

    All weights are stored in one flat vector, which tasks exchange and average.
    """

    n_inputs: int
    n_classes: int
    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return a flat vector of small, normally distributed weights."""
        size = sum(int(np.prod(shape)) for shape in self._shapes())
        return np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)

    def log_probabilities(
        self, weights: np.ndarray, contexts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each label given its context of ``2 * reach`` input ids."""
        _, _, scores, row_sums = self._forward(weights, contexts)
        return np.log(scores[np.arange(len(labels)), labels] / row_sums)

    def gradient(
        self, weights: np.ndarray, contexts: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood by backpropagation."""
        embeddings, hidden_weights, _, output_weights, _ = self._layers(weights)
        inputs, hidden, output_grad, row_sums = self._forward(weights, contexts)
        output_grad[np.arange(len(labels)), labels] -= row_sums
        # Scaling the narrow hidden layer is cheaper than normalizing the wide output layer.
        scale = 1 / (row_sums * len(labels))
        hidden_grad = output_grad @ output_weights.T
        hidden_grad *= (1 - hidden * hidden) * scale[:, None]
        flat_indices = contexts[:, :, None] * self.embedding_size + np.arange(
            self.embedding_size
        )
        layer_grads = (
            np.bincount(
                flat_indices.ravel(),
                (hidden_grad @ hidden_weights.T).ravel(),
                embeddings.size,
            ),
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
            (hidden * scale[:, None]).T @ output_grad,
            scale @ output_grad,
        )
        return np.concatenate(
            [grad.ravel() for grad in layer_grads], dtype=weights.dtype
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.n_inputs, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (self.hidden_size,),
            (self.hidden_size, self.n_classes),
            (self.n_classes,),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        parts = np.split(weights, np.cumsum([np.prod(shape) for shape in shapes[:-1]]))
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]

    def _forward(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the embedded inputs, hidden activations, exponentiated logits and their row sums."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(weights)
        )
        inputs = embeddings.take(contexts.ravel(), axis=0).reshape(
            len(contexts), len(hidden_weights)
        )
        hidden = inputs @ hidden_weights
        hidden += hidden_bias
        scores = np.tanh(hidden, out=hidden) @ output_weights
        scores += output_bias
        np.exp(np.clip(scores, -_MAX_LOGIT, _MAX_LOGIT, out=scores), out=scores)
        return inputs, hidden, scores, scores @ np.ones(self.n_classes, scores.dtype)


class Adam:
    """Adam optimizer: gradient descent with an adaptive step size per weight."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self.weights = weights.copy()
        self.learning_rate = learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        """Update the weights with one optimization step."""
        self._steps += 1
        gradient = gradient + _GRADIENT_FLOOR
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        step_size = (
            self.learning_rate
            * (1 - _SQUARE_DECAY**self._steps) ** 0.5
            / (1 - _MEAN_DECAY**self._steps)
        )
        self.weights -= step_size * self._mean / (np.sqrt(self._square) + _EPSILON)
