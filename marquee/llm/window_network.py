"""A small neural network that predicts a token's class from its context window."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: vocabulary size, number of classes, context radius and layer widths."""

    inputs: int
    classes: int
    radius: int
    embedding: int
    hidden: int

    @property
    def layers(self) -> list[tuple[int, int]]:
        """Shapes of the embeddings, hidden weights and bias, and output weights and bias."""
        return [
            (self.inputs, self.embedding),
            (self.hidden, 2 * self.radius * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
        ]

    def unpack(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into one view per layer."""
        offsets = np.cumsum([rows * columns for rows, columns in self.layers])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, offsets), self.layers)
        ]

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Initialize random features and an output layer that predicts the class priors."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(
            sum(rows * columns for rows, columns in self.layers), np.float32
        )
        embeddings, hidden_weights, _, _, output_bias = self.unpack(weights)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_priors)
        return weights


class WindowNetwork:
    """A classifier with context embeddings, one ReLU hidden layer and a softmax output.

    A batch is a sequence of ``inputs`` with ``targets`` for all but the ``radius`` tokens at either
    end. The token at the target position is masked, and negative targets are ignored.
    """

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape, self.weights = shape, weights.copy()
        self._layers = shape.unpack(self.weights)
        self._neighbours = [i for i in range(2 * shape.radius + 1) if i != shape.radius]
        self._squared_gradients = np.full_like(weights, 1e-6)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers
        )
        batch_size = len(inputs) - 2 * self.shape.radius
        embedded = np.ascontiguousarray(embeddings.take(inputs, axis=0).T)
        context = np.concatenate(
            [embedded[:, i : i + batch_size] for i in self._neighbours]
        )
        hidden = hidden_weights @ context
        hidden += hidden_bias
        np.maximum(hidden, 0, out=hidden)
        logits = output_weights @ hidden
        logits += output_bias
        logits -= logits.max(axis=0)
        return context, hidden, np.exp(logits, out=logits)

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target given its context."""
        _, _, scores = self._forward(inputs)
        target_scores = np.maximum(
            scores[targets, np.arange(len(targets))], np.finfo(scores.dtype).tiny
        )
        return np.log(target_scores / scores.sum(axis=0)) * (targets >= 0)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood, laid out like the weights."""
        _, hidden_weights, _, output_weights, _ = self._layers
        context, hidden, output_grad = self._forward(inputs)
        batch_size = len(targets)
        embedding_dim = self.shape.embedding
        sample_weights = (targets >= 0).astype(output_grad.dtype) / batch_size
        output_grad *= sample_weights / output_grad.sum(axis=0)
        output_grad[targets, np.arange(batch_size)] -= sample_weights
        hidden_grad = output_weights.T @ output_grad
        hidden_grad *= hidden > 0

        context_grad = (hidden_weights.T @ hidden_grad).reshape(
            -1, embedding_dim, batch_size
        )
        input_grad = np.zeros((embedding_dim, len(inputs)), output_grad.dtype)
        for i, neighbour_grad in zip(self._neighbours, context_grad):
            input_grad[:, i : i + batch_size] += neighbour_grad
        gradient = np.zeros_like(self.weights)
        layer_grads = self.shape.unpack(gradient)
        embedding_indices = inputs * embedding_dim + np.arange(embedding_dim)[:, None]
        np.add.at(gradient, embedding_indices.ravel(), input_grad.ravel())
        layer_grads[1][:], layer_grads[2][:, 0] = (
            hidden_grad @ context.T,
            hidden_grad.sum(axis=1),
        )
        layer_grads[3][:], layer_grads[4][:, 0] = (
            output_grad @ hidden.T,
            output_grad.sum(axis=1),
        )
        return gradient

    def learn(
        self, inputs: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> None:
        """Update the weights with one AdaGrad step."""
        gradient = self.gradient(inputs, targets)
        self._squared_gradients += gradient * gradient
        gradient /= np.sqrt(self._squared_gradients)
        self.weights -= learning_rate * gradient
