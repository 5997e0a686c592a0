"""A small network that predicts a masked token's class from its left and right context."""

from typing import NamedTuple, Self

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets


class WindowNetwork(NamedTuple):
    """Concatenated context embeddings, followed by a ReLU hidden layer and a softmax.

    ``contexts`` has one row of embedding indices per token. Activations have one column per
    token, so that sums over the classes operate on whole rows.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_embeddings: int,
        context_size: int,
        embedding_dim: int,
        hidden_dim: int,
        prior: np.ndarray,
        seed: int,
    ) -> Self:
        """Initialize a network that predicts the class ``prior`` regardless of context."""
        rng = np.random.default_rng(seed)
        weights = [
            rng.normal(0, 0.3, (num_embeddings, embedding_dim)),
            rng.normal(
                0,
                (context_size * embedding_dim) ** -0.5,
                (hidden_dim, context_size * embedding_dim),
            ),
            np.full((hidden_dim, 1), 0.1),
            np.zeros((len(prior), hidden_dim)),
            np.log(prior)[:, None],
        ]
        return cls(*(weight.astype(np.float32) for weight in weights))

    def flatten(self) -> np.ndarray:
        """Return all weights as a single vector."""
        return np.concatenate([weight.ravel() for weight in self])

    def with_weights(self, flat_weights: np.ndarray) -> Self:
        """Return a network of the same shape with weights copied from ``flat_weights``."""
        parts = np.split(
            flat_weights.astype(np.float32),
            lengths_to_offsets([w.size for w in self])[1:-1],
        )
        return self._make(
            part.reshape(weight.shape) for part, weight in zip(parts, self)
        )

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-probability of each token's class given its context."""
        *_, logits = self._forward(contexts)
        target_logits = logits[labels, np.arange(len(labels))]
        return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))

    def gradients(self, contexts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean negative log-likelihood for each weight array."""
        inputs, activations, logits = self._forward(contexts)
        logit_grads = np.exp(logits, out=logits)
        logit_grads *= 1 / (logit_grads.sum(axis=0) * len(labels))
        logit_grads[labels, np.arange(len(labels))] -= 1 / len(labels)
        hidden_grads = (self.output.T @ logit_grads) * (activations > 0)
        input_grads = (hidden_grads.T @ self.hidden).reshape(contexts.size, -1)
        embedding_ids = contexts.ravel().astype(np.intp)
        num_embeddings = len(self.embeddings)
        embedding_grads = [
            np.bincount(embedding_ids, dim_grads, num_embeddings)
            for dim_grads in input_grads.T
        ]
        return [
            np.stack(embedding_grads, axis=1, dtype=self.embeddings.dtype),
            hidden_grads @ inputs,
            hidden_grads.sum(axis=1, keepdims=True),
            logit_grads @ activations.T,
            logit_grads.sum(axis=1, keepdims=True),
        ]

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        activations = np.maximum(self.hidden @ inputs.T + self.hidden_bias, 0)
        logits = self.output @ activations
        logits += self.output_bias
        logits -= logits.max(axis=0)
        return inputs, activations, logits
