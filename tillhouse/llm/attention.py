"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages, and only bags have labels. Each passage is encoded and assigned a gated attention
weight, and the attention-weighted mean of the encodings is classified.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import RaggedArray, sizes_to_offsets

HIDDEN, ATTENTION = 32, 16
EPOCHS, LEAST_SPREAD = 12, 0.05

_BAGS_PER_STEP, _LEAST_STEPS = 64, 300
_LEARNING_RATE, _WEIGHT_DECAY = 0.005, 0.002
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Activations(NamedTuple):
    """Forward pass outputs. `pooled` and `scores` have one row per bag; the others have one row per passage."""

    inputs: np.ndarray
    encodings: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Gated attention classifier with `weights` keyed by layer name. `centre` and `spread` standardize the features."""

    weights: dict[str, np.ndarray]
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def untrained(
        cls, mean: np.ndarray, scale: np.ndarray, rng: np.random.Generator
    ) -> AttentionNetwork:
        """Create a randomly initialized network that scores every bag 0.5."""
        shapes = {
            "encode": (len(mean), HIDDEN),
            "content": (HIDDEN, ATTENTION),
            "gate": (HIDDEN, ATTENTION),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "attend": rng.normal(0, 0.1, ATTENTION),
            "classify": np.zeros(HIDDEN),
        }
        weights |= {"encode_bias": np.zeros(HIDDEN), "classify_bias": np.zeros(1)}
        return cls(weights, mean, scale)

    @classmethod
    def fit(
        cls, bags: RaggedArray, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0
    ) -> AttentionNetwork:
        """Minimize the log loss with Adam. Each bag must be non-empty. With no bags, the model always scores 0.5."""
        rng = np.random.default_rng(seed)
        num_features = bags.values.shape[1]
        if not len(bags):
            return cls.untrained(np.zeros(num_features), np.ones(num_features), rng)
        network = cls.untrained(
            bags.values.mean(axis=0), bags.values.std(axis=0) + LEAST_SPREAD, rng
        )
        trainer = AdamTrainer.begin(network, len(bags), epochs)
        return trainer.advance(bags, labels, range(trainer.steps), rng).network

    def forward(self, bags: RaggedArray) -> Activations:
        """Run the forward pass on bags of feature vectors."""
        weights = self.weights
        inputs = (bags.values - self.centre) / self.spread
        encodings = np.maximum(inputs @ weights["encode"] + weights["encode_bias"], 0)
        content = np.tanh(encodings @ weights["content"])
        gate = _sigmoid(encodings @ weights["gate"])
        exp_logits = np.exp((content * gate) @ weights["attend"])
        attention = exp_logits / bags.sums(exp_logits)[bags.owners]
        pooled = bags.sums(attention[:, None] * encodings)
        scores = _sigmoid(pooled @ weights["classify"] + weights["classify_bias"])
        return Activations(inputs, encodings, content, gate, attention, pooled, scores)

    def gradients(self, bags: RaggedArray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss for each layer. `d_x` is the derivative with respect to `x`."""
        weights = self.weights
        inputs, encodings, content, gate, attention, pooled, scores = self.forward(bags)
        d_logit = (scores - labels) / len(bags)
        d_pooled = np.outer(d_logit, weights["classify"])[bags.owners]
        d_attention_logit = attention * (
            d_pooled * (encodings - pooled[bags.owners])
        ).sum(axis=1)
        d_gated = np.outer(d_attention_logit, weights["attend"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoding = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_encoding *= encodings > 0
        return {
            "encode": inputs.T @ d_encoding,
            "encode_bias": d_encoding.sum(axis=0),
            "content": encodings.T @ d_content,
            "gate": encodings.T @ d_gate,
            "attend": (content * gate).T @ d_attention_logit,
            "classify": pooled.T @ d_logit,
            "classify_bias": d_logit.sum(keepdims=True),
        }


@dataclass(frozen=True)
class AdamTrainer:
    """Adam optimizer that trains the `initial` network for `steps` steps. Runs can be paused, averaged and resumed.

    The three rows of `state` hold the flattened weights and the first and second moment estimates of their gradients.
    """

    initial: AttentionNetwork
    steps: int
    state: np.ndarray

    @classmethod
    def begin(
        cls, network: AttentionNetwork, num_bags: int, epochs: int = EPOCHS
    ) -> AdamTrainer:
        """Initialize a trainer with enough steps for `epochs` passes over `num_bags` bags."""
        weights = np.concatenate([layer.ravel() for layer in network.weights.values()])
        num_steps = max(math.ceil(epochs * num_bags / _BAGS_PER_STEP), _LEAST_STEPS)
        return cls(
            network, num_steps, np.vstack([weights, np.zeros((2, len(weights)))])
        )

    @property
    def network(self) -> AttentionNetwork:
        """The current network, whose weights are views into `state`."""
        layers = self.initial.weights
        flat_layers = RaggedArray(
            self.state[0], sizes_to_offsets([layer.size for layer in layers.values()])
        )
        weights = {
            name: flat.reshape(layers[name].shape)
            for name, flat in zip(layers, flat_layers, strict=True)
        }
        return replace(self.initial, weights=weights)

    def advance(
        self,
        bags: RaggedArray,
        labels: np.ndarray,
        steps: range,
        rng: np.random.Generator,
    ) -> AdamTrainer:
        """Run the given zero-based training steps and return an updated copy of the trainer."""
        updated = replace(self, state=self.state.copy())
        network, (weights, first_moment, second_moment) = updated.network, updated.state
        for step in range(steps.start + 1, steps.stop + 1):
            batch_indices = rng.integers(len(bags), size=_BAGS_PER_STEP)
            learning_rate = _LEARNING_RATE * (1 - step / self.steps)
            learning_rate = (
                learning_rate
                * math.sqrt(1 - _SQUARE_DECAY**step)
                / (1 - _MEAN_DECAY**step)
            )
            layer_grads = network.gradients(
                bags.take(batch_indices), labels[batch_indices]
            )
            gradient = (
                np.concatenate([layer_grads[name].ravel() for name in network.weights])
                + _WEIGHT_DECAY * weights
            )
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return updated


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
