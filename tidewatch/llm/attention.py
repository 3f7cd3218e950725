"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, 2018), with gradients and training.

Each bag's instances are consecutive rows of a matrix, delimited by ``offsets``. Bags must be non-empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidewatch.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from tidewatch.llm.labelled import prior_margin, sigmoid

ENCODING_SIZE, ATTENTION_SIZE = 24, 12
STEPS = 600
BAGS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 1e-3


class ForwardPass(NamedTuple):
    """Forward pass activations. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    weights: dict[str, np.ndarray]

    @classmethod
    def initial(
        cls, num_features: int, margin: float, rng: np.random.Generator
    ) -> GatedAttention:
        """Create an untrained network that outputs ``margin`` for every bag."""
        shapes = {
            "encoder": (num_features, ENCODING_SIZE),
            "content": (ENCODING_SIZE, ATTENTION_SIZE),
            "gate": (ENCODING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
        }
        random_weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        zero_weights = {
            "encoder_bias": np.zeros(ENCODING_SIZE),
            "output": np.zeros(ENCODING_SIZE),
        }
        return cls(random_weights | zero_weights | {"output_bias": np.array([margin])})

    def forward(self, instances: np.ndarray, offsets: np.ndarray) -> ForwardPass:
        weights = self.weights
        starts = offsets[:-1]
        bag_indices = offsets_to_parent_indices(offsets)
        encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        logits = (content * gate) @ weights["attention"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_indices])
        attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_indices]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            pooled @ weights["output"] + weights["output_bias"],
        )

    def gradient(
        self, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss over bags. ``d_x`` is its derivative with respect to ``x``."""
        weights = self.weights
        bag_indices = offsets_to_parent_indices(offsets)
        encoded, content, gate, attention, pooled, margins = self.forward(
            instances, offsets
        )
        d_margin = (sigmoid(margins) - labels) / len(labels)
        d_pooled = np.outer(d_margin, weights["output"])[bag_indices]
        d_logit = attention * ((encoded - pooled[bag_indices]) * d_pooled).sum(axis=1)
        d_product = np.outer(d_logit, weights["attention"])
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return {
            "encoder": instances.T @ d_preactivation,
            "encoder_bias": d_preactivation.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": d_logit @ (content * gate),
            "output": d_margin @ pooled,
            "output_bias": d_margin.sum(keepdims=True),
        }

    @classmethod
    def fit(
        cls,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        seed: int = 0,
    ) -> GatedAttention:
        """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls.initial(instances.shape[1], prior_margin(labels), rng)
        first_moment, second_moment = (
            {name: np.zeros_like(param) for name, param in network.weights.items()}
            for _ in range(2)
        )
        for step in range(1, STEPS + 1 if len(labels) else 0):
            bags = rng.choice(
                len(labels), min(len(labels), BAGS_PER_STEP), replace=False
            )
            batch = np.concatenate(
                [instances[offsets[bag] : offsets[bag + 1]] for bag in bags]
            )
            grads = network.gradient(
                batch,
                lengths_to_offsets(offsets[bags + 1] - offsets[bags]),
                labels[bags],
            )
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / STEPS)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, param in network.weights.items():
                grad = grads[name] + (
                    0 if name.endswith("bias") else WEIGHT_DECAY * param
                )
                first_moment[name] += 0.1 * (grad - first_moment[name])
                second_moment[name] += 0.001 * (grad**2 - second_moment[name])
                param -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return network
