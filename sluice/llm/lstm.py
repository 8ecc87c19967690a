"""A bidirectional LSTM in NumPy for binary sequence labelling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sluice.llm.support import arrays

Weights = dict[str, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class _ForwardCache:
    """Forward pass activations. Axis 0 is the direction, axis 1 the item in packed order."""

    steps: list[slice]
    slots: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray

    def by_item(self, packed: np.ndarray) -> np.ndarray:
        """Unpack values into the original item order."""
        return np.stack([values[slots] for values, slots in zip(packed, self.slots)])


@dataclass(frozen=True)
class BiLstm:
    """A linear projection, one LSTM per direction and a logistic output over both hidden states."""

    weights: Weights

    @classmethod
    def untrained(
        cls, num_features: int, projection_size: int, hidden_size: int, seed: int
    ) -> BiLstm:
        """Initialize a model with small random weights and a forget gate bias of 1."""
        rng = np.random.default_rng(seed)
        weights = {
            "projection": rng.normal(0, 0.05, (num_features, projection_size)),
            "input": rng.normal(
                0, projection_size**-0.5, (2, projection_size, 4 * hidden_size)
            ),
            "recurrent": rng.normal(
                0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
            ),
            "bias": np.tile(np.repeat([0, 1, 0, 0], hidden_size), (2, 1, 1)),
            "output": rng.normal(0, hidden_size**-0.5, (2, hidden_size, 1)),
            "threshold": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def project(self, features: np.ndarray) -> np.ndarray:
        """Project each row of ``features`` to a low-dimensional LSTM input vector."""
        return features @ self.weights["projection"]

    def logits(self, projected: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's positive-class logit, for concatenated sequences of ``lengths``."""
        return self._logits(self._forward(projected, lengths))

    def _logits(self, cache: _ForwardCache) -> np.ndarray:
        direction_logits = cache.by_item(cache.states @ self.weights["output"])
        return direction_logits.sum(axis=0)[:, 0] + self.weights["threshold"]

    def _forward(self, projected: np.ndarray, lengths: np.ndarray) -> _ForwardCache:
        packer = arrays.SequencePacker(lengths)
        hidden_size = self.weights["output"].shape[1]
        last_indices = np.repeat(arrays.lengths_to_offsets(lengths)[1:] - 1, lengths)
        slots = np.stack(
            [
                packer.slots,
                packer.slots[last_indices - arrays.concat_ranges(0, lengths)],
            ]
        )
        inputs = projected[np.argsort(slots, axis=1)]
        gates = inputs @ self.weights["input"]
        gates += self.weights["bias"]
        cells, states = np.zeros((2, 2, len(projected), hidden_size), projected.dtype)
        cell = state = np.zeros((2, len(lengths), hidden_size), projected.dtype)
        for step in packer.steps:
            num_active, step_gates = step.stop - step.start, gates[:, step]
            step_gates += state[:, :num_active] @ self.weights["recurrent"]
            step_gates[..., :-hidden_size] = _sigmoid(step_gates[..., :-hidden_size])
            step_gates[..., -hidden_size:] = np.tanh(step_gates[..., -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = (
                step_gates[..., i * hidden_size : (i + 1) * hidden_size]
                for i in range(4)
            )
            cells[:, step] = cell = (
                forget_gate * cell[:, :num_active] + input_gate * candidate
            )
            states[:, step] = state = output_gate * np.tanh(cell)
        return _ForwardCache(packer.steps, slots, inputs, gates, cells, states)

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        cache = self._forward(self.project(features), lengths)
        d_logits = (_sigmoid(self._logits(cache)) - labels) / len(labels)
        packed_d_logits = d_logits[np.argsort(cache.slots, axis=1)][..., None]
        d_states = packed_d_logits * self.weights["output"].mT
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.zeros_like(cache.gates)
        prev_cells = np.zeros_like(cache.cells)
        prev_states = np.zeros_like(cache.states)
        step_pairs = [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in zip(cache.steps, cache.steps[1:])
        ]
        for prev_step, step in step_pairs:
            prev_cells[:, step] = cache.cells[:, prev_step]
            prev_states[:, step] = cache.states[:, prev_step]
        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        tanh_cells = np.tanh(cache.cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        gate_derivatives = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                prev_cells * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        for prev_step, step in reversed([(None, cache.steps[0]), *step_pairs]):
            d_state = d_states[:, step]
            d_cell = d_cells[:, step] + d_state * d_state_d_cell[:, step]
            d_gates[:, step] = gate_derivatives[:, step] * np.dstack(
                [d_cell, d_cell, d_state, d_cell]
            )
            if prev_step:
                d_cells[:, prev_step] = d_cell * forget_gate[:, step]
                d_states[:, prev_step] += (
                    d_gates[:, step] @ self.weights["recurrent"].mT
                )
        return {
            "projection": features.T
            @ cache.by_item(d_gates @ self.weights["input"].mT).sum(axis=0),
            "input": cache.inputs.mT @ d_gates,
            "recurrent": prev_states.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": cache.states.mT @ packed_d_logits,
            "threshold": d_logits.sum(keepdims=True),
        }

    def fit(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        num_steps: int,
        seed: int,
        batch_size: int = 24,
        learning_rate: float = 0.02,
    ) -> None:
        """Train with Adam on (features, labels) sequences, decaying the learning rate to zero."""
        rng = np.random.default_rng(seed)
        first_moments, second_moments = (
            {name: 0.0 for name in self.weights} for _ in range(2)
        )
        for step in range(1, num_steps + 1):
            features, labels = zip(
                *(examples[i] for i in rng.choice(len(examples), batch_size))
            )
            lengths = np.array([len(sequence) for sequence in labels])
            features = np.concatenate(features, dtype=np.float32)
            gradients = self.gradients(features, lengths, np.concatenate(labels))
            step_size = (
                learning_rate
                * (1 - step / (num_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-7)
                )
