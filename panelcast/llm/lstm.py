"""A bidirectional LSTM for sequence labelling, implemented in NumPy.

Sequences are packed by time step, longest first, so the sequences active at each step form a
contiguous slice of rows. There is no padding, so a very long sequence costs only its own length.
"""

from __future__ import annotations

import numpy as np

from panelcast.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from panelcast.llm.linear import sigmoid

_Trace = list[tuple[np.ndarray, ...]]


class BiLstm:
    """A bidirectional LSTM that outputs a probability for each row of `n_inputs` features."""

    def __init__(self, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

        self.n_hidden = n_hidden
        # Axis 0 is the direction. The gate order is input, forget, output, candidate.
        self.from_input = init_weights(2, n_inputs, 4 * n_hidden)
        self.from_hidden = init_weights(2, n_hidden, 4 * n_hidden)
        self.gate_bias = np.zeros((2, 1, 4 * n_hidden), np.float32)
        self.to_output = init_weights(2, n_hidden, 1)
        self.output_bias = np.zeros(1, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.from_input,
            self.from_hidden,
            self.gate_bias,
            self.to_output,
            self.output_bias,
        ]

    def predict(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a probability for each row of the concatenated input sequences."""
        row_indices, steps = _pack_sequences(lengths)
        return self._output(self._run(inputs[row_indices], steps), row_indices)

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the gradients of the mean log loss with respect to the inputs and `parameters`."""
        row_indices, steps = _pack_sequences(lengths)
        packed, trace = inputs[row_indices], []
        hidden = self._run(packed, steps, trace)
        logit_grads = (
            (self._output(hidden, row_indices) - labels) / len(labels)
        ).astype(inputs.dtype)
        output_grads = logit_grads[row_indices][..., None]

        gate_grads = np.empty((*row_indices.shape, 4 * self.n_hidden), inputs.dtype)
        prev_states = np.empty_like(hidden)
        state_grad, cell_grad = np.zeros(
            (2, 2, len(lengths), self.n_hidden), inputs.dtype
        )
        for step, (state, cell, gates, candidate, tanh_cell) in zip(
            steps[::-1], trace[::-1]
        ):
            n_active = step.stop - step.start
            input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
            d_state = state_grad[:, :n_active] + output_grads[
                :, step
            ] * _batch_transpose(self.to_output)
            d_cell = cell_grad[:, :n_active] + d_state * output_gate * (
                1 - tanh_cell**2
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * cell, d_state * tanh_cell], 2
            )
            gate_grads[:, step] = np.concatenate(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ],
                2,
            )
            state_grad[:, :n_active] = gate_grads[:, step] @ _batch_transpose(
                self.from_hidden
            )
            cell_grad[:, :n_active] = d_cell * forget_gate
            prev_states[:, step] = state

        input_grads = np.zeros_like(inputs)
        for order, direction_grads in zip(
            row_indices, gate_grads @ _batch_transpose(self.from_input)
        ):
            input_grads[order] += direction_grads
        return input_grads, [
            _batch_transpose(packed) @ gate_grads,
            _batch_transpose(prev_states) @ gate_grads,
            gate_grads.sum(axis=1, keepdims=True),
            _batch_transpose(hidden) @ output_grads,
            logit_grads.sum(keepdims=True),
        ]

    def _run(
        self, packed: np.ndarray, steps: list[slice], trace: _Trace | None = None
    ) -> np.ndarray:
        """Run the forward pass and return the hidden states of both directions.

        If `trace` is given, append the activations needed for backpropagation to it.
        """
        size = self.n_hidden
        hidden = np.empty((2, packed.shape[1], size), packed.dtype)
        state = cell = np.zeros_like(hidden[:, : steps[0].stop if steps else 0])
        for step in steps:
            n_active = step.stop - step.start
            state = state[:, :n_active]
            cell = cell[:, :n_active]
            preactivation = (
                packed[:, step] @ self.from_input
                + state @ self.from_hidden
                + self.gate_bias
            )
            gates = sigmoid(preactivation[..., : 3 * size])
            candidate = np.tanh(preactivation[..., 3 * size :])
            new_cell = (
                gates[..., :size] * candidate + gates[..., size : 2 * size] * cell
            )
            tanh_cell = np.tanh(new_cell)
            if trace is not None:
                trace.append((state, cell, gates, candidate, tanh_cell))
            state = gates[..., 2 * size :] * tanh_cell
            cell = new_cell
            hidden[:, step] = state
        return hidden

    def _output(self, hidden: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        direction_logits = (hidden @ self.to_output).ravel()
        return sigmoid(
            np.bincount(row_indices.ravel(), direction_logits, row_indices.shape[1])
            + self.output_bias
        )


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed row indices for each direction and the slice for each time step."""
    sequence_ids = segment_ids(lengths)
    positions = concat_ranges(0, lengths)
    forward = np.lexsort((sequence_ids, -lengths[sequence_ids], positions))
    backward = forward + (lengths[sequence_ids] - 1 - 2 * positions)[forward]
    offsets = lengths_to_offsets(np.bincount(positions)).tolist()
    return np.stack([forward, backward]), list(map(slice, offsets, offsets[1:]))


def _batch_transpose(matrices: np.ndarray) -> np.ndarray:
    return matrices.swapaxes(1, 2)
