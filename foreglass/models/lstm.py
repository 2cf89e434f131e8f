"""A small per-series recurrent network: one LSTM layer with a linear head on the final hidden state."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from foreglass.models.optimisers import Adam, flatten, unflatten
from foreglass.operators.splits import SEED
from foreglass.sources.tensors import Tensors

WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Lstm:
    """An LSTM model for ``next_step_forecasts``. Every series uses the same seed, so results are reproducible."""

    units: int = 32
    epochs: int = 5
    batch_size: int = 32
    rate: float = 0.01
    seed: int = SEED

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the weight shapes.

        ``gates`` maps (hidden state, input, bias) to the cell candidate and three gates; ``head`` maps
        (hidden state, bias) to the prediction.
        """
        return {"gates": (4 * self.units, self.units + 2), "head": (self.units + 1,)}

    def __call__(
        self, histories: np.ndarray, targets: np.ndarray, test_histories: np.ndarray
    ) -> np.ndarray:
        """Minimise the mean squared error with Adam on shuffled mini-batches, then predict the test windows."""
        rng = np.random.default_rng(self.seed)
        bound = self.units**-0.5
        weights = flatten(
            {
                name: rng.uniform(-bound, bound, shape)
                for name, shape in self.shapes.items()
            }
        )
        weights = weights.astype(np.float32)
        network = unflatten(weights, self.shapes)
        optimiser = Adam(self.rate)
        for _ in range(self.epochs):
            indices = rng.permutation(len(targets))
            for batch in np.split(
                indices, range(self.batch_size, len(indices), self.batch_size)
            ):
                optimiser.step(
                    weights,
                    flatten(
                        squared_error_gradient(
                            network, histories[batch], targets[batch]
                        )
                    ),
                )
        test_batches = np.split(
            test_histories,
            range(WINDOWS_PER_BATCH, len(test_histories), WINDOWS_PER_BATCH),
        )
        return np.concatenate(
            [unroll(network, windows)[0] for windows in test_batches], dtype=np.float64
        )


def unroll(
    network: Tensors, histories: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass.

    Returns the predictions and the per-step inputs, gates and cell states needed for backpropagation. The last axis
    indexes the windows.
    """
    (n_windows, n_steps), units, dtype = (
        histories.shape,
        len(network["head"]) - 1,
        network["head"].dtype,
    )
    inputs = np.zeros((n_steps + 1, units + 2, n_windows), dtype)
    inputs[:-1, units], inputs[:, units + 1] = histories.T, 1
    gates = np.empty((n_steps, 4, units, n_windows), dtype)
    cells = np.zeros((n_steps + 1, units, n_windows), dtype)

    # sigmoid(x) = (tanh(x / 2) + 1) / 2, so one tanh call computes the candidate and all three gates.
    scaled_weights = np.vstack([network["gates"][:units], network["gates"][units:] / 2])
    for step in range(n_steps):
        np.tanh(scaled_weights @ inputs[step], out=gates[step].reshape(-1, n_windows))
        gates[step, 1:] = (gates[step, 1:] + 1) * 0.5
        candidate, input_gate, forget_gate, output_gate = gates[step]
        cells[step + 1] = forget_gate * cells[step] + input_gate * candidate
        inputs[step + 1, :units] = output_gate * np.tanh(cells[step + 1])
    return (
        network["head"][:-1] @ inputs[-1, :units] + network["head"][-1],
        inputs,
        gates,
        cells,
    )


def squared_error_gradient(
    network: Tensors, histories: np.ndarray, targets: np.ndarray
) -> Tensors:
    """Compute the gradient of the mean squared error by backpropagation through time."""
    predictions, inputs, gates, cells = unroll(network, histories)
    n_steps, _, units, n_windows = gates.shape
    candidate, input_gate, forget_gate, output_gate = gates.swapaxes(0, 1)
    hidden = inputs[1:, :units]
    update = input_gate * candidate
    dh_dc = output_gate - hidden * np.tanh(cells[1:])
    local_grads = [
        input_gate - update * candidate,
        update * (1 - input_gate),
        cells[:-1] * forget_gate * (1 - forget_gate),
        hidden * (1 - output_gate),
    ]
    grad_gates = np.stack(local_grads, axis=1)

    grad_output = (2 * (predictions - targets) / n_windows).astype(inputs.dtype)
    grad_hidden = np.outer(network["head"][:-1], grad_output)
    grad_cell = np.zeros_like(cells[0])
    for step in reversed(range(n_steps)):
        grad_cell += grad_hidden * dh_dc[step]
        grad_gates[step, :3] *= grad_cell
        grad_gates[step, 3] *= grad_hidden
        grad_hidden = network["gates"][:, :units].T @ grad_gates[step].reshape(
            -1, n_windows
        )
        grad_cell *= forget_gate[step]
    grad_weights = (
        grad_gates.reshape(n_steps, -1, n_windows) @ inputs[:-1].swapaxes(1, 2)
    ).sum(axis=0)
    return {
        "gates": grad_weights,
        "head": np.append(hidden[-1] @ grad_output, grad_output.sum()),
    }
