"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

Arrays use a (step, feature, window) layout, so every operation is vectorized over a long, contiguous window axis and
both directions are computed in a single matrix multiplication.
"""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialize the weights. Per direction, the first three arrays stack the update, reset and candidate rows."""
    specs = {
        "feed": ((2, 3 * n_hidden, n_inputs), n_inputs**-0.5),
        "recall": ((2, 3 * n_hidden, n_hidden), 0.5 * n_hidden**-0.5),
        "offset": ((2, 3 * n_hidden, 1), 0.0),
        "attention": ((2 * n_hidden,), n_hidden**-0.5),
        "readout": ((2 * n_hidden,), n_hidden**-0.5),
        "bias": ((1,), 0.0),
    }
    return {
        name: rng.normal(0, scale, shape).astype(np.float32)
        for name, (shape, scale) in specs.items()
    }


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, taped: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return each window's logit and a backward function. ``mask`` marks valid steps; each window needs at least one.

    The backward function requires ``taped=True`` and maps logit gradients to weight and input gradients.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = weights["recall"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    bidir_mask = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(inputs.dtype)

    state, tape = np.zeros((2, n_hidden, n_windows), inputs.dtype), []
    outputs = np.empty((n_steps, 2 * n_hidden, n_windows), inputs.dtype)
    for step in range(n_steps):
        x_proj = weights["feed"] @ bidir_inputs[step] + weights["offset"]
        h_proj = weights["recall"] @ state
        gates = sigmoid(x_proj[:, : 2 * n_hidden] + h_proj[:, : 2 * n_hidden])
        update, reset, h_cand = (
            gates[:, :n_hidden],
            gates[:, n_hidden:],
            h_proj[:, 2 * n_hidden :],
        )
        candidate = np.tanh(x_proj[:, 2 * n_hidden :] + reset * h_cand)
        if taped:
            tape.append((state, update, reset, h_cand, candidate))
        state = state + bidir_mask[step] * update * (candidate - state)
        outputs[step, :n_hidden], outputs[n_steps - 1 - step, n_hidden:] = state

    scores = np.where(mask, weights["attention"] @ outputs, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    values = weights["readout"] @ outputs
    pooled = (attention * values).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_values = attention * d_logits
        d_scores = d_values * (values - pooled)
        d_outputs = (
            weights["readout"][:, None] * d_values[:, None]
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack(
            [d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1
        )

        d_x_proj, d_h_proj = np.empty(
            (2, n_steps, 2, 3 * n_hidden, n_windows), inputs.dtype
        )
        d_state = np.zeros_like(state)
        for step, (prev_state, update, reset, h_cand, candidate) in reversed(
            list(enumerate(tape))
        ):
            d_state = d_state + d_states[step]
            d_gated = d_state * bidir_mask[step] * update
            d_preact = d_gated * (1 - candidate**2)
            d_gates = [
                d_gated * (candidate - prev_state) * (1 - update),
                d_preact * h_cand * reset * (1 - reset),
            ]
            d_x_proj[step] = np.concatenate([*d_gates, d_preact], axis=1)
            d_h_proj[step] = np.concatenate([*d_gates, d_preact * reset], axis=1)
            d_state = d_state - d_gated + weights["recall"].mT @ d_h_proj[step]

        d_bidir_inputs = weights["feed"].mT @ d_x_proj
        gradients = {
            "feed": (d_x_proj @ bidir_inputs.mT).sum(axis=0),
            "recall": (d_h_proj @ np.stack([entry[0] for entry in tape]).mT).sum(
                axis=0
            ),
            "offset": d_x_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("tfw,tw->f", outputs, d_scores),
            "readout": np.einsum("tfw,tw->f", outputs, d_values),
            "bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_bidir_inputs[:, 0] + d_bidir_inputs[::-1, 1]

    return pooled + weights["bias"], backward


@dataclass
class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates ``weights`` in place."""

    weights: Weights
    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            mean, mean_sq = self.moments.get(name, (0, 0))
            mean, mean_sq = self.moments[name] = (
                0.9 * mean + 0.1 * gradient,
                0.999 * mean_sq + 0.001 * gradient**2,
            )
            scale = np.sqrt(mean_sq / (1 - 0.999**self.steps)) + 1e-8
            self.weights[name] -= learning_rate * mean / (1 - 0.9**self.steps) / scale
