"""Forward and backward passes of a bidirectional GRU with attention pooling.

Arrays are laid out as (step, direction, feature, sequence), so that each step is a few operations on contiguous
memory for all sequences and both directions at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MASKED_LOGIT = np.float32(-1e9)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize the network weights.

    The rows of ``input``, ``recurrent`` and ``bias`` are ordered as update gate, reset gate, candidate state.
    """
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.3 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "bias": np.zeros((2, 3 * hidden_size, 1)),
        "output": rng.normal(0, 1, 2 * hidden_size),
        "offset": np.zeros(1),
    }
    # Start from the output weights so that attention initially favors steps with high logits.
    weights["attention"] = weights["output"]
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _reverse_backward_direction(values: np.ndarray) -> np.ndarray:
    """Reverse the time steps of the backward direction."""
    return np.stack([values[:, 0], values[::-1, 1]], axis=1)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Weights, np.ndarray]]]:
    """Compute one logit per sequence of ``inputs`` (step, feature, sequence), attending only where ``mask`` is true.

    Also returns a backward function that maps the logit gradients to the weight and input gradients.
    """
    steps, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    update, reset, gates, new = (
        slice(a * hidden_size, b * hidden_size)
        for a, b in ((0, 1), (1, 2), (0, 2), (2, 3))
    )
    inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    activations = []
    for step in range(steps):
        input_proj = weights["input"] @ inputs[step] + weights["bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gate = sigmoid(input_proj[:, gates] + hidden_proj[:, gates])
        candidate = np.tanh(input_proj[:, new] + gate[:, reset] * hidden_proj[:, new])
        states[step + 1] = candidate + gate[:, update] * (states[step] - candidate)
        activations.append((gate, candidate, hidden_proj[:, new]))
    outputs = _reverse_backward_direction(states[1:]).reshape(
        steps, 2 * hidden_size, batch_size
    )
    attention_scores = np.where(mask, weights["attention"] @ outputs, _MASKED_LOGIT)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    pooled = (attention * step_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_step_logits = attention * d_logits
        d_attention_scores = d_step_logits * (step_logits - pooled)
        d_outputs = weights["output"][:, None] * d_step_logits[:, None]
        d_outputs += weights["attention"][:, None] * d_attention_scores[:, None]
        d_outputs = _reverse_backward_direction(
            d_outputs.reshape(steps, 2, hidden_size, batch_size)
        )
        d_input_proj = np.empty((steps, 2, 3 * hidden_size, batch_size), inputs.dtype)
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = np.zeros_like(states[0])
        for step, (gate, candidate, hidden_proj) in reversed(
            list(enumerate(activations))
        ):
            d_state += d_outputs[step]
            d_input_proj[step, :, new] = (
                d_state * (1 - gate[:, update]) * (1 - candidate**2)
            )
            d_input_proj[step, :, update] = d_state * (states[step] - candidate)
            d_input_proj[step, :, reset] = d_input_proj[step, :, new] * hidden_proj
            d_input_proj[step, :, gates] *= gate * (1 - gate)
            d_hidden_proj[step] = d_input_proj[step]
            d_hidden_proj[step, :, new] *= gate[:, reset]
            d_state = (
                d_state * gate[:, update]
                + weights["recurrent"].mT @ d_hidden_proj[step]
            )
        gradients = {
            "input": (d_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj @ states[:-1].mT).sum(axis=0),
            "bias": d_input_proj.sum(axis=(0, 3))[:, :, None],
            "output": np.einsum("tfs,ts->f", outputs, d_step_logits),
            "attention": np.einsum("tfs,ts->f", outputs, d_attention_scores),
            "offset": d_logits.sum(keepdims=True),
        }
        return gradients, _reverse_backward_direction(
            weights["input"].mT @ d_input_proj
        ).sum(axis=1)

    return pooled + weights["offset"], backward
