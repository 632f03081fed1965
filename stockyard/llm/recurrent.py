"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(inputs: int, hidden: int, seed: int = 0) -> Weights:
    rng = np.random.default_rng(seed)
    weights = {"attend": np.zeros(2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
    for way in ("ahead", "back"):
        weights[way + "_in"] = rng.normal(0, 0.3, (inputs, 3 * hidden))
        weights[way + "_state"] = rng.normal(0, 0.3, (hidden, 3 * hidden))
        weights[way + "_bias"] = np.zeros(3 * hidden)
    return {k: v.astype(np.float32) for k, v in weights.items()}


def _run(x: np.ndarray, weights: Weights, way: str, kept: list | None = None) -> np.ndarray:
    """States (steps, rows, hidden) over inputs (steps, rows, inputs), read from the end for "back"."""
    w_in, w_state, bias = (weights[way + k] for k in ("_in", "_state", "_bias"))
    hidden = len(w_state)
    state = np.zeros((x.shape[1], hidden), np.float32)
    states = np.empty((*x.shape[:2], hidden), np.float32)
    for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
        given, own = x[t] @ w_in + bias, state @ w_state
        gates = _sigmoid(given[:, : 2 * hidden] + own[:, : 2 * hidden])
        update, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[:, 2 * hidden :] + reset * own[:, 2 * hidden :])
        if kept is not None:
            kept.append((t, state, update, reset, new, own[:, 2 * hidden :]))
        state = new + update * (state - new)
        states[t] = state
    return states


def _pooled(states: np.ndarray, filled: np.ndarray, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    weight = np.where(filled, states @ weights["attend"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    return weight, np.einsum("tn,tnh->nh", weight, states)


def logits(x: np.ndarray, filled: np.ndarray, weights: Weights) -> np.ndarray:
    """One logit per row for inputs (steps, rows, inputs); ``filled`` (steps, rows) marks real steps."""
    states = np.concatenate([_run(x, weights, "ahead"), _run(x, weights, "back")], axis=2)
    return _pooled(states, filled, weights)[1] @ weights["out"] + weights["bias"]


def gradients(x: np.ndarray, filled: np.ndarray, target: np.ndarray, weights: Weights) -> tuple[float, Weights]:
    """Mean logistic loss and its gradient for every weight."""
    kept: dict[str, list] = {"ahead": [], "back": []}
    states = np.concatenate([_run(x, weights, way, kept[way]) for way in kept], axis=2)
    weight, pooled = _pooled(states, filled, weights)
    logit = pooled @ weights["out"] + weights["bias"]
    loss = float(np.mean(np.logaddexp(0, logit) - target * logit))
    d_logit = (_sigmoid(logit) - target) / len(target)
    d_pooled = d_logit[:, None] * weights["out"]
    d_weight = np.einsum("nh,tnh->tn", d_pooled, states)
    d_weight = weight * (d_weight - (weight * d_weight).sum(axis=0))
    d_states = weight[:, :, None] * d_pooled + d_weight[:, :, None] * weights["attend"]
    out = {"out": pooled.T @ d_logit, "bias": np.array([d_logit.sum()]), "attend": np.einsum("tn,tnh->h", d_weight, states)}
    hidden = len(weights["ahead_state"])
    for way, part in (("ahead", d_states[:, :, :hidden]), ("back", d_states[:, :, hidden:])):
        w_state = weights[way + "_state"]
        d_in, d_own, d_bias = np.zeros_like(weights[way + "_in"]), np.zeros_like(w_state), np.zeros_like(weights[way + "_bias"])
        passed = np.zeros_like(part[0])
        for t, state, update, reset, new, own in reversed(kept[way]):
            passed = passed + part[t]
            d_new = passed * (1 - update) * (1 - new**2)
            d_update = passed * (state - new) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            given = np.concatenate([d_update, d_reset, d_new], axis=1)
            recurrent = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_in += x[t].T @ given
            d_bias += given.sum(axis=0)
            d_own += state.T @ recurrent
            passed = passed * update + recurrent @ w_state.T
        out |= {way + "_in": d_in, way + "_state": d_own, way + "_bias": d_bias}
    return loss, out


def train(x: np.ndarray, filled: np.ndarray, target: np.ndarray, hidden: int = 8, steps: int = 400, rows: int = 256, rate: float = 0.02, seed: int = 0) -> Weights:
    """Weights fitted by Adam on random batches; inputs as in ``logits``."""
    rng, weights = np.random.default_rng(seed), new_weights(x.shape[2], hidden, seed)
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        picked = rng.integers(0, len(target), min(rows, len(target)))
        _, slope = gradients(x[:, picked], filled[:, picked], target[picked], weights)
        for k, g in slope.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g**2 - square[k])
            weights[k] -= (rate * (1 - step / (steps + 1)) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return weights
