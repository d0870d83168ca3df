"""A small recurrent classifier of word windows, trained and run in numpy.

A gated recurrent unit reads a window forwards, another one backwards.  An
attention layer weighs the states of both at each word, and their weighted sum
decides.  Inputs have shape (windows, words, features); a place without a word
is all zeros.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _both_ways(x: np.ndarray) -> np.ndarray:
    """(windows, words, n) as (2, words, windows, n), the second half backwards."""
    steps = x.transpose(1, 0, 2)
    return np.stack([steps, steps[::-1]])


def _one_way(both: np.ndarray) -> np.ndarray:
    """The reverse: (2, words, windows, n) as (words, windows, 2 n) in the order of the words."""
    return np.concatenate([both[0], both[1][::-1]], axis=-1)


class WindowClassifier:
    """Weights of the network; gates are stored together as update, reset and candidate."""

    def __init__(self, features: int, states: int = 4, attention: int = 4, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        shapes = {"into": (2, features, 3 * states), "again": (2, states, 3 * states), "bias": (2, 1, 3 * states),
                  "look": (2 * states, attention), "look_bias": (attention,), "weigh": (attention,), "decide": (2 * states,), "level": (1,)}
        self.states = states
        self.weights = {name: (draw(0, shape[-2] ** -0.5, shape) if len(shape) > 1 and "bias" not in name else
                               draw(0, shape[0] ** -0.5, shape) if name in ("weigh", "decide") else np.zeros(shape)).astype(np.float32)
                        for name, shape in shapes.items()}

    def _read(self, x: np.ndarray, keep: bool) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        w, n = self.weights, self.states
        inputs = np.matmul(_both_ways(x), w["into"][:, None]) + w["bias"][:, None]
        state = np.zeros((2, len(x), n), x.dtype)
        out, steps = np.empty((2, x.shape[1], len(x), n), x.dtype), []
        for t in range(x.shape[1]):
            now, before = inputs[:, t], np.matmul(state, w["again"])
            gates = _sigmoid(now[..., : 2 * n] + before[..., : 2 * n])
            update, reset = gates[..., :n], gates[..., n:]
            candidate = np.tanh(now[..., 2 * n :] + reset * before[..., 2 * n :])
            if keep:
                steps.append((state, update, reset, candidate, before[..., 2 * n :]))
            state = candidate + update * (state - candidate)
            out[:, t] = state
        return out, steps

    def _attend(self, out: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        said = _one_way(out)
        looked = np.tanh(said @ w["look"] + w["look_bias"])
        share = np.exp(looked @ w["weigh"])
        share /= share.sum(axis=0)
        pooled = (share[..., None] * said).sum(axis=0)
        return said, looked, share, pooled, pooled @ w["decide"] + w["level"]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of the positive class for each window."""
        return _sigmoid(self._attend(self._read(x, keep=False)[0])[-1])

    def gradient(self, x: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean cross entropy of labelled windows and its gradient by each weight."""
        w, n, both = self.weights, self.states, _both_ways(x)
        out, steps = self._read(x, keep=True)
        said, looked, share, pooled, logit = self._attend(out)
        loss = float(np.mean(np.logaddexp(0, logit) - label * logit))
        d_logit = (_sigmoid(logit) - label) / len(x)
        grad = {"decide": d_logit @ pooled, "level": d_logit.sum(keepdims=True)}
        d_pooled = d_logit[:, None] * w["decide"]
        d_share = (said * d_pooled).sum(axis=-1)
        d_weight = share * (d_share - (share * d_share).sum(axis=0))
        grad["weigh"] = np.tensordot(d_weight, looked, 2)
        d_looked = d_weight[..., None] * w["weigh"] * (1 - looked**2)
        grad["look"], grad["look_bias"] = np.tensordot(said, d_looked, ([0, 1], [0, 1])), d_looked.sum(axis=(0, 1))
        d_said = share[..., None] * d_pooled + d_looked @ w["look"].T
        d_out = np.stack([d_said[..., :n], d_said[::-1, :, n:]])
        grad |= {name: np.zeros_like(w[name]) for name in ("into", "again", "bias")}
        d_state = np.zeros_like(steps[0][0])
        for t in reversed(range(len(steps))):
            state, update, reset, candidate, recalled = steps[t]
            d_state = d_state + d_out[:, t]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * recalled * reset * (1 - reset)
            d_now = np.concatenate([d_update, d_reset, d_candidate], axis=-1)
            d_before = np.concatenate([d_update, d_reset, d_candidate * reset], axis=-1)
            grad["into"] += np.matmul(both[:, t].transpose(0, 2, 1), d_now)
            grad["again"] += np.matmul(state.transpose(0, 2, 1), d_before)
            grad["bias"] += d_now.sum(axis=1, keepdims=True)
            d_state = d_state * update + np.matmul(d_before, w["again"].transpose(0, 2, 1))
        return loss, grad

    def train(self, x: np.ndarray, label: np.ndarray, steps: int, rate: float = 0.02, size: int = 128, seed: int = 0) -> None:
        """Adam over ``steps`` batches drawn at random."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(v) for name, v in self.weights.items()}
        square = {name: np.zeros_like(v) for name, v in self.weights.items()}
        for step in range(1, steps + 1):
            batch = rng.integers(0, len(x), size)
            for name, g in self.gradient(x[batch], label[batch])[1].items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.001 * (g * g - square[name])
                self.weights[name] -= rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
