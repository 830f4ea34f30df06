"""A character tagger in numpy: a bidirectional LSTM whose outputs feed a linear-chain CRF."""

from __future__ import annotations

import numpy as np

HIDDEN = 12
#: Character classes; letters and digits are one class each, since their place matters and not their value.
#: Only 0 stands alone, as national phone numbers begin with it.
SIGNS = " \n@.-_+()%:/=\"',"
CLASSES = len(SIGNS) + 7


def classes(text: str, width: int) -> np.ndarray:
    """The class of each character, padded with class 0 to ``width``."""
    out = np.zeros(width, np.int64)
    for place, char in enumerate(text):
        found = SIGNS.find(char)
        out[place] = (found + 6 if found >= 0 else 1 if "a" <= char <= "z" else 2 if "A" <= char <= "Z"
                      else CLASSES - 1 if char == "0" else 3 if "1" <= char <= "9" else 4 if char.isalpha() else 5)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class Tagger:
    """Weights by name; ``f`` and ``b`` stand for the forward and the backward direction."""

    def __init__(self, tags: int, seed: int = 3):
        draw = np.random.default_rng(seed)
        self.weights = {"out": draw.normal(0, 0.3, (2 * HIDDEN, tags)), "bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        for way in "fb":
            self.weights |= {f"in_{way}": draw.normal(0, 0.3, (CLASSES, 4 * HIDDEN)),
                             f"back_{way}": draw.normal(0, 0.3, (HIDDEN, 4 * HIDDEN))}
            self.weights[f"in_{way}"][:, HIDDEN:2 * HIDDEN] += 1.0  # forget little at first

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of ``x`` (time by batch), and what the gradient needs of each step."""
        state = cell = np.zeros((x.shape[1], HIDDEN))
        states, steps = [], []
        for now in x:
            gates = self.weights[f"in_{way}"][now] + state @ self.weights[f"back_{way}"]
            enter, keep, show = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN:])
            before, cell = cell, keep * cell + enter * new
            steps.append((now, state, before, enter, keep, show, new, np.tanh(cell)))
            state = show * steps[-1][-1]
            states.append(state)
        return np.stack(states), steps

    def _run_back(self, slope: np.ndarray, steps: list, way: str, into: dict) -> None:
        """Add to ``into`` the gradient of the weights, given that of the hidden states."""
        into[f"back_{way}"] = np.zeros_like(self.weights[f"back_{way}"])
        slopes = []
        to_state = to_cell = 0.0
        for part, (now, state, before, enter, keep, show, new, shown) in zip(slope[::-1], reversed(steps)):
            total = part + to_state
            to_cell = to_cell + total * show * (1 - shown ** 2)
            gates = np.concatenate((to_cell * new * enter * (1 - enter), to_cell * before * keep * (1 - keep),
                                    total * shown * show * (1 - show), to_cell * enter * (1 - new ** 2)), axis=1)
            slopes.append(gates)
            into[f"back_{way}"] += state.T @ gates
            to_state, to_cell = gates @ self.weights[f"back_{way}"].T, to_cell * keep
        entered = np.concatenate([step[0] for step in reversed(steps)])
        into[f"in_{way}"] = np.eye(CLASSES)[entered].T @ np.concatenate(slopes)

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, steps_f = self._run(x, "f")
        behind, steps_b = self._run(x[::-1], "b")
        hidden = np.concatenate((ahead, behind[::-1]), axis=2)
        return hidden @ self.weights["out"] + self.weights["bias"], hidden, steps_f, steps_b

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of tags ``y`` (time by batch), and its gradient."""
        emit, hidden, steps_f, steps_b = self._emissions(x)
        moves, (length, batch, tags) = self.weights["moves"], emit.shape
        alpha, beta = emit.copy(), np.zeros_like(emit)
        for t in range(1, length):
            alpha[t] += _log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _log_sum(moves + (emit[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _log_sum(alpha[-1], 1)
        gold = np.eye(tags)[y]
        moved = np.zeros((tags, tags))
        np.add.at(moved, (y[:-1], y[1:]), 1)
        value = total.sum() - (gold * emit).sum() - (moved * moves).sum()
        both = np.exp(alpha[:-1, :, :, None] + moves + (emit[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        slope = (np.exp(alpha + beta - total[:, None]) - gold) / batch
        into = {"moves": (both.sum(axis=(0, 1)) - moved) / batch, "bias": slope.sum(axis=(0, 1)),
                "out": np.einsum("tbh,tbk->hk", hidden, slope)}
        to_hidden = slope @ self.weights["out"].T
        self._run_back(to_hidden[:, :, :HIDDEN], steps_f, "f", into)
        self._run_back(to_hidden[::-1, :, HIDDEN:], steps_b, "b", into)
        return value / batch, into

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 25, batch: int = 64, rate: float = 0.02, seed: int = 5) -> None:
        """Adam over shuffled batches of windows; ``x`` and ``y`` are windows by characters."""
        draw, turn = np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for epoch in range(epochs):
            order = draw.permutation(len(x))
            for at in range(0, len(x), batch):
                rows = order[at:at + batch]
                _, slopes = self.gradient(x[rows].T, y[rows].T)
                turn += 1
                for k, slope in slopes.items():
                    slope = np.clip(slope, -5, 5)
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope ** 2 - square[k])
                    step = mean[k] / (1 - 0.9 ** turn) / (np.sqrt(square[k] / (1 - 0.99 ** turn)) + 1e-8)
                    self.weights[k] -= rate * (1 - epoch / epochs) * step

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tags of windows by characters."""
        emit = self._emissions(x.T)[0]
        best, origin = emit[0], []
        for now in emit[1:]:
            ways = best[:, :, None] + self.weights["moves"]
            origin.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + now
        tags = [best.argmax(axis=1)]
        for came in reversed(origin):
            tags.append(came[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
