"""A character tagger: a bidirectional LSTM scores every character, a CRF weighs the order of tags.

Tag 0 stands for ordinary text; kind ``k`` has tag ``2k + 1`` for the first
character of a span and ``2k + 2`` for the others, so spans can touch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

INPUTS, PAD = 128, 127


def character_codes() -> np.ndarray:
    """ASCII signs stand for themselves; digits, small and capital letters are one code each."""
    codes = np.arange(INPUTS + 1)
    for first, last in ("09", "az", "AZ"):
        codes[ord(first) : ord(last) + 1] = ord(first)
    codes[INPUTS] = ord("a")  # all characters beyond ASCII
    return codes


CODES = character_codes()


def encoded(text: str) -> np.ndarray:
    """One code per code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return CODES[np.minimum(points, INPUTS)]


def log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Weights by name; both directions of the LSTM are stacked in the first axis."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, kinds: int, hidden: int, seed: int) -> Tagger:
        draw, tags = np.random.default_rng(seed), 2 * kinds + 1
        sizes = {"input": (2, INPUTS, 4 * hidden), "state": (2, hidden, 4 * hidden), "output": (2, hidden, tags)}
        weights = {name: draw.normal(0, 0.5 / np.sqrt(hidden), size) for name, size in sizes.items()}
        weights["input"][:, :, hidden : 2 * hidden] += 1  # remember by default
        weights |= {"bias": np.zeros(tags), "moves": np.zeros((tags, tags))}
        return cls({name: w.astype(np.float32) for name, w in weights.items()})

    def states(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Hidden states ``(direction, row, place, unit)`` of both directions, and what the gates did."""
        w, rows, size = self.weights, len(codes), codes.shape[1]
        hidden = w["state"].shape[1]
        both = np.stack([codes, codes[:, ::-1]])
        h = c = np.zeros((2, rows, hidden), w["state"].dtype)
        out, trace = np.empty((2, rows, size, hidden), h.dtype), []
        for t in range(size):
            z = h @ w["state"]
            for d in (0, 1):
                z[d] += w["input"][d][both[d, :, t]]
            gates = 1 / (1 + np.exp(-z[..., : 3 * hidden]))
            new = np.tanh(z[..., 3 * hidden :])
            enter, keep, leave = np.split(gates, 3, axis=-1)
            before, previous = c, h
            c = keep * c + enter * new
            shown = np.tanh(c)
            h = leave * shown
            out[:, :, t] = h
            trace.append((enter, keep, leave, new, before, previous, shown))
        out[1] = out[1, :, ::-1].copy()
        return out, trace

    def scores(self, states: np.ndarray) -> np.ndarray:
        """Score of each tag at each place."""
        return np.einsum("drth,dhk->rtk", states, self.weights["output"], optimize=True) + self.weights["bias"]

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The best sequence of tags for each row."""
        scores, moves = self.scores(self.states(codes)[0]), self.weights["moves"].copy()
        for tag in range(2, len(moves), 2):  # a span goes on only after its own tags
            moves[[t for t in range(len(moves)) if t not in (tag - 1, tag)], tag] = -1e4
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + moves
            back.append(paths.argmax(1))
            best = paths.max(1) + scores[:, t]
        found = [best.argmax(1)]
        for step in reversed(back):
            found.append(step[np.arange(len(codes)), found[-1]])
        return np.stack(found[::-1], 1)

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of ``tags`` per row, and its gradient."""
        w, (rows, size) = self.weights, codes.shape
        states, trace = self.states(codes)
        scores, moves = self.scores(states), w["moves"]
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, size):
            ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + scores[:, t])
            later = behind[-1] + scores[:, size - t]
            behind.append(log_sum(moves + later[:, None, :], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = log_sum(ahead[:, -1], 1)
        r, places = np.arange(rows)[:, None], np.arange(size)
        truth = scores[r, places, tags].sum(1) + moves[tags[:, :-1], tags[:, 1:]].sum(1)
        error = np.exp(ahead + behind - total[:, None, None])
        error[r, places, tags] -= 1
        error /= rows
        pairs = np.exp(ahead[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        found = {"moves": pairs / rows, "bias": error.sum((0, 1)), "output": np.einsum("drth,rtk->dhk", states, error, optimize=True)}
        return float((total - truth).mean()), found | self.through_time(codes, np.einsum("rtk,dhk->drth", error, w["output"], optimize=True), trace)

    def through_time(self, codes: np.ndarray, error: np.ndarray, trace: list[tuple]) -> dict[str, np.ndarray]:
        """Gradient of the LSTM's weights from that of its states."""
        w = self.weights
        error[1] = error[1, :, ::-1].copy()
        by_state, changes = np.zeros_like(w["state"]), []
        dh = dc = np.zeros_like(error[:, :, 0])
        for t in reversed(range(codes.shape[1])):
            enter, keep, leave, new, before, previous, shown = trace[t]
            dh = dh + error[:, :, t]
            dc = dc + dh * leave * (1 - shown**2)
            dz = np.concatenate(
                [dc * new * enter * (1 - enter), dc * before * keep * (1 - keep), dh * shown * leave * (1 - leave), dc * enter * (1 - new**2)], -1
            )
            by_state += previous.transpose(0, 2, 1) @ dz
            changes.append(dz)
            dh, dc = dz @ w["state"].transpose(0, 2, 1), dc * keep
        sign = np.eye(INPUTS, dtype=error.dtype)
        order = (codes.T[::-1], codes.T)  # as the changes were made: from the last place read to the first
        changes = np.stack(changes, 1)
        by_input = [sign[order[d].ravel()].T @ changes[d].reshape(codes.size, -1) for d in (0, 1)]
        return {"input": np.stack(by_input), "state": by_state}

    def train(self, codes: np.ndarray, tags: np.ndarray, rounds: int, rate: float = 0.03, batch: int = 64, seed: int = 0) -> None:
        """Adam over random batches, with a rate that falls to zero."""
        draw = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for k in range(1, rounds + 1):
            rows = draw.integers(0, len(codes), batch)
            _, gradient = self.gradient(codes[rows], tags[rows])
            length = np.sqrt(sum(float((g**2).sum()) for g in gradient.values()))
            for name, g in gradient.items():
                g = g * min(1.0, 5 / max(length, 1e-9))
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g**2
                change = mean[name] / (1 - 0.9**k) / (np.sqrt(square[name] / (1 - 0.99**k)) + 1e-6)
                self.weights[name] = (self.weights[name] - rate * (1 - (k - 1) / rounds) * change).astype(np.float32)
