"""A small gated recurrent language model in numpy, with a class-factored output.

Texts run side by side in lanes, one after the other; a text starts from a
zero state, which is carried from window to window until the text ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

HIDDEN, CLASSES, CLASS_WORDS = 8, 48, 48
#: Most frequent words, which the model tells apart; all others are its last class.
WORDS = CLASSES * CLASS_WORDS
LANES, STEPS = 512, 32
_RATE = 0.2

_SHAPES = {
    "inputs": (WORDS + 1, 3 * HIDDEN), "recurrent": (HIDDEN, 3 * HIDDEN), "classes": (HIDDEN, CLASSES + 1),
    "class_bias": (CLASSES + 1,), "words": (CLASSES, HIDDEN, CLASS_WORDS), "word_bias": (CLASSES, CLASS_WORDS),
}
SIZE = sum(int(np.prod(shape)) for shape in _SHAPES.values())


def _views(flat: np.ndarray) -> dict[str, np.ndarray]:
    views, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        views[name] = flat[at:at + size].reshape(shape)
        at += size
    return views


def first_weights(counts: np.ndarray, others: int) -> np.ndarray:
    """Small random weights, with biases that give each word its frequency.

    ``counts`` belong to the ``WORDS`` most frequent words, ``others`` to all
    the rest together.
    """
    flat = np.random.default_rng(5).normal(0, 0.1, SIZE).astype(np.float32)
    grid = np.zeros(WORDS)
    grid[:len(counts)] = counts
    grid = grid.reshape(CLASSES, CLASS_WORDS) + 0.5
    views = _views(flat)
    views["word_bias"][:] = np.log(grid / grid.sum(1, keepdims=True))
    views["class_bias"][:] = np.log(np.append(grid.sum(1), others + 0.5) / (grid.sum() + others + 0.5))
    return flat


def _lanes(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(step, lane) matrices of words and of the texts' numbers, -1 beyond a lane's end, and the lanes' lengths.

    The longest lanes come first, so the lanes still in use are always the first ones.
    """
    free = [(0, lane) for lane in range(min(LANES, len(texts)))]
    held: list[list[int]] = [[] for _ in free]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        length, lane = free[0]
        held[lane].append(i)
        heapq.heapreplace(free, (length + len(texts[i]), lane))
    lengths = np.array([sum(len(texts[i]) for i in lane) for lane in held])
    order = np.argsort(-lengths, kind="stable")
    words, owners = (np.full((lengths.max(), len(held)), -1, np.int32) for _ in range(2))
    for column, lane in enumerate(order):
        words[:lengths[lane], column] = np.concatenate([texts[i] for i in held[lane]])
        owners[:lengths[lane], column] = np.repeat(held[lane], [len(texts[i]) for i in held[lane]])
    return words, owners, lengths[order]


class GatedModel:
    """Weights as one flat vector; ``texts`` are arrays of word numbers, ``WORDS`` standing for any other word."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat.copy()
        self._w = _views(self.flat)
        self._squares = np.full(SIZE, 1e-4, np.float32)

    def _windows(self, texts: list[np.ndarray]) -> Iterator[tuple]:
        words, owners, lengths = _lanes(texts)
        state = np.zeros((len(lengths), HIDDEN), np.float32)
        for start in range(0, len(words), STEPS):
            lanes = int(np.searchsorted(-lengths, -start, "left"))
            target, owner = words[start:start + STEPS, :lanes], owners[start:start + STEPS, :lanes]
            before = np.full((1, lanes), -1, np.int32)
            above, above_owner = (np.concatenate([m[start - 1:start, :lanes] if start else before, m[start:start + len(target) - 1, :lanes]])
                                  for m in (words, owners))
            fresh = above_owner != owner
            # A text's first word follows its predecessor's end: number 0 of the inputs stands for any start.
            given = np.where(fresh, 0, above + 1).clip(0, WORDS)
            tape = self._forward(given, ~fresh[:, :, None], state[:lanes])
            state = tape[0][-1]
            yield target, owner, given, ~fresh[:, :, None], tape

    def _forward(self, given: np.ndarray, carries: np.ndarray, state: np.ndarray) -> tuple:
        steps, lanes = given.shape
        states = np.empty((steps + 1, lanes, HIDDEN), np.float32)
        gates, news, turned = np.empty((steps, lanes, 2 * HIDDEN), np.float32), np.empty((steps, lanes, HIDDEN), np.float32), np.empty((steps, lanes, HIDDEN), np.float32)
        states[0] = state
        for t in range(steps):
            old = states[t] * carries[t]
            mixed, own = old @ self._w["recurrent"], self._w["inputs"][given[t]]
            gate = np.tanh(0.5 * (own[:, :2 * HIDDEN] + mixed[:, :2 * HIDDEN]), out=gates[t])
            gate *= 0.5
            gate += 0.5
            turned[t] = mixed[:, 2 * HIDDEN:]
            new = np.tanh(own[:, 2 * HIDDEN:] + gate[:, HIDDEN:] * turned[t], out=news[t])
            np.add(new, gate[:, :HIDDEN] * (old - new), out=states[t + 1])
        return states, gates, news, turned

    def _output(self, states: np.ndarray, target: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target, and the slope for each state if ``slopes`` collects the others."""
        kind, place = np.minimum(target // CLASS_WORDS, CLASSES), target % CLASS_WORDS

        def softmax(scores: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            np.minimum(scores, 80, out=scores)  # exp() of more is beyond a 32-bit float
            chosen = scores[np.arange(len(at)), at]
            np.exp(scores, out=scores)
            total = scores @ np.ones((scores.shape[1], 1), np.float32)
            if slopes is not None:
                scores /= total
            return chosen - np.log(total[:, 0]), scores

        logs, shares = softmax(states @ self._w["classes"] + self._w["class_bias"], kind)
        back = None
        if slopes is not None:
            shares[np.arange(len(kind)), kind] -= 1
            slopes["classes"] += states.T @ shares
            slopes["class_bias"] += shares.sum(0)
            back = shares @ self._w["classes"].T
        order = np.argsort(kind, kind="stable")
        borders = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            rows = order[borders[c]:borders[c + 1]]
            if len(rows):
                part, shares = softmax(states[rows] @ self._w["words"][c] + self._w["word_bias"][c], place[rows])
                logs[rows] += part
                if slopes is not None:
                    shares[np.arange(len(rows)), place[rows]] -= 1
                    slopes["words"][c] += states[rows].T @ shares
                    slopes["word_bias"][c] += shares.sum(0)
                    back[rows] += shares @ self._w["words"][c].T
        return logs, back

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each text's probability."""
        total = np.zeros(len(texts))
        for target, owner, _, _, tape in self._windows(texts):
            used = target >= 0
            logs, _ = self._output(tape[0][1:][used], target[used])
            total += np.bincount(owner[used], logs, len(texts))
        return total / np.log(10)

    def train(self, texts: list[np.ndarray]) -> None:
        """One pass over the texts; slopes go back to the start of each window."""
        flat, room = np.zeros((2, SIZE), np.float32)
        slopes = _views(flat)
        for target, _, given, carries, tape in self._windows(texts):
            flat[:], used = 0, target >= 0
            into = np.zeros((*target.shape, HIDDEN), np.float32)
            into[used] = self._output(tape[0][1:][used], target[used], slopes)[1]
            self._backward(into, given, carries, tape, slopes)
            flat /= LANES * STEPS  # the last windows hold few words, and so weigh little
            self._squares += np.square(flat, out=room)
            flat /= np.sqrt(self._squares, out=room)
            flat *= _RATE
            self.flat -= flat

    def _backward(self, into: np.ndarray, given: np.ndarray, carries: np.ndarray, tape: tuple, slopes: dict) -> None:
        states, gates, news, turned = tape
        steps, lanes = given.shape
        own, mixed = np.empty((steps, lanes, 3 * HIDDEN), np.float32), np.empty((steps, lanes, 3 * HIDDEN), np.float32)
        later = np.zeros((lanes, HIDDEN), np.float32)
        recurrent = self._w["recurrent"].T.copy()
        for t in range(steps - 1, -1, -1):
            slope, old = into[t] + later, states[t] * carries[t]
            keep, reset = gates[t][:, :HIDDEN], gates[t][:, HIDDEN:]
            new = slope * (1 - keep) * (1 - news[t] * news[t])
            own[t, :, :HIDDEN] = slope * (old - news[t]) * keep * (1 - keep)
            own[t, :, HIDDEN:2 * HIDDEN] = new * turned[t] * reset * (1 - reset)
            own[t, :, 2 * HIDDEN:] = new
            mixed[t, :, :2 * HIDDEN] = own[t, :, :2 * HIDDEN]
            mixed[t, :, 2 * HIDDEN:] = new * reset
            slopes["recurrent"] += old.T @ mixed[t]
            later = (slope * keep + mixed[t] @ recurrent) * carries[t]
        numbers, order = given.ravel(), np.argsort(given, axis=None, kind="stable")
        first = np.flatnonzero(np.diff(numbers[order], prepend=-1))
        slopes["inputs"][numbers[order][first]] = np.add.reduceat(own.reshape(-1, 3 * HIDDEN)[order], first)
