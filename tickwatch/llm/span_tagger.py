"""A character-level bidirectional LSTM with a CRF on top, trained and run in numpy.

Texts are read in windows of a fixed width. Two LSTMs read each window, one from either end; their outputs
score the tags of every character, and a linear-chain CRF adds scores for neighbouring tags.
Tags are 0 for ordinary text and one number for each kind of span.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

WIDTH, UNITS, BATCH, STEPS, RATE = 64, 16, 64, 250, 0.03
#: Characters with an input of their own; digits share one, and so do all letters beyond ASCII.
SIGNS = "abcdefghijklmnopqrstuvwxyz0@.+-_%() \n/:,;=#\"'*!?$&[]{}<>|\\~^`"
PADDING, OTHER = 0, len(SIGNS) + 1
INPUTS = OTHER + 1
ASCII = np.full(128, OTHER, np.uint8)
for place, sign in enumerate(SIGNS, 1):
    ASCII[ord(sign)] = ASCII[ord(sign.upper())] = place
ASCII[ord("0"):ord("9") + 1] = SIGNS.index("0") + 1


def encoded(text: str) -> np.ndarray:
    """The input number of each character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, ASCII[np.minimum(points, 127)], OTHER).astype(np.uint8)


@dataclass
class Direction:
    """One LSTM: what each input adds to the gates, and what the last output adds."""

    inputs: np.ndarray
    repeat: np.ndarray

    def run(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Outputs for every character of windows laid out as (character, window), and the gates if they are to be kept."""
        output = cell = np.zeros((codes.shape[1], UNITS), np.float32)
        outputs, kept = np.empty((*codes.shape, UNITS), np.float32), []
        for t, now in enumerate(codes):
            gates = self.inputs[now] + output @ self.repeat
            # A logistic gate is a tangent of half its input, so that one call serves all four.
            np.tanh(gates, out=gates)
            gates[:, :3 * UNITS] *= 0.5
            gates[:, :3 * UNITS] += 0.5
            take, hold, show, new = np.split(gates, 4, axis=1)
            before, previous = cell, output
            cell = hold * cell + take * new
            bent = np.tanh(cell)
            output = outputs[t] = show * bent
            if keep:
                kept.append((take, hold, show, new, before, previous, bent))
        return outputs, kept

    def slopes(self, codes: np.ndarray, kept: list, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How the loss changes with both parameters, from how it changes with the outputs."""
        every, repeat = np.empty((*codes.shape, 4 * UNITS), self.inputs.dtype), np.zeros_like(self.repeat)
        output, cell = np.zeros_like(wanted[0]), np.zeros_like(wanted[0])
        for t in reversed(range(len(codes))):
            take, hold, show, new, before, previous, bent = kept[t]
            output = output + wanted[t]
            cell = cell + output * show * (1 - bent ** 2)
            # A halved tangent input gives a logistic gate twice its usual slope.
            gates = every[t] = np.hstack([cell * new * 2 * take * (1 - take), cell * before * 2 * hold * (1 - hold),
                               output * bent * 2 * show * (1 - show), cell * take * (1 - new ** 2)])
            repeat += previous.T @ gates
            output, cell = gates @ self.repeat.T, cell * hold
        read = np.eye(INPUTS, dtype=every.dtype)[codes.ravel()]
        return read.T @ every.reshape(len(read), -1), repeat


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class SpanTagger:
    """Both directions, the weights from their outputs to tags, and the scores of tag pairs."""

    forward: Direction
    backward: Direction
    weights: np.ndarray
    pairs: np.ndarray

    def emissions(self, codes: np.ndarray, keep: bool = False):
        there, kept = self.forward.run(codes, keep)
        back, kept_back = self.backward.run(codes[::-1], keep)
        outputs = np.concatenate([there, back[::-1], np.ones((*codes.shape, 1), np.float32)], axis=2)
        return outputs @ self.weights, outputs, (kept, kept_back)

    def tags(self, windows: np.ndarray) -> np.ndarray:
        """The best tags of each window (rows of codes), by the Viterbi algorithm."""
        codes = np.ascontiguousarray(windows.T)
        scores = self.emissions(codes)[0]
        best, came = scores[0], np.zeros((*codes.shape, scores.shape[2]), np.uint8)
        for t in range(1, len(codes)):
            ways = best[:, :, None] + self.pairs
            came[t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[t]
        tags = np.empty(codes.shape, np.uint8)
        tags[-1] = best.argmax(axis=1)
        for t in range(len(codes) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(came[t], tags[t][:, None].astype(np.int64), 1)[:, 0]
        return tags.T

    def slopes(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """The mean loss of windows with these tags, and how it changes with each parameter."""
        scores, outputs, (kept, kept_back) = self.emissions(codes, keep=True)
        length, count = codes.shape
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, length):
            ahead.append(log_sum(ahead[-1][:, :, None] + self.pairs, 1) + scores[t])
            behind.append(log_sum((behind[-1] + scores[length - t])[:, None, :] + self.pairs, 2))
        ahead, behind = np.stack(ahead), np.stack(behind[::-1])
        total = log_sum(ahead[-1], 1)
        own = np.take_along_axis(scores, tags[:, :, None], 2).sum() + self.pairs[tags[:-1], tags[1:]].sum()
        wrong = np.exp(ahead + behind - total[:, None])
        np.put_along_axis(wrong, tags[:, :, None], np.take_along_axis(wrong, tags[:, :, None], 2) - 1, 2)
        together = np.exp(ahead[:-1, :, :, None] + self.pairs + (scores[1:] + behind[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(together, (tags[:-1].ravel(), tags[1:].ravel()), 1)
        wrong /= count
        wanted = wrong @ self.weights.T
        return float(total.sum() - own) / count, [
            *self.forward.slopes(codes, kept, wanted[:, :, :UNITS]),
            *self.backward.slopes(codes[::-1], kept_back, wanted[::-1, :, UNITS:2 * UNITS]),
            np.einsum("tno,tnk->ok", outputs, wrong), together / count]


def untrained(kinds: int, seed: int = 1) -> SpanTagger:
    random = np.random.default_rng(seed)
    lstm = [Direction(random.normal(0, 0.3, (INPUTS, 4 * UNITS)).astype(np.float32),
                      random.normal(0, 0.15, (UNITS, 4 * UNITS)).astype(np.float32)) for _ in range(2)]
    weights = random.normal(0, 0.1, (2 * UNITS + 1, kinds + 1)).astype(np.float32)
    return SpanTagger(*lstm, weights, np.zeros((kinds + 1, kinds + 1), np.float32))


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, steps: int = STEPS) -> SpanTagger:
    """Fit a tagger to labelled windows (rows of codes and of tags) with Adam; the same windows give the same tagger."""
    model, random = untrained(kinds), np.random.default_rng(2)
    parts = [model.forward.inputs, model.forward.repeat, model.backward.inputs, model.backward.repeat, model.weights, model.pairs]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(windows), BATCH)
        _, slopes = model.slopes(np.ascontiguousarray(windows[rows].T), tags[rows].T.astype(np.int64))
        norm = max(1.0, float(np.sqrt(sum((s ** 2).sum() for s in slopes))) / 5)
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for part, mean, square, slope in zip(parts, means, squares, slopes):
            mean += 0.1 * (slope / norm - mean)
            square += 0.01 * ((slope / norm) ** 2 - square)
            part -= (rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def window_starts(length: int, marks: Sequence[int]) -> np.ndarray:
    """Where windows start that overlap by half, cover a text and hold one of the ``marks``; the first is half before it."""
    half = WIDTH // 2
    cells = np.unique(np.asarray(marks, np.int64) // half)
    return np.unique(np.concatenate([cells, cells - 1])) * half


def spans_of(model: SpanTagger, texts: list[tuple[np.ndarray, np.ndarray]], most: int = 512) -> list[list[tuple[int, int, int]]]:
    """Tagged spans (kind from 1, start, end) of each text, given as its codes and the places of its marks.

    Every place lies in two windows. A span counts in the window that has its middle in the middle half,
    so that each is decided once, where most of its surroundings are seen.
    """
    found = [[] for _ in texts]
    starts = [window_starts(len(codes), marks) for codes, marks in texts]
    owners = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    places = np.concatenate([np.zeros(0, np.int64), *starts])
    for low in range(0, len(places), most):
        windows = np.zeros((len(places[low:low + most]), WIDTH), np.uint8)
        for window, owner, start in zip(windows, owners[low:], places[low:]):
            codes = texts[owner][0][max(0, start):start + WIDTH]
            at = max(0, -start)
            window[at:at + len(codes)] = codes
        tags = model.tags(windows)
        edges = np.diff(np.pad(tags, ((0, 0), (1, 1))).astype(np.int16), axis=1) != 0
        for row in np.flatnonzero(edges.any(axis=1)):
            cuts = np.flatnonzero(edges[row])
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if tags[row, begin] and WIDTH // 4 <= (begin + end) // 2 < 3 * WIDTH // 4:
                    start = int(places[low + row])
                    found[owners[low + row]].append((int(tags[row, begin]), start + int(begin), start + int(end)))
    return [sorted(set(spans), key=lambda span: span[1:]) for spans in found]
