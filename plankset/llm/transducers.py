"""Acyclic automata that map word sequences to counts, held as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plankset.llm.monotone import pack, unpack


class Transducer(NamedTuple):
    """States by depth: the label that leads to each, its number of successors, and the count of sequences that end there.

    States stand in the order of their paths, so the successors of one state are neighbours.
    """

    labels: list[np.ndarray]
    successors: list[np.ndarray]
    weights: list[np.ndarray]

    @classmethod
    def build(cls, paths: np.ndarray, weights: np.ndarray) -> Transducer:
        """From sorted rows of labels, padded with zeros; equal rows add up."""
        labels, successors, counts = [], [], []
        new = np.zeros(len(paths), bool)
        new[:1] = True
        above = np.zeros(len(paths), np.int64)
        n_above = 1
        for depth in range(paths.shape[1]):
            label = paths[:, depth]
            new[1:] |= label[1:] != label[:-1]
            first = new & (label != 0)
            state = np.cumsum(first) - 1
            ends = label != 0
            if depth + 1 < paths.shape[1]:
                ends &= paths[:, depth + 1] == 0
            labels.append(label[first])
            successors.append(np.bincount(above[first], minlength=n_above))
            counts.append(np.bincount(state[ends], weights[ends], minlength=len(labels[-1])).astype(np.int64))
            above, n_above = state, len(labels[-1])
        return cls(labels, successors, counts)

    @classmethod
    def union(cls, parts: list[Transducer]) -> Transducer:
        """One automaton for all sequences of several; counts of equal ones add up."""
        paths, weights = (np.concatenate(x) for x in zip(*(part.sequences(part.weights) for part in parts)))
        order = np.lexsort(paths.T[::-1])
        return cls.build(paths[order], weights[order])

    def totals(self) -> list[np.ndarray]:
        """For each state the count of all sequences that begin with its path."""
        totals = [w.copy() for w in self.weights]
        for depth in range(len(totals) - 1, 0, -1):
            ends = np.concatenate(([0], np.cumsum(totals[depth])))
            bounds = np.concatenate(([0], np.cumsum(self.successors[depth])))
            totals[depth - 1] += ends[bounds[1:]] - ends[bounds[:-1]]
        return totals

    def sequences(self, weights: list[np.ndarray], least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The paths of all states with at least that weight, padded with zeros, and their weights."""
        width = len(self.labels)
        paths, found, counts = np.zeros((1, width), np.uint64), [], []
        for depth in range(width):
            paths = np.repeat(paths, self.successors[depth], axis=0)
            paths[:, depth] = self.labels[depth]
            enough = weights[depth] >= least
            found.append(paths[enough])
            counts.append(weights[depth][enough])
        return np.concatenate(found), np.concatenate(counts)

    def look_up(self, paths: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
        """The weight of the state that each path leads to, 0 where there is none."""
        state, result = np.zeros(len(paths), np.int64), np.zeros(len(paths), np.int64)
        going = np.arange(len(paths))
        for depth, labels in enumerate(self.labels):
            going = going[paths[going, depth] != 0]
            label = paths[going, depth]
            bounds = np.concatenate(([0], np.cumsum(self.successors[depth])))
            low, end = bounds[state[going]], bounds[state[going] + 1]
            high = end.copy()
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                less = labels[middle] < label[open_]
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            result[going] = 0
            there = np.flatnonzero(low < end)
            there = there[labels[low[there]] == label[there]]
            going = going[there]
            state[going] = low[there]
            result[going] = weights[depth][low[there]]
        return result

    def dump(self) -> dict[str, list[bytes]]:
        return {"labels": [x.tobytes() for x in self.labels], "successors": [pack(x) for x in self.successors],
                "weights": [pack(x) for x in self.weights]}

    @classmethod
    def load(cls, row: dict[str, list[bytes]]) -> Transducer:
        return cls([np.frombuffer(x, np.uint64) for x in row["labels"]], [unpack(x) for x in row["successors"]],
                   [unpack(x) for x in row["weights"]])
