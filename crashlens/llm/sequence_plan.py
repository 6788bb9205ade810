"""Packing many lengths into few sequences of fixed capacity, from the number of each length alone.

The plan is made by linear grouping.  Large lengths are sorted and cut into groups of equal
cardinality, and each is rounded up to the largest of its group.  For so few sizes, the best mix of
sequence patterns is a small linear program, solved by generating patterns as they pay off.
Then the actual lengths take the places of the rounded ones, and small lengths fill the room
that is left, each where it fits best.

Sequences with equal room are handled as one range, so time and memory depend on the capacity
and not on how many lengths there are.
"""

from __future__ import annotations

import numpy as np

# Lengths up to this part of the capacity are small.
SMALL_PART = 8
GROUPS = 48
MAX_PATTERNS = 2_000
MIX_SHARES = (1.0, 0.97, 0.9, 0.75, 0.5)

# Patterns as lists of sizes, largest first, each with the number of its uses.
PatternMix = list[tuple[list[int], float]]


def best_pattern(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """How many of each size fit together for the highest total worth."""
    value, chosen = np.zeros(capacity + 1), []
    room = np.arange(capacity + 1)[:, None] - sizes
    for _ in range(capacity // int(sizes.min())):
        options = np.where(room >= 0, value[np.maximum(room, 0)] + worth, -1.0)
        choice = options.argmax(axis=1)
        best = options[np.arange(capacity + 1), choice]
        better = best > value + 1e-12
        chosen.append(np.where(better, choice, -1))
        value = np.where(better, best, value)
    pattern, left = np.zeros(len(sizes)), capacity
    for choice in reversed(chosen):
        if choice[left] >= 0:
            pattern[choice[left]] += 1
            left -= int(sizes[choice[left]])
    return float(worth @ pattern), pattern


def pattern_mix(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each so that few sequences meet the demand.

    Uses are fractions.  They meet the demand exactly, also where the search for better
    patterns ends early.
    """
    patterns = np.diag(capacity // sizes).astype(float)
    uses = demand / np.diag(patterns)
    for _ in range(MAX_PATTERNS):
        worth = np.linalg.solve(patterns.T, np.ones(len(sizes)))
        value, pattern = best_pattern(sizes, worth, capacity)
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(patterns, pattern)
        limits = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        out = int(limits.argmin())
        uses = uses - limits[out] * change
        uses[out] = limits[out]
        patterns[:, out] = pattern
    return patterns, uses


def rounded_mix(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> PatternMix:
    """The best mix of patterns for the large lengths, rounded up within groups of equal cardinality."""
    lengths = np.array(sorted((n for n in counts if counts[n] and n * SMALL_PART > capacity), reverse=True), np.int64)
    if not len(lengths):
        return []
    number = np.array([counts[n] for n in lengths.tolist()], np.int64)
    end = np.cumsum(number)
    # A group's size is its largest length: that of the item at which the group starts.
    starts = np.arange(groups) * int(end[-1]) // groups
    sizes = np.unique(lengths[np.searchsorted(end, starts, "right")])
    demand = np.bincount(np.searchsorted(sizes, lengths), number, len(sizes))
    patterns, uses = pattern_mix(sizes, demand, capacity)
    return sorted(((np.repeat(sizes, n.astype(int))[::-1].tolist(), float(times)) for n, times in zip(patterns.T, uses, strict=True)), reverse=True)


class SequencePlan:
    """Where items go.  ``placements`` has a row per run of items of one length:
    length, first rank, number, first sequence (the run's items go to one each) and offset there."""

    def __init__(self, counts: dict[int, int], capacity: int, mix: PatternMix):
        self.capacity, self.n_sequences = capacity, 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
        self.has_open = np.zeros(capacity + 1, bool)
        self.left, self.placed = np.zeros(capacity + 1, np.int64), np.zeros(capacity + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        small = self.left[: capacity // SMALL_PART + 1].copy()
        self.left[: len(small)] = 0
        for pattern, times in mix:
            self._use_pattern(pattern, times)
        self.left[: len(small)] = small
        for length in np.flatnonzero(self.left)[::-1].tolist():
            self._place_best(length)
        self.placements = np.array(sorted(self.rows), np.int64).reshape(-1, 5)

    def _new_sequences(self, n: int) -> int:
        self.n_sequences += n
        return self.n_sequences - n

    def _leave_open(self, room: int, first: int, n: int) -> None:
        if room and n:
            self.open[room].append((first, n))
            self.has_open[room] = True

    def _put(self, length: int, n: int, first: int, offset: int) -> None:
        """The next ``n`` items of a length go to one sequence each."""
        self.rows.append((length, int(self.placed[length]), n, first, offset))
        self.placed[length] += n
        self.left[length] -= n

    def _use_pattern(self, pattern: list[int], times: int) -> None:
        """Fill new sequences with actual lengths: each the largest left of at most the rounded size,
        and the last of a sequence the largest left that still fits."""
        times = min(times, int(self.left.sum()))
        ranges = [(self._new_sequences(times), times, 0)]
        for place, size in enumerate(pattern, 1):
            filled = []
            for first, n, offset in ranges:
                limit = self.capacity - offset if place == len(pattern) else size
                while n:
                    length = limit - int((self.left[limit::-1] > 0).argmax())
                    if not self.left[length]:
                        filled.append((first, n, offset))
                        break
                    some = min(n, int(self.left[length]))
                    self._put(length, some, first, offset)
                    filled.append((first, some, offset + length))
                    first, n = first + some, n - some
            ranges = filled
        for first, n, offset in ranges:
            self._leave_open(self.capacity - offset, first, n)

    def _place_best(self, length: int) -> None:
        """Place what is left of a length, each item in the fullest sequence that has room for it."""
        while n := int(self.left[length]):
            room = length + int(self.has_open[length:].argmax())
            if not self.has_open[room]:
                room, needed = self.capacity, -(-n // (self.capacity // length))
                self._leave_open(room, self._new_sequences(needed), needed)
            first, sequences = self.open[room].pop()
            self.has_open[room] = bool(self.open[room])
            each = min(room // length, n)
            filled = min(sequences, n // each)
            for i in range(each):
                self._put(length, filled, first, self.capacity - room + i * length)
            self._leave_open(room - each * length, first, filled)
            self._leave_open(room, first + filled, sequences - filled)


def plan_sequences(counts: dict[int, int], capacity: int) -> SequencePlan:
    """The plan for ``counts`` items of each length from 1 to ``capacity``.

    Actual lengths fill a pattern better than rounded ones, so the full mix would open too
    many sequences.  Plans that use less of it are made too, and the shortest is kept.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    mix = rounded_mix(counts, capacity)
    plans = (SequencePlan(counts, capacity, [(p, int(share * times + 1e-6)) for p, times in mix]) for share in MIX_SHARES)
    return min(plans, key=lambda plan: plan.n_sequences)
