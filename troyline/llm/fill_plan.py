"""Plan sequence packing using only a histogram of chunk lengths.

Runtime depends on the sequence capacity rather than the number of chunks, because each packing pattern is repeated
as many times as its scarcest length allows.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``sequences`` sequences, each containing ``lengths[n]`` chunks of length ``n``."""

    lengths: Counter
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack ``counts[n]`` chunks of each length ``n``, using exact fits first, then best fit."""
    sum_index = SumIndex(counts, capacity)
    patterns = []
    residual = {}
    while longest := sum_index.longest(capacity, Counter()):
        if lengths := _fill_exactly(sum_index, longest, capacity):
            n_sequences = min(
                int(sum_index.counts[length]) // count
                for length, count in lengths.items()
            )
            patterns.append(PackingPattern(lengths, n_sequences))
        else:
            lengths, n_sequences = Counter([longest]), int(sum_index.counts[longest])
            residual[longest] = n_sequences
        for length, count in lengths.items():
            sum_index.take(length, count * n_sequences)
    return patterns + pack_best_fit_decreasing(residual, capacity)


class SumIndex:
    """Remaining chunk counts, with lookup tables counting the ways to form each sum from one, two or three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self.singles = (self.counts > 0).astype(np.int64)
        self.pairs = np.convolve(self.singles, self.singles)[: capacity + 1]
        self.triples = np.convolve(self.pairs, self.singles)[: capacity + 1]

    def take(self, length: int, n_chunks: int) -> None:
        """Consume ``n_chunks`` chunks of ``length``. If none remain, remove that length's sums from the tables."""
        self.counts[length] -= n_chunks
        if self.counts[length] == 0:
            self.singles[length] = 0
            one_hot = np.arange(len(self.counts)) == length
            self.pairs -= _shift_table(2 * self.singles + one_hot, length)
            self.triples -= _shift_table(
                3 * self.pairs + _shift_table(3 * self.singles + one_hot, length),
                length,
            )

    def longest(self, max_length: int, used: Counter) -> int:
        """Return the largest available length up to ``max_length``, excluding ``used`` chunks, or 0 if none fits."""
        candidates = np.flatnonzero(self.counts[: max_length + 1])[::-1]
        return next(
            (
                int(length)
                for length in candidates
                if self.counts[length] > used[length]
            ),
            0,
        )

    def complement(self, gap: int, used: Counter) -> Counter | None:
        """Return ``used`` plus one to three chunks whose lengths sum to ``gap``, or None if there is no match.

        Prefers fewer chunks of similar length, which saves short chunks for the gaps that need them.
        """
        tables = (self.singles, self.pairs, self.triples)

        def search(
            target: int, n_chunks: int, min_length: int, selected: Counter
        ) -> Counter | None:
            if n_chunks == 1:
                return (
                    selected + Counter([target])
                    if self.counts[target] > selected[target]
                    else None
                )
            lengths = np.arange(target // n_chunks, min_length - 1, -1)
            for length in map(
                int,
                lengths[
                    self.singles[lengths] * tables[n_chunks - 2][target - lengths] > 0
                ],
            ):
                is_available = self.counts[length] > selected[length]
                if is_available and (
                    result := search(
                        target - length,
                        n_chunks - 1,
                        length,
                        selected + Counter([length]),
                    )
                ):
                    return result
            return None

        results = (
            search(gap, n_chunks, 1, used)
            for n_chunks, table in enumerate(tables, 1)
            if table[gap]
        )
        return next(filter(None, results), None)


def _shift_table(table: np.ndarray, offset: int) -> np.ndarray:
    return np.concatenate([np.zeros(offset, table.dtype), table[:-offset]])


def _fill_exactly(
    sum_index: SumIndex, first_length: int, capacity: int
) -> Counter | None:
    """Find chunk lengths that exactly fill a sequence starting with ``first_length``, or return None.

    While no complement fills the remaining gap, greedily add the longest chunk that fits.
    """
    used = Counter([first_length])
    gap = capacity - first_length
    while gap:
        if exact_fit := sum_index.complement(gap, used):
            return exact_fit
        if not (length := sum_index.longest(gap, used)):
            return None
        used[length] += 1
        gap -= length
    return used


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack by best-fit decreasing: assign each chunk, longest first, to the fullest sequence that can hold it."""
    groups: list[tuple[int, PackingPattern]] = []

    def add_group(free_space: int, lengths: Counter, n_sequences: int) -> None:
        if n_sequences and lengths:
            insort(
                groups,
                (free_space, PackingPattern(lengths, n_sequences)),
                key=lambda group: group[0],
            )

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            idx = bisect_left(groups, length, key=lambda group: group[0])
            free_space, (lengths, n_sequences) = (
                groups.pop(idx)
                if idx < len(groups)
                else (capacity, (Counter(), remaining))
            )
            chunks_per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // chunks_per_sequence)
            add_group(
                free_space - chunks_per_sequence * length,
                lengths + Counter({length: chunks_per_sequence}),
                n_filled,
            )
            add_group(free_space, lengths, n_sequences - n_filled)
            remaining -= chunks_per_sequence * n_filled
    return [pattern for _, pattern in groups]
