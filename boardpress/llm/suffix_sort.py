"""Suffix array construction using mergesort with logarithmic-time comparisons.

Polynomial prefix hashes of a buffer give the hash of any substring in constant time. A binary
search over them finds the longest common prefix (LCP) of two suffixes, and the next byte determines
their order. The comparisons in each step are vectorised.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from boardpress.llm.tasks import expand_counts, find_run_starts

# Comparisons per batch, chosen so the working arrays fit in the CPU cache.
_BATCH_SIZE = 1 << 14


class Suffixes:
    """Suffixes of ``data`` beginning at ``starts``, each truncated to the corresponding entry of ``lengths``."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, base: int
    ):
        self.starts, self.lengths = starts, lengths
        self.longest = int(lengths.max(initial=1))
        self.data = np.concatenate([data, np.zeros(self.longest + 1, np.uint8)])
        weights = np.full(len(data) + 1, base, np.uint64)
        np.cumprod(weights, out=weights)
        self._weights = weights[starts]
        weights[1:] *= data
        self._prefixes = np.cumsum(weights, out=weights)

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair of suffixes by comparing hashes."""
        a, b = self.starts[left], self.starts[right]
        limit = np.minimum(self.lengths[left], self.lengths[right])
        # Scale each side by the other's positional weight to avoid modular inverses.
        scale_a, scale_b = self._weights[right], self._weights[left]
        hash_diff = self._prefixes[a] * scale_a - self._prefixes[b] * scale_b
        # Most pairs match up to the length limit and can skip the binary search.
        lcp = limit
        mismatched = np.flatnonzero(
            self._prefixes[a + limit] * scale_a - self._prefixes[b + limit] * scale_b
            != hash_diff
        )
        a, b, limit, scale_a, scale_b, hash_diff = (
            values[mismatched] for values in (a, b, limit, scale_a, scale_b, hash_diff)
        )
        match_length = np.zeros(len(a), np.int64)
        for bit in reversed(range(self.longest.bit_length())):
            candidate = np.minimum(match_length + (1 << bit), limit)
            is_match = (
                self._prefixes[a + candidate] * scale_a
                - self._prefixes[b + candidate] * scale_b
                == hash_diff
            )
            np.maximum(match_length, candidate * is_match, out=match_length)
        lcp[mismatched] = match_length
        return lcp

    def true_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each pair of suffixes by comparing bytes."""
        windows = sliding_window_view(self.data, self.longest + 1)
        is_mismatch = windows[self.starts[left]] != windows[self.starts[right]]
        is_mismatch[:, -1] = True
        return np.minimum(
            is_mismatch.argmax(axis=1),
            np.minimum(self.lengths[left], self.lengths[right]),
        )

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray | None = None
    ) -> np.ndarray:
        """Check whether each left suffix is less than or equal to the corresponding right suffix."""
        if lcp is None:
            lcp = _apply_in_batches(self.common_extension, left, right)
        is_smaller = (
            self.data[self.starts[left] + lcp] < self.data[self.starts[right] + lcp]
        )
        return (lcp == self.lengths[left]) | (is_smaller & (lcp < self.lengths[right]))


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    bases: Iterable[int] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort suffixes within each run of equal ``buckets`` values.

    Returns the suffix array, as indices into ``starts``, and each entry's LCP length with the previous
    entry in its bucket. The result is exact: adjacent entries are verified byte by byte, and if a hash
    collision caused an incorrect order, the sort is retried with the next value in ``bases``.
    """
    bucket_starts = find_run_starts(buckets)
    successors = np.delete(np.arange(len(starts)), bucket_starts)
    for base in bases or (
        int(np.random.PCG64(seed).random_raw()) | 1 for seed in itertools.count()
    ):
        suffixes = Suffixes(data, starts, lengths, base)
        order = _mergesort(
            suffixes, bucket_starts, np.diff(bucket_starts, append=len(starts))
        )
        left = order[successors - 1]
        right = order[successors]
        exact_lcp = _apply_in_batches(suffixes.true_extension, left, right)
        if suffixes.in_order(left, right, exact_lcp).all():
            lcp = np.zeros(len(starts), np.int64)
            lcp[successors] = exact_lcp
            return order, lcp
    raise ValueError("Hashes collided under every base.")


def _apply_in_batches(func, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    result = np.empty(len(left), np.int64)
    for i in range(0, len(left), _BATCH_SIZE):
        result[i : i + _BATCH_SIZE] = func(
            left[i : i + _BATCH_SIZE], right[i : i + _BATCH_SIZE]
        )
    return result


def _mergesort(
    suffixes: Suffixes, bucket_starts: np.ndarray, bucket_sizes: np.ndarray
) -> np.ndarray:
    """Run a bottom-up mergesort on all buckets at once, skipping pairs of runs that are already in order."""
    order = np.arange(len(suffixes.starts))
    width = 1
    while (is_unsorted := bucket_sizes > width).any():
        bucket_starts = bucket_starts[is_unsorted]
        bucket_sizes = bucket_sizes[is_unsorted]
        bucket, pair = expand_counts((bucket_sizes + width - 1) // (2 * width))
        middle = bucket_starts[bucket] + (2 * pair + 1) * width
        end = np.minimum(middle + width, (bucket_starts + bucket_sizes)[bucket])
        needs_merge = ~suffixes.in_order(order[middle - 1], order[middle])
        _merge(suffixes, order, middle[needs_merge], end[needs_merge], width)
        width *= 2
    return order


def _merge(
    suffixes: Suffixes,
    order: np.ndarray,
    middle: np.ndarray,
    end: np.ndarray,
    width: int,
) -> None:
    """Merge each run ``[middle - width, middle)`` of ``order`` with the overlapping run ``[middle, end)``."""
    run, rank = expand_counts(end - middle)
    left_start = middle[run] - width
    right_suffixes = order[middle[run] + rank]
    # Binary search for the number of left-run suffixes that precede each right-run suffix.
    n_preceding = np.zeros(len(run), np.int64)
    step = width // 2
    while step:
        n_preceding += step * suffixes.in_order(
            order[left_start + n_preceding + step - 1], right_suffixes
        )
        step //= 2
    unresolved = np.flatnonzero((n_preceding == width - 1) & (rank > 0))
    n_preceding[unresolved] += suffixes.in_order(
        order[left_start[unresolved] + width - 1], right_suffixes[unresolved]
    )

    # Hash collisions can make comparisons inconsistent, but destination indices must still be unique.
    destinations = np.maximum.accumulate(left_start + n_preceding) + rank
    run, offset = expand_counts(end - middle + width)
    slots = middle[run] - width + offset
    is_occupied = np.zeros(len(order), bool)
    is_occupied[destinations] = True
    order[slots[~is_occupied[slots]]] = order[slots[offset < width]]
    order[destinations] = right_suffixes
