"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2005), within one task."""

import numpy as np

from catalogsift.llm.arrays import counts_to_offsets, owners, run_bounds

_BUCKETS_PER_BATCH = 8192


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by q-gram, and each points to its bucket. Suffixes in a bucket match
    up to some offset, so the bucket pointers at that offset serve as the next sort key. Pointers
    are updated immediately, which speeds up later refinements.
    """
    size = len(data)
    bits = (size + 8).bit_length()
    q = (63 - bits) // 8
    order = np.arange(size)
    # Sentinel pointers past the end sort a suffix before longer ones that have it as a prefix.
    pointers = np.concatenate([np.empty(size, np.int64), np.arange(q)[::-1]])

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort ``order[slots]`` by key and return the slots and sizes of buckets still tied."""
        packed = np.sort(keys << bits | order[slots])
        order[slots] = suffixes = packed & ((1 << bits) - 1)
        bounds = run_bounds(packed >> bits)
        sizes = np.diff(bounds)
        pointers[suffixes] = np.repeat(slots[bounds[1:] - 1] + q, sizes)
        return slots[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]

    def refine_buckets(slots: np.ndarray, sizes: np.ndarray, offset: int) -> None:
        if len(slots) and offset < depth:
            keys = owners(sizes) << bits | pointers[order[slots] + offset]
            refine_buckets(*split_buckets(slots, keys), offset + q)

    tied, sizes = split_buckets(
        np.arange(size), (eight_grams(data) >> 64 - 8 * q).view(np.int64)
    )
    starts = counts_to_offsets(sizes)
    step = min(_BUCKETS_PER_BATCH, 1 << 63 - 2 * bits)
    for first in range(0, len(sizes), step):
        last = min(first + step, len(sizes))
        refine_buckets(tied[starts[first] : starts[last]], sizes[first:last], q)
    return order


def equal_prefix_bounds(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return the `run_bounds` of sorted suffixes sharing a prefix of ``length`` (>= 8) bytes."""
    grams = eight_grams(data)
    candidates = np.arange(1, len(suffixes))
    for offset in [*range(0, length - 8, 8), length - 8]:
        is_match = (
            grams[suffixes[candidates] + offset]
            == grams[suffixes[candidates - 1] + offset]
        )
        candidates = candidates[is_match]
    return np.delete(np.arange(len(suffixes) + 1), candidates)


def eight_grams(data: np.ndarray) -> np.ndarray:
    """Pack the eight bytes at each position, zero-padded, into an order-preserving integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
