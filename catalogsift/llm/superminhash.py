"""Word shingling, SuperMinHash signatures (Ertl, 2017) and LSH banding."""

import numpy as np
import pyarrow as pa

from catalogsift.llm.arrays import (
    mix64,
    counts_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    split_words,
)

SIGNATURE_SIZE = 256
# Maximum probability that a pair exactly at the similarity threshold shares no band.
MISS_RATE = 1e-5

_UNSET = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


class ShingleSets:
    """The distinct ``width``-word shingles of each text; a shorter text is a single shingle.

    ``members`` holds the concatenated sets as dictionary-encoded shingle IDs.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        self._words = words = split_words(texts)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        bounds = counts_to_offsets(words.counts)
        starts = concat_ranges(bounds[:-1], counts)
        ends = np.repeat(bounds[1:], counts)
        rows = np.empty((len(starts), width), np.int32)
        for offset in range(width):
            codes = words.codes.take(starts + offset, mode="clip")
            rows[:, offset] = np.where(starts + offset < ends, codes + 1, 0)
        row_type = pa.binary(rows.itemsize * width)
        shingles = pa.Array.from_buffers(
            row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
        )
        shingle_ids = shingles.dictionary_encode().indices.to_numpy()
        self._spelling = np.empty((shingle_ids.max(initial=-1) + 1, width), np.int32)
        self._spelling[shingle_ids] = rows

        packed = np.sort(owners(counts) << 32 | shingle_ids)
        packed = packed[run_bounds(packed)[:-1]]
        self.members = packed & 0xFFFFFFFF
        self.sizes = np.bincount(packed >> 32, minlength=len(texts))
        self.offsets = counts_to_offsets(self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each member that is stable across tasks."""
        word_hashes = np.append(np.uint64(0), self._words.vocabulary_hashes())
        hashes = np.zeros(len(self._spelling), np.uint64)
        for word_codes in self._spelling.T:
            hashes = mix64(hashes + word_hashes[word_codes])
        return hashes[self.members]


def signatures(
    elements: np.ndarray, sizes: np.ndarray, size: int = SIGNATURE_SIZE
) -> np.ndarray:
    """Compute ``size`` minima per set; the fraction of equal slots estimates Jaccard similarity.

    Each element permutes the slots and draws a candidate between j and j + 1 for its j-th slot. It
    is thus unlikely to be the minimum in many slots, which lowers the variance. Round j is
    vectorized over all elements, and a set stops once all its slots are filled, since later
    candidates are larger.
    """
    minima = np.full((len(sizes), size), _UNSET)
    set_ids, is_active = owners(sizes), sizes > 0
    unshuffled = np.arange(size, dtype=np.min_scalar_type(size - 1))
    rows = np.zeros(len(elements), np.int64)
    for rank, seed in enumerate(mix64(np.arange(1, size + 1, dtype=np.uint64))):
        draws = mix64(elements ^ seed)
        offsets = (
            (draws >> _FRACTION_BITS) * (size - rank) >> 64 - _FRACTION_BITS
        ).view(np.int64)
        if rank == 0:
            slots = offsets
        else:
            if rank == 1:
                # Allocate permutations lazily: large sets finish in the first round and need none.
                rows, shuffles = np.arange(len(elements)) * size, np.tile(
                    unshuffled, len(elements)
                )
                shuffles[rows + slots] = 0
            swap_indices = rows + rank + offsets
            slots = shuffles[swap_indices]
            shuffles[swap_indices] = shuffles[rows + rank]
        candidates = draws & (1 << _FRACTION_BITS) - 1 | rank << _FRACTION_BITS
        np.minimum.at(minima.ravel(), set_ids * size + slots, candidates)

        still_active = minima[is_active].max(axis=1) == _UNSET
        if not still_active.any():
            break
        if not still_active.all():
            is_active[is_active.copy()] = still_active
            mask = is_active[set_ids]
            elements, set_ids, rows, slots = (
                v[mask] for v in (elements, set_ids, rows, slots)
            )
    return minima


def rows_per_band(threshold: float) -> int:
    """Return the largest band size that keeps the false negative rate within `MISS_RATE`."""
    band_sizes = range(1, SIGNATURE_SIZE + 1)
    valid = (
        r
        for r in band_sizes
        if (1 - threshold**r) ** (SIGNATURE_SIZE // r) <= MISS_RATE
    )
    return max(valid, default=1)


def band_buckets(minima: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each band of each signature to an LSH bucket."""
    n_bands = minima.shape[1] // band_size
    trimmed = minima[:, : n_bands * band_size]
    slot_hashes = mix64(trimmed + mix64(np.arange(trimmed.shape[1], dtype=np.uint64)))
    return (
        slot_hashes.reshape(len(minima), n_bands, band_size).sum(axis=2).view(np.int64)
    )
