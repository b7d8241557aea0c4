"""A fixed-size, Bloom-filter-style bitmap that approximates a trie of millions of literal keywords.

The hash of each keyword prefix sets one bit, and the hash of the full keyword sets several more. A
scan starts at every position in a value and continues while the bit for its prefix is set. Hash
collisions can extend a scan or add a false positive, but never cause a false negative.
"""

import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of bits that mark the end of a keyword.
END_BITS = 5

# 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Characters scanned per chunk. Keeps the arrays in the CPU cache.
_CHUNK_CHARS = 1 << 15


def build_prefix_bitmap(keywords_df: DataFrame, num_cells: int) -> np.ndarray:
    """Build a bitmap of ``num_cells`` 64-bit cells from a single column of non-null keywords.

    Each task builds a partial bitmap and Spark merges them, so no keywords reach the driver.
    """

    def build_partial_bitmap(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(num_cells, np.uint64)
        for batch in batches:
            scanner = _PrefixScanner(batch[0].to_pylist(), from_everywhere=False)
            while scanner.advance():
                end_bits = np.where(scanner.at_end(), _end_mask(scanner.hashes), 0)
                np.bitwise_or.at(
                    cells,
                    _cell_index(scanner.hashes, num_cells),
                    _bit_mask(scanner.hashes) | end_bits,
                )
                scanner.keep(~scanner.at_end())
        indices = np.flatnonzero(cells)
        yield pa.record_batch({"cell": indices, "bits": cells[indices].view(np.int64)})

    partial_df = keywords_df.mapInArrow(
        build_partial_bitmap, "cell bigint, bits bigint"
    )
    indices, bits = partial_df.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[indices.to_numpy()] = bits.to_numpy()
    return bitmap.view(np.uint64)


def find_candidate_substrings(value: Column | str, bitmap: np.ndarray) -> Column:
    """Return the distinct, non-empty substrings that match the bitmap; null for null input."""

    @F.arrow_udf("array<string>")
    def find_candidates(values: pa.Array) -> pa.Array:
        texts = values.fill_null("").to_pylist()
        chunk_ids = np.cumsum(list(map(len, texts))) // _CHUNK_CHARS
        bounds = pairwise([*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)])
        candidates = [
            matches for lo, hi in bounds for matches in _search(texts[lo:hi], bitmap)
        ]
        return pa.array(candidates, pa.list_(pa.string()), mask=values.is_null())

    return find_candidates(value)


def _search(texts: list[str], bitmap: np.ndarray) -> list[set[str]]:
    candidates: list[set[str]] = [set() for _ in texts]
    scanner = _PrefixScanner(texts, from_everywhere=True)
    while scanner.advance():
        unset_bits = ~bitmap[_cell_index(scanner.hashes, len(bitmap))]
        is_prefix = unset_bits & _bit_mask(scanner.hashes) == 0
        # Check the first end bit on its own, since it rules out most scans.
        prefiltered = np.flatnonzero(
            is_prefix & (unset_bits & _bit_mask(scanner.hashes, 1) == 0)
        )
        matched = prefiltered[
            unset_bits[prefiltered] & _end_mask(scanner.hashes[prefiltered]) == 0
        ]
        for text_index, substring in scanner.passed(matched):
            candidates[text_index].add(substring)
        scanner.keep(is_prefix & ~scanner.at_end())
    return candidates


class _PrefixScanner:
    """Vectorized scans that advance through texts in lockstep, tracking their prefix ``hashes``."""

    def __init__(self, texts: list[str], from_everywhere: bool) -> None:
        lengths = np.array(list(map(len, texts)), np.int64)
        self._text = "".join(texts)
        self._ends = np.cumsum(lengths)
        self._steps = 0
        self._points = np.frombuffer(self._text.encode("utf-32-le"), np.uint32)
        self._is_end = np.zeros(len(self._text) + 1, bool)
        self._is_end[self._ends] = True
        start_offsets = (self._ends - lengths)[lengths > 0]
        self._places = np.arange(len(self._text)) if from_everywhere else start_offsets
        self.hashes = np.full(len(self._places), _MULTIPLIER)

    def advance(self) -> bool:
        """Advance each scan by one character and return whether any scans were still active."""
        mixed = (self.hashes + self._points[self._places]) * _MULTIPLIER
        self.hashes = mixed ^ mixed >> 32
        self._places += 1
        self._steps += 1
        return len(mixed) > 0

    def at_end(self) -> np.ndarray:
        """Return a mask of the scans that have consumed the last character of their text."""
        return self._is_end[self._places]

    def keep(self, mask: np.ndarray) -> None:
        """Keep the scans selected by ``mask`` and drop the rest."""
        indices = np.flatnonzero(mask)
        self._places, self.hashes = self._places[indices], self.hashes[indices]

    def passed(self, indices: np.ndarray) -> Iterator[tuple[int, str]]:
        """Return the text index and consumed substring for each selected scan."""
        end_offsets = self._places[indices]
        substrings = (
            self._text[end - self._steps : end] for end in end_offsets.tolist()
        )
        return zip(self._ends.searchsorted(end_offsets).tolist(), substrings)


def _cell_index(hashes: np.ndarray, num_cells: int) -> np.ndarray:
    return ((hashes >> 36) * num_cells >> 28).view(np.int64)


def _bit_mask(hashes: np.ndarray, probe: int = 0) -> np.ndarray:
    return 1 << (hashes >> 6 * probe & 63)


def _end_mask(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [_bit_mask(hashes, probe + 1) for probe in range(END_BITS)]
    )
