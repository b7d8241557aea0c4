"""Parity sketches for pruning dissimilar sets (the bitmap filter of Sandes, Teodoro and Melo).

Each element flips one bit, so elements shared by two sets cancel out: the Hamming distance between
their bitmaps is at most the size of their symmetric difference. This is a guaranteed bound rather
than an estimate, so the filter has no false negatives.
"""

import numpy as np
import pyarrow as pa

from catalogsift.llm.arrays import from_buffers, counts_to_offsets, owners, to_buffers

BITS_PER_ELEMENT = 2


def build_sketches(hashes: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build a bitmap of power-of-two width for each set, given the sets' concatenated hashes."""
    widths = 1 << np.ceil(np.log2(np.maximum(BITS_PER_ELEMENT * sizes, 64))).astype(
        np.int64
    )
    offsets = counts_to_offsets(widths)
    set_ids = owners(sizes)
    bit_indices = offsets[set_ids] + (hashes.view(np.int64) & widths[set_ids] - 1)
    is_odd = np.bincount(bit_indices, minlength=offsets[-1]) % 2 == 1
    return from_buffers(np.packbits(is_odd), offsets // 8)


def fold_to_common_width(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """XOR-fold the sketches to the smallest width among them, as one row of 64-bit words each."""
    data, offsets = to_buffers(sketches)
    min_width = np.diff(offsets).min()
    # XOR-folding a bitmap gives the same result as building it at the narrower width.
    rows = data.view(np.uint64).reshape(-1, min_width // 8)
    return np.bitwise_xor.reduceat(rows, offsets[:-1] // min_width)


def symmetric_difference_lower_bounds(
    left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return pairwise lower bounds on symmetric difference size for `fold_to_common_width` rows."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_words, right_words in zip(left.T, right.T.copy()):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances
