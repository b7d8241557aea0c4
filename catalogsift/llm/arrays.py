"""NumPy and Arrow helpers for vectorised text processing."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, encoded as indices into a shared vocabulary."""

    codes: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Null text yields no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    tokens = lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    row_ids = owners(pc.list_value_length(lists).to_numpy())[
        is_word.to_numpy(zero_copy_only=False)
    ]
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.bincount(row_ids, minlength=len(texts))
    return TokenizedTexts(encoded.indices.to_numpy(), counts, encoded.dictionary)


def split_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Split batches so each has at most ``max_bytes`` of ``text``, excluding its last row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(counts_to_offsets(lengths)[:-1] // max_bytes)
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Regroup rows into batches of roughly ``target_bytes`` each."""
    pending = []
    for batch in batches:
        step = max(len(batch) * target_bytes // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), step):
            pending.append(batch.slice(start, step))
            if 2 * sum(part.nbytes for part in pending) >= target_bytes:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Release unused memory to the OS, since a reused worker would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(batches: Batches) -> Batches:
    """Yield a task's output batches, then call `release_memory`."""
    yield from batches
    release_memory()


def to_buffers(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by slicing ``data`` at the given element offsets."""
    bounds = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(bounds),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
