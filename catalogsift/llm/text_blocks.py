"""Split blocks of texts into segments that can be suffix-sorted independently.

A window is a fixed-length byte range of a text. Its anchor is its minimizer (Roberts et al., 2004),
the minimum hash of its shorter substrings. Equal windows have equal anchors, and adjacent windows
usually do too, so a run of them is shuffled as one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from catalogsift.llm.arrays import (
    Batches,
    from_buffers,
    mix64,
    counts_to_offsets,
    split_batches,
    concat_ranges,
    run_bounds,
    to_buffers,
)
from catalogsift.llm.suffix_array import eight_grams

BLOCK_SCHEMA = "doc_ids array<long>, sizes array<long>, n_bytes long, data binary"

# A run of ``windows`` consecutive windows at block offset ``start``, within document ``doc_id``.
SEGMENT = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("windows", "<i4")])
# Whether a run of windows occurs in an earlier document: always if ``like`` is SEEN, otherwise
# inherited from the windows at offset ``like``.
VERDICT = np.dtype([("start", "<i4"), ("windows", "<i4"), ("like", "<i4")])
SEEN = -1

_MAX_WINDOWS = 32
_WINDOWS_PER_BATCH = 1 << 15


def pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Pack whole texts into `BLOCK_SCHEMA` rows of about ``block_bytes`` uncompressed bytes."""
    for batch in split_batches(batches, block_bytes):
        data, offsets = to_buffers(batch["text"])
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "sizes": [np.diff(offsets)],
                "n_bytes": [len(data)],
                "data": [zstandard.compress(data)],
            }
        )


def build_verdicts(segments: np.ndarray, ref_starts: np.ndarray | int) -> np.ndarray:
    """Build a `VERDICT` record for each segment."""
    verdicts = np.empty(len(segments), VERDICT)
    verdicts["start"], verdicts["windows"] = segments["start"], segments["windows"]
    verdicts["like"] = ref_starts
    return verdicts


def split_segments(
    segments: np.ndarray, max_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into parts of at most ``max_windows``; also return the count per segment."""
    counts = -(-segments["windows"] // max_windows)
    parts = np.repeat(segments, counts)
    offsets = concat_ranges(0, counts) * max_windows
    parts["start"] += offsets
    parts["windows"] = np.minimum(parts["windows"] - offsets, max_windows)
    return parts, counts


class Block:
    """A `BLOCK_SCHEMA` row viewed as sliding windows of ``length`` bytes."""

    def __init__(self, row: pa.Table, length: int) -> None:
        self.length = length
        self.doc_ids = row["doc_ids"][0].values
        self.offsets = counts_to_offsets(row["sizes"][0].values.to_numpy())
        # Pad the buffer so that every segment can be read at the maximum segment width.
        padded = zstandard.decompress(row["data"][0].as_py()) + bytes(
            _MAX_WINDOWS + length
        )
        self._padded = np.frombuffer(padded, np.uint8)
        self.data = self._padded[: self.offsets[-1]]

    def segments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return segments that cover each window of each text exactly once, and their anchors."""
        runs = [
            (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),),
            *self._anchor_runs(),
        ]
        starts, windows, anchors = map(np.concatenate, zip(*runs))
        doc_idx = np.searchsorted(self.offsets, starts, "right") - 1
        segments = np.empty(len(starts), SEGMENT)
        segments["doc_id"] = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            doc_idx
        ]
        segments["start"], segments["windows"] = starts, windows
        in_bounds = starts + self.length <= self.offsets[doc_idx + 1]
        parts, counts = split_segments(segments[in_bounds], _MAX_WINDOWS)
        return parts, mix64(np.repeat(anchors[in_bounds], counts))

    def content(self, segments: np.ndarray) -> pa.Array:
        """Return the bytes covered by each segment's windows."""
        sizes = segments["windows"] + self.length - 1
        width = sizes.max(initial=1)
        rows = sliding_window_view(self._padded, width)[segments["start"]]
        return from_buffers(
            rows[np.arange(width) < sizes[:, None]], counts_to_offsets(sizes)
        )

    def window_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hash the full content of each window."""
        hashes = np.zeros(len(starts), np.uint64)
        grams = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        for offset in [*range(0, self.length - 8, 8), self.length - 8]:
            hashes = mix64(hashes + grams[starts + offset])
        return hashes

    def collapse(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate segments; return indices of the earliest copies and verdicts for the rest."""
        codes = self.content(segments).dictionary_encode().indices.to_numpy()
        order = np.lexsort([segments["doc_id"], codes])
        canonical_idx = order[run_bounds(codes[order])[:-1]]
        canonical = segments[canonical_idx[codes]]
        ref_starts = np.where(
            canonical["doc_id"] < segments["doc_id"], SEEN, canonical["start"]
        )
        return canonical_idx, np.delete(
            build_verdicts(segments, ref_starts), canonical_idx
        )

    def without_seen(self, verdicts: np.ndarray) -> pa.Table:
        """Return each text's duplicate byte ranges as ``spans`` and its other bytes as ``kept``."""
        is_seen = np.zeros(len(self.data), bool)
        direct = verdicts[verdicts["like"] == SEEN]
        linked = verdicts[verdicts["like"] != SEEN]
        is_seen[concat_ranges(direct["start"], direct["windows"])] = True
        copies, refs = (
            concat_ranges(linked[key], linked["windows"]) for key in ("start", "like")
        )
        # Propagate twice: windows of a canonical segment may themselves reference other windows.
        for _ in range(2):
            is_seen[copies] = is_seen[refs]

        edges = np.flatnonzero(np.diff(is_seen, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.length - 1
        doc_idx = np.searchsorted(self.offsets, starts, "right") - 1
        is_split = np.ones(len(starts) + 1, bool)
        is_split[1:-1] = (starts[1:] > ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
        starts = starts[is_split[:-1]]
        ends = ends[is_split[1:]]
        doc_idx = doc_idx[is_split[:-1]]

        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        span_offsets = np.searchsorted(doc_idx, np.arange(len(self.offsets)))
        relative_bounds = [starts - self.offsets[doc_idx], ends - self.offsets[doc_idx]]
        spans = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
        kept_offsets = self.offsets - counts_to_offsets(ends - starts)[span_offsets]
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "spans": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": from_buffers(self.data[keep_mask], kept_offsets),
            }
        )

    def _anchor_runs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield starts, sizes and anchors of runs that lie within one text or cross its end."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = is_boundary[
            np.maximum(self.offsets - self.length + 1, 0)
        ] = True
        for offset in range(0, len(self.data) - self.length + 1, _WINDOWS_PER_BATCH):
            end = offset + _WINDOWS_PER_BATCH + self.length - 1
            anchors = _select_anchors(self.data[offset:end], self.length)
            is_start = np.append(True, anchors[1:] != anchors[:-1])
            starts = np.flatnonzero(
                is_start | is_boundary[offset : offset + len(anchors)]
            )
            yield starts + offset, np.diff(starts, append=len(anchors)), anchors[starts]


def _select_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Compute each window's minimizer over substrings of about half the window length."""
    width = max(length // 16, 1) * 8
    grams = eight_grams(data)
    hashes = np.zeros(len(data) - width + 1, np.uint64)
    for offset in range(0, width, 8):
        hashes = mix64(hashes + grams[offset : offset + len(hashes)])
    n_covered, n_substrings = 1, length - width + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes
