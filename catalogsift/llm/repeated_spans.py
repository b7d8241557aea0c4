"""Cross-document substring deduplication using a sharded suffix array.

A global suffix array would shuffle many times the corpus size. Instead, windows are partitioned by
anchor (see `text_blocks`) to co-locate identical windows, in three passes over stored blocks:

1. Count anchors. A window whose anchor occurs only once is unique and is not shuffled.
2. Shuffle the remaining segments to their shards. Each shard sorts its suffixes by bucket-pointer
   refinement, which makes identical windows adjacent and identifies the first document for each.
3. Shuffle the results (verdicts) back to their blocks and remove the duplicate bytes.

Hashes are only used for partitioning; duplicates are identified by comparing bytes. Each block
deduplicates its segments before the shuffle, and the windows of a hot anchor are partitioned
individually by a hash of their full content.

Segments overlap, so they can total several times the size of the text, and payloads compress less
as the shard count grows. The shuffle therefore runs in waves, each covering a subset of anchors.
Only a wave's verdicts are persisted, and its shuffle data is cleaned up before the next wave.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from catalogsift.llm.arrays import (
    Batches,
    from_buffers,
    coalesce_batches,
    counts_to_offsets,
    owners,
    concat_ranges,
    run_bounds,
    to_buffers,
)
from catalogsift.llm.columns import text_or_empty
from catalogsift.llm.suffix_array import equal_prefix_bounds, sort_suffixes
from catalogsift.llm.text_blocks import (
    BLOCK_SCHEMA,
    SEEN,
    SEGMENT,
    VERDICT,
    Block,
    pack_blocks,
    split_segments,
    build_verdicts,
)
from catalogsift.sources.workspace import stash_folder, create_shuffle_cleanup_session

_ANCHOR_COUNT = np.dtype([("anchor", "<u4"), ("count", "u1")])
_SEGMENTS_AT_ONCE = 100_000
# Uncompressed size of one wave's segments, as a fraction of the total text size.
_WAVE_SHARE = 0.6
_BLOCKS = f"{BLOCK_SCHEMA}, block long"
_ANSWERS = "shard long, block long, crowded boolean, anchors binary"
_VERDICTS = "block long, verdicts binary"
_RESULT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_PARCELS = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "n_segments": pa.int64(),
        "parcel": pa.binary(),
    }
)


def remove_repeated_spans(
    documents: DataFrame,
    length: int = 50,
    *,
    shard_bytes: int = 2 << 20,
    crowd: int = 16_384,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` inclusive, ``end``
    exclusive) and the ``kept`` bytes. Texts are processed as UTF-8 bytes, so a span may split a
    character. Matches are found in the original input, not in the text left after removal. There
    is one shard per ``shard_bytes`` of text, and an anchor is treated as a hot key above ``crowd``
    occurrences; neither setting affects the result.

    A null text is treated as empty. Returns one row per input row. Rows with the same id are not
    deduplicated against each other, and a null id sorts last. Other columns are ignored, and empty
    input produces no rows. Texts are never truncated, so each must fit in the memory of one task.
    """
    if length < 8:
        raise ValueError("repeated strings must have at least 8 bytes")
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    packed = texts.mapInArrow(
        lambda batches: pack_blocks(batches, 2 * shard_bytes), BLOCK_SCHEMA
    )
    blocks_path = stash_folder(
        packed.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )
    spark = documents.sparkSession
    cleanup_session = create_shuffle_cleanup_session(documents.sparkSession)
    blocks = cleanup_session.read.schema(_BLOCKS).parquet(blocks_path)
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    steps = _DeduplicationSteps(length, total // shard_bytes + 1, shard_bytes, crowd)

    counts = blocks.mapInArrow(
        steps.count_anchors, "shard long, block long, counts binary"
    )
    anchors_path = stash_folder(
        _apply_by_shard(counts, steps.find_shared_anchors, _ANSWERS), "anchors"
    )
    shared_anchors = cleanup_session.read.schema(_ANSWERS).parquet(anchors_path)
    n_waves = min(_estimate_num_waves(shared_anchors, length, total), steps.n_shards)

    def run_wave(wave: int) -> str:
        anchors = shared_anchors.where(F.col("shard") % n_waves == wave)
        payloads = _apply_by_block(
            blocks, anchors, steps.send_segments, from_arrow_schema(_PARCELS)
        )
        return stash_folder(
            _apply_by_shard(payloads, steps.judge_segments, _VERDICTS), "verdicts"
        )

    verdicts = spark.read.schema(_VERDICTS).parquet(*map(run_wave, range(n_waves)))
    return _apply_by_block(
        spark.read.schema(_BLOCKS).parquet(blocks_path), verdicts, steps.cut, _RESULT
    )


def _estimate_num_waves(shared_anchors: DataFrame, length: int, total: int) -> int:
    """Estimate the wave count, assuming each block emits one average segment per shared anchor."""
    anchor_bytes = shared_anchors.agg(F.sum(F.octet_length("anchors"))).first()[0] or 0
    shuffle_bytes = (
        anchor_bytes
        // np.dtype(np.int64).itemsize
        * (SEGMENT.itemsize + length + length // 4)
    )
    return int(shuffle_bytes / (_WAVE_SHARE * max(total, 1))) + 1


def _apply_by_block(
    blocks: DataFrame, messages: DataFrame, step: Callable, schema: StructType | str
) -> DataFrame:
    cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(lambda block, received: step(block, received), schema)


def _apply_by_shard(
    messages: DataFrame, step: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    # Spark streams a group only to a plain function with these type hints.
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return step(batches)

    return messages.groupBy("shard").applyInArrow(apply, schema)


@dataclass(frozen=True)
class _DeduplicationSteps:
    """Executor-side Arrow functions for each deduplication pass."""

    length: int
    n_shards: int
    shard_bytes: int
    crowd: int

    def count_anchors(self, batches: Batches) -> Batches:
        """Emit each block's anchor counts, capped at 255 and grouped by shard."""
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            keys = np.sort(self._addresses(Block(row, self.length).segments()[1]))
            bounds = run_bounds(keys)
            distinct_keys = keys[bounds[:-1]]
            counts = np.empty(len(distinct_keys), _ANCHOR_COUNT)
            counts["anchor"], counts["count"] = distinct_keys, np.minimum(
                np.diff(bounds), 255
            )
            shards, payloads = _pack_by_receiver(distinct_keys >> 32, counts)
            block_ids = pa.repeat(row["block"][0], len(shards))
            yield pa.record_batch(
                {"shard": shards, "block": block_ids, "counts": payloads}
            )

    def find_shared_anchors(self, batches: Batches) -> Batches:
        """Emit each block's recurring anchors. Hot anchors are emitted without being buffered."""

        def build_batch(mask: np.ndarray, is_hot: bool) -> pa.RecordBatch:
            keys = shard << 32 | buffered["anchor"][mask].astype(np.int64)
            receivers, payloads = _pack_by_receiver(block_ids[mask], keys)
            shards, flags = (
                pa.repeat(value, len(receivers)) for value in (shard, is_hot)
            )
            return pa.record_batch(
                {
                    "shard": shards,
                    "block": receivers,
                    "crowded": flags,
                    "anchors": payloads,
                }
            )

        buffered, block_ids = np.empty(0, _ANCHOR_COUNT), np.empty(0, np.int64)
        hot_anchors = np.empty(0, np.uint32)
        counts = np.empty(0)
        for batch in coalesce_batches(batches, self.shard_bytes):
            shard = batch["shard"][0].as_py()
            data, offsets = to_buffers(batch["counts"])
            sizes = np.diff(offsets) // _ANCHOR_COUNT.itemsize
            buffered = np.append(buffered, data.view(_ANCHOR_COUNT))
            block_ids = np.append(
                block_ids, np.repeat(batch["block"].to_numpy(), sizes)
            )
            codes = (
                pa.array(buffered["anchor"].copy())
                .dictionary_encode()
                .indices.to_numpy()
            )
            counts = np.bincount(codes, buffered["count"])[codes]
            is_hot = (counts > self.crowd) | np.isin(buffered["anchor"], hot_anchors)
            hot_anchors = np.union1d(hot_anchors, buffered["anchor"][is_hot])
            yield build_batch(is_hot, True)
            buffered, block_ids, counts = (
                buffered[~is_hot],
                block_ids[~is_hot],
                counts[~is_hot],
            )
        yield build_batch(counts > 1, False)

    def send_segments(self, row: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Pack a block's segments with recurring anchors into per-shard payloads.

        A payload with no segments holds the verdicts for segments deduplicated within the block.
        """
        block = Block(row, self.length)
        block_id = row["block"][0].as_py()
        all_segments, anchors = block.segments()
        keys = self._addresses(anchors)
        shared_indices = np.flatnonzero(_is_in(keys, shared_anchors))
        is_hot = _is_in(keys, shared_anchors.filter(shared_anchors["crowded"]))
        rows = []
        for start in range(0, len(shared_indices), _SEGMENTS_AT_ONCE):
            chunk = shared_indices[start : start + _SEGMENTS_AT_ONCE]
            representatives, verdicts = block.collapse(all_segments[chunk])
            chunk = chunk[representatives]
            unsplit = chunk[~is_hot[chunk]]
            hot_windows = split_segments(all_segments[chunk[is_hot[chunk]]], 1)[0]
            representatives, window_verdicts = block.collapse(hot_windows)
            hot_windows = hot_windows[representatives]
            content_keys = self._addresses(block.window_hashes(hot_windows["start"]))
            shards = np.append(keys[unsplit], content_keys) >> 32
            rows += _pack_segments(
                block, np.append(all_segments[unsplit], hot_windows), shards
            )
            rows.append((shards[-1], 0, np.append(verdicts, window_verdicts).tobytes()))
        payloads = [
            dict(zip(_PARCELS.names, (shard, block_id, *rest))) for shard, *rest in rows
        ]
        return pa.Table.from_pylist(payloads, _PARCELS)

    def judge_segments(self, batches: Batches) -> Batches:
        """Emit per-block verdicts marking the windows that occur in an earlier document.

        The shard is processed in batches, retaining only segments with a window not yet marked as
        a duplicate, so it never holds all copies of a text in memory.
        """
        segments = np.empty(0, SEGMENT)
        block_ids = np.empty(0, np.int64)
        contents = pa.array([], pa.binary())
        for batch in coalesce_batches(batches, self.shard_bytes):
            passthrough = batch.filter(pc.equal(batch["n_segments"], 0))
            yield pa.record_batch(
                {"block": passthrough["block"], "verdicts": passthrough["parcel"]}
            )
            new_segments, new_contents = _unpack_segments(batch, self.length)
            segments = np.append(segments, new_segments)
            contents = pa.concat_arrays([contents, new_contents])
            block_ids = np.append(
                block_ids, np.repeat(batch["block"], batch["n_segments"])
            )

            segment_ids = owners(segments["windows"])
            is_duplicate = (
                self._first_documents(segments, contents)
                < segments["doc_id"][segment_ids]
            )
            duplicates = np.flatnonzero(is_duplicate)
            bounds = run_bounds(
                duplicates - np.arange(len(duplicates)) + segment_ids[duplicates]
            )
            starts = duplicates[bounds[:-1]]
            runs = segments[segment_ids[starts]]
            runs["start"] += (
                starts - counts_to_offsets(segments["windows"])[segment_ids[starts]]
            )
            runs["windows"] = np.diff(bounds)
            receivers, payloads = _pack_by_receiver(
                block_ids[segment_ids[starts]], build_verdicts(runs, SEEN)
            )
            yield pa.record_batch({"block": receivers, "verdicts": payloads})

            is_retained = (
                np.bincount(segment_ids[~is_duplicate], minlength=len(segments)) > 0
            )
            segments = segments[is_retained]
            block_ids = block_ids[is_retained]
            contents = contents.filter(is_retained)

    def cut(self, row: pa.Table, verdicts: pa.Table) -> pa.Table:
        """Remove the spans that the verdicts mark as duplicates from a block's texts."""
        data, _ = to_buffers(verdicts["verdicts"])
        return Block(row, self.length).without_seen(data.view(VERDICT))

    def _first_documents(self, segments: np.ndarray, contents: pa.Array) -> np.ndarray:
        """Return, for each window of the segments, the minimum ``doc_id`` of identical windows."""
        encoded = contents.dictionary_encode()
        codes = encoded.indices.to_numpy()
        data, offsets = to_buffers(encoded.dictionary)
        content_min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(content_min_ids, codes, segments["doc_id"])
        first_doc_ids = np.repeat(content_min_ids, np.diff(offsets))

        is_window = np.zeros(len(data), bool)
        is_window[concat_ranges(offsets[:-1], np.diff(offsets) - self.length + 1)] = (
            True
        )
        suffixes = sort_suffixes(data, self.length)
        windows = suffixes[is_window[suffixes]]
        bounds = equal_prefix_bounds(data, windows, self.length)
        window_min_ids = np.minimum.reduceat(first_doc_ids[windows], bounds[:-1])
        first_doc_ids[windows] = np.repeat(window_min_ids, np.diff(bounds))
        return first_doc_ids[concat_ranges(offsets[codes], segments["windows"])]

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys by replacing the high 32 bits of each hash with its shard id."""
        return ((hashes >> 32) % self.n_shards << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )


def _pack_by_receiver(
    receivers: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Pack each run of consecutive items with the same receiver into one binary value."""
    bounds = run_bounds(receivers)
    return receivers[bounds[:-1]], from_buffers(items, bounds)


def _is_in(keys: np.ndarray, shared_anchors: pa.Table) -> np.ndarray:
    anchor_keys = pa.array(to_buffers(shared_anchors["anchors"])[0].view(np.int64))
    return pc.is_in(keys, anchor_keys).to_numpy(zero_copy_only=False)


def _pack_segments(
    block: Block, segments: np.ndarray, shards: np.ndarray
) -> Iterator[tuple[int, int, bytes]]:
    """Yield each shard's id, segment count, and compressed segment headers and contents."""
    order = np.argsort(shards, kind="stable")
    segments, shards = segments[order], shards[order]
    data, offsets = to_buffers(block.content(segments))
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise(run_bounds(shards)):
        raw_bytes = (
            segments[start:end].tobytes()
            + data[offsets[start] : offsets[end]].tobytes()
        )
        yield shards[start], end - start, compressor.compress(raw_bytes)


def _unpack_segments(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, pa.Array]:
    decompressor = zstandard.ZstdDecompressor()
    headers, contents = bytearray(), bytearray()
    for count, payload in zip(
        batch["n_segments"].to_pylist(), batch["parcel"].to_pylist()
    ):
        if count:
            raw_bytes = decompressor.decompress(payload)
            headers += raw_bytes[: count * SEGMENT.itemsize]
            contents += raw_bytes[count * SEGMENT.itemsize :]
    segments = np.frombuffer(headers, SEGMENT)
    offsets = counts_to_offsets(segments["windows"] + length - 1)
    return segments, from_buffers(np.frombuffer(contents, np.uint8), offsets)
