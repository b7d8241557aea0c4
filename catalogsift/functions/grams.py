"""Character n-grams of up to three characters, encoded as integers.

The encoding packs the low 17 bits of each code point and zero-pads shorter n-grams. Collisions are
possible: they can add false positives to a search, but never cause false negatives.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM_CHARS = 3

_CHAR_BITS = 17
_CHAR_MASK = (1 << _CHAR_BITS) - 1
# A segment has at most 4,096 fragments, so an n-gram and a slot fit in one long.
_SLOT_BITS = 12
# Characters indexed per chunk. Keeps the arrays small enough to be reused and cached.
_CHUNK_CHARS = 1 << 17


def pattern_grams(pattern: Column | str) -> Column:
    """Return the distinct n-grams that a value must contain to match a keyword pattern.

    Each literal part contributes its trigrams, or itself if it is shorter. A wildcard-only pattern
    produces the empty n-gram, which every value contains.
    """

    def extract_grams(literal: Column) -> Column:
        def encode_gram(start: Column) -> Column:
            code_points = (
                F.ascii(F.substring(literal, start + i, 1)) for i in range(GRAM_CHARS)
            )
            low_bits = (
                point.cast("bigint").bitwiseAND(_CHAR_MASK) for point in code_points
            )
            return reduce(
                lambda gram, bits: F.shiftleft(gram, _CHAR_BITS) + bits, low_bits
            )

        last_start = F.greatest(F.length(literal) - GRAM_CHARS + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last_start), encode_gram)

    literals = F.regexp_extract_all(pattern, F.lit(r"[^%_]++|\A(?=[%_]*+\z)"), 0)
    return F.array_distinct(F.flatten(F.transform(literals, extract_grams)))


def build_posting_lists(fragments_df: DataFrame) -> DataFrame:
    """Build a posting list per ``gram`` and ``segment``, with sorted ``slots`` and their ``size``.

    ``fragments_df`` needs a unique integer ID ``fragment`` and non-null text ``folded``. A segment
    is a run of adjacent rows, and ``segment + slot`` is the fragment ID. Lists are built without a
    shuffle, and even the list for an n-gram that occurs in every row is bounded by segment size.
    """

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["fragment"].to_numpy()
            for start, end in pairwise([*_run_starts(ids >> _SLOT_BITS), len(batch)]):
                yield _build_segment_postings(
                    ids[start:end], batch["folded"][start:end].to_pylist()
                )

    schema = "gram bigint, segment bigint, size bigint, slots array<smallint>"
    return fragments_df.select("fragment", "folded").mapInArrow(index_batches, schema)


def _build_segment_postings(numbers: np.ndarray, texts: list[str]) -> pa.RecordBatch:
    slots = numbers - numbers.min()
    chunk_ids = np.cumsum(list(map(len, texts))) // _CHUNK_CHARS
    bounds = pairwise([*_run_starts(chunk_ids), len(texts)])
    postings = pa.Table.from_batches(
        _build_postings(slots[lo:hi], texts[lo:hi]) for lo, hi in bounds
    )
    grams, slot_lists = (
        column.combine_chunks() for column in postings.sort_by("gram").columns
    )
    starts = _run_starts(grams.to_numpy())
    offsets = slot_lists.offsets.to_numpy()[np.append(starts, len(grams))]
    return pa.record_batch(
        {
            "gram": grams.take(starts),
            "segment": np.full(len(starts), numbers.min()),
            "size": np.diff(offsets).astype(np.int64),
            "slots": pa.ListArray.from_arrays(offsets, slot_lists.values),
        }
    )


def _build_postings(slots: np.ndarray, texts: list[str]) -> pa.RecordBatch:
    padding = "\0" * (GRAM_CHARS - 1)
    code_points = np.frombuffer(
        padding.join([*texts, padding]).encode("utf-32-le"), np.int32
    )
    lengths = [len(text) + len(padding) for text in texts]
    entries = np.repeat(slots, lengths)
    shifts = [_SLOT_BITS + _CHAR_BITS * position for position in range(GRAM_CHARS)]
    for i, shift in enumerate(reversed(shifts)):
        entries |= (code_points[i : i + len(entries)] & _CHAR_MASK).astype(
            np.int64
        ) << shift
    # Clear trigrams that start in the padding, since they would extend into the next text.
    entries[np.cumsum(lengths)[:, None] - np.arange(1, GRAM_CHARS)] &= (
        1 << _SLOT_BITS
    ) - 1

    # A trigram starts at every position, so truncating them yields all shorter n-grams.
    by_length = [_distinct(entries)]
    for shift in shifts:
        by_length.append(_distinct(by_length[-1] & ~(_CHAR_MASK << shift)))
    grams, slot_ids = np.divmod(_distinct(np.concatenate(by_length)), 1 << _SLOT_BITS)
    starts = _run_starts(grams)
    slot_lists = pa.ListArray.from_arrays(
        np.append(starts, len(grams)), slot_ids.astype(np.int16)
    )
    return pa.record_batch({"gram": grams[starts], "slots": slot_lists})


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[_run_starts(values)]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))
