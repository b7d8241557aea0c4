"""Training sequence packing using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing is planned on a length histogram, whose size
depends only on the context length. Each piece is then assigned a slot by its rank among pieces of
that length. The result matches packing the whole corpus at once, regardless of partitioning.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogsift.llm.tokens import TOKEN, encode_documents
from catalogsift.operators.skew import with_range_slice, with_rank
from catalogsift.sources.workspace import stash

CONTEXT = 1024
END_ID = 2

# A slot spans consecutive sequences, each with ``per_sequence`` adjacent pieces from
# ``first_offset``.
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def plan_sequences(
    documents: DataFrame,
    context: int = CONTEXT,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Run `cut_pieces` and `pack_pieces`, dropping ``ids`` so they are never stored or shuffled."""
    return pack_pieces(
        cut_pieces(documents, context, end_id, tokenizer).drop("ids"), context
    )


def cut_pieces(
    documents: DataFrame,
    context: int = CONTEXT,
    end_id: int = END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``context`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids`` in the `encode_documents`
    format, and their checksum ``ids_crc32``. Only a document's first piece can be shorter than
    ``context``.

    A null or empty text produces one piece containing ``end_id``. Each row is a separate document,
    including duplicate rows and ids. Other columns are ignored.
    """
    if context < 1:
        raise ValueError("the context must hold at least one token")
    terminated_ids = F.concat("ids", F.lit(np.array(end_id, TOKEN).tobytes()))
    ends = F.sequence(
        F.col("n_tokens") % context + 1, F.col("n_tokens") + 1, F.lit(context)
    )
    start = F.greatest(F.col("end") - context, F.lit(0))
    length = F.col("end") - start
    ids = F.substring("closed", start * TOKEN.itemsize + 1, length * TOKEN.itemsize)
    return (
        encode_documents(documents, tokenizer)
        .withColumn("closed", terminated_ids)
        .select("doc_id", "closed", F.posexplode(ends).alias("piece", "end"))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            length.alias("length"),
            ids.alias("ids"),
        )
        .withColumn("ids_crc32", F.crc32("ids"))
    )


def pack_pieces(pieces: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0, and filled from offset 0 without gaps. Pieces of equal length
    are placed in id order, nulls first, and duplicate rows are placed separately. Other columns
    pass through unless they share a name with an added column. Empty input returns no rows.
    """
    wrapped = pieces.select(
        "length",
        F.struct("doc_id", "piece", F.monotonically_increasing_id().alias("row")).alias(
            "turn"
        ),
        F.struct("*").alias("given"),
    )
    stored = stash(wrapped, "pieces")
    valid_length = F.when(F.col("length").between(1, context), F.col("length"))
    histogram = dict(stored.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {context}")
    schema = pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    plan = pa.Table.from_pylist(list(_plan_slots(histogram, context)), schema)
    slots = F.broadcast(pieces.sparkSession.createDataFrame(plan))

    # Rank without the payload, so wide columns such as the token ids are shuffled only once.
    sliced = with_range_slice(stored.drop("given"), ["length"], ["turn"])
    ranked = with_rank(sliced, ["length"], ["turn"], "rank").join(
        stored.drop("length"), "turn"
    )
    index_in_slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_slot, F.col("per_sequence")
    )
    offset = F.col("first_offset") + index_in_slot % F.col("per_sequence") * F.col(
        "length"
    )
    packed_row = (
        F.col("given").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    assigned = ranked.join(slots, "length").filter(
        (index_in_slot >= 0) & (index_in_slot < F.col("pieces"))
    )
    return assigned.select(packed_row.alias("placed")).select("placed.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Null and duplicate document ids are preserved. Other columns are ignored, and empty input
    returns no rows.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each packing pattern, as piece counts by length, and the number of bins that use it.

    A bin is filled greedily with the longest piece that fits. If it holds several pieces, the
    shortest is then replaced by the best-fitting pair of unpacked pieces, provided their combined
    length is greater. A pattern repeats until too few pieces of one of its lengths remain, so the
    number of patterns is bounded by the capacity and does not grow with the counts.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        selected = np.zeros_like(remaining)
        free_space = capacity
        while (
            fitting_lengths := np.flatnonzero((remaining - selected)[: free_space + 1])
        ).size:
            shortest = fitting_lengths[-1]
            selected[shortest] = min(remaining[shortest], free_space // shortest)
            free_space -= selected[shortest] * shortest
        swapped_out = np.zeros_like(remaining)
        pair = _find_best_fit_pair(remaining - selected, shortest + free_space)
        if selected.sum() > 1 and sum(pair) > shortest:
            swapped_out[shortest] = 1
            np.add.at(selected, pair, 1)
        pattern = selected - swapped_out
        lengths = np.flatnonzero(pattern)[::-1]
        n_bins = int(((remaining - selected)[lengths] // pattern[lengths]).min()) + 1
        yield dict(zip(lengths.tolist(), pattern[lengths].tolist())), n_bins
        remaining -= n_bins * pattern


def _find_best_fit_pair(counts: np.ndarray, capacity: int) -> list[int]:
    """Return the lengths of the two pieces that best fill ``capacity``, or [] if no pair fits.

    Ties go to the pair whose lengths are closest.
    """
    lengths = np.flatnonzero(counts[:capacity])
    shorter = lengths[2 * lengths <= capacity][::-1]
    longer = lengths[np.searchsorted(lengths, capacity - shorter, "right") - 1]
    totals = np.where((longer > shorter) | (counts[shorter] > 1), shorter + longer, 0)
    return [shorter[totals.argmax()], longer[totals.argmax()]] if totals.any() else []


def _plan_slots(histogram: Mapping[int, int], context: int) -> Iterator[dict[str, int]]:
    next_rank = dict.fromkeys(histogram, 1)
    sequence_id = 0
    for pattern, n_bins in best_two_fit(histogram, context):
        offset = 0
        for length, count in pattern.items():
            slot = (
                length,
                next_rank[length],
                n_bins * count,
                count,
                sequence_id,
                offset,
            )
            yield dict(zip(_SLOT_COLUMNS, slot))
            next_rank[length] += n_bins * count
            offset += count * length
        sequence_id += n_bins
