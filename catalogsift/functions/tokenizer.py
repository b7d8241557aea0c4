"""Word tokenization and counting on Arrow batches.

Counting words natively in Spark requires an explode followed by an aggregation. Tokenizing each
distinct whitespace-delimited chunk once per batch takes a third to half of that time.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rewrite rule that splits camel case, so ``RowLock`` becomes two words.
CAMEL_CASE_SPLIT = r"(\p{Ll})(\p{Lu})", r"\1 \2"

LINE_END = "\n"

_Batches = Iterator[pa.RecordBatch]


class Tokenizer(NamedTuple):
    """Splits text into lowercase words. Null text yields no words.

    Attributes:
        chars: Regex character class body, excluding whitespace. A word is a maximal run of these.
        matching: Only words containing a match for this regex are kept.
        rewrites: (regex, replacement) pairs applied to each chunk before it is split into words.
    """

    chars: str
    matching: str = "."
    rewrites: tuple[tuple[str, str], ...] = ()

    def counts(self, text: Column | str) -> Column:
        """Return the word counts of each text as an array of (``word``, ``uses``) structs."""

        @F.arrow_udf("array<struct<word: string, uses: bigint>>")
        def count_words(texts: pa.Array) -> pa.Array:
            row_ids, word_ids, vocab = self._split(texts)
            row_ids, word_ids, counts = _count_pairs(row_ids, word_ids)
            entries = pa.StructArray.from_arrays(
                [vocab.take(word_ids), counts], ["word", "uses"]
            )
            return _to_list_array(row_ids, entries, len(texts))

        return count_words(text)

    def common_per_batch(self, df: DataFrame, min_share: float) -> DataFrame:
        """Return per-batch counts (``word``, ``uses``) of the frequent words in ``text``.

        Words with less than ``min_share`` of a batch's tokens are summed under a null word.
        """

        def count_frequent_words(batches: _Batches) -> _Batches:
            for batch in batches:
                _, word_ids, vocab = self._split(batch["text"])
                counts = np.bincount(word_ids, minlength=len(vocab))
                is_common = counts >= min_share * len(word_ids)
                yield pa.record_batch(
                    {"word": vocab.filter(is_common), "uses": counts[is_common]}
                )
                remainder = {
                    "word": pa.nulls(1, pa.string()),
                    "uses": [counts[~is_common].sum()],
                }
                yield pa.record_batch(remainder)

        return df.select("text").mapInArrow(
            count_frequent_words, "word string, uses bigint"
        )

    def neighbours(self, df: DataFrame) -> DataFrame:
        """Return the ``count`` of each bigram (``first``, ``second``) within lines of ``text``.

        `LINE_END` marks the start and end of every line.
        """

        def count_bigrams(batches: _Batches) -> _Batches:
            for batch in batches:
                lines = pc.split_pattern(batch["text"], LINE_END).flatten()
                row_ids, word_ids, vocab = self._split(lines)
                line_bounds = np.flatnonzero(np.diff(row_ids, prepend=-1, append=-1))
                word_ids = np.insert(word_ids, line_bounds, len(vocab))
                first, second, count = _count_pairs(word_ids[:-1], word_ids[1:])
                tokens = pa.concat_arrays([vocab, pa.array([LINE_END])])
                yield pa.record_batch(
                    {
                        "first": tokens.take(first),
                        "second": tokens.take(second),
                        "count": count,
                    }
                )

        schema = "first string, second string, count bigint"
        batch_counts = df.select("text").mapInArrow(count_bigrams, schema)
        return batch_counts.groupBy("first", "second").agg(
            F.sum("count").alias("count")
        )

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each token's row index and vocabulary index, in order, plus the vocabulary."""
        chunks = pc.ascii_split_whitespace(texts)
        encoded = chunks.flatten().dictionary_encode()
        distinct = encoded.dictionary
        for regex, replacement in self.rewrites:
            distinct = pc.replace_substring_regex(distinct, regex, replacement)
        # Lowercase in Python to match Spark; Arrow does not handle the Greek final sigma.
        lowered = pa.array(
            map(str.lower, distinct.to_numpy(zero_copy_only=False)), pa.string()
        )
        tokens = pc.split_pattern_regex(lowered, f"[^{self.chars}]+")
        is_match = pc.match_substring_regex(tokens.flatten(), self.matching)
        words = tokens.flatten().filter(is_match).dictionary_encode()

        chunk_ids = tokens.value_parent_indices().filter(is_match).to_numpy()
        word_ids = _to_list_array(chunk_ids, words.indices, len(distinct)).take(
            encoded.indices
        )
        row_ids = chunks.value_parent_indices().take(word_ids.value_parent_indices())
        return row_ids.to_numpy(), word_ids.flatten().to_numpy(), words.dictionary


def filter_chunks(fragment: Column | str, literal: str) -> Column:
    """Keep the whitespace-delimited chunks of a non-null fragment that contain ``literal``.

    The first and last chunks are always kept because they may continue in adjacent fragments.
    """

    @F.arrow_udf("string")
    def keep_chunks(fragments: pa.Array) -> pa.Array:
        chunks = pc.ascii_split_whitespace(fragments)
        offsets = chunks.offsets.to_numpy()
        keep_mask = pc.match_substring(chunks.flatten(), literal).to_numpy(
            zero_copy_only=False
        )
        keep_mask[offsets[:-1]] = keep_mask[offsets[1:] - 1] = True
        idx = np.flatnonzero(keep_mask)
        filtered = pa.ListArray.from_arrays(
            idx.searchsorted(offsets), chunks.flatten().take(idx)
        )
        return pc.binary_join(filtered, pa.scalar(" ", fragments.type))

    return keep_chunks(fragment)


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two 32-bit integer arrays, with their counts."""
    pairs, counts = np.unique(left.astype(np.int64) << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _to_list_array(
    parent_indices: np.ndarray, values: pa.Array, length: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(length + 1)), values
    )
