"""A learned quality score: a factorisation machine over words, structure and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogsift.llm.arrays import (
    Batches,
    owners,
    split_batches,
    run_bounds,
    split_words,
    to_buffers,
)
from catalogsift.llm.columns import text_or_empty
from catalogsift.llm.factorisation import Examples, FactorisationMachine

WORD_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 10
# Each statistic ranges from 0 to 1 and sets an indicator feature for every threshold it reaches.
LEVELS = np.linspace(0, 1, 16, endpoint=False)
BYTE_CLASSES = (string.ascii_uppercase, string.digits, "\n", ".,", "!?", "#*$%&|<>")

_N_STATISTICS = len(BYTE_CLASSES) + 4
_N_FEATURES = WORD_FEATURES + METADATA_FEATURES + _N_STATISTICS * len(LEVELS)
_FLAG_VALUE = 0.25
_BATCH_BYTES = 1 << 20
_EXAMPLE_SCHEMA = "doc_id long, label double, features array<int>, values array<float>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the expressions for its categorical metadata features."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        *,
        max_examples: int = 16_000,
        max_values: int = 8_000_000,
        rank: int = 8,
        epochs: int = 3,
    ) -> Self:
        """Train a model to predict ``quality`` (0 or 1) from ``labels`` keyed by ``doc_id``.

        Training runs on the driver, on a sample selected by a hash of the id: at most
        ``max_examples`` whole documents, with at most ``max_values`` feature values in total.

        Null labels, null ids and labels without a matching document are ignored. Multiple labels
        for an id are averaged, and only one document per id is used. With no training examples,
        every score is 0.5.
        """
        sample_order = [F.xxhash64("doc_id"), F.col("doc_id")]
        inputs = _select_inputs(documents, metadata)
        sample = (
            labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.avg("quality").alias("label"))
            .dropna()
            .join(inputs.select("doc_id").distinct(), "doc_id")
            .orderBy(*sample_order)
            .limit(max_examples)
        )
        n_values = F.size("example.features")
        table = (
            inputs.join(F.broadcast(sample), "doc_id")
            .mapInArrow(_with_features, _EXAMPLE_SCHEMA)
            .groupBy("doc_id")
            .agg(F.min(F.struct("label", "features", "values")).alias("example"))
            .withColumn(
                "values_so_far", F.sum(n_values).over(Window.orderBy(*sample_order))
            )
            .filter(F.col("values_so_far") <= max_values)
            .select("example.*")
            .toArrow()
        )
        features, values = (
            table[name].combine_chunks() for name in ("features", "values")
        )
        offsets = np.append(0, np.cumsum(features.value_lengths()))
        examples = Examples(
            offsets, features.flatten().to_numpy(), values.flatten().to_numpy()
        )
        targets = table["label"].to_numpy()
        return cls(
            FactorisationMachine.fit(examples, targets, _N_FEATURES, rank, epochs),
            metadata,
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the full ``text`` is high quality.

        A null text is treated as empty, and null metadata is its own category. Returns one row per
        input row regardless of id, so empty input produces no rows. Other columns are ignored.
        Texts are never truncated, so each must fit in the memory of a single task.
        """
        model = self.machine

        def score_batches(batches: Batches) -> Batches:
            for batch in split_batches(batches, _BATCH_BYTES):
                scores = model.probabilities(_extract_features(batch))
                yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

        return _select_inputs(documents, self.metadata).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def _select_inputs(documents: DataFrame, metadata: Sequence[Column]) -> DataFrame:
    categories = [
        F.pmod(F.xxhash64(F.lit(index), value), F.lit(METADATA_FEATURES))
        for index, value in enumerate(metadata)
    ]
    return documents.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        F.array(*categories).cast("array<long>").alias("metadata"),
    )


def _with_features(batches: Batches) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        offsets, features, values = _extract_features(batch)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "label": batch["label"],
                "features": pa.ListArray.from_arrays(
                    offsets, features.astype(np.int32)
                ),
                "values": pa.ListArray.from_arrays(offsets, values),
            }
        )


def _extract_features(batch: pa.RecordBatch) -> Examples:
    """Extract L2-normalised hashed word counts, plus indicators for metadata and statistics."""
    words = split_words(batch["text"])
    word_features = (words.vocabulary_hashes() % WORD_FEATURES).astype(np.int64)[
        words.codes
    ]
    word_keys = owners(words.counts) << 32 | word_features

    categories = batch["metadata"]
    category_keys = owners(categories.value_lengths().to_numpy()) << 32
    category_keys |= categories.flatten().to_numpy() + WORD_FEATURES

    statistics = _compute_text_statistics(batch["text"], words.counts, word_keys)
    row_indices, levels = np.nonzero(
        (statistics[:, :, None] >= LEVELS).reshape(len(batch), -1)
    )
    level_keys = row_indices << 32 | levels + WORD_FEATURES + METADATA_FEATURES

    keys, counts = _value_counts(np.concatenate([word_keys, category_keys, level_keys]))
    row_indices = keys >> 32
    features = keys & 0xFFFFFFFF
    frequencies = counts / np.maximum(words.counts, 1)[row_indices]
    values = np.where(features < WORD_FEATURES, np.sqrt(frequencies), _FLAG_VALUE)
    return Examples(run_bounds(row_indices), features, values.astype(np.float32))


def _compute_text_statistics(
    texts: pa.Array, n_words: np.ndarray, word_keys: np.ndarray
) -> np.ndarray:
    """Compute each text's length, word length, word and bigram repetition, and byte class rates."""
    data, offsets = to_buffers(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    safe_n_words = np.maximum(n_words, 1)
    columns = [np.log2(safe_n_words) / 16, n_bytes / safe_n_words / 16]

    is_same_text = word_keys[1:] >> 32 == word_keys[:-1] >> 32
    bigram_keys = (word_keys[1:] | word_keys[:-1] % WORD_FEATURES * WORD_FEATURES)[
        is_same_text
    ]
    for keys, counts in map(_value_counts, (word_keys, bigram_keys)):
        columns.append(np.bincount(keys >> 32, counts - 1, len(texts)) / safe_n_words)

    for byte_class in BYTE_CLASSES:
        is_member = np.zeros(256, bool)
        is_member[list(byte_class.encode())] = True
        n_matches = np.diff(np.searchsorted(np.flatnonzero(is_member[data]), offsets))
        columns.append(np.sqrt(n_matches / n_bytes))
    return np.column_stack(columns)


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_counts=True)
