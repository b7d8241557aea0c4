"""Language identification and segmentation of text into single-language spans.

A word's script determines its candidate languages. Each candidate scores the word by its character
n-grams (naive Bayes), and Viterbi decoding assigns a language to every word, with a penalty for
each language switch. Consecutive words with the same language form a span.

Training is one counting pass over all labelled texts, and inference is one pass without a shuffle.
"""

from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from catalogsift.llm.arrays import (
    Batches,
    counts_to_offsets,
    owners,
    split_batches,
    run_bounds,
)
from catalogsift.llm.columns import text_or_empty, with_struct_fields
from catalogsift.llm.scripts import (
    MAX_NGRAM_LENGTH,
    SCRIPTS,
    ScriptWords,
    split_words_by_script,
)
from catalogsift.llm.viterbi import viterbi_decode

UNDETERMINED = "und"
N_FEATURES = 1 << 16
SWITCH_PENALTY = 12.0
# Caps the penalty one word can give a candidate language, since it may be a name or a loanword.
LOAN_PENALTY = 10.0
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02
# The model is sent to every task, so cap it at 128 MiB: 512 languages of `N_FEATURES` weights.
MAX_WEIGHTS = 1 << 25

# Interpolation weight of the all-language background in each language's n-gram distribution.
_SMOOTHING = 0.01
# Keeps arrays below NumPy's 4 MiB threshold for huge pages, which can be slow to allocate.
_BATCH_BYTES = 3 << 18
_SPAN = pa.struct(
    {
        "lang": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "n_letters": pa.int64(),
    }
)
_PREDICTION = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN)}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained naive Bayes model for language identification.

    Attributes:
        languages: The language labels, in sorted order.
        weights: For each language, the log-probability of each n-gram feature.
        writes: For each language, whether it is a candidate for each of `SCRIPTS`. If a script has
            no candidate after training, every language is a candidate for it.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, n_features: int = N_FEATURES) -> Self:
        """Train a model by counting the scripts and n-grams of each full ``text`` per ``lang``.

        Rows with a null label are skipped, as are labels whose texts contain no letters. Duplicate
        rows are all counted, and no other column is read. Empty input produces a model with no
        languages.

        Raises:
            ValueError: If the number of labels times ``n_features`` exceeds `MAX_WEIGHTS`.
        """
        labelled = documents.where(F.isnotnull("lang")).select(
            text_or_empty("lang").alias("lang"), text_or_empty().alias("text")
        )
        limit = MAX_WEIGHTS // n_features
        labels = sorted(
            row.lang for row in labelled.select("lang").distinct().take(limit + 1)
        )
        if len(labels) > limit:
            raise ValueError(
                f"more than {limit} languages need fewer than {n_features} features"
            )

        partial_counts = labelled.mapInArrow(
            lambda batches: _count_features(batches, labels, n_features),
            "cell long, uses double",
        )
        cells, totals = partial_counts.groupBy("cell").sum("uses").toArrow().columns
        counts = np.zeros((len(labels), n_features + len(SCRIPTS)))
        counts.put(cells.to_numpy(), totals.to_numpy())
        has_counts = counts.any(axis=1)
        ngram_probs, script_shares = (
            part / part.sum(axis=1, keepdims=True)
            for part in np.hsplit(counts[has_counts], [n_features])
        )
        background = (ngram_probs.sum(axis=0) + 1 / n_features) / (len(ngram_probs) + 1)
        weights = np.log(
            (1 - _SMOOTHING) * ngram_probs + _SMOOTHING * background
        ).astype(np.float32)
        uses_script = script_shares >= MIN_SCRIPT_SHARE
        languages = tuple(
            label for label, observed in zip(labels, has_counts) if observed
        )
        return cls(languages, weights, uses_script | ~uses_script.any(axis=0))

    def identify(
        self, documents: DataFrame, switch_penalty: float = SWITCH_PENALTY
    ) -> DataFrame:
        """Add ``spans``, ``lang_pred`` and ``score`` to each row, based only on its full ``text``.

        A span has a ``lang``, a ``start`` and an exclusive ``end`` in code points, and
        ``n_letters``. Each language switch costs ``switch_penalty`` in log-likelihood.
        ``lang_pred`` is the language with the most letters, with ties broken by label order.
        ``score`` is its fraction of the letters, weighting each span by its language's probability.

        A text that is null or has no letters is `UNDETERMINED`, with score 0 and no spans, as is
        every text if the model has no languages. Rows are labelled independently, and empty input
        returns no rows. Other columns pass through unless they share a name with an added column.
        """
        if switch_penalty < 0:
            raise ValueError("the penalty for a switch cannot be negative")

        @F.arrow_udf(from_arrow_type(_PREDICTION))
        def predict_languages(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
            predictions = [
                self._verdicts(batch["text"], switch_penalty) for batch in batches
            ]
            return pa.chunked_array(predictions, _PREDICTION).combine_chunks()

        return with_struct_fields(documents, predict_languages(text_or_empty()))

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return each vocabulary entry's log-likelihood per language, relative to its maximum.

        Languages that are not candidates for the entry's script score negative infinity.
        """
        features, sizes = words.grams(self.weights.shape[1])
        starts = counts_to_offsets(sizes)[:-1]
        is_candidate = self.writes.T[words.scripts]
        scores = np.full(is_candidate.shape, -np.inf)
        for language in np.flatnonzero(is_candidate.any(axis=0)):
            # N-grams of different lengths cover the same letters, so average over the lengths.
            sums = np.add.reduceat(
                sum(map(self.weights[language].take, features)), starts
            )
            np.copyto(
                scores[:, language],
                sums / MAX_NGRAM_LENGTH,
                where=is_candidate[:, language],
            )
        scores -= scores.max(axis=1, keepdims=True)
        return np.maximum(scores, -LOAN_PENALTY, out=scores, where=is_candidate).astype(
            np.float32
        )

    def _verdicts(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = split_words_by_script(texts)
        if not self.languages or not len(words.codes):
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION)
        scores = self.word_scores(words)[words.codes]
        labels = viterbi_decode(scores, words.counts, switch_penalty)

        shape = len(texts), len(self.languages)
        cells = owners(words.counts) * shape[1] + labels
        bounds = run_bounds(cells)
        first_words = bounds[:-1]
        last_words = bounds[1:] - 1
        n_letters = np.add.reduceat(words.lengths, first_words)
        log_likelihoods = np.add.reduceat(scores, first_words, dtype=np.float64)
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(first_words)), labels[first_words]] / odds.sum(
            axis=1
        )
        letter_counts, weighted_counts = (
            np.bincount(cells[first_words], weights, shape[0] * shape[1]).reshape(shape)
            for weights in (n_letters, n_letters * confidence)
        )
        top_labels = letter_counts.argmax(axis=1)
        score = weighted_counts[np.arange(len(texts)), top_labels] / np.maximum(
            letter_counts.sum(axis=1), 1
        )

        names = pa.array([*self.languages, UNDETERMINED], pa.string())
        ends = words.starts[last_words] + words.lengths[last_words]
        spans = [
            names.take(labels[first_words]),
            words.starts[first_words],
            ends,
            n_letters,
        ]
        n_spans = np.bincount(cells[first_words] // shape[1], minlength=len(texts))
        spans_by_text = pa.ListArray.from_arrays(
            counts_to_offsets(n_spans), _to_struct_array(spans, _SPAN)
        )
        predicted = names.take(np.where(words.counts > 0, top_labels, shape[1]))
        return _to_struct_array([predicted, score, spans_by_text], _PREDICTION)


def _count_features(batches: Batches, labels: list[str], n_features: int) -> Batches:
    """Yield sparse counts (``uses``) keyed by flat index (``cell``) into the count matrix.

    The matrix has one row per label, with n-gram feature columns followed by script columns.
    """
    width = n_features + len(SCRIPTS)
    counts = defaultdict(lambda: np.zeros(width))
    for batch in batches:
        for label in pc.unique(batch["lang"]):
            row = counts[labels.index(label.as_py())]
            for chunk in split_batches(
                [batch.filter(pc.equal(batch["lang"], label))], _BATCH_BYTES
            ):
                words = split_words_by_script(chunk["text"])
                word_counts = np.bincount(words.codes, minlength=len(words.scripts))
                features, sizes = words.grams(n_features)
                position_weights = np.repeat(word_counts.astype(float), sizes)
                for feature_ids in features:
                    row[1:n_features] += np.bincount(
                        feature_ids, position_weights, n_features
                    )[1:]
                row[n_features:] += np.bincount(
                    words.scripts, word_counts, len(SCRIPTS)
                )
    for label_index, row in counts.items():
        nonzero = np.flatnonzero(row)
        yield pa.record_batch(
            {"cell": label_index * width + nonzero, "uses": row[nonzero]}
        )


def _to_struct_array(
    arrays: list[np.ndarray | pa.Array], struct_type: pa.StructType
) -> pa.StructArray:
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))
